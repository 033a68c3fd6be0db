"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Operators select only the columns they need, which avoids name
collisions with other input columns. Operators that filter or rewrite documents pass other columns through unchanged.
"""
