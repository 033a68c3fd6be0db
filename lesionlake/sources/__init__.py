"""Readers for the input tables and the files they contain: workbooks, CSV exports and images."""
