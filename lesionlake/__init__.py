"""Spark jobs for preparing skin-lesion photos and metadata, and for training and evaluating classifiers."""

__version__ = "0.1.0"
