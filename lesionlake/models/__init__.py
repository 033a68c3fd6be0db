"""Classifiers that fuse image features with metadata: their layers, checkpoints, scoring and training."""
