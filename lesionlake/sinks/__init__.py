"""Writers for CSV files, text reports, PNG images, standalone files and keyed tables."""
