"""Image processing on DataFrames. `frames` has the DataFrame operators; other modules define the transforms they chain."""
