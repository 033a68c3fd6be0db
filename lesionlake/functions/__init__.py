"""Column expressions for text cleaning, paths, numeric guards, deterministic random draws and losses."""
