"""Column-level helpers: numeric safety, text cleaning, CSV cells, formatting."""
