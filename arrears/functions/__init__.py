"""Column expressions for text normalization, strict parsing and reporting groups."""
