"""Reading, importing and storing the marketplace tables."""
