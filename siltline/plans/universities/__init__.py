"""University rankings from CSV files, joined with a directory of institutions."""
