"""Data sources: landing folders, delivery tables and their file formats."""
