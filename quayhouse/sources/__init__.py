"""Data sources: readers for input files, the documents they contain and their raw elements."""
