"""I/O for input tables, CSV files and job output directories."""
