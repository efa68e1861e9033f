"""Storage I/O: input tables, CSV files, the warehouse and scratch space."""
