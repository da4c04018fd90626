"""Storage layer: scratch tables and output folders with atomic commits."""
