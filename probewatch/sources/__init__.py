"""Data sources for readings: input tables, logger files and the staging table."""
