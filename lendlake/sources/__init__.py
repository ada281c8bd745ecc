"""Reading raw tables with declared schemas and storing result tables."""
