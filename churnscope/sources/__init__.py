"""Reading and writing tables, extracts and published reports."""
