"""Reading report data (tables, delivered line files, catalog) and writing finished reports."""
