"""Queries of (spark, tables_dir) and whole runs that write every zone."""
