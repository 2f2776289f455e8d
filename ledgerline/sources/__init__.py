"""Readers: input tables, landed CSV files and spreadsheet exports."""
