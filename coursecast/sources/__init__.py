"""Inputs: declared table schemas and typed loading, and spreadsheet workbooks."""
