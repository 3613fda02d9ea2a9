"""Readers for the input tables and for delivered ZIP, gzip, CSV, workbook and GeoJSON files."""
