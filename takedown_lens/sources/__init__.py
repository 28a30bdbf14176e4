"""Readers for the raw tables, workbook admission, ingest and export."""
