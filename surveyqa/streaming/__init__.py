"""Structured Streaming versions of the running reports and of workbook ingestion."""
