"""Table schemas, workbook decoding and file sinks."""
