"""Jobs that read a folder of survey tables, run operators and write results.

One subpackage per domain — ``compare``, ``cleaning``, ``deployment``,
``tabulate``, ``geo``, ``profile`` and ``ingest``.  Each offers
``<name>_report(spark, tables_dir)`` functions (one report over a folder of
Parquet tables) and, for the jobs that write results, functions taking
explicit input and output paths.  The ``.sql`` files beside each subpackage
state the reports' results in plain SQL; the tests run them on DuckDB.
"""
