"""surveyqa: household-survey planning and data-quality checks on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``surveyqa.sources``    – table schemas, workbook decoding, CSV export.
* ``surveyqa.functions``  – Column expressions (answer normalisation, labels,
  number and percentage formatting).
* ``surveyqa.operators``  – the survey operators: cleaning, tabulation,
  re-interview comparison, field deployment, maps and column profiles.
* ``surveyqa.plans``      – jobs that read a folder of tables, run operators
  and write their outputs.
* ``surveyqa.streaming``  – Structured Streaming versions of the running
  reports and of workbook ingestion.

``python -m surveyqa --help`` lists the jobs that run from the command line.
"""

__version__ = "0.1.0"
