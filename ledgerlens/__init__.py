"""ledgerlens: business analytics as Spark DataFrame jobs.

The package turns a handful of classic analyses -- retail revenue reporting,
RFM and cohort analysis, a sales KPI dashboard, a spreadsheet-style workbook,
an A/B test readout, churn modelling and an audited cleaning pipeline for a
raw CRM extract -- into plain functions over Spark DataFrames and Columns.

Layout:

* ``sources``   -- declared table schemas, CSV/Parquet readers and writers.
* ``functions`` -- Column-level helpers (text cleaning, parsing, statistics,
  display formatting).  They compile to JVM expressions; no Python UDFs.
* ``operators`` -- DataFrame -> DataFrame building blocks per domain.
* ``plans``     -- end-to-end jobs that read tables from a folder and return
  one result DataFrame each.
* ``streaming`` -- Structured Streaming versions of three jobs.
"""

__version__ = "0.1.0"
