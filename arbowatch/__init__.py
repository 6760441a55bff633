"""arbowatch: disease-notification analytics as Spark DataFrame jobs.

The package turns yearly case-notification extracts into a prepared case
table and the surveillance reports built on it: cross-tables, incidence,
weekly control charts, map tables and data-quality scorecards.

Layout:

* ``functions``  Column -> Column building blocks (dates, ages, codebooks,
  rounding, bands).
* ``operators``  DataFrame -> DataFrame building blocks (lookup joins,
  gap-free ids, cross-tables with margins, frequency tables, row
  statistics, control limits).
* ``sources``    ingestion of extracts and lookups, and the landed stores.
* ``plans``      the analyses themselves, each a lazy DataFrame.
* ``streaming``  the incremental weekly-count job.
* ``jobs``       one entry point per analysis taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
