"""strata: a layered (bronze, silver, gold) retail data warehouse built on Spark.

Raw CRM and ERP extracts are typed into bronze tables, cleaned into silver tables
and published as a gold star schema of customers, products and sales, with
data-quality checks around every layer.  Every step is a DataFrame operator made
of built-in Spark expressions, so Catalyst can push filters and prune columns
all the way down to the Parquet scans.

Package layout:

- ``functions``  column-level cleansing and conforming rules (pure ``Column`` builders)
- ``operators``  DataFrame operators: deduplication, version history, surrogate keys,
  size-checked joins, data-quality checks and profiles
- ``sources``    reading raw tables, typing delivered text lines, safe table refreshes
- ``plans``      the silver and gold models, the load jobs and the named reports
- ``streaming``  incremental ingest of the sales file with Structured Streaming

``python -m strata refresh ...`` runs the whole warehouse and
``python -m strata report NAME ...`` writes one report (see ``strata.__main__``).
"""

__version__ = "0.1.0"
