"""epimart: county public-health analytics on Apache Spark.

The package turns three raw feeds (county COVID-19 community levels, weekly
deaths by jurisdiction, county census responses) into typed staging models,
state and county marts, dashboard reports and data-quality checks.  Every step
is a DataFrame transformation, so Catalyst plans it and Spark runs it on the
cluster; nothing is collected to the driver.

Layout:
    functions/  Column-level helpers: parsing, rounding, metrics, geography.
    sources/    Feed readers, raw-table ingestion and the table store.
    operators/  Reusable DataFrame operators: de-duplication, top-k, rolling
                means, size-checked joins.
    plans/      The models, reports, quality checks and the refresh job.
    streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
