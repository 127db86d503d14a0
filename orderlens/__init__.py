"""orderlens: order analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators that ingest order files, API
payloads and database tables; clean and enrich orders; compute customer,
product, cohort, regional and time-series analytics; prepare features; and
publish results as a layered lake, reports and multi-format exports.

Transformations are lazy and run no Spark action. Only readers, writers, jobs
and streams touch storage.
"""
