"""The jobs: ingest and validation, warehouse loading, reports, analytics, approximate
aggregates and models, each with reference SQL where a query has an exact answer."""
