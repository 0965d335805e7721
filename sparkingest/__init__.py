"""Schema-driven data ingestion and analyses on Spark: sources, record checks, table sinks, jobs and streams."""
