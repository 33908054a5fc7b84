"""tidemark: a Spark-native warehouse for economic and financial time series.

The package turns provider API payloads into a partitioned observation table and
answers analytical questions over it (exchange-rate normalisation, growth,
freshness, rollups, spatial, similarity and graph queries) as DataFrame jobs.

Layout:
    sources/    readers for the warehouse tables, payload parsers, fetching, boundaries
    functions/  reusable Column expressions (growth, geometry, trigrams, key-value text)
    operators/  DataFrame -> DataFrame building blocks, one module per domain
    plans/      ready-made jobs taking (spark, base_dir) that read tables and run operators
    streaming/  Structured Streaming versions of the ingestion and revision jobs
"""

__all__ = ["session"]
