"""credere: consumer-credit risk analytics as Spark DataFrame jobs.

Subpackages:
    sources    reading tables, documents and extracts; writing snapshots and published tables
    functions  column expressions (dates, hashes, text cleaning, distances, logits, bands)
    operators  reusable DataFrame operators (case extract, metrics, sampling, kNN, loans, features)
    plans      the named jobs that read the lending tables and return result DataFrames
    streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
