"""tocweave: Spark jobs over health-insurer table-of-contents (TOC) documents.

Insurers publish monthly TOC documents that say which plans use which
in-network rate files. tocweave ingests those documents, flattens them into a
plan-to-file table and a deduplicated file index per insurer and month, stores
both as partitioned Parquet, answers lookups such as "which files serve PPO
plans in New York?", and reports on the data's quality and history, in batch
or incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
