"""orderflow: incremental JSON-lines ingestion, validation and live aggregates on Apache Spark.

Landed order files flow through three layers: bronze (raw lines with lineage and an
inferred, growing schema), silver (typed, validated, de-duplicated rows, with failing rows
sent to a quarantine table) and gold (keyed aggregate tables maintained by upserts).
Every operator is a plain DataFrame function that works on batch and streaming input.
"""

__version__ = "0.1.0"
