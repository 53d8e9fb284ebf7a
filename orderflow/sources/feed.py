"""The landed-lines tables: one row per line of a landed file, and one row per file.

A landing system that records every delivered line (``order_feed``: line_id, file_id,
line_no, body) and every file (``landing_files``: file_id, file_name, landed_at,
size_bytes, producer) holds the same information as the landing folder itself. These
helpers read those tables and join them into one row per landed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A table written as a few large row groups is read by a few tasks, and everything up to
    the first shuffle (JSON parsing, validation, partial aggregation) would run there.
    When the scan already has enough splits, as a large table does, nothing is added.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def landed_lines(order_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Every landed line with its file's name, landing time and producer.

    Both tables grow with the feed, so this is a shuffle join on ``file_id``; a file with
    thousands of lines is a skewed key that adaptive execution splits.
    """
    files = landing_files.select("file_id", "file_name", "landed_at", "producer")
    lines = spread(order_feed.select("line_id", "file_id", "line_no", "body"))
    return lines.join(files, "file_id")
