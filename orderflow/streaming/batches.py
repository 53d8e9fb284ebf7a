"""Append-only tables on plain Parquet, one folder per committed micro-batch.

A batch is written to a hidden folder and published with one rename. Readers, streams included,
see whole batches only; what a failed attempt wrote stays hidden, and its retry starts afresh.

A table is given by its folder or, once declared in the session catalog, by name as
``database.table``. A named table gets new columns before the batch that brings them, and each
batch becomes one of its partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.sources import fs

BATCH = "batch"
# The file source skips files that are older than the newest by more than this. Restored,
# copied and late files must be taken whatever their age, so it exceeds any.
ANY_AGE = "10000000d"


def is_named(table: str) -> bool:
    return "/" not in table


def quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def columns_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def declare_batches(spark: SparkSession, table: str, schema: StructType, folder: str) -> None:
    """Create ``database.table`` over the batches in ``folder``, and its database, unless they exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(table.rpartition('.')[0])}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({columns_ddl(schema)}, {BATCH} INT) USING parquet "
              f"PARTITIONED BY ({BATCH}) LOCATION '{folder}'")


def folder_of(spark: SparkSession, table: str) -> str:
    """Where a table's batches lie."""
    if not is_named(table):
        return table
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}")
    return details.where("col_name = 'Location'").first().data_type


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The published rows as a stream, each once. A named table has its own schema."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    return reader.table(quoted(table)) if is_named(table) else reader.schema(schema).parquet(table)


def _show(spark: SparkSession, table: str, batch_id: int) -> None:
    if is_named(table):
        spark.sql(f"ALTER TABLE {quoted(table)} ADD IF NOT EXISTS PARTITION ({BATCH}={batch_id})")


def is_published(spark: SparkSession, table: str, batch_id: int) -> bool:
    found = fs.exists(spark, f"{folder_of(spark, table)}/{BATCH}={batch_id}")
    if found:
        _show(spark, table, batch_id)  # an attempt may have ended between the rename and this
    return found


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append ``df`` as batch ``batch_id``, which must not be published yet."""
    spark, folder = df.sparkSession, folder_of(df.sparkSession, table)
    if is_named(table):
        known = spark.table(quoted(table)).columns
        new = StructType([f for f in df.schema if f.name not in known])
        if len(new):
            spark.sql(f"ALTER TABLE {quoted(table)} ADD COLUMNS ({columns_ddl(new)})")
    staged = f"{folder}/_staging/{BATCH}-{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    fs.publish(spark, staged, f"{folder}/{BATCH}={batch_id}")
    _show(spark, table, batch_id)
