"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.streaming.control import new_work_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_BATCH_ROWS = 10_000
TEXT_BATCH_ROWS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared work folder and read it back.

    Later steps then neither repeat the work above them nor depend on executors that held
    its shuffle files.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_text_batches(spark: SparkSession) -> None:
    """Send long texts to Python in batches of 256 rows unless the session chose a size."""
    if int(spark.conf.get(BATCH_ROWS)) == SPARK_BATCH_ROWS:
        spark.conf.set(BATCH_ROWS, str(TEXT_BATCH_ROWS))


def map_texts(docs: DataFrame, compute: Callable[[pa.Array, pa.StructArray], list[pa.Array]], result: str,
              keep: list[str], text: str = "text") -> DataFrame:
    """Compute columns from each row's whole text in Arrow batches.

    ``compute`` gets the texts as UTF-8 binary and the rows they belong to, and returns one
    array per field of the DDL schema ``result``. The columns named in ``keep`` travel inside
    the struct ``row``, so they can't clash with the computed ones.
    """
    bound_text_batches(docs.sparkSession)
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                         F.col(text).cast("binary").alias("text"))
    schema = StructType([source.schema["row"], *StructType.fromDDL(result).fields])
    names = schema.fieldNames()

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1), batch.column(0))], names)

    return source.mapInArrow(run, schema)


def with_row(df: DataFrame, fields: str) -> StructType:
    """The struct column ``row`` of ``df`` followed by the fields of a DDL schema."""
    return StructType([df.schema["row"], *StructType.fromDDL(fields).fields])


def hash_share(column: str, parts: int) -> Column:
    """``crc32`` of a key's decimal text modulo ``parts``: a split that never changes."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts
