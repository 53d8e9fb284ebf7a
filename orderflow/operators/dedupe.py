"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_first(df: DataFrame, keys: list[str], order_by: list[str], copies: str | None = None) -> DataFrame:
    """One row per key: the row smallest by ``order_by``; null keys form one group.

    Planned as a hash aggregate with ``min_by``, so a hot key is reduced map-side before the
    shuffle instead of being sorted in one task. With ``copies`` set, that column counts the
    key's other rows.
    """
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*rest), F.struct(*order_by)).alias("_first")]
    if copies:
        aggs.append((F.count(F.lit(1)) - 1).alias(copies))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in rest]
    if copies:
        cols.append(F.col(copies))
    return out.select(*cols).select(*df.columns, *([copies] if copies else []))


# Timestamps keep their microseconds.
AS_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def first_rows(stream: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's first row over the whole stream, once: in the micro-batch that brings the key.

    Within a micro-batch the row smallest by ``order`` is first; null keys are one group. For update
    mode. All rows of a micro-batch carry its time, so a key is new if it has met only one time.
    The state holds each key's first row, so a micro-batch costs what it brings, however many keys
    are known. Rows are held as text: the state stays valid when the stream gains columns.
    """
    rest = StructType([f for f in stream.schema if f.name not in keys])
    rows = stream.select(*keys, F.to_json(F.struct(*rest.names), AS_JSON).alias("_row"),
                         F.struct(F.current_timestamp().alias("_taken"), *order).alias("_order"))
    found = rows.groupBy(*keys).agg(F.min_by("_row", "_order").alias("_row"), F.min("_order._taken").alias("_since"), F.max("_order._taken").alias("_now"))
    new = found.where(F.col("_since") == F.col("_now"))
    return new.select(*keys, F.inline(F.array(F.from_json("_row", rest, AS_JSON)))).select(*stream.columns)
