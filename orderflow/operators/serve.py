"""Dashboard queries over the keyed tables: rankings, top-k and recent-activity counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """All rows in the given order (a range-partitioned global sort)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in the given order; Spark plans a per-partition top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def since(df: DataFrame, ts: str, span: str, now: datetime | Column | None = None) -> DataFrame:
    """Rows with ``ts >= now - span``, the bound included and no upper bound.

    ``now`` defaults to the latest ``ts`` in ``df``, computed as a scalar subquery so the
    filter stays one distributed plan.
    """
    if now is None:
        now_col = df.select(F.max(ts)).scalar()
    elif isinstance(now, Column):
        now_col = now
    else:
        now_col = F.lit(now)
    return df.where(F.col(ts) >= now_col - F.expr(f"INTERVAL {span}"))


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in the given order, without gathering them in one task.

    The sorted rows are checkpointed; each partition then only needs to know how many lie before it.
    """
    rows = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    before = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = before.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    rows = rows.withColumn("_part", part).join(F.broadcast(before), "_part")
    return rows.withColumn(name, F.col("_before") + place + 1).select(*df.columns, name)
