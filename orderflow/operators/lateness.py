"""Event-time watermarks and late rows, per micro-batch.

A streaming aggregation with a watermark delay D drops a row when the end of its window
is at or before the batch's watermark; the watermark of batch k is the latest event time
of the batches before it, cut to milliseconds, minus D (none for the first batch). Given
the batch each row was processed in, these functions compute the same outcome in batch
form, which makes a stream's lateness auditable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.windows import truncate_to_millis
from orderflow.operators.joins import broadcast_if_small


def batch_watermarks(
    rows: DataFrame,
    batches: DataFrame,
    batch_col: str,
    order_col: str,
    ts_col: str,
    delay: str,
) -> DataFrame:
    """Per batch: ``batch_max_event`` (latest ``ts_col`` it took) and ``watermark``.

    ``batches`` lists every batch (``batch_col``, ``order_col``), including empty ones;
    the running maximum runs over that small table.
    """
    maxima = rows.groupBy(batch_col).agg(F.max(ts_col).alias("batch_max_event"))
    per = batches.select(batch_col, order_col).join(maxima, batch_col, "left")
    before = Window.partitionBy(F.lit(0)).orderBy(order_col, batch_col).rowsBetween(Window.unboundedPreceding, -1)
    wm = truncate_to_millis(F.max("batch_max_event").over(before)) - F.expr(f"INTERVAL {delay}")
    return per.withColumn("watermark", wm)


def flag_late(
    rows: DataFrame,
    watermarks: DataFrame,
    batch_col: str,
    window_end_col: str,
) -> DataFrame:
    """Add ``watermark`` and ``is_late`` (window end at or before the batch's watermark)."""
    wm = broadcast_if_small(watermarks.select(batch_col, "watermark"))
    out = rows.join(wm, batch_col, "left")
    late = F.coalesce(F.col(window_end_col) <= F.col("watermark"), F.lit(False))
    return out.withColumn("is_late", late)
