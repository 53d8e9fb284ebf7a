"""Orders that changed after they first arrived: repaired lines and status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.json_lines import is_blank
from orderflow.operators.quality import FAILED_RULES, split_valid, with_failed_rules
from orderflow.plans.orders import ORDER_RULES, ORDER_SCHEMA, OrderLayers, cast_orders, parse_bronze
from orderflow.sources import fs
from orderflow.streaming.batches import BATCH, append_batch, is_published
from orderflow.streaming.control import new_work_dir
from orderflow.streaming.typed_bronze import TypedBronze


def check_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Parsed and cast lines with the rules they fail; a blank line fails all of them."""
    body = F.when(F.col("body").isNull() | is_blank(F.col("body")), F.lit("-")).otherwise(F.col("body"))
    parsed = parse_bronze(lines.withColumn("body", body), ORDER_SCHEMA, carry=[F.col(c) for c in keep])
    return with_failed_rules(cast_orders(parsed), ORDER_RULES)


def _store_outcomes(spark: SparkSession, root: str, replay: int) -> None:
    """Pass a judged replay's rows on to their tables, as far as that isn't done."""
    judged = spark.read.parquet(f"{root}/replays/{BATCH}={replay}")
    for table, rows in [("silver_repairs", judged.where("outcome = 'accepted'").drop("outcome", FAILED_RULES)),
                        ("still_failing", judged.where("outcome = 'still_failing'").drop("outcome"))]:
        if not is_published(spark, f"{root}/{table}", replay):
            append_batch(rows, f"{root}/{table}", replay)


def quarantine_replay(spark: SparkSession, base_dir: str, tables_root: str | None = None) -> DataFrame:
    """Ingest quarantined lines again from their corrected versions.

    Returns each repair's outcome, the first that applies: ``not_quarantined`` (the stored line
    is unknown, blank or valid), ``superseded`` (the line has a later repair), ``still_failing``,
    ``duplicate`` (silver or an earlier accepted repair has the order) or ``accepted``.

    Accepted rows go to ``<tables_root>/silver_repairs``, one batch for each replay, and what still
    fails to ``still_failing``. Rows that earlier replays accepted count as silver, so a second
    replay adds none. What a replay that broke off had judged is stored by the next one.
    """
    root = tables_root or new_work_dir(spark, "quarantine-replay")
    layers = OrderLayers(spark, base_dir)
    repairs = layers.table("line_repairs").select("repair_id", "line_id", "submitted_at", "body")
    stored = layers.table("order_feed").join(repairs.select("line_id").distinct(), "line_id", "left_semi")
    failing = check_lines(stored.where(~is_blank(F.col("body"))), ["line_id"]).where(F.size(FAILED_RULES) > 0)
    last = repairs.groupBy("line_id").agg(F.max(F.struct("submitted_at", "repair_id")).alias("last"))
    checked = (check_lines(repairs, ["repair_id", "line_id", "submitted_at"])
               .join(failing.select("line_id", F.lit(True).alias("quarantined")).distinct(), "line_id", "left")
               .join(last, "line_id", "left"))

    known = layers.silver(["order_id"]).select("order_id")
    last_replay = max((int(n.partition("=")[2]) for n in fs.list_names(spark, f"{root}/replays", dirs_only=True) if n.startswith(f"{BATCH}=")), default=-1)
    if last_replay >= 0:
        _store_outcomes(spark, root, last_replay)
        known = known.union(spark.read.parquet(f"{root}/silver_repairs").select("order_id")).distinct()
    at = F.struct("submitted_at", "repair_id")
    open_repair = F.col("quarantined") & at.eqNullSafe(F.col("last")) & (F.size(FAILED_RULES) == 0)
    new = checked.where(open_repair).join(known, "order_id", "left_anti")
    first = new.groupBy("order_id").agg(F.min(at).alias("first")).select(F.col("first.repair_id").alias("repair_id"), F.lit(True).alias("first"))
    outcome = (F.when(F.col("quarantined").isNull(), "not_quarantined").when(~at.eqNullSafe(F.col("last")), "superseded")
               .when(F.size(FAILED_RULES) > 0, "still_failing").when(F.col("first").isNull(), "duplicate").otherwise("accepted"))
    judged = checked.join(first, "repair_id", "left").withColumn("outcome", outcome)
    replay = last_replay + 1
    append_batch(judged.drop("quarantined", "last", "first"), f"{root}/replays", replay)
    _store_outcomes(spark, root, replay)
    judged = spark.read.parquet(f"{root}/replays/{BATCH}={replay}")
    return judged.select("repair_id", "line_id", "order_id", "outcome", F.col(FAILED_RULES).alias("failed_rules"))


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid order's newest version, how many it had, and when the first and the last landed.

    Copies of one line are one version, dated by the earliest file that holds it: an old file
    delivered again undoes no update.
    """
    valid, _ = split_valid(OrderLayers(spark, base_dir).cast(), ORDER_RULES)
    version = F.struct("date", "_raw")
    versions = valid.groupBy("order_id", "_raw").agg(
        F.min("_landed_at").alias("date"), F.first(F.struct("order_status", "total_amount")).alias("values"))
    return versions.groupBy("order_id").agg(
        F.max_by("values", version).alias("now"), F.count(F.lit(1)).alias("versions"),
        F.min("date").alias("first_landed_at"), F.max("date").alias("changed_at"),
    ).select("order_id", "now.order_status", "now.total_amount", "versions", "first_landed_at", "changed_at")


def typed_bronze_rescue(spark: SparkSession, base_dir: str, tables_root: str | None = None) -> DataFrame:
    """Store the feed in typed columns and list every value that doesn't fit its column's kind."""
    table = TypedBronze(spark, tables_root or new_work_dir(spark, "typed-bronze"))
    table.append(OrderLayers(spark, base_dir).lines(), 0)
    return table.misfits()
