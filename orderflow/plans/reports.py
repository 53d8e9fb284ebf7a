"""Batch jobs over the landed-lines tables: the layers, the gold aggregates, the dashboard
queries and the data-quality audits.

Every function takes a session and the folder holding the tables and returns a DataFrame;
nothing is collected to the driver except single scalars.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.casts import money_sum
from orderflow.functions.json_lines import is_blank, is_json_object
from orderflow.operators.aggregate import group_totals, window_totals
from orderflow.operators.dedupe import keep_first
from orderflow.operators.quality import expect_or_drop, passes, rule_metrics
from orderflow.operators.serve import ranked, since, top_k
from orderflow.operators.upsert import upsert
from orderflow.plans.orders import (
    DECLARATIVE_RULES,
    FIRST_COPY,
    ORDER_SCHEMA,
    WINDOW,
    OrderLayers,
    bronze_columns,
    product_aggs,
    region_aggs,
    revenue_aggs,
)
from orderflow.sources.feed import spread
from orderflow.sources.schema_inference import infer_schema, object_lines, top_level_fields

CAST_COLUMNS = bronze_columns(ORDER_SCHEMA)


# --- layers -------------------------------------------------------------------------

def cast_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bronze row with its event time, quantity and prices cast; bad values are null."""
    cast = OrderLayers(spark, base_dir).cast()
    return cast.select("_raw", "order_timestamp", "quantity", "unit_price", "total_amount")


def validate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cast bronze row with ``is_valid`` and the names of the rules it fails."""
    return OrderLayers(spark, base_dir).validated().select("_raw", "is_valid", "failed_rules")


def keep_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast bronze rows passing all four rules, before de-duplication."""
    validated = OrderLayers(spark, base_dir).validated()
    return validated.where("is_valid").select(*CAST_COLUMNS)


def quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast bronze rows failing at least one rule, with ``_failed_rules``; repeats kept."""
    return OrderLayers(spark, base_dir).quarantine().select(*CAST_COLUMNS, "_failed_rules")


def literal_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose validity is definitely false in three-valued logic (null-quantity rows vanish)."""
    return OrderLayers(spark, base_dir).literal_quarantine().select(*CAST_COLUMNS)


def silver_refine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver: one valid row per order_id, from the earliest landed file."""
    return OrderLayers(spark, base_dir).silver(CAST_COLUMNS).select(*CAST_COLUMNS)


def expect_or_drop_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast bronze rows passing the three declarative SQL rules; null outcomes drop the row."""
    return expect_or_drop(OrderLayers(spark, base_dir).cast(), DECLARATIVE_RULES).select(*CAST_COLUMNS)


def declarative_deduped(layers: OrderLayers) -> DataFrame:
    """Cast bronze de-duplicated first (null ids one group), as the declarative variant does."""
    return keep_first(layers.cast(), ["order_id"], FIRST_COPY)


def rule_driven_medallion(spark: SparkSession, base_dir: str, tables_root: str | None = None) -> DataFrame:
    """Declarative variant: de-duplicate first, count failures per rule, drop rows failing
    the three rules, and write silver, the rule metrics and the three gold tables.

    Returns the silver table as written. Rows with a null event time fall in no window but
    count in the region and product totals.
    """
    from orderflow.streaming.control import new_work_dir
    from orderflow.streaming.gold import GOLD_TABLES
    from orderflow.streaming.keyed_table import KeyedTable

    root = tables_root or new_work_dir(spark, "rule-driven")
    # Counted while silver is written, so that the rows are parsed and de-duplicated once.
    counts = Observation()
    deduped = declarative_deduped(OrderLayers(spark, base_dir)).observe(counts, F.count(F.lit(1)).alias("rows"), *[
        F.count_if(~passes(rule)).alias(name) for name, rule in DECLARATIVE_RULES.items()])
    expect_or_drop(deduped, DECLARATIVE_RULES).select(*CAST_COLUMNS).write.mode("errorifexists").parquet(
        f"{root}/silver")
    found = counts.get
    metrics = [(name, found[name], found["rows"] - found[name]) for name in DECLARATIVE_RULES]
    spark.createDataFrame(metrics, "rule_name string, failed_rows bigint, passed_rows bigint").write.mode("errorifexists").parquet(
        f"{root}/expectation_metrics")
    silver = spark.read.parquet(f"{root}/silver")
    gold = {
        "revenue_by_category_5min": window_totals(silver, "order_timestamp", WINDOW, ["category"], revenue_aggs()),
        "orders_by_region": group_totals(silver, ["region"], region_aggs()),
        "top_products": group_totals(silver, ["product_name", "category"], product_aggs()),
    }
    for name, df in gold.items():
        table = KeyedTable(spark, f"{root}/{name}", GOLD_TABLES[name])
        table.replace(df)
    return silver


def expectation_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed and passed rows per declarative rule, over the de-duplicated rows."""
    return rule_metrics(declarative_deduped(OrderLayers(spark, base_dir)), DECLARATIVE_RULES)


def add_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: its bronze rows and the number of distinct ingest times (one batch)."""
    bronze = OrderLayers(spark, base_dir).bronze()
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_ingest_ts").alias("ingest_times")
    )


# --- gold aggregates ------------------------------------------------------------------

def revenue_by_category_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and order count per category and 5-minute event-time window, over all silver."""
    silver = OrderLayers(spark, base_dir).silver(["category", "total_amount", "order_timestamp"])
    return window_totals(silver, "order_timestamp", WINDOW, ["category"], revenue_aggs())


def orders_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time order count and revenue per region."""
    return group_totals(OrderLayers(spark, base_dir).silver(["region", "total_amount"]), ["region"], region_aggs())


def product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time revenue and units per (product_name, category)."""
    silver = OrderLayers(spark, base_dir).silver(["product_name", "category", "total_amount", "quantity"])
    return group_totals(silver, ["product_name", "category"], product_aggs())


def flatten_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each silver row's 5-minute window as two timestamp columns."""
    silver = OrderLayers(spark, base_dir).silver(["category", "order_timestamp"])
    w = F.window("order_timestamp", WINDOW)
    return silver.select("order_id", "category", w.start.alias("window_start"), w.end.alias("window_end"))


def filter_recent(spark: SparkSession, base_dir: str, now: datetime | None = None) -> DataFrame:
    """Silver rows stamped at or after ``now`` minus five minutes (default: latest stamp)."""
    silver = OrderLayers(spark, base_dir).silver(["order_timestamp"]).select("order_id", "order_timestamp")
    return since(silver, "order_timestamp", "5 MINUTES", now)


def orders_last_5_min(spark: SparkSession, base_dir: str, now: datetime | None = None) -> DataFrame:
    """Liveness counter: silver orders stamped in the last five minutes, no upper bound."""
    return filter_recent(spark, base_dir, now).agg(F.count(F.lit(1)).alias("orders_last_5_min"))


def quarantined_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counter: rows in quarantine, repeats included."""
    return OrderLayers(spark, base_dir).quarantine().agg(F.count(F.lit(1)).alias("quarantined_records"))


DEFAULT_CUTOFF = datetime(2024, 5, 9, 0, 0, 0)


def upsert_regions(spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Region totals before ``cutoff`` merged with the new totals of regions touched after it.

    The source holds, for each region with a silver row from a file landed at or after the
    cutoff, its totals over all silver; the merge replaces matching keys (null matching
    null) and inserts the rest, which equals the totals over all silver. Both sides come from
    one pass over silver, stored as one small row per region.
    """
    from orderflow.streaming.control import work_root

    work_root(spark)
    silver = OrderLayers(spark, base_dir).silver(["region", "total_amount", "_landed_at"])
    early = F.col("_landed_at") < F.lit(cutoff).cast("timestamp")
    regions = silver.groupBy("region").agg(
        F.count_if(early).alias("early_rows"), F.count_if(~early).alias("late_rows"),
        F.count(F.when(early, F.col("order_id"))).alias("early_count"), money_sum(F.when(early, F.col("total_amount"))).alias("early_revenue"),
        *region_aggs()).checkpoint()
    target = regions.where("early_rows > 0").select(
        "region", F.col("early_count").alias("order_count"), F.col("early_revenue").alias("total_revenue"))
    source = regions.where("late_rows > 0").select("region", "order_count", "total_revenue")
    return upsert(target, source, ["region"])


# --- dashboard ------------------------------------------------------------------------

def top_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten (product, category) groups with the most revenue."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
             F.col("category").asc_nulls_last()]
    return top_k(product_totals(spark, base_dir), k, order)


def region_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All regions by revenue, highest first."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_last()]
    return ranked(orders_by_region(spark, base_dir), order)


# --- audits ---------------------------------------------------------------------------

def corrupt_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank landed lines that are not one complete JSON object, with file and position."""
    lines = OrderLayers(spark, base_dir).lines()
    body = F.col("body")
    return lines.where(~is_blank(body) & ~is_json_object(body)).select(
        "file_name", "line_no", body.alias("raw")
    )


def quarantine_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows per failed rule, and how many fail only that rule."""
    q = OrderLayers(spark, base_dir).quarantine()
    exploded = q.select(F.explode("_failed_rules").alias("rule_name"), (F.size("_failed_rules") == 1).alias("only"))
    return exploded.groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("only").alias("only_rule_rows")
    )


def rule_failures_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files ranked by quarantined rows, with their bronze row counts."""
    layers = OrderLayers(spark, base_dir)
    validated = layers.validated()
    per_file = validated.groupBy("_source_file", "_producer").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(~F.col("is_valid")).alias("quarantined_rows")
    )
    return ranked(
        per_file.where("quarantined_rows > 0").select(
            F.col("_source_file").alias("file_name"), F.col("_producer").alias("producer"),
            "bronze_rows", "quarantined_rows",
        ),
        [F.col("quarantined_rows").desc(), F.col("file_name").asc()],
    )


def producer_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer: files, lines, blank and corrupt lines, quarantined and silver rows."""
    layers = OrderLayers(spark, base_dir)
    files = layers.table("landing_files").groupBy("producer").agg(F.count(F.lit(1)).alias("files"))
    body = F.col("body")
    line_stats = layers.lines().groupBy("producer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(body)).alias("blank_lines"),
        F.count_if(~is_blank(body) & ~is_json_object(body)).alias("corrupt_lines"),
    )
    silver, quarantine = layers.silver_and_quarantine(["_producer"])
    q = quarantine.groupBy(F.col("_producer").alias("producer")).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    s = silver.groupBy(F.col("_producer").alias("producer")).agg(F.count(F.lit(1)).alias("silver_rows"))
    out = files.join(line_stats, "producer", "left").join(q, "producer", "left").join(s, "producer", "left")
    return out.select(
        "producer", "files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("lines", "blank_lines", "corrupt_lines", "quarantined_rows", "silver_rows")],
    )


def clock_skew_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver orders stamped after their file landed, with the skew in seconds."""
    silver = OrderLayers(spark, base_dir).silver(["order_timestamp", "_landed_at", "_producer"])
    skew = (F.unix_micros("order_timestamp") - F.unix_micros("_landed_at")) / F.lit(1_000_000.0)
    return silver.where(F.col("order_timestamp") > F.col("_landed_at")).select(
        "order_id", "order_timestamp", F.col("_landed_at").alias("landed_at"),
        skew.alias("skew_seconds"), F.col("_producer").alias("producer"),
    )


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders held by two or more bronze rows: copies, files, status versions, landing span."""
    bronze = OrderLayers(spark, base_dir).bronze().where(F.col("order_id").isNotNull())
    per = bronze.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_source_file").alias("files"),
        F.count_distinct("order_status").alias("statuses"),
        F.min("_landed_at").alias("first_landed_at"),
        F.max("_landed_at").alias("last_landed_at"),
    )
    return per.where("copies >= 2")


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per landing day: lines, blanks, bronze, silver, quarantine and duplicates."""
    layers = OrderLayers(spark, base_dir)
    day = F.to_date("landed_at")
    feed = layers.lines().groupBy(day.alias("landed_date")).agg(
        F.count(F.lit(1)).alias("feed_lines"), F.count_if(is_blank(F.col("body"))).alias("blank_lines")
    )
    files = layers.table("landing_files").select(day.alias("landed_date")).distinct()
    validated = layers.validated()
    valid = validated.where("is_valid")
    silver = keep_first(valid.select("order_id", *FIRST_COPY), ["order_id"], FIRST_COPY)
    q = validated.where(~F.col("is_valid")).groupBy(F.to_date("_landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("quarantine_rows"))
    v = valid.groupBy(F.to_date("_landed_at").alias("landed_date")).agg(F.count(F.lit(1)).alias("valid_rows"))
    s = silver.groupBy(F.to_date("_landed_at").alias("landed_date")).agg(F.count(F.lit(1)).alias("silver_rows"))
    out = files.join(feed, "landed_date", "left").join(q, "landed_date", "left").join(v, "landed_date", "left") \
        .join(s, "landed_date", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "landed_date", z("feed_lines").alias("feed_lines"), z("blank_lines").alias("blank_lines"),
        (z("feed_lines") - z("blank_lines")).alias("bronze_rows"), z("silver_rows").alias("silver_rows"),
        z("quarantine_rows").alias("quarantine_rows"),
        (z("valid_rows") - z("silver_rows")).alias("duplicate_rows"),
    )


def ingest_latency_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of landing delay (landed_at minus event time) per landing hour.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy hour costs no more
    memory than a quiet one; ``accuracy`` bounds the rank error to 1/accuracy.
    """
    silver = OrderLayers(spark, base_dir).silver(["order_timestamp", "_landed_at"])
    delay = (F.unix_micros("_landed_at") - F.unix_micros("order_timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    per = silver.groupBy(F.date_trunc("hour", "_landed_at").alias("landed_hour")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    )
    return per.select("landed_hour", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing day and top-level field: lines holding it and the JSON kinds of its values."""
    lines = OrderLayers(spark, base_dir).lines().select(F.to_date("landed_at").alias("landed_date"), "body")
    fields = top_level_fields(object_lines(lines), keep=["landed_date"])
    kind = F.col("kind")
    return fields.groupBy("landed_date", "field_name").agg(
        F.count(F.lit(1)).alias("lines_present"),
        F.count_if(kind == "null").alias("lines_null"),
        F.count_if(kind == "string").alias("lines_string"),
        F.count_if(kind.isin("integer", "fractional")).alias("lines_number"),
        F.count_if(kind == "boolean").alias("lines_boolean"),
        F.count_if(kind == "object").alias("lines_object"),
    )


def infer_schema_report(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """The inferred type of every top-level field, stored as a new schema version where a
    stream can reload it (a new folder under the work root unless ``store_path`` is given)."""
    from orderflow.sources.schema_store import SchemaStore
    from orderflow.streaming.control import new_work_dir

    layers = OrderLayers(spark, base_dir)
    schema = infer_schema(spread(layers.table("order_feed")))
    SchemaStore(spark, store_path or f"{new_work_dir(spark, 'schema')}/bronze").save(schema)
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields], "field_name string, data_type string"
    )


def evolve_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field path of the grown schema with the first file (by landing) that held it."""
    from orderflow.sources.schema_inference import field_paths

    lines = OrderLayers(spark, base_dir).lines()
    paths = field_paths(object_lines(lines), keep=["file_name", "landed_at"]).where(~F.col("path").endswith("[]"))
    first = paths.groupBy(F.col("path").alias("column_path")).agg(
        F.min_by(F.struct("file_name", "landed_at"), F.struct("landed_at", "file_name")).alias("f")
    )
    return first.select("column_path", F.col("f.file_name").alias("first_file"),
                        F.col("f.landed_at").alias("first_landed_at"))


def append_merge_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the grown bronze table: rows with a value and the first landing time
    that gave one. The table's columns are the eleven order fields grown by inference."""
    from orderflow.plans.orders import FIXED_SCHEMA
    from orderflow.sources.schema_inference import merge_schemas

    layers = OrderLayers(spark, base_dir)
    grown = merge_schemas(merge_schemas(FIXED_SCHEMA, ORDER_SCHEMA), infer_schema(spread(layers.table("order_feed"))))
    bronze = OrderLayers(spark, base_dir, grown).bronze()
    cols = grown.names
    aggs = []
    for i, c in enumerate(cols):
        present = F.col(c).isNotNull()
        aggs += [F.count_if(present).alias(f"n{i}"), F.min(F.when(present, F.col("_landed_at"))).alias(f"t{i}")]
    totals = bronze.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("non_null_rows"),
                 F.col(f"t{i}").alias("first_non_null_landed_at"))
        for i, c in enumerate(cols)
    ]))
    return totals.select(per_col.alias("c")).select("c.*")


def tumbling_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per epoch-aligned 5-minute window over all cast bronze rows with a time
    (the batch form of the streamed window count)."""
    cast = OrderLayers(spark, base_dir).cast()
    return window_totals(cast, "order_timestamp", WINDOW, [], [F.count(F.lit(1)).alias("rows")])

def gold_batch_backfill(spark: SparkSession, base_dir: str, tables_root: str | None = None) -> DataFrame:
    """Rebuild the three gold tables from all silver rows, replacing their contents.

    Each table is replaced atomically: the new contents are written as a snapshot batch
    that supersedes every earlier batch, so readers see either the old or the new table.
    Returns one row per table with its row count.
    """
    from orderflow.plans.replay import table_counts
    from orderflow.streaming.control import new_work_dir
    from orderflow.streaming.gold import GOLD_TABLES
    from orderflow.streaming.keyed_table import KeyedTable

    root = tables_root or new_work_dir(spark, "gold-backfill")
    silver = OrderLayers(spark, base_dir).silver().persist()
    try:
        rebuilt = {
            "revenue_by_category_5min": window_totals(silver, "order_timestamp", WINDOW, ["category"], revenue_aggs()),
            "orders_by_region": group_totals(silver, ["region"], region_aggs()),
            "top_products": group_totals(silver, ["product_name", "category"], product_aggs()),
        }
        out = []
        for name, df in rebuilt.items():
            table = KeyedTable(spark, f"{root}/{name}", GOLD_TABLES[name])
            table.replace(df)
            out.append((name, table.read()))
    finally:
        silver.unpersist()
    return table_counts(out)


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose content repeats an earlier file exactly, with the original and the delay.

    Each file gets a fingerprint from two independent 64-bit hashes of every (line_no,
    body), summed, plus its line count; the sum does not depend on row order, so no file's
    lines are ever gathered in one place. Files with the same fingerprint are copies; the
    earliest landed (then smallest name) is the original. Empty files are not compared.
    """
    layers = OrderLayers(spark, base_dir)
    lines = layers.table("order_feed")
    fingerprints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "body").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line_no", "body").cast("decimal(38,0)")).alias("h2"),
    )
    files = layers.table("landing_files").select("file_id", "file_name", "landed_at", "producer")
    printed = files.join(fingerprints, "file_id")
    key = ["lines", "h1", "h2"]
    originals = printed.groupBy(*key).agg(
        F.min_by(F.struct("file_name", "landed_at"), F.struct("landed_at", "file_name")).alias("o"),
        F.count(F.lit(1)).alias("copies"),
    ).where("copies > 1")
    copies = printed.join(originals, key).where(F.col("file_name") != F.col("o.file_name"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("o.landed_at")) / F.lit(1_000_000.0)
    return copies.select(
        "file_name", "producer", "landed_at", F.col("o.file_name").alias("original_file"),
        F.col("o.landed_at").alias("original_landed_at"), delay.alias("delay_seconds"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How orders sent again changed status: per (first, latest) status pair, the orders.

    Silver keeps an order's first valid copy, so later status updates never reach the gold
    tables; this counts them. Over bronze rows with an order id and a status, the first
    and latest copies by landing order; orders whose status did not change are left out.
    """
    bronze = OrderLayers(spark, base_dir).bronze().where(
        F.col("order_id").isNotNull() & F.col("order_status").isNotNull())
    pos = F.struct("_landed_at", "_line_id")
    per = bronze.groupBy("order_id").agg(
        F.min_by("order_status", pos).alias("first_status"), F.max_by("order_status", pos).alias("latest_status"))
    changed = per.where(F.col("first_status") != F.col("latest_status"))
    return changed.groupBy("first_status", "latest_status").agg(F.count(F.lit(1)).alias("orders"))


def product_category_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names sold under more than one category in silver, with orders and revenue
    per (name, category): the rows a gold merge keyed on the name alone would overwrite."""
    silver = OrderLayers(spark, base_dir).silver(["product_name", "category", "total_amount"])
    per = group_totals(silver.where(F.col("product_name").isNotNull()), ["product_name", "category"], [
        F.count("order_id").alias("orders"), money_sum(F.col("total_amount")).alias("revenue")])
    names = per.groupBy("product_name").agg(F.count(F.lit(1)).alias("categories")).where("categories > 1")
    return per.join(names, "product_name").select("product_name", "category", "categories", "orders", "revenue")


def value_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of the same category or region in silver that differ only in case or
    surrounding white space: per column and normalised value, the variants and their rows.
    Gold groups compare values exactly, so each variant is a group of its own."""
    silver = OrderLayers(spark, base_dir).silver(["category", "region"])
    cols = F.explode(F.array(
        F.struct(F.lit("category").alias("column_name"), F.col("category").alias("value")),
        F.struct(F.lit("region").alias("column_name"), F.col("region").alias("value")),
    ))
    values = silver.select(cols.alias("v")).select("v.*").where(F.col("value").isNotNull())
    norm = F.lower(F.trim(F.col("value")))
    per = values.groupBy("column_name", norm.alias("normalized"), "value").agg(F.count(F.lit(1)).alias("rows"))
    groups = per.groupBy("column_name", "normalized").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"),
        F.sort_array(F.collect_list("value")).alias("spellings"))
    return groups.where("variants > 1")
