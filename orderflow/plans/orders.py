"""The retail order record, its quality rules and the bronze, silver and quarantine layers.

This module is the only place that knows the order schema. The layers are built here in
batch form from the landed-lines tables; the streaming jobs in ``orderflow.streaming``
apply the same column functions to micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from orderflow.functions.casts import money_sum, parse_event_time, to_double, to_int_toward_zero
from orderflow.functions.json_lines import is_blank, parse_object, strip_trailing_cr
from orderflow.operators.dedupe import keep_first
from orderflow.operators.quality import RuleSet, definitely_invalid, split_valid, validate
from orderflow.sources.feed import landed_lines, read_table, spread
from orderflow.streaming.control import distinguish_case

# The eleven fields of an order event, in their documented order.
ORDER_FIELDS = [
    "order_id", "customer_name", "product_name", "category", "quantity", "unit_price",
    "total_amount", "region", "payment_method", "order_status", "order_timestamp",
]

# The fields-only schema used when a stream reads the landing folder with a fixed schema.
FIXED_SCHEMA = StructType([StructField(n, StringType()) for n in ORDER_FIELDS])

SHIPPING = StructType([
    StructField("carrier", StringType()),
    StructField("days", LongType()),
    StructField("insured", BooleanType()),
])

# The bronze schema the feed grows into: the eleven fields as JSON text plus the fields
# added later (a coupon, a shipping object, a gift message). Used to seed inference.
ORDER_SCHEMA = StructType(
    FIXED_SCHEMA.fields
    + [
        StructField("coupon_code", StringType()),
        StructField("shipping", SHIPPING),
        StructField("gift_message", StringType()),
    ]
)

LINEAGE = ["_raw", "_source_file", "_ingest_ts"]

# Columns carried from the landing tables for ordering and reporting; never stored.
CARRIED = ["_landed_at", "_line_id", "_line_no", "_producer", "_file_id"]

# The four validity rules of the refinement step, as SQL predicates over cast rows.
ORDER_RULES: RuleSet = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_customer": "customer_name IS NOT NULL",
    "valid_quantity": "quantity > 0",
    "valid_timestamp": "order_timestamp IS NOT NULL",
}

# The three SQL rules of the declarative variant, which has no timestamp rule.
DECLARATIVE_RULES: RuleSet = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_customer": "customer_name IS NOT NULL",
    "valid_quantity": "quantity > 0",
}

# Earliest landed file first; the line id breaks ties deterministically.
FIRST_COPY = ["_landed_at", "_line_id"]


def bronze_columns(schema: StructType = ORDER_SCHEMA) -> list[str]:
    return [*schema.names, *LINEAGE]


def parse_bronze(lines: DataFrame, schema: StructType, body: str = "body", source_file: Column | None = None,
                 ingest_ts: Column | None = None, carry: list[Column] | None = None) -> DataFrame:
    """Bronze rows from raw lines: blank lines dropped, JSON fields parsed, lineage added.

    A line that is not a JSON object keeps null fields and its raw text in ``_raw``.
    """
    line = F.col(body)
    # The parse is a one-element generator: filters on parsed fields (the validity rules)
    # then stay above it, instead of being pushed down with a copy of the JSON parse each.
    parsed = lines.where(~is_blank(line)).select(
        F.explode(F.array(parse_object(line, schema))).alias("_j"),
        strip_trailing_cr(line).alias("_raw"),
        (source_file if source_file is not None else F.lit(None).cast("string")).alias("_source_file"),
        (ingest_ts if ingest_ts is not None else F.current_timestamp()).alias("_ingest_ts"),
        *(carry or []),
    )
    carried = [c for c in parsed.columns if c not in ("_j", *LINEAGE)]
    return parsed.select(*[F.col("_j")[n].alias(n) for n in schema.names], *LINEAGE, *carried)


def bronze_from_lines(lines: DataFrame, schema: StructType = ORDER_SCHEMA, ingest_ts: Column | None = None,
                      extra: list[str] | None = None) -> DataFrame:
    """Bronze from the landed-lines join, carrying landing time, line id and producer
    (plus any ``extra`` columns of ``lines``)."""
    return parse_bronze(
        lines,
        schema,
        source_file=F.col("file_name"),
        ingest_ts=ingest_ts,
        carry=[
            F.col("landed_at").alias("_landed_at"),
            F.col("line_id").alias("_line_id"),
            F.col("line_no").alias("_line_no"),
            F.col("producer").alias("_producer"),
            F.col("file_id").alias("_file_id"),
            *[F.col(c) for c in (extra or [])],
        ],
    )


def cast_orders(bronze: DataFrame) -> DataFrame:
    """Event time to timestamp, quantity to int, prices to double, in place; bad values become null."""
    return bronze.withColumns({
        "order_timestamp": parse_event_time(F.col("order_timestamp")),
        "quantity": to_int_toward_zero(F.col("quantity")),
        "unit_price": to_double(F.col("unit_price")),
        "total_amount": to_double(F.col("total_amount")),
    })


def refine(cast: DataFrame, rules: RuleSet = ORDER_RULES, columns: list[str] | None = None
           ) -> tuple[DataFrame, DataFrame]:
    """(silver, quarantine): one valid row per order from the earliest landed file, and
    every failing row with ``_failed_rules`` (repeats kept).

    With ``columns``, silver carries only those columns (plus the key): a consumer that
    needs three columns then shuffles three columns through the de-duplication.
    """
    valid, quarantine = split_valid(cast, rules)
    if columns is not None:
        keep = ["order_id", *[c for c in columns if c != "order_id"]]
        valid = valid.select(*keep, *[c for c in FIRST_COPY if c not in keep])
    return keep_first(valid, ["order_id"], FIRST_COPY), quarantine


def revenue_aggs() -> list[Column]:
    return [money_sum(F.col("total_amount")).alias("revenue"), F.count("order_id").alias("order_count")]


def region_aggs() -> list[Column]:
    return [F.count("order_id").alias("order_count"), money_sum(F.col("total_amount")).alias("total_revenue")]


def product_aggs() -> list[Column]:
    return [money_sum(F.col("total_amount")).alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_units_sold")]


WINDOW = "5 minutes"
WATERMARK_DELAY = "10 minutes"


class OrderLayers:
    """The batch layers over a folder holding ``order_feed``, ``landing_files`` and ``job_runs``."""

    def __init__(self, spark: SparkSession, base_dir: str, schema: StructType = ORDER_SCHEMA):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        distinguish_case(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.schema = schema

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def lines(self) -> DataFrame:
        return landed_lines(self.table("order_feed"), self.table("landing_files"))

    def bronze(self) -> DataFrame:
        """Every landed line, parsed before it meets its file: the join then moves only the
        columns that its consumer reads, not the raw text."""
        parsed = parse_bronze(spread(self.table("order_feed")), self.schema, carry=[
            F.col("line_id").alias("_line_id"), F.col("line_no").alias("_line_no"), F.col("file_id").alias("_file_id")])
        files = self.table("landing_files").select(
            F.col("file_id").alias("_file_id"), F.col("file_name").alias("_source_file"),
            F.col("landed_at").alias("_landed_at"), F.col("producer").alias("_producer"))
        return parsed.drop("_source_file").join(files, "_file_id").select(*self.schema.names, *LINEAGE, *CARRIED)

    def cast(self) -> DataFrame:
        return cast_orders(self.bronze())

    def validated(self) -> DataFrame:
        return validate(self.cast(), ORDER_RULES)

    def silver_and_quarantine(self, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
        return refine(self.cast(), columns=columns)

    def silver(self, columns: list[str] | None = None) -> DataFrame:
        """Silver rows; ``columns`` narrows them to what the consumer reads."""
        return self.silver_and_quarantine(columns)[0]

    def quarantine(self) -> DataFrame:
        return self.silver_and_quarantine()[1]

    def literal_quarantine(self) -> DataFrame:
        return definitely_invalid(self.cast(), ORDER_RULES)
