"""Bronze in typed columns that loses no value.

Every top-level JSON field gets one column of one JSON kind, that of its first value. The kinds are
stored with the table and never change, so old batches stay readable whatever producers send later.
A value of another kind leaves its column null and is kept in ``_misfits`` beside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderflow.functions.json_lines import quote_numbers, strip_trailing_cr
from orderflow.sources.schema_inference import object_lines, top_level_fields
from orderflow.streaming.batches import BATCH, append_batch, is_published
from orderflow.streaming.control import distinguish_case

#: How each kind of column is stored. Objects and arrays may change their shape from row to row.
COLUMN_TYPES = {"string": "string", "number": "double", "boolean": "boolean", "object": "variant", "array": "variant"}
MISFITS = "array<struct<column_name: string, column_kind: string, value_kind: string, value: string>>"


def json_kind(type_name: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null`` for the type of a variant
    value; null for that of a missing value."""
    return (F.when(type_name.startswith("OBJECT"), "object").when(type_name.startswith("ARRAY"), "array")
            .when(type_name == "STRING", "string").when(type_name == "BOOLEAN", "boolean")
            .when(type_name == "VOID", "null").when(type_name.isNotNull(), "number"))


def misfit(name: str) -> Column:
    """The text of a row's value that doesn't fit the column ``name``; null if there is none."""
    return F.get(F.filter("_misfits", lambda m: m["column_name"] == name), F.lit(0))["value"]


class TypedBronze:
    def __init__(self, spark: SparkSession, root: str):
        distinguish_case(spark)
        # Of a name that an object repeats, the last value counts, as in every other JSON parser of Spark.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.spark = spark
        self.rows, self.columns = f"{root}/rows", f"{root}/columns"

    def kinds(self, through: int) -> dict[str, str]:
        """The kind of each column that batches up to ``through`` brought, oldest first. One small row
        for each column: the table's own schema."""
        stored = self.spark.read.schema(f"name string, kind string, {BATCH} int").parquet(self.columns)
        return {r.name: r.kind for r in stored.where(F.col(BATCH) <= through).orderBy(BATCH, "name").collect()}

    def append(self, lines: DataFrame, batch_id: int) -> None:
        """Store a batch of landed lines (line_id, landed_at, body); batches come in landing order.

        Lines that aren't JSON objects are left out. A batch that is stored already changes nothing.
        """
        if is_published(self.spark, self.rows, batch_id):
            return
        objects = object_lines(lines.select("line_id", "landed_at", "body"))
        if not is_published(self.spark, self.columns, batch_id):
            known = self.kinds(batch_id - 1) if batch_id else {}
            values = top_level_fields(objects, ["line_id", "landed_at"]).where("kind <> 'null'").where(~F.col("field_name").isin(list(known)))
            first = values.groupBy(F.col("field_name").alias("name")).agg(
                F.min_by(json_kind(F.schema_of_variant("value")), F.struct("landed_at", "line_id")).alias("kind"))
            append_batch(first.coalesce(1), self.columns, batch_id)
        append_batch(self._typed(objects, self.kinds(batch_id)), self.rows, batch_id)

    def _typed(self, objects: DataFrame, kinds: dict[str, str]) -> DataFrame:
        text = StructType([StructField(name, StringType()) for name in kinds])
        written = F.from_json(quote_numbers(F.col("body"), text), text) if kinds else F.lit(None)
        # A one-element generator, so that each line is parsed once for all columns.
        parsed = objects.select("line_id", "landed_at", strip_trailing_cr(F.col("body")).alias("_raw"), F.explode(F.array(F.struct(
            F.try_variant_get("_v", "$", "map<string,variant>").alias("values"), written.alias("text")))).alias("_p"))
        # Each value is looked up, its type read and its kind told in a step of its own: once, however often it is used.
        places = {name: f"_{i}" for i, name in enumerate(kinds)}
        parsed = parsed.withColumns({f"_value{at}": F.try_element_at("_p.values", F.lit(name)) for name, at in places.items()})
        parsed = parsed.withColumns({f"_type{at}": F.schema_of_variant(f"_value{at}") for at in places.values()})
        parsed = parsed.withColumns({f"_kind{at}": json_kind(F.col(f"_type{at}")) for at in places.values()})
        value, found = ({name: F.col(f"{column}{at}") for name, at in places.items()} for column in ("_value", "_kind"))
        odd = [F.when((found[name] != "null") & (found[name] != kind), F.struct(
            F.lit(name).alias("column_name"), F.lit(kind).alias("column_kind"), found[name].alias("value_kind"),
            F.col("_p.text")[name].alias("value"))) for name, kind in kinds.items()]
        fields = [F.when(found[name] == kind, F.try_variant_get(value[name], "$", COLUMN_TYPES[kind])).alias(name)
                  for name, kind in kinds.items()]
        return parsed.select(F.col("line_id").alias("_line_id"), F.col("landed_at").alias("_landed_at"), "_raw",
                             F.array_compact(F.array(*odd)).cast(MISFITS).alias("_misfits"),
                             (F.struct(*fields) if fields else F.lit(None).cast("struct<none: string>")).alias("fields"))

    def read(self, through: int = 2**31 - 1) -> DataFrame:
        """The table with a column in ``fields`` for each field; ``misfit`` gives the other form."""
        fields = ", ".join(f"`{name.replace('`', '``')}`: {COLUMN_TYPES[kind]}" for name, kind in self.kinds(through).items())
        schema = f"_line_id bigint, _landed_at timestamp, _raw string, _misfits {MISFITS}, fields struct<{fields or 'none: string'}>, {BATCH} int"
        return self.spark.read.schema(schema).parquet(self.rows).where(F.col(BATCH) <= through)

    def misfits(self) -> DataFrame:
        """One row for each value that doesn't fit its column."""
        return self.read().select(F.col("_line_id").alias("line_id"), F.inline("_misfits"))
