"""Corpus-wide removal of repeated lines, without moving text between machines twice.

Line hashes are range-partitioned together with the document and position they came from, so
a line that occurs in a third of all documents spreads over many ranges, each sorted by hash,
document and position. Streaming the sorted ranges gives each line's first occurrence and the
number of documents that hold it; what returns to a document is a bitmap of the lines it keeps.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

SPACES = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space, A-Z lower-cased, other letters as they are."""
    bare = F.btrim(line, F.lit(SPACES))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with dropped lines, which lines stay.

    A line whose key has at least ``min_chars`` code points and occurs in at least ``min_docs``
    documents is dropped everywhere or, with ``keep_first``, everywhere but at its first place
    in document order. Returns (doc_id, text_hash, keep): ``keep`` maps the number of a group
    of 64 lines to a word whose set bits are the kept lines; groups that keep every line are
    left out. Rows that repeat both id and text count as one document. A null text is one
    empty line.
    """
    line = F.posexplode(_lines(F.col(text)))
    rows = docs.select(F.col(doc_id).alias("doc_id"), _text_hash(text).alias("text_hash"),
                       line.alias("pos", "line"))
    rows = rows.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    # Two hashes of different seeds: 64 bits collide among the lines of a web-scale corpus.
    rows = rows.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                       "doc_id", "text_hash", "pos")
    order = ["h1", "h2", "doc_id", "text_hash", "pos"]
    occurrences = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order), "lines")

    place = F.struct("doc_id", "text_hash", "pos")
    per_doc = occurrences.groupBy("h1", "h2", "doc_id", "text_hash").agg(F.min("pos").alias("pos"))
    repeated = per_doc.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.min(place).alias("first"))
    repeated = repeated.where(F.col("docs") >= min_docs)
    if keep_first:
        dropped = occurrences.join(repeated, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    else:
        dropped = occurrences.join(repeated, ["h1", "h2"], "left_semi")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % 64).cast("int"))
    words = dropped.groupBy("doc_id", "text_hash", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    Every row stays, also one that loses all of its lines (its kept text is empty).
    """
    keep = keep_bitmaps(docs, min_docs, min_chars, keep_first, doc_id, text)
    keep = keep.select(F.col("doc_id").alias("k_id"), F.col("text_hash").alias("k_hash"), "keep")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    value = F.col("row").getField(text)
    joined = rows.join(keep, F.col("row").getField(doc_id).eqNullSafe(F.col("k_id"))
                       & (F.xxhash64(F.coalesce(value, F.lit(""))) == F.col("k_hash")), "left")

    def kept(_, i):
        word = F.element_at(F.col("keep"), F.floor(i / 64).cast("int"))
        return F.coalesce(F.call_function("getbit", word, (i % 64).cast("int")) == 1, F.lit(True))

    lines = _lines(value)
    stay = F.when(F.col("keep").isNull(), lines).otherwise(F.filter(lines, kept))
    return joined.select("row", F.array_join(stay, "\n").alias("kept_text"),
                         F.size(lines).cast("long").alias("n_lines"),
                         (F.size(lines) - F.size(stay)).cast("long").alias("n_dropped"))
