"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, written as Parquet, and returns
those that go on with the same columns; the last returns where each piece of a document stands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.common import materialize, read_table
from orderflow.llm.decontaminate import covered_words, find_items, is_contaminated
from orderflow.llm.language_id import UNDETERMINED, identify
from orderflow.llm.line_dedup import drop_repeated_lines
from orderflow.llm.ngram_join import near_duplicates
from orderflow.llm.packing import pack_documents
from orderflow.operators.joins import broadcast_if_small


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it); name missing ones."""
    found = identify(docs, docs).where(F.col("lang_pred") != UNDETERMINED)
    return found.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten documents or more share stay in the first of them only.

    A document that had nothing else to say goes.
    """
    found = drop_repeated_lines(docs, keep_first=True)
    found = found.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S"))
    changed = F.col("n_dropped") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("row.text")),
           "n_chars": F.when(changed, F.length("kept_text")).otherwise(F.col("row.n_chars"))}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the least id stays."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(materialize(copies, "copies")), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat benchmark passages go."""
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    return found.where(~is_contaminated(F.col("n_words"), covered_words(F.col("spans")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of at most 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
