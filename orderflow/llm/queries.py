"""Jobs over the corpus tables: each applies one operator to a whole table.

Every function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.balanced_shards import assign_shards
from orderflow.llm.centroid_clusters import cluster_vectors
from orderflow.llm.common import hash_share, read_table
from orderflow.llm.context_mixing import score_texts
from orderflow.llm.decontaminate import covered_words, find_items, is_contaminated
from orderflow.llm.language_id import identify
from orderflow.llm.line_dedup import drop_repeated_lines
from orderflow.llm.ngram_join import near_duplicates
from orderflow.llm.packing import pack_documents
from orderflow.llm.vector_codes import encode_vectors
from orderflow.llm.vector_dedup import near_vectors
from orderflow.llm.warc import read_records, write_archives
from orderflow.operators.joins import broadcast_if_small
from orderflow.streaming.control import new_work_dir


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold 13-word passages of benchmark items, and how much of them."""
    found = find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    found = found.withColumn("n_hit", covered_words(F.col("spans")))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", hash_share("doc_id", 4) == 2)
    found = identify(docs, docs.where(~F.col("held_out")), keep=["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "ambiguous")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that occur in ten documents or more are dropped from all of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenised and placed in a training sequence of at most 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles and list the records as they read back."""
    index = write_archives(read_table(spark, folder, "pages"), new_work_dir(spark, "archives"))
    return read_records(index, with_payload=False).drop("payload")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings connected by cosines of 0.9 or more; one of each group is kept."""
    found = near_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a model of four fifths of them, and to word frequencies."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", hash_share("doc_id", 5) == 1)
    found = score_texts(docs.withColumn("learn", ~F.col("held_out")), "learn", keep=["doc_id", "held_out"])
    return found.select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight equally long shards, documents with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", text.alias("text"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    found = assign_shards(docs, link="text", shards=8, keep=["doc_id", "size", "text_crc32"])
    return found.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook entries, and what that loses in all and by label."""
    found, books = encode_vectors(read_table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096, keep=["vec_id", "label"])
    rows = found.select("row.vec_id", "row.label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"), "error")
    labels = broadcast_if_small(rows.groupBy(F.col("label").alias("named")).agg(F.sum("error").alias("label_error")))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("named"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(books.ravel())).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of embeddings, with how far their vectors lie from the centroids."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), clusters=8, rounds=10, dims=64, scale=1024, keep=["vec_id"])
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = spark.createDataFrame([(i, own, sum(inertia.values()), _digest(centroids[i])) for i, own in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("row.vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(str(int(n)) for n in numbers).encode()).hexdigest()
