"""Prepare a corpus for training: from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before has kept and the folder of source tables. All but the last return
documents; the last returns where their tokens go.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import benchmark_overlaps
from tidewater.llm.exact_dedup import with_fresh_index
from tidewater.llm.language_id import identify_languages, learn_languages
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.storage import stored

#: A text less likely than this to be in its best language is rejected.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and those that fit no language; null ids go too, as later steps refer to ids."""
    columns = docs.columns
    found = identify_languages(docs.where("doc_id IS NOT NULL"), learn_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id. An id may stand for several texts."""
    kept = with_fresh_index(docs).where("kept").select("doc_id", F.col("text_sha256").alias("_digest"))
    key = ["doc_id", "_digest"]
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    return docs.withColumn("_digest", F.sha2(lowered, 256)).join(kept, key, "left_semi").dropDuplicates(key).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    # grouped by row numbers, as an id may stand for several texts
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min_by("_row", F.struct("doc_id", "_row")).alias("_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first)
    # the copies are far fewer than the rows kept, so texts needn't be shuffled to leave them out
    copies = stored(rows.select("_row").join(kept, "_row", "left_anti"), "near-copies")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(stored(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
