"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced
to one row per text, joined to the index bucket by bucket, and the texts the
index lacks are appended. The cost of a batch therefore follows the batch
and one sorted read of the index, however many batches came before.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.storage import stored
from tidewater.session import new_work_dir


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 in hex of a text in UTF-8 with A-Z lower-cased; null counts as empty."""
    whole = texts.cast(pa.large_binary()).fill_null(b"")
    return pa.array([hashlib.sha256(text.lower()).hexdigest() for text in whole.to_pylist()], pa.string())


def open_digest_index(spark: SparkSession, name: str, path: str, buckets: int = 64) -> None:
    """Name the index stored at ``path``, creating it where it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )


def deduplicate_exact(docs: DataFrame, index: str, batch: str, buckets: int = 64) -> DataFrame:
    """Decide for every document which row of its text stays, and add new texts to the index.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, keep_id,
    group_size, kept, text_sha256``, one row per input row. Texts are equal
    when identical after lower-casing A-Z; a null text counts as empty. Of the
    equal rows of a batch the largest ``doc_id`` stays, unless an earlier
    batch holds the text already: then its document stays and the whole group
    goes. ``group_size`` counts the batch's rows. Running a batch again gives
    the same answer and leaves the index as it is. A row without ``doc_id`` is
    counted but never stays.
    """
    spark = docs.sparkSession
    digests = stored(docs.select("doc_id", text_digest("text").alias("digest")), "digests")
    texts = digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
    earlier = spark.table(index).where(F.col("batch") != batch).select("digest", "keep_id")
    # written, so that the join below can split a text with very many copies
    texts = stored(texts.join(earlier.hint("merge"), "digest", "left"), "texts")
    fresh = texts.where("newest IS NOT NULL").join(spark.table(index).hint("merge"), "digest", "left_anti")
    (
        fresh.select("digest", F.col("newest").alias("keep_id"), F.lit(batch).alias("batch"))
        .repartition(buckets, "digest")
        .sortWithinPartitions("digest")
        .write.insertInto(index)
    )
    keep = F.coalesce("keep_id", "newest")
    return digests.join(texts, "digest").select(
        "doc_id",
        keep.alias("keep_id"),
        "group_size",
        F.coalesce(F.col("keep_id").isNull() & (F.col("doc_id") == F.col("newest")), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def with_fresh_index(docs: DataFrame) -> DataFrame:
    """:func:`deduplicate_exact` of a first batch, with a new index in the shared folder."""
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    open_digest_index(docs.sparkSession, name, new_work_dir(docs.sparkSession, name))
    return deduplicate_exact(docs, name, "first")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return with_fresh_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))


EXACT_DUPLICATES_EXPECTED_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, digest AS text_sha256
FROM digests WINDOW same AS (PARTITION BY digest)
"""
