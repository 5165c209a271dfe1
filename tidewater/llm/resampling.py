"""Draw documents that resemble a target text collection.

Words and pairs of words are hashed into buckets. A bucket's gain says how
much likelier it is in the target than in the corpus, and a document's weight
is the mean gain of its features. Adding noise from a Gumbel distribution to
the weights and taking the highest sums draws documents without replacement,
with chances that follow the weights.

Texts are split once: their bucket numbers, two bytes a feature, are written
to the shared folder. Counting the corpus and summing gains read only those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

BUCKETS = 10_000
LONGEST_RUN = 2
DRAWN_PERCENT = 25
LEAST_WORDS = 20
SEED = 7

#: What stands between words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_buckets(text: Column | str, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> Column:
    """``n_words`` of a text and the ``buckets`` of all its runs of words, as 16-bit numbers; null counts as empty."""

    @F.arrow_udf("struct<n_words:bigint,buckets:binary>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Regex, pre_tokenizers

        splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
        for texts in batches:
            counts, packed = [], []
            for raw in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
                lowered = raw.lower().decode()  # of bytes, which changes A-Z alone
                offsets = [at for _, at in splitter.pre_tokenize_str(lowered)] if lowered else []
                words = [lowered[start:end].encode() for start, end in offsets]
                hashes = runs = [crc32(word) for word in words]
                for size in range(2, longest_run + 1):  # every run grows by the word behind it
                    runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[size - 1 :])]
                    hashes = hashes + runs
                counts.append(len(words))
                packed.append((np.array(hashes, np.uint32) % buckets).astype(np.uint16).tobytes())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], names=["n_words", "buckets"])

    return hashed(text)


def histogram(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(buckets, np.int64)
    for bucket, n in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in pairs], np.int64)


def _weight(gains: np.ndarray) -> Column:
    values = gains.tolist()

    @F.arrow_udf("bigint")
    def weight(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.array(values, np.int64)
        for packed in batches:
            rows = (np.frombuffer(one.as_buffer(), np.uint16) for one in packed)
            yield pa.array([int(table[row].sum()) // len(row) if len(row) else 0 for row in rows], pa.int64())

    return weight("buckets")


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` in the order, counted from 1, without bringing them to one task."""
    # an id holds the number of the sorted partition above 33 bits for the row in it
    placed = stored(rows.orderBy(*order).withColumn("id", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("id", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(*rows.columns, place.alias("place"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, those like the target likelier.

    ``docs`` has ``doc_id, text`` and ``target`` has ``text``. Returns, for
    every row, ``doc_id, n_features, weight, score, rank``; the highest score
    has rank 1, ties go to the smaller id, and rows not drawn have no rank. A
    text without words weighs 0 and is never drawn, a null id draws like an
    empty one, and rows that repeat an id are drawn on their own. An empty
    target makes frequent features weigh less than rare ones.
    """
    features = stored(docs.select("doc_id", text_buckets("text").alias("f")).select("doc_id", "f.*"), "features")
    gains = bucket_gains(histogram(features), histogram(target.select(text_buckets("text").alias("f")).select("f.*")))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))
    weighed = features.select(
        "doc_id",
        (F.octet_length("buckets") / 2).cast("long").alias("n_features"),
        _weight(gains).alias("weight"),
        (F.col("n_words") >= least_words).alias("eligible"),
    ).withColumn("score", F.col("weight") + noise)
    n_drawn = features.where(F.col("n_words") >= least_words).count() * percent // 100
    ranked = _ranked(weighed, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= n_drawn, F.col("place")).alias("rank"))


def run_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, benchmark)
