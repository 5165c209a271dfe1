"""Best-fit packing of documents into training sequences.

Documents are dealt into groups of bounded size, and every group is packed on
its own by best fit, longest pieces first: a piece goes to the fullest sequence
that still has room and holds neither its source nor its duplicate cluster.
Open sequences are ordered by the room left. The search starts at the
least room that suffices and moves on to the next larger one until a sequence
is compatible, so it always finds the tightest fit. What a sequence holds is a
bitmap of sources and one of clusters, so a test is one bitwise AND.

Near copies are found inside each group, as only there could they meet. For that
a document brings a sketch of 160 bytes, made in the pass that counts its tokens.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidewater.llm import textscan as scan
from tidewater.llm.near_dedup import BAND_VALUES, BANDS, SHINGLE_WORDS, SLACK, signatures
from tidewater.llm.storage import stored
from tidewater.llm.token_counts import token_count

SEQUENCE_TOKENS = 2048
GROUP_ROWS = 4096

PLACED = "doc_id long, piece long, first_token long, n_tokens long, sequence string, sequence_tokens long"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The sequence number of every piece, given longest first.

    A null source or cluster conflicts with nothing.
    """
    source_bits: dict = {None: 0}
    cluster_bits: dict = {None: 0}
    open_bins: list[tuple[int, int]] = []  # (room left, number), in order
    held: list[list[int]] = []  # of every sequence: sources, clusters
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        s = source_bits.setdefault(source, 1 << len(source_bits))
        c = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and (held[open_bins[at][1]][0] & s or held[open_bins[at][1]][1] & c):
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(held)
            held.append([0, 0])
        held[number][0] |= s
        held[number][1] |= c
        if room > size:
            insort(open_bins, (room - size, number))
        placed.append(number)
    return placed


@F.arrow_udf(BinaryType())
def text_sketch(texts: pa.Array) -> pa.Array:
    """One byte of each value of a text's MinHash signature; null for a text without words."""
    out: list[bytes | None] = []
    for data, offsets in scan.text_chunks(texts):
        shingles, at = scan.shingles(*scan.words(data, offsets), SHINGLE_WORDS)
        rows: list[bytes | None] = [None] * (len(offsets) - 1)
        filled = np.flatnonzero(np.diff(at))
        if len(filled):
            for row, values in zip(filled, signatures(shingles, np.append(at[filled], at[-1])).astype(np.uint8)):
                rows[row] = values.tobytes()
        out += rows
    return pa.array(out, pa.binary())


def near_copy_clusters(sketches: list[bytes | None], similarity: float = 0.8) -> list[int | None]:
    """A cluster number for every sketch; near copies have the same, and a missing sketch has none.

    Sketches that agree in one band are compared. Some pairs below
    ``similarity`` are joined too, as a sketch can only estimate it.
    """
    filled = [i for i, sketch in enumerate(sketches) if sketch]
    values = np.frombuffer(b"".join(sketches[i] for i in filled), np.uint8).reshape(len(filled), BANDS * BAND_VALUES)
    label = np.arange(len(filled))
    for band in range(BANDS):
        key = values[:, band * BAND_VALUES : (band + 1) * BAND_VALUES].astype(np.uint64) @ (np.uint64(256) ** np.arange(BAND_VALUES, dtype=np.uint64))
        order = np.argsort(key, kind="stable")
        edges = np.flatnonzero(np.diff(key[order])) + 1
        for members in np.split(order, edges):
            for i, one in enumerate(members if len(members) > 1 else ()):
                if i and label[one] == label[members[0]]:
                    continue  # joined with the first, which was compared with all
                close = members[(values[members] == values[one]).mean(axis=1) >= similarity - SLACK]
                joined = np.unique(label[close])
                label[np.isin(label, joined)] = joined[0]
    clusters: list[int | None] = [None] * len(sketches)
    for i, number in zip(filled, label.tolist()):
        clusters[i] = number
    return clusters


def pack(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS, sketched: bool = False) -> DataFrame:
    """Place whole documents in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id, source, cluster, n_tokens``. Returns ``doc_id,
    piece, first_token, n_tokens, sequence, sequence_tokens``. A document
    longer than a sequence fills sequences of its own, and its rest is packed
    like a short document. No sequence holds two packed documents of one
    source or of one cluster; null sources and clusters are free of that. A
    document without tokens has one row and no sequence. Every token of every
    input row is placed once, repeated rows included. With ``sketched``,
    ``cluster`` holds sketches, and near copies are one cluster.
    """
    docs = stored(docs.select("doc_id", "source", "cluster", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("size")), "lengths")
    full = F.floor(F.col("size") / capacity)
    # rows that agree in all columns are numbered, so that each has sequences of its own
    salt, equal_rows = F.xxhash64("cluster", "source", "size"), Window.partitionBy(*docs.columns).orderBy("doc_id")
    whole = (
        docs.where(full > 0)
        .withColumn("row", F.row_number().over(equal_rows))
        .select("doc_id", "row", F.explode(F.sequence(F.lit(0), full - 1)).alias("piece"), salt.alias("salt"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * capacity).alias("first_token"),
            F.lit(capacity).cast("long").alias("n_tokens"),
            F.concat_ws("-", F.lit("whole"), "doc_id", F.hex("salt"), "row", "piece").alias("sequence"),
            F.lit(capacity).cast("long").alias("sequence_tokens"),
        )
    )
    nothing = docs.where("size = 0").selectExpr(
        "doc_id", "0L AS piece", "0L AS first_token", "0L AS n_tokens", "CAST(NULL AS string) AS sequence", "0L AS sequence_tokens"
    )
    rest = docs.where(F.col("size") % capacity > 0)
    groups = max(1, -(-rest.count() // group_rows))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["rest", "doc_id"], ascending=[False, True], ignore_index=True)
        sources, clusters = ([None if pd.isna(x) else x for x in rows[c]] for c in ("source", "cluster"))
        clusters = near_copy_clusters(clusters) if sketched else clusters
        bins = pd.Series(best_fit(rows["rest"].tolist(), sources, clusters, capacity))
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "piece": rows["size"] // capacity,
                "first_token": rows["size"] - rows["rest"],
                "n_tokens": rows["rest"],
                "sequence": "packed-" + str(rows["part"].iloc[0]) + "-" + bins.astype(str),
                "sequence_tokens": rows["rest"].groupby(bins).transform("sum"),
            }
        )

    packed = (
        rest.withColumn("rest", F.col("size") % capacity)
        .withColumn("cluster", F.col("cluster") if sketched else F.col("cluster").cast("string"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "cluster", "size"), F.lit(groups)))
        .groupBy("part")
        .applyInPandas(place, PLACED)
    )
    return packed.unionByName(whole).unionByName(nothing)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """:func:`pack` documents without near copies by their token counts, exact copies being one cluster."""
    return pack(docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), token_count("text", vocabulary).alias("n_tokens")))


def pack_with_near_copies(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """:func:`pack` documents by their token counts, near copies being one cluster."""
    measured = docs.select("doc_id", "source", text_sketch("text").alias("cluster"), token_count("text", vocabulary).alias("n_tokens"))
    return pack(measured, sketched=True)


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_with_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
