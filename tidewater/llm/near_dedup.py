"""Near-duplicate groups by circulant MinHash, confirmed on full shingle sets.

Two fixed permutations give all signature values: the first scatters the
shingles, the second, shifted by one more place for every value, ranks them.
Bands of the signature collect documents in buckets. From there on the work
follows the number of links and not the number of pairs:

* documents with equal shingle sets are one node;
* in a small bucket every pair is a candidate;
* in a large one all are first compared with its hub, the document that meets
  most others across all buckets. Documents that the hub doesn't join are then
  compared with those that share one of their rarest shingles, which are few
  where copies were edited apart from each other;
* candidates whose signatures agree too little are dropped, and the rest is
  decided by the exact size of the intersection.

With 32 bands of 5 values a pair at similarity 0.8 is missed with a
probability below 0.00001, a more similar one less often.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from tidewater.llm import textscan as scan
from tidewater.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_VALUES = 32, 5
SMALL_BUCKET = 16
#: Five standard deviations of the share of equal values at the least similarity.
SLACK = 5 * (0.8 * 0.2 / (BANDS * BAND_VALUES)) ** 0.5

U32 = np.uint32


def _scatter(x: np.ndarray) -> np.ndarray:
    """The first permutation, of 32-bit values."""
    x = (x ^ (x >> U32(16))) * U32(0x7FEB352D)
    x = (x ^ (x >> U32(15))) * U32(0x846CA68B)
    return x ^ (x >> U32(16))


def _rank(x: np.ndarray) -> np.ndarray:
    """The second permutation, of 32-bit values."""
    x = (x ^ (x >> U32(16))) * U32(0x85EBCA6B)
    return (x ^ (x >> U32(13))) * U32(0xC2B2AE35)


def signatures(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of signature values for every document; each must have a shingle."""
    scattered = _scatter((shingles >> np.uint64(32)).astype(U32))
    out = np.empty((len(at) - 1, BANDS * BAND_VALUES), U32)
    for shift in range(out.shape[1]):
        out[:, shift] = np.minimum.reduceat(_rank(scattered - U32(shift)), at[:-1])
    return out


_SKETCH = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("same_set", BinaryType()),
        StructField("bands", ArrayType(LongType())),
        StructField("sketch", BinaryType()),
    ]
)


@F.arrow_udf(_SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    sizes, digests, bands, sketches = [], [], [], []
    for data, offsets in scan.text_chunks(texts):
        shingles, at = scan.shingles(*scan.words(data, offsets), SHINGLE_WORDS)
        filled = np.flatnonzero(np.diff(at))
        values = signatures(shingles, np.append(at[filled], at[-1])) if len(filled) else np.zeros((0, BANDS * BAND_VALUES), U32)
        keys = np.full((len(values), BANDS), np.uint64(1)) * np.arange(1, BANDS + 1, dtype=np.uint64)
        for i in range(BAND_VALUES):
            keys = scan.mix64(keys) + values[:, i::BAND_VALUES]
        row_of = dict(zip(filled.tolist(), range(len(filled))))
        for row in range(len(offsets) - 1):
            distinct = np.unique(shingles[at[row] : at[row + 1]])
            sizes.append(len(distinct))
            digests.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
            k = row_of.get(row)
            bands.append([] if k is None else keys[k].view(np.int64))
            sketches.append(b"" if k is None else values[k].astype(np.uint8).tobytes())
    columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
    return pa.StructArray.from_arrays(columns, names=_SKETCH.names)


@F.arrow_udf(ArrayType(LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """Distinct shingles of a text, as 64-bit hashes."""
    out = []
    for data, offsets in scan.text_chunks(texts):
        shingles, at = scan.shingles(*scan.words(data, offsets), SHINGLE_WORDS)
        out += [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def _alike(least: float):
    """Do two sketches agree in at least this share of their values?"""

    @F.arrow_udf(BooleanType())
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
        return pa.array((a == b).mean(axis=1) >= least)

    return alike


def _linked(shared: Column, percent: int) -> Column:
    """Is the similarity at least ``percent``, given the size of the intersection?"""
    return (100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))


def _confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are links, decided on full shingle sets."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    close = pairs.join(side("a"), "a").join(side("b"), "b").where(_linked(F.least("n_a", "n_b"), percent))
    close = stored(close.where(_alike(percent / 100 - SLACK)("sketch_a", "sketch_b")).select("a", "b", "n_a", "n_b"), "close-pairs")
    # stored, as its small size is then known before the texts are read, and they needn't be shuffled
    needed = stored(close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    sets = stored(
        docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").select("doc_id", shingle_set("text").alias("shingles")).dropDuplicates(["doc_id"]),
        "shingle-sets",
    )
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return stored(close.join(side("a"), "a").join(side("b"), "b").where(_linked(shared, percent)).select("a", "b"), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    In each round every node with a smaller neighbour joins the smallest one,
    and the graph shrinks to the nodes that are left.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not (edges := stored(edges, "edges")).isEmpty():
        joins = stored(edges.groupBy("a").agg(F.min("b").alias("b")), "joins")
        while True:  # follow chains of joins to their end, doubling the step
            onward = joins.select(F.col("a").alias("b"), F.col("b").alias("c"))
            if joins.join(onward, "b", "left_semi").isEmpty():
                break
            joins = stored(joins.join(onward, "b", "left").select("a", F.coalesce("c", "b").alias("b")), "joins")
        to = lambda c: joins.select(F.col("a").alias(c), F.col("b").alias(f"{c}_to"))
        labels = stored(
            labels.join(to("component"), "component", "left").select("node", F.coalesce("component_to", "component").alias("component")), "labels"
        )
        moved = edges.join(to("a"), "a", "left").join(to("b"), "b", "left")
        a, b = F.coalesce("a_to", "a"), F.coalesce("b_to", "b")
        edges = moved.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    return labels


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, n_shingles,
    component_id, kept``, one row per input row. Two documents are linked when
    the Jaccard similarity of their sets is at least ``percent``; the component
    is the smallest ``doc_id`` reachable over links, and that document is kept.
    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; one without words has none and
    stands alone. Rows without ``doc_id`` have no component and aren't kept.
    """
    spark = docs.sparkSession
    sketched = stored(docs.select("doc_id", _sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    has_set = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = has_set.groupBy("same_set").agg(
        F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch"))
    )
    nodes = stored(nodes, "nodes")

    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    members = stored(members.join(sizes, "bucket"), "buckets")
    small = (
        members.where(F.col("size") <= SMALL_BUCKET)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select(F.posexplode("nodes").alias("at", "a"), "nodes")
        .select("a", F.explode(F.slice("nodes", F.col("at") + 2, SMALL_BUCKET)).alias("b"))
    )
    large = members.where(F.col("size") > SMALL_BUCKET)
    crowded = not large.isEmpty()
    pairs = small
    if crowded:
        met = stored(large.groupBy("node").agg(F.sum("size").alias("met")), "meetings")
        hubs = stored(large.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", -F.col("node"))).alias("hub")), "hubs")
        hubs = hubs.select("bucket", (-F.col("hub.col2")).alias("hub"))
        pairs = small.unionByName(large.join(hubs, "bucket").where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))
    links = _confirmed(docs, nodes, pairs.distinct(), percent)
    components = connected_components(links)
    if crowded:
        apart = _apart_in_large_buckets(docs, large, hubs, components, percent)
        more = _confirmed(docs, nodes, apart, percent)
        if not more.isEmpty():
            components = connected_components(links.union(more))

    groups = nodes.join(components, "node", "left").select("same_set", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sketched.join(stored(groups, "groups"), "same_set", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def _apart_in_large_buckets(docs: DataFrame, large: DataFrame, hubs: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of large buckets that may be links although no link joins them so far.

    Order the shingles of these documents by how many hold them. The rarest one
    that two documents share stands near the front of both, as all before it are
    missing in the other. So only front shingles are joined.
    """
    label = F.coalesce("component", "node")
    placed = stored(large.join(components, "node", "left").select("bucket", "node", "n_shingles", label.alias("component")), "placed")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    of_hub = components.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    joined = hubs.join(mixed, "bucket").join(of_hub, "hub", "left").select("bucket", F.coalesce("hub_component", "hub").alias("hub_component"))
    nodes = stored(
        placed.join(joined, "bucket")
        .groupBy("node", "n_shingles", "component")
        .agg(F.max(F.col("component") != F.col("hub_component")).alias("left_over")),
        "open-nodes",
    )
    ids = nodes.select(F.col("node").alias("doc_id"))
    sets = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    shingles = stored(sets.select(F.col("doc_id").alias("node"), F.explode(shingle_set("text")).alias("shingle")), "open-shingles")
    holders = stored(shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "holders")
    mine = Window.partitionBy("node")
    before = F.col("n_shingles") - F.count("*").over(mine) + F.row_number().over(mine.orderBy("holders", "shingle")) - 1
    front = stored(
        shingles.join(holders, "shingle").join(nodes, "node").withColumn("before", before).where(100 * F.col("before") <= (100 - percent) * F.col("n_shingles")),
        "front-shingles",
    )
    left = front.where("left_over").select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "n_shingles", "before", "component")))
    fits = lambda end: (100 + percent) * (F.col(f"n_shingles{end}") - F.col(f"before{end}")) >= percent * (F.col("n_shingles") + F.col("n_shingles_a"))
    both = left.join(front, "shingle").where((F.col("component") != F.col("component_a")) & fits("") & fits("_a"))
    return both.select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b")).distinct()


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate component at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), 85)
