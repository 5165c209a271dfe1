"""Find passages of a benchmark in documents, tolerating substituted words.

Spaced seeds look at five of six neighbouring words and ignore one, so a
substitute there does no harm. Two fixed masks, each ignoring another place, hit
every passage of 13 equal words or more with at most one substitute for four of
them. The seeds of all benchmark items form sorted tables, and documents are
scanned against them. Where a seed agrees and enough words around it do,
document and item are laid side by side at that offset, and every stretch with
enough equal words counts. Seeds that follow each other at one offset are taken
once, so a word repeated thousands of times costs no more than others.

The benchmark is taken in blocks of bounded size, each sent to all tasks, and
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidewater.llm import textscan as scan
from tidewater.llm.storage import stored

MIN_WORDS = 13
#: Equal words that a passage needs for each substituted one: 80 % are equal.
EQUAL_PER_SUBSTITUTE = 4
#: The words that each seed compares.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 2, 3, 5))
BLOCK_WORDS = 1_000_000

OVERLAPS = "doc_id long, item_id long, first_word long, last_word long, equal_words long"


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased letter and digit runs, chunk by chunk."""
    for data, offsets in scan.text_chunks(pc.utf8_lower(texts)):
        yield scan.words(data, offsets, between=scan.PUNCTUATION)


def _seed_keys(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hashes of the masked words at every place."""
    n = max(0, len(hashes) - mask[-1])
    key = np.zeros(n, np.uint64)
    for at in mask:
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + n]
    return scan.mix64(key)


def _before(keys: np.ndarray, starts: np.ndarray, none: int) -> np.ndarray:
    """The seed one word earlier, or ``none`` at the start of a text."""
    before = np.concatenate([np.array([none], np.uint64), keys[:-1]])[: len(keys)]
    before[starts[starts < len(keys)]] = none
    return before


@F.arrow_udf(ArrayType(LongType()))
def _item_words(texts: pa.Array) -> pa.Array:
    out = []
    for hashes, at in _words(texts):
        out += [hashes[start:end].view(np.int64) for start, end in zip(at[:-1], at[1:])]
    return pa.array(out, pa.list_(pa.int64()))


class _Seeds:
    """Where the seeds of one mask stand in the words of some items, sorted by the seed and the one before it."""

    def __init__(self, words: np.ndarray, at: np.ndarray, owner: np.ndarray, mask: tuple[int, ...]):
        self.mask = mask
        keys = _seed_keys(words, mask)
        inside = np.flatnonzero(owner[: len(keys)] == owner[mask[-1] :][: len(keys)])
        before = _before(keys, at[:-1], none=1)[inside]
        self.known, rank = np.unique(keys[inside], return_inverse=True)
        self.known_before, rank_before = np.unique(before, return_inverse=True)
        order = rank * len(self.known_before) + rank_before
        self.places = inside[np.argsort(order, kind="stable")]
        self.order = np.sort(order)
        self.present = np.zeros(1 << 22, bool)
        self.present[self.known >> np.uint64(42)] = True

    def hits(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the text and of the items where the same seed begins, unless the seeds before agree as well."""
        keys = _seed_keys(hashes, self.mask)
        near = np.flatnonzero(self.present[keys >> np.uint64(42)])
        if not len(near) or not len(self.known):
            return near[:0], near[:0]
        rank = np.minimum(np.searchsorted(self.known, keys[near]), len(self.known) - 1)
        same = self.known[rank] == keys[near]
        near, first = near[same], rank[same] * len(self.known_before)
        before = _before(keys, at[:-1], none=0)[near]
        rank_before = np.minimum(np.searchsorted(self.known_before, before), len(self.known_before) - 1)
        low, high = np.searchsorted(self.order, first), np.searchsorted(self.order, first + len(self.known_before))
        follow, behind = (np.searchsorted(self.order, first + rank_before, side) for side in ("left", "right"))
        unknown = self.known_before[rank_before] != before
        follow[unknown] = behind[unknown] = low[unknown]
        low, high = np.concatenate([low, behind]), np.concatenate([follow, high])
        n = high - low
        place = self.places[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        return np.repeat(np.concatenate([near, near]), n), place


class _Block:
    """Some benchmark items with their seeds, as every task needs them."""

    def __init__(self, items: list[int], words: list[np.ndarray], min_words: int):
        self.items = np.array(items, np.int64)
        self.words = np.concatenate([np.zeros(0, np.uint64), *words])
        self.at = np.cumsum([0, *map(len, words)])
        self.owner = np.repeat(np.arange(len(items)), np.diff(self.at))
        self.min_words = min_words
        self.seeds = [_Seeds(self.words, self.at, self.owner, mask) for mask in MASKS]

    def _agreeing(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the text and of the items where a seed agrees, with enough equal words around."""
        word, place = (np.concatenate(side) for side in zip(*(seeds.hits(hashes, at) for seeds in self.seeds)))
        # one half of a passage is no less equal than the whole, so some part of less than this many words is a
        # passage too; seeds before it may agree, and only the first of them is at hand
        reach = 2 * -(-self.min_words * (EQUAL_PER_SUBSTITUTE + 1) // EQUAL_PER_SUBSTITUTE) + 1 + 2 * self.min_words
        equal = np.zeros(len(word), np.int64)
        for step in range(-reach, reach) if len(word) else ():
            equal += hashes.take(word + step, mode="clip") == self.words.take(place + step, mode="clip")
        enough = equal >= self.min_words
        return word[enough], place[enough]

    def overlaps(self, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, first and last word in the row, equal words."""
        word, place = self._agreeing(hashes, at)
        if not len(word):
            return
        number = self.owner[place]
        sides = np.stack([number, word - (place - self.at[number]), np.searchsorted(at, word, "right") - 1])
        for number, offset, row in np.unique(sides, axis=1).T:
            item = self.words[self.at[number] : self.at[number + 1]]
            first, last = max(at[row], offset), min(at[row + 1], offset + len(item))
            equal = hashes[first:last] == item[first - offset : last - offset]
            # a stretch has enough equal words if the score is no lower at its end than at its start
            before = np.append(0, np.cumsum(equal))
            score = (EQUAL_PER_SUBSTITUTE + 1) * before - EQUAL_PER_SUBSTITUTE * np.arange(len(before))
            ends = len(equal) - np.searchsorted(np.maximum.accumulate(score[::-1]), score)  # the last such end of every start
            n = before[ends] - before
            starts = np.flatnonzero(n >= self.min_words)
            if len(starts):
                held = first - at[row] + starts[0] + np.flatnonzero(equal[starts[0] : ends[starts].max()])
                yield int(row), int(self.items[number]), int(held[0]), int(held[-1]), int(n.max())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` equal words that documents share with benchmark items.

    Words are runs of letters and digits, lower-cased. Of a passage, at least
    80 % of the words are equal, position by position. Returns ``doc_id,
    item_id, first_word, last_word, equal_words`` with one row for each
    document and item, spanning all their passages; ``equal_words`` is that of
    the passage with the most. Null and empty texts
    overlap with nothing, and neither does an item of fewer than
    ``min_words`` words, which could occur anywhere. Passages of fewer than 13
    words need other masks and are refused.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"the seeds find passages of {MIN_WORDS} words or more, not {min_words}")
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL").select("item_id", _item_words("text").alias("words"))
    items = stored(items.where(F.size("words") >= min_words), "benchmark")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    found = []
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == number).toArrow()
        words = [np.array(w, np.int64).view(np.uint64) for w in rows["words"].to_pylist()]
        block = spark.sparkContext.broadcast(_Block(rows["item_id"].to_pylist(), words, min_words))

        def scan_block(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, out = 0, []
                ids = batch.column("doc_id").to_pylist()
                for hashes, at in _words(batch.column("text")):
                    out += [(ids[row + r], *rest) for r, *rest in block.value.overlaps(hashes, at)]
                    row += len(at) - 1
                names = ["doc_id", "item_id", "first_word", "last_word", "equal_words"]
                columns = zip(*out) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        found.append(docs.select("doc_id", "text").mapInArrow(scan_block, OVERLAPS))
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "item_id")
        .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("equal_words").alias("equal_words"))
    )


def run_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlaps(*tables)
