"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies.

The encoding of a text's prefix ends in one token, and what stands before
that token is the encoding of a shorter prefix. So one pass from left to
right finds the last token of every prefix and with it the count: the count of
the shorter prefix plus one. A token may follow another only if the merge
rules would not have joined them differently, which depends on the two tokens
alone and is remembered.

A text is first cut into the pieces that the vocabulary never merges across.
Each distinct piece is worked out once per task, so counting a corpus costs
little more than cutting and hashing it. Counts at every prefix answer how
many tokens a truncated text has, or how much text fits a budget, without
encoding again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import textscan as scan

TOKEN_LIMIT = 512
#: Pieces and pairs of tokens that a Python worker keeps; it lives on between jobs.
REMEMBERED_PIECES, REMEMBERED_PAIRS = 2_000_000, 300_000


class PrefixCounter:
    """Counts of one vocabulary file (``.json`` with a byte-level BPE model)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        # such files write the 188 printable Latin-1 characters as themselves and other bytes from U+0100 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {tuple(bytes(byte_of[c] for c in part) for part in m): rank for rank, m in enumerate(merges)}
        joined = {a + b for a, b in self.ranks}
        self.tokens = {bytes([b]) for b in range(256)} | {t for t in joined if self._merged([bytes([b]) for b in t]) == [t]}
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        # hashes of pieces, sorted, and their counts
        self.pieces, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _merged(self, parts: list[bytes]) -> list[bytes]:
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        pair = (left, right)
        if pair not in self.follows:
            if len(self.follows) > REMEMBERED_PAIRS:
                self.follows.clear()
            self.follows[pair] = self._merged([bytes([b]) for b in left + right]) == [left, right]
        return self.follows[pair]

    def piece(self, text: bytes) -> list[int]:
        """Token counts of the prefixes of one piece, from the empty one to the whole."""
        counts, last = [0], [b""]
        tokens, follows, longest = self.tokens, self.follows, self.longest
        for end in range(1, len(text) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = text[start:end]
                if token in tokens and (not start or follows.get((last[start], token)) or self._may_follow(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of ``text[:0]``, ``text[:1]``, ... up to the whole text."""
        out = np.zeros(len(text) + 1, np.int64)
        base = at = 0
        before, base_before = "", 0
        for part in self._without_special(text):
            if part in self.special:  # cut short, its characters are ordinary text after what stands before
                cut = self.prefixes(before + part[:-1])[len(before) :]
                out[at : at + len(part)] = base_before + cut
                base += 1
                before, base_before = "", base
            elif part:
                points = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
                starts = np.flatnonzero(piece_starts(points, np.array([0, len(points)])))
                white = scan.character_classes()[points] == scan.WHITE
                for start, end in zip(starts, [*starts[1:], len(points)]):
                    piece = part[start:end]
                    stop = end
                    if white[start]:  # a cut inside a run of white space keeps the run in one piece
                        while stop < len(points) and white[stop]:
                            stop += 1
                    counts = self.piece(part[start:stop].encode("utf-8", "replace"))
                    ends = np.cumsum([0, *(len(c.encode("utf-8", "replace")) for c in part[start:stop])])
                    values = np.array(counts)[ends]
                    if start and white[start] and white[start - 1]:  # the run before has counted this character
                        out[at + start + 2 : at + end + 1] = base + values[2 : end - start + 1]
                    else:
                        out[at + start + 1 : at + stop + 1] = base + values[1:]
                    if piece in ("'re", "'ve", "'ll"):
                        out[at + start + 2] = base + 2
                    base += values[end - start]
            if part not in self.special:
                before, base_before = part, int(out[at])
            at += len(part)
            out[at] = base
        return out

    def _without_special(self, text: str) -> list[str]:
        parts = [text]
        for token in self.special:
            parts = [y for x in parts for y in (_split_around(x, token) if token in x and x not in self.special else [x])]
        return parts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Token counts of whole texts; null counts as empty."""
        totals = []
        for data, offsets in scan.text_chunks(texts):
            special = np.zeros(len(offsets) - 1, np.int64)
            if any(t.encode() in data.tobytes() for t in self.special):
                data, offsets, rows, special = self._apart(data, offsets)
            else:
                rows = np.arange(len(offsets) - 1)
            points, at = scan.code_points(data, offsets)
            starts = np.flatnonzero(piece_starts(points, at))
            ends = np.append(starts[1:], len(points))
            hashes = scan.span_hashes(scan.point_values(points), starts, ends)
            distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
            sizes, new = self._remembered(distinct)
            for i in new.tolist():
                piece = points[starts[first[i]] : ends[first[i]]].tobytes().decode("utf-32-le")
                sizes[i] = self.piece(piece.encode("utf-8", "replace"))[-1]
            self._remember(distinct[new], sizes[new])
            summed = np.concatenate([[0], np.cumsum(sizes[back])])
            cut = np.searchsorted(starts, at)
            np.add.at(special, rows, summed[cut[1:]] - summed[cut[:-1]])
            totals.append(special)
        return np.concatenate(totals) if totals else np.zeros(0, np.int64)

    def _remembered(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the pieces, 0 where unknown, and which are unknown."""
        if not len(self.pieces):
            return np.zeros(len(pieces), np.int64), np.arange(len(pieces))
        at = np.minimum(np.searchsorted(self.pieces, pieces), len(self.pieces) - 1)
        known = self.pieces[at] == pieces
        return np.where(known, self.counts[at], 0).astype(np.int64), np.flatnonzero(~known)

    def _remember(self, pieces: np.ndarray, counts: np.ndarray) -> None:
        if len(self.pieces) + len(pieces) <= REMEMBERED_PIECES:
            pieces, counts = np.concatenate([self.pieces, pieces]), np.concatenate([self.counts, counts])
        order = np.argsort(pieces, kind="stable")
        self.pieces, self.counts = pieces[order], counts[order].astype(np.int32)

    def _apart(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The chunk without its special tokens: every part a row of its own, and how many tokens were taken out."""
        parts, rows, special = [], [], np.zeros(len(offsets) - 1, np.int64)
        for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            for part in self._without_special(data[start:end].tobytes().decode("utf-8", "replace")):
                if part in self.special:
                    special[row] += 1
                else:
                    parts.append(part.encode("utf-8", "replace"))
                    rows.append(row)
        at = np.cumsum([0, *map(len, parts)])
        return np.frombuffer(b"".join(parts), np.uint8), at, np.array(rows, np.int64), special


def _split_around(text: str, token: str) -> list[str]:
    parts = text.split(token)
    return [x for i, part in enumerate(parts) for x in ((token, part) if i else (part,))]


def piece_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which characters begin a piece that byte-level BPE never merges across.

    A piece is a run of letters, of numbers or of other characters, each with
    one space before it, a contraction such as 's or 'll, or white space.
    """
    n = len(points)
    kind = scan.character_classes()[points]
    edge = np.zeros(n + 1, bool)
    edge[rows] = True
    starts = edge[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    white = kind == scan.WHITE
    # the last white character before a word stands alone, and a space there joins the word
    last = np.flatnonzero(white[:-1] & ~white[1:] & ~edge[1:n]) if n else np.zeros(0, np.int64)
    starts[last] = True
    starts[last[points[last] == 32] + 1] = False
    quote = np.flatnonzero((points == 39) & starts[:n])
    room = np.concatenate([points, np.zeros(3, points.dtype)])
    walls = np.concatenate([edge, np.ones(3, bool)])
    one, two = room[quote + 1], room[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~walls[quote + 1]
    pair = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    pair &= ~walls[quote + 1] & ~walls[quote + 2]
    starts[quote[short | pair] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[pair] + 3])
    starts[after[after < n]] = True
    return starts


@cache
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Number of tokens of a text column; null counts as empty."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(path)
        for texts in batches:
            yield pa.array(counter.count(texts), pa.int64())

    return count(text)


def prefix_token_counts(text: Column | str, vocabulary: str | None = None) -> Column:
    """Token counts of a text's prefixes of 0, 1, 2, ... characters, as an array."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("array<int>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(path)
        for texts in batches:
            yield pa.array([counter.prefixes(t or "").tolist() for t in texts.to_pylist()], pa.list_(pa.int32()))

    return counts(text)


def count_tokens(docs: DataFrame, limit: int = TOKEN_LIMIT, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    The count is that of the vocabulary's own library without added tokens;
    the text of a special token counts as that token. Null and empty texts
    have no byte and no token. One row per input row.
    """
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), token_count("text", vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
