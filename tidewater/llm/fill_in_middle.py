"""Turn documents into fill-in-the-middle examples.

A document is cut twice between words. Half of the documents are written as
suffix and prefix, or prefix and suffix, before the middle, so that a model
learns to fill a gap; the others stay as they are. All choices follow from the
document's id and a seed.

A document travels as pieces of some thousand words, keyed by document and by
position in the output. Sorting partitions by that key (a secondary sort)
brings each output together piece by piece, and its digest is updated on the
way. The same pieces, sorted again by where they stood in the text, give the
text back; as the documents stay where they are, that costs no second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import textscan as scan

SEED = 42
TRANSFORMED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
PIECE_WORDS = 4096
#: Text that a task sorts at once. Stored documents are compressed, so their partitions say little about it.
TASK_BYTES = 64 << 20

#: What a mark announces, by the part's place in the original text.
MARKS = {b"<P>": 0, b"<M>": 1, b"<S>": 2}
ORDERS = {"psm": (b"<P>", b"<S>", b"<M>"), "spm": (b"<S>", b"<P>", b"<M>")}
HEAD = -1

EXAMPLES = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
    "output string, output_sha256 string, restored_sha256 string"
)


def unit_ends(raw: bytes) -> np.ndarray:
    """Where the words of a text end, each with the white space before it; white space at the very end is a unit."""
    solid = np.append(~scan.SPACE[np.frombuffer(raw, np.uint8)], False)
    ends = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
    return ends if not raw or solid[-2] else np.append(ends, len(raw))


def _choose(doc_id: int | None, raw: bytes, n: int, seed: int) -> tuple[str, int, int]:
    """Form of the example, and after how many units prefix and middle end."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(drawn[i : i + 4]) for i in (0, 4, 8, 12))
    if not raw or h3 % 100 >= TRANSFORMED_PERCENT or any(mark in raw for mark in MARKS):
        return "plain", 0, 0
    return "spm" if h4 % 100 < SUFFIX_FIRST_PERCENT else "psm", *sorted((h1 % (n + 1), h2 % (n + 1)))


def pieces(doc_id: int | None, text: str | None, seed: int = SEED) -> Iterator[tuple[tuple[bytes, int], object]]:
    """A document's pieces in the order of its output, keyed by document and position; its description comes first."""
    raw = (text or "").encode()
    key = hashlib.sha256(f"{doc_id}:".encode() + raw).digest()
    ends = np.append(0, unit_ends(raw))
    n = len(ends) - 1
    form, first, second = _choose(doc_id, raw, n, seed)
    chars = lambda a, b: None if form == "plain" else len(raw[ends[a] : ends[b]].decode())
    yield (key, HEAD), (doc_id, n, form, chars(0, first), chars(first, second))
    parts = {b"<P>": (0, first), b"<M>": (first, second), b"<S>": (second, n)}
    position = 0
    for mark in ORDERS.get(form, (b"",)):
        start, end = parts.get(mark, (0, n))
        cuts = [*range(start, end, PIECE_WORDS), end]
        for piece in (mark, *(raw[ends[a] : ends[b]] for a, b in zip(cuts, cuts[1:]))):
            if piece:
                yield (key, position), piece
                position += 1


def _assembled(rows: Iterable) -> Iterator[tuple[tuple[bytes, int], object]]:
    """Put every output together, and key its pieces by their place in the original text."""
    for key, group in groupby(rows, key=lambda row: row[0][0]):
        digest, output, copies, last, part = hashlib.sha256(), [], 0, HEAD, 0
        for (_, position), piece in group:
            if position == HEAD:  # equal rows share their pieces
                head, copies = piece, copies + 1
            elif position != last:
                last = position
                digest.update(piece)
                output.append(piece)
                if head[2] != "plain" and piece in MARKS:
                    part = MARKS[piece]
                else:
                    yield (key, part << 40 | position), piece
        yield (key, HEAD), (copies, *head, b"".join(output).decode(), digest.hexdigest())


def _restored(rows: Iterable) -> Iterator[tuple]:
    """Digest every text that the pieces give back."""
    for _, group in groupby(rows, key=lambda row: row[0][0]):
        (_, (copies, *example)), digest = next(group), hashlib.sha256()
        for _, piece in group:
            digest.update(piece)
        for _ in range(copies):
            yield *example, digest.hexdigest()


def _by_document(key: tuple[bytes, int]) -> int:
    return int.from_bytes(key[0][:8])


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One training example for every row of ``doc_id, text``.

    Returns ``doc_id, n`` (units: words with the white space before them),
    ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars, middle_chars``
    (null if plain), ``output``, its digest, and the digest of the text rebuilt
    from the output. A null text counts as empty; an empty text and one that
    holds a mark stay plain. Rows that repeat an id are examples of their own,
    a null id draws like an empty one, and equal rows give equal examples.
    """
    rows = docs.select("doc_id", "text").rdd
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(rows.getNumPartitions(), -(-size // TASK_BYTES))
    keyed = rows.mapPartitions(lambda part: (piece for row in part for piece in pieces(*row, seed)))
    outputs = keyed.repartitionAndSortWithinPartitions(tasks, _by_document).mapPartitions(_assembled, preservesPartitioning=True)
    texts = outputs.repartitionAndSortWithinPartitions(tasks, _by_document).mapPartitions(_restored)
    return docs.sparkSession.createDataFrame(texts, EXAMPLES, verifySchema=False)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lengths and digests of the examples made of all documents."""
    return fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("output")
