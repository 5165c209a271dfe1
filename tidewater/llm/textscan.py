"""Vectorised text scanning for Arrow tasks: words, runs of characters and their hashes.

A column of texts arrives as Arrow arrays. They are handled in chunks of
about one megabyte, so that memory stays bounded whatever the batch holds,
and every step works on whole arrays instead of single words. A word's hash
is a polynomial over random per-character values modulo 2**64; any span of a
chunk then costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

CHUNK_BYTES = 1 << 20
U64 = np.uint64

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=U64) * U64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _power(n: int, way: str) -> np.ndarray:
    if len(_powers[way]) < n:
        step = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_BYTES + 1), step, U64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans at once."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _power(len(values), "up")[: len(values)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _power(len(values) + 1, "down")[starts])


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and row offsets of consecutive rows, about ``size`` bytes at a time; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII character but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def words(
    data: np.ndarray, offsets: np.ndarray, fold: bool = True, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the rows' word offsets.

    Words are maximal runs of bytes other than those in ``between``, by
    default ASCII white space; with ``fold``, A-Z count as a-z.
    """
    table = _FOLDED_VALUES if fold else _BYTE_VALUES
    hashes, starts_at = [], []
    begin = 0
    while begin < len(data):
        end = min(len(data), begin + 2 * CHUNK_BYTES)
        if end < len(data):  # a long row is cut between words
            gaps = np.flatnonzero(between[data[begin:end]])
            following = gaps if len(gaps) else end - begin + np.flatnonzero(between[data[end:]])[:1]
            end = begin + int(following[-1]) + 1 if len(following) else len(data)
        block = data[begin:end]
        inner = offsets[(offsets > begin) & (offsets < end)] - begin
        solid = np.zeros(len(block) + 2, bool)
        solid[1:-1] = ~between[block]
        opens = solid[1:] & ~solid[:-1]
        closes = solid[:-1] & ~solid[1:]
        cut = inner[solid[inner] & solid[inner + 1]]
        opens[cut] = True
        closes[cut] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        hashes.append(span_hashes(table[block], starts, ends))
        starts_at.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the rows' shingle offsets.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    row = np.repeat(np.arange(len(n)), n)
    first = offsets[:-1][row] + np.arange(at[-1]) - at[:-1][row]
    length = np.minimum(counts, size)[row]
    padded = np.concatenate([hashes, np.zeros(size, U64)])
    out = np.zeros(at[-1], U64)
    for j in range(size):
        out = out * U64(_BASE) + np.where(j < length, padded[first + j], U64(0))
    return mix64(out), at


LETTER, NUMBER, WHITE, OTHER = 1, 2, 3, 0


@cache
def character_classes() -> np.ndarray:
    """Class of every Unicode code point: letter, number, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    planes = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, planes):
            classes[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return classes


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's characters as numbers, and the rows' character offsets."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return points, before[offsets]


def point_values(points: np.ndarray) -> np.ndarray:
    """Random 64-bit values for code points, as input of :func:`span_hashes`."""
    return mix64((points.astype(U64) + U64(1)) * U64(_BASE))
