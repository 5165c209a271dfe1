"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass over its letters. A text's language is the one that makes its
words likeliest. The probabilities are learnt by expectation maximisation from
the most frequent words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import textscan as scan
from tidewater.llm.storage import use_small_batches

#: Bounds of the training sample.
DOCS_PER_LANGUAGE = 400
WORDS_PER_LANGUAGE = 40_000
ROUNDS = 4
#: Longer runs of letters are cut into runs of this length.
RUN_LETTERS = 24
UNKNOWN_LETTER = 1e-7
#: Words laid out at the same time, which bounds memory.
WORDS_AT_ONCE = 8192
UNDETERMINED = "und"
START = "▁"


def letter_runs(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and whether a word begins there, for every run of letters."""
    n = len(points)
    letter = np.zeros(n + 1, bool)
    letter[:n] = scan.character_classes()[points] == scan.LETTER
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = rows[rows < n]
    begins[edges] |= letter[edges]
    opened = np.flatnonzero(begins)
    inside = np.flatnonzero(letter)
    run = np.searchsorted(opened, inside, "right") - 1
    depth = inside - opened[run]
    cut = depth % RUN_LETTERS == 0
    starts = inside[cut]
    lengths = np.diff(np.append(np.flatnonzero(cut), len(inside)))
    return starts, lengths, depth[cut] == 0


class Lattice:
    """All pieces that occur in some words, by where they end."""

    def __init__(self, keys: np.ndarray, longest: int, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray):
        self.lengths, self.first = lengths, first
        width = int(lengths.max()) + 1
        columns = np.minimum(starts[:, None] + np.arange(width - 1), len(values) - 1)
        letters = np.concatenate([np.full((len(starts), 1), scan.point_values(np.array([ord(START)]))[0]), values[columns]], axis=1)
        present = np.zeros(1 << 22, bool)
        present[keys >> np.uint64(42)] = True
        self.edges = []  # end, start, words, pieces
        alive = lengths + 1
        for start in range(width):
            key = np.zeros(len(starts), np.uint64)
            power = np.uint64(1)
            for end in range(start + 1, min(width, start + longest) + 1):
                key = key + letters[:, end - 1] * power
                power = np.uint64(int(power) * scan._BASE & (1 << 64) - 1)
                mixed = scan.mix64(key)
                words = np.flatnonzero(present[mixed >> np.uint64(42)] & (alive >= end))
                at = np.minimum(np.searchsorted(keys, mixed[words]), len(keys) - 1)
                known = keys[at] == mixed[words]
                words, at = words[known], at[known]
                if end == start + 1:  # a letter that is no piece of its own can still be passed
                    missing = np.setdiff1d(np.flatnonzero(alive >= end), words, assume_unique=True)
                    words, at = np.append(words, missing), np.append(at, np.full(len(missing), len(keys)))
                self.edges.append((end, start, words, at))
        self.edges.sort(key=lambda e: e[0])
        self.width = width

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of each word's first letters, summed over segmentations: word, letters, language."""
        sums = np.zeros((len(self.lengths), self.width + 1, chances.shape[1]))
        sums[self.first, 0] = 1
        sums[~self.first, 1] = 1  # the rest of a long run has no word start
        for end, start, words, pieces in self.edges:
            sums[words, end] += sums[words, start] * chances[pieces]
        return sums

    def whole(self, sums: np.ndarray) -> np.ndarray:
        return sums[np.arange(len(self.lengths)), self.lengths + 1]

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, by language."""
        ahead = self.forward(chances)
        back = np.zeros_like(ahead)
        back[np.arange(len(self.lengths)), self.lengths + 1] = weights / self.whole(ahead)
        counts = np.zeros_like(chances)
        for end, start, words, pieces in sorted(self.edges, key=lambda e: -e[0]):
            passed = chances[pieces] * back[words, end]
            back[words, start] += passed
            passed *= ahead[words, start]
            for language in range(chances.shape[1]):
                counts[:, language] += np.bincount(pieces, passed[:, language], len(chances))
        return counts


@dataclass
class LanguageModel:
    """Piece probabilities of some languages; the last row is an unknown letter."""

    languages: list[str]
    keys: np.ndarray
    longest: int
    chances: np.ndarray

    def lattice(self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> Lattice:
        return Lattice(self.keys, self.longest, values, starts, lengths, first)

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Likeliest language and its probability, all languages being equally likely before."""
        names, scores = [], []
        for data, offsets in scan.text_chunks(pc.utf8_lower(texts)):
            points, rows = scan.code_points(data, offsets)
            starts, lengths, first = letter_runs(points, rows)
            totals = np.zeros((len(rows) - 1, len(self.languages)))
            values = scan.point_values(points)
            if len(starts):
                hashes = scan.span_hashes(values, starts, starts + lengths) ^ first.astype(np.uint64)
                _, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                logs = np.empty((len(at), len(self.languages)))
                low = 0
                for high in (4, 8, 12, RUN_LETTERS):  # words of similar length together
                    group = np.flatnonzero((lengths[at] > low) & (lengths[at] <= high))
                    for some in np.split(group, range(WORDS_AT_ONCE, len(group), WORDS_AT_ONCE)) if len(group) else ():
                        w = at[some]
                        lattice = self.lattice(values, starts[w], lengths[w], first[w])
                        logs[some] = np.log(lattice.whole(lattice.forward(self.chances)))
                    low = high
                summed = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(logs[back], axis=0)])
                cut = np.searchsorted(starts, rows)
                totals = summed[cut[1:]] - summed[cut[:-1]]
                empty = cut[1:] == cut[:-1]
            else:
                empty = np.ones(len(totals), bool)
            best = totals.argmax(axis=1)
            chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            names += [UNDETERMINED if e else self.languages[b] for e, b in zip(empty, best)]
            scores.append(np.where(empty, 0.0, chance))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def _vocabulary(path: str) -> list[str]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == p.lower() and p.removeprefix(START).isalpha() or p == START)


def learn_languages(labelled: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Learn a model from ``doc_id, text, lang``; rows without a language are left out.

    Per language, the sample has at most ``DOCS_PER_LANGUAGE`` documents,
    those with the smallest hashes, and of their words the
    ``WORDS_PER_LANGUAGE`` most frequent. Without a labelled text the model knows
    no language.
    """
    pieces = _vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = labelled.where("lang IS NOT NULL").select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= DOCS_PER_LANGUAGE)
    texts = labelled.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "lang")), "doc_id")
    words = texts.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where("word <> ''")
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counted = words.groupBy("lang", "word").count().withColumn("n", F.row_number().over(by_count)).where(F.col("n") <= WORDS_PER_LANGUAGE)
    parts = F.expr(f"transform(sequence(0, (length(word) - 1) DIV {RUN_LETTERS}), i -> substring(word, int(i * {RUN_LETTERS} + 1), {RUN_LETTERS}))")
    rows = counted.select("lang", "count", F.posexplode(parts).alias("at", "word")).toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros(0, np.uint64), 0, np.zeros((0, 0)))
    rows["first"] = rows["at"] == 0
    table = rows.pivot_table(index=["word", "first"], columns="lang", values="count", aggfunc="sum", fill_value=0)
    weights = table.to_numpy(float)

    def spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) for t in texts])
        return scan.point_values(points), np.cumsum(lengths) - lengths, lengths

    values, starts, lengths = spans(pieces)
    keys = np.sort(scan.span_hashes(values, starts, starts + lengths))
    chances = np.full((len(keys) + 1, weights.shape[1]), 1 / len(keys))
    model = LanguageModel([str(c) for c in table.columns], keys, int(lengths.max()), chances)
    values, starts, lengths = spans([word for word, _ in table.index])
    first = np.array([first for _, first in table.index])
    by_length = np.argsort(lengths, kind="stable")
    blocks = np.split(by_length, range(WORDS_AT_ONCE, len(by_length), WORDS_AT_ONCE))
    for _ in range(ROUNDS):
        counts = np.full_like(model.chances, 0.01)
        for w in blocks:
            counts += model.lattice(values, starts[w], lengths[w], first[w]).expected(model.chances, weights[w])
        model.chances = counts / counts.sum(axis=0)
        model.chances[-1] = UNKNOWN_LETTER
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (0 to 1).

    A null text and one without a letter are ``und`` with score 0. Only the
    text decides. Columns of these names in ``docs`` are replaced. A model that
    knows no language finds none.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = shared.value.score(texts)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    found = identify("text")
    return docs.withColumn("_language", found).withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}).drop("_language")


def held_out(folds: int, fold: int):
    """Rows kept from training: those whose id, as text, has this CRC-32 remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(5, 0)))
    return identify_languages(docs.select("doc_id", held_out(5, 0).alias("held_out"), "text"), model).drop("text")
