"""Find credentials in texts: by rule, and by formats learnt from what the rules find.

Rules catch a value behind a word such as ``password``, and keys of two known
shapes. The values of each rule are examples of a format. They form a prefix
tree, whose states are merged where the strings that follow them are
statistically alike. What remains is a small probabilistic automaton that
spells new values of the same format. Every other long string of a text is
then scored by how much likelier a credential's automaton spells it than one
learnt from ordinary strings. So a key that stands alone is found too, once
the corpus has shown its format elsewhere. Among long strings without a rule,
such keys are taken to be rare: a format that fills a tenth of them counts as
ordinary, as card numbers and checksums of all kinds would otherwise be hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

#: Kind, pattern, the group that holds the value, and its least length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = [kind for kind, *_ in RULES]
#: Strings that no rule names, and the kind they get where their format is a credential's.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
OTHER, LEARNT = "other", "format"

EXAMPLES_PER_KIND = 400
EXAMPLE_CHARACTERS = 200
ALPHABET = 67
UNSEEN = 0.02
#: Chance that two states with equal strings behind them are still told apart.
MERGE_RISK = 0.05
#: One example in so many may be untypical of its format.
ODD_SHARE = 20
#: New strings of a format are less likely than those it was learnt from, by up to this much a character.
UNSEEN_SLACK = 1.0
#: A credential's format must be this much likelier than an ordinary string's.
MIN_LOG_ODDS = log(10_000)


class Format:
    """A probabilistic automaton, learnt from example strings."""

    def __init__(self, examples: list[str]):
        self.ends, self.passes = [0], [0]
        self.arcs: list[dict[str, list[int]]] = [{}]  # character: how often, and the next state
        for example in sorted(examples):
            state = 0
            for char in example:
                if char not in self.arcs[state]:
                    self.arcs[state][char] = [0, len(self.arcs)]
                    self.arcs.append({})
                    self.ends.append(0)
                    self.passes.append(0)
                self.passes[state] += 1
                self.arcs[state][char][0] += 1
                state = self.arcs[state][char][1]
            self.passes[state] += 1
            self.ends[state] += 1
        self._merge_alike()
        fits = sorted(self.log_likelihood(e) / (len(e) + 1) for e in examples)
        #: Log-likelihood a character that a string of this format has at least.
        self.usual = fits[len(fits) // ODD_SHARE] - UNSEEN_SLACK if fits else 0.0

    def _merge_alike(self) -> None:
        kept = [0]
        while True:
            inside = set(kept)
            edge = [(self.passes[arc[1]], -arc[1], arc) for state in kept for arc in self.arcs[state].values() if arc[1] not in inside]
            if not edge:
                return
            _, _, arc = max(edge, key=lambda e: e[:2])
            alike = [(self._distance(state, arc[1]), state) for state in kept if self._compatible(state, arc[1])]
            if alike:
                new, arc[1] = arc[1], min(alike)[1]
                self._fold(arc[1], new)
            else:
                kept.append(arc[1])

    def _shares(self, a: int, b: int) -> Iterator[tuple[float, float]]:
        """How often each continuation follows either state, as shares."""
        yield self.ends[a] / self.passes[a], self.ends[b] / self.passes[b]
        for char in self.arcs[a].keys() | self.arcs[b].keys():
            yield tuple(self.arcs[s].get(char, (0,))[0] / self.passes[s] for s in (a, b))

    def _distance(self, a: int, b: int) -> float:
        return sum(abs(x - y) for x, y in self._shares(a, b))

    def _compatible(self, a: int, b: int) -> bool:
        """Are all continuations equally frequent, as far as the examples can tell?"""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            bound = sqrt(log(2 / MERGE_RISK) / 2) * (1 / sqrt(self.passes[a]) + 1 / sqrt(self.passes[b]))
            if any(abs(x - y) > bound for x, y in self._shares(a, b)):
                return False
            pairs += [(self.arcs[a][char][1], arc[1]) for char, arc in self.arcs[b].items() if char in self.arcs[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.passes[into] += self.passes[tree]
            self.ends[into] += self.ends[tree]
            for char, (n, state) in self.arcs[tree].items():
                if char in self.arcs[into]:
                    self.arcs[into][char][0] += n
                    pairs.append((self.arcs[into][char][1], state))
                else:
                    self.arcs[into][char] = [n, state]

    def log_likelihood(self, text: str) -> float:
        """Logarithm of the chance that the automaton spells ``text`` and ends; characters never seen in a state are unlikely."""
        state, total = 0, 0.0
        for char in text:
            n, target = self.arcs[state].get(char, (0, state))
            total += log((n + UNSEEN) / (self.passes[state] + UNSEEN * ALPHABET))
            state = target
        return total + log((self.ends[state] + UNSEEN) / (self.passes[state] + UNSEEN * ALPHABET))


def _scan(text: str) -> list[tuple]:
    """Start, kind, end and value of what the rules find, and of all other long strings."""
    found = []
    for kind, pattern, group, least in RULES:
        found += [(m.start(), kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    ruled = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(ruled) and ruled[at][1] <= m.start():
            at += 1
        if at == len(ruled) or ruled[at][0] >= m.end():
            value = m[0].rstrip(".")
            found.append((m.start(), OTHER, m.start() + len(value), value))
    return sorted(found, key=lambda span: (span[0], [*KINDS, OTHER].index(span[1])))


def _found(text: Column | str) -> Column:
    @F.arrow_udf("array<struct<start:bigint,kind:string,end:bigint,value:string>>")
    def found(texts: pa.Array) -> pa.Array:
        names = ("start", "kind", "end", "value")
        kind = pa.list_(pa.struct(list(zip(names, (pa.int64(), pa.string(), pa.int64(), pa.string())))))
        return pa.array([[dict(zip(names, span)) for span in _scan(text or "")] for text in texts.to_pylist()], kind)

    return found(text)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows, those with the smallest hashes; however many there are, few are sorted."""
    share = min(1.0, 2 * size / max(1, rows.count()))
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 31))
    return rows.where(place < share * (1 << 31)).orderBy(place, *rows.columns).limit(size)


def learn_formats(examples: DataFrame, per_kind: int = EXAMPLES_PER_KIND) -> dict[str, Format]:
    """An automaton for each kind of ``kind, value``, from at most ``per_kind`` different values.

    Values of more than ``EXAMPLE_CHARACTERS`` are not learnt from, and neither
    are rows without kind or value.
    """
    usable = examples.where(F.length("value") <= EXAMPLE_CHARACTERS).select("kind", "value").distinct()
    formats = {}
    for (kind,) in usable.where("kind IS NOT NULL").select("kind").distinct().sort("kind").collect():
        formats[kind] = Format([row.value for row in bounded_sample(usable.where(F.col("kind") == kind), per_kind).collect()])
    return formats


def log_odds(value: str, formats: dict[str, Format]) -> float | None:
    """How much likelier the best credential format spells a string than the ordinary one, as a logarithm.

    None where the string is typical of no credential format.
    """
    fits = ((f.log_likelihood(value), f.usual) for kind, f in formats.items() if kind != OTHER)
    best = max((fit for fit, usual in fits if fit >= usual * (len(value) + 1)), default=None)
    return None if best is None else best - (formats.get(OTHER) or Format([])).log_likelihood(value)


def _judged(found: Column | str, formats: dict[str, Format]) -> Column:
    """The spans with their scores, without strings whose format is no credential's."""

    @F.arrow_udf("array<struct<start:bigint,kind:string,end:bigint,log_odds:double>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("log_odds", pa.float64())]))
        for rows in batches:
            out = []
            for spans in rows.to_pylist():
                scored = [(s, log_odds(s["value"], formats)) for s in spans]
                out.append(
                    [
                        {"start": s["start"], "kind": LEARNT if s["kind"] == OTHER else s["kind"], "end": s["end"], "log_odds": odds}
                        for s, odds in scored
                        if s["kind"] != OTHER or odds is not None and odds >= MIN_LOG_ODDS
                    ]
                )
            yield pa.array(out, kind)

    return judge(found)


def find_credentials(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of all credentials of every row of ``doc_id, text``.

    A span has ``start, kind, end`` in characters, the end exclusive, and
    ``log_odds``, its score by format, null where it is typical of none. Spans of different rules may overlap;
    those of kind ``format`` overlap none. A null or empty text has no span. In
    a corpus where the rules find nothing there is no format to learn.
    """
    found = stored(docs.select("doc_id", _found("text").alias("found")), "strings")
    examples = found.select(F.explode("found").alias("f")).select("f.kind", "f.value")
    return found.select("doc_id", _judged("found", learn_formats(examples)).alias("spans"))


def run_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: how many by rule, a digest of those, and all spans as text."""
    found = find_credentials(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    n = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    ruled = F.filter("spans", lambda s: s["kind"] != LEARNT)
    return found.select("doc_id", *map(n, KINDS), F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
