"""Fill-in-the-middle, resampling and credential search against plain versions, on given and odd rows."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.oracle import tables_dir
from tidewater.llm import credentials, fill_in_middle, resampling

DOCS = "doc_id long, text string, output string"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
rng = random.Random(21)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """The given documents and made-up ones: null, empty, blank, with marks, very long, repeated, without id."""
    given = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/documents.parquet").select("doc_id", "text")
    long = " ".join(rng.choice(["añb", "c", "日本語", "d\n"]) for _ in range(40_000))
    odd = [None, "", " \t\n", "one", " one ", "a<S>b c d", "<p> <M", long, "É é ÀB", "x" * 100_000, "\x1c a\x85b \xa0"]
    rows = [(10**9 + i, text) for i, text in enumerate(odd * 4)] + [(None, "no id at all"), (10**9, "same id, other text")]
    extra = spark.createDataFrame([*rows, rows[7], rows[7], rows[3]], "doc_id long, text string")
    return given.unionByName(extra).withColumn("output", F.lit("clash")).repartition(5).cache()


def example(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    h = [int(sha(f"42:{'' if doc_id is None else doc_id}")[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text, sha(text), sha(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), output, sha(output), sha(text)


def test_examples_match_a_plain_version_and_give_the_texts_back(docs):
    got = Counter((r.doc_id, tuple(r[1:])) for r in fill_in_middle.fill_in_middle(docs).collect())
    assert got == Counter((r.doc_id, example(r.doc_id, r.text)) for r in docs.collect())
    assert {key[1][1] for key in got} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def test_resampling_matches_a_plain_version(spark, docs, data_root):
    benchmark = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/benchmark.parquet").select("text")
    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    corpus, target = Counter(b for r in rows for b in r[2]), Counter(b for (text,) in benchmark.collect() for b in features(text)[1])
    size, target_size = corpus.total() + 10_000, target.total() + 10_000
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * size / ((corpus[b] + 1) * target_size))) for b in range(10_000)}
    expected = []
    for doc_id, n_words, buckets in rows:
        weight = sum(map(gain.get, buckets)) // len(buckets) if buckets else 0
        h = int(sha(f"7:{'' if doc_id is None else doc_id}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((n_words < 20, -score, -1 if doc_id is None else doc_id, len(buckets), weight))
    expected.sort()
    drawn = 25 * sum(not e[0] for e in expected) // 100
    want = Counter((None if e[2] < 0 else e[2], e[3], e[4], -e[1], i + 1 if i < drawn else None) for i, e in enumerate(expected))
    assert Counter(map(tuple, resampling.resample(docs, benchmark).collect())) == want and drawn > 40


def test_resampling_of_nothing(spark, docs):
    nothing = docs.limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    unlike = resampling.resample(docs, nothing)
    assert unlike.count() == docs.count() and unlike.where("rank = 1").count() == 1


def test_longer_runs_of_words(spark):
    row = spark.createDataFrame([("A b-c",)], "text string").select(resampling.text_buckets("text", 3, 60_000).alias("f")).first()
    runs = ["a", "b", "c", "a b", "b c", "a b c"]
    assert memoryview(row.f.buckets).cast("H").tolist() == [crc32(run.encode()) % 60_000 for run in runs]


def made_up_key(size, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choice(alphabet) for _ in range(size))


def test_rules_match_plain_patterns(spark, data_root):
    # made-up credentials in several spellings, next to strings that only look like some
    key = "AKIA" + made_up_key(16, string.ascii_uppercase)
    odd = [
        None, "", "password", "PassWord: abc", "é passwd='abcdef' token=", f"api_key = {key}{key} apikey:{key}", "AKIA" * 4, "AKIA" * 5,
        "0a" * 12 + "g" + "0a" * 11, 'secret"  :  "x/y+z==" secret==abcdef', "toKen=toKen=abcdefgh", "ſecret=abcdef toKen=abcdef",
    ]
    rows = [(i, text) for i, text in enumerate(odd)] + [(1, odd[5])]
    spans = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    patterns = [
        ("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    for (doc_id, text), row in zip(rows, sorted(spans, key=lambda r: r.doc_id if r.doc_id != 1 or r.spans == [] else 99)):
        found = [(m.start(), k, kind, m.end()) for k, (kind, p, group, least) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[group]) >= least]
        assert row.doc_id == doc_id
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind != "format"] == [(s, kind, e) for s, _, kind, e in sorted(found)]
    assert sum(len(r.spans) for r in spans) > 8


def test_formats_find_keys_without_a_keyword(spark):
    # made-up keys of two formats, learnt where a keyword names them and hidden elsewhere among long ordinary strings
    formats = [lambda: "sk-" + made_up_key(30), lambda: made_up_key(8, "0123456789ABCDEF") + "-" + made_up_key(16, "0123456789ABCDEF")]
    plain = lambda: "".join(rng.choice(["the", "ing", "tion", "er", "an", "re", "on", "pre", "con", "ly"]) for _ in range(rng.randint(7, 12)))
    link = lambda: f"www.{plain()}.com/{plain()}"
    named = [(i, f"{plain()} password = '{formats[i % 2]()}' {link()}") for i in range(200)]
    hidden = [(1000 + i, f"so {formats[i % 2]()} and {plain()} or {link()}") for i in range(40)]
    clean = [(2000 + i, f"{plain()}, {link()} {rng.randint(10**16, 10**17)} {'=' * 40}") for i in range(2000)]
    numbers = [(5000 + i, f"card {rng.randint(10**16, 10**17)} {'=' * 40}") for i in range(100)]
    docs = spark.createDataFrame(named + hidden + clean + numbers, "doc_id long, text string").repartition(4)
    rows = {r.doc_id: [s for s in r.spans if s.kind == "format"] for r in credentials.find_credentials(docs).collect()}
    caught = sum([(s.start, s.end) for s in rows[i]] == [(3, text.index(" and"))] for i, text in hidden)
    wrong = sum(bool(rows[i]) for i, _ in named + clean + numbers)
    assert caught >= 36 and wrong <= 5, (caught, wrong)


def test_format_keeps_a_fixed_beginning_and_merges_the_rest():
    learnt = credentials.Format(["ab-" + made_up_key(20, "0123") for _ in range(200)])
    assert len(learnt.arcs[0]) == 1 and learnt.log_likelihood("ab-" + "0123" * 5) > learnt.log_likelihood("0123" * 5 + "ab-") + 10
    assert credentials.Format([]).log_likelihood("x") < 0


def test_sample_is_bounded_and_whole_where_small(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("value"))
    assert credentials.bounded_sample(rows, 100).count() == 100 and credentials.bounded_sample(rows.limit(7), 100).count() == 7
