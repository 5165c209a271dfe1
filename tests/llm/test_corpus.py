"""Text operators against brute force, the libraries they must agree with, and odd rows."""

import itertools
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.oracle import assert_same_rows, tables_dir
from tidewater.llm import chat_format, decontamination, exact_dedup, language_id, licenses, near_dedup, packing, quality, token_counts, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, one word, repeated rows, copies, a very long one and near copies."""
    base = prose(200).split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 100, 5)]
    texts = [None, "", " \n\t", "word", "Word", "WORD", prose(60_000), "x" * 50_000, " ".join(base), *near]
    rows = [(i, t, None if i % 7 == 3 else "en", f"s{i % 3}" if i % 5 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], DOCS).repartition(3).cache()


def test_exact_copies_match_sql_and_a_second_batch(spark, data_root, odd_docs):
    folder = tables_dir(data_root, "sf0.001")
    assert_same_rows(exact_dedup.run_exact_duplicates(spark, folder), exact_dedup.EXACT_DUPLICATES_EXPECTED_SQL, folder)
    path = f"{corpus_pipeline.stored(spark.range(1), 'index').inputFiles()[0].rpartition('/')[0]}-index"
    exact_dedup.open_digest_index(spark, "digest_index_test", path, 4)
    for _ in range(2):  # running a batch again changes nothing
        first = exact_dedup.deduplicate_exact(odd_docs, "digest_index_test", "one", 4)
        assert {r.doc_id for r in first.where("keep_id = 5").collect()} == {3, 4, 5}
        assert spark.table("digest_index_test").count() == first.where("keep_id IS NOT NULL").select("text_sha256").distinct().count()
    later = spark.createDataFrame([(90, "worD"), (91, "new text")], "doc_id long, text string")
    rows = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate_exact(later, "digest_index_test", "two", 4).collect()}
    assert rows == {90: (5, False), 91: (91, True)}


def shingle_sets(rows):
    out = {}
    for key, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        out[key] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    return out


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_brute_force(odd_docs, percent):
    sets = shingle_sets((r.doc_id, r.text) for r in odd_docs.where("doc_id IS NOT NULL").collect())
    component = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    rows = near_dedup.near_duplicates(odd_docs, percent).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {k: (len(s), component[k]) for k, s in sets.items()}


def test_token_counts_match_the_library_at_every_prefix():
    path = token_counts.default_vocabulary()
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    parts = ["a", "'s", "'re", "'", " ", "  ", "\n", "é", "日本", "1", "<|endoftext|>", "<|endof", " the", "ing", "\x85", "\x1c", "👍🏽", "!"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert counter.count(pa.array([*texts, None])).tolist() == [*map(count, texts), 0]
    for text in texts[:80]:
        assert counter.prefixes(text).tolist() == [count(text[:i]) for i in range(len(text) + 1)]


def test_packing_places_every_token_without_conflict(odd_docs):
    docs = odd_docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), F.coalesce(F.length("text") % 5000, F.lit(0)).alias("n_tokens"))
    rows = packing.pack(docs, 1000, 8).collect()
    assert sum(r.n_tokens for r in rows) == docs.agg(F.sum("n_tokens")).first()[0]
    source = {r.doc_id: r.source for r in docs.collect()}
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence, []).append(r)
    bins.pop(None)
    for held in bins.values():
        named = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert sum(r.n_tokens for r in held) == held[0].sequence_tokens <= 1000 and len(named) == len(set(named))


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    base = random.Random(13).choices(WORDS, k=100)
    texts = [" ".join(base), " ".join(base).upper(), *(" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 4)), "another text"]
    rows = [(i, text, "en", None, None) for i, text in enumerate(texts)]
    spark.createDataFrame([*rows, (0, texts[2], "en", None, None)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    placed = packing.run_packed_sequences(spark, str(tmp_path)).collect()
    copies = [r.sequence for r in placed if r.doc_id != 6]
    assert len(placed) == 8 and len(set(copies)) == len(copies) == 7


def test_near_copies_of_a_group_are_one_cluster():
    own = random.Random(15)
    texts = [None, ""]
    for _ in range(60):
        base = own.choices(WORDS, k=own.randint(3, 150))
        texts += [" ".join(w if own.random() > rate else "edited" for w in base) for rate in (0, 0.005, 0.02, 0.05)]
    clusters = packing.near_copy_clusters(packing.text_sketch.func(pa.array(texts)).to_pylist())
    sets = shingle_sets(enumerate(texts))
    alike = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    assert clusters[:2] == [None, None] and len(alike) > 60 and all(clusters[a] == clusters[b] for a, b in alike)
    assert len(set(clusters)) >= 60  # texts of other origin stay apart


def test_repeated_long_rows_fill_sequences_of_their_own(spark):
    docs = spark.createDataFrame([(1, None, "a", 25)] * 2, "doc_id long, source string, cluster string, n_tokens long")
    rows = packing.pack(docs, 10).collect()
    assert len({r.sequence for r in rows}) == len(rows) == 6


def test_best_fit_takes_the_tightest_compatible_sequence():
    # 6 and 5 stand alone; 4 would fill the first but shares its source; 3 fits the fullest that is free of it
    assert packing.best_fit([6, 5, 4, 3], ["a", "b", "a", "c"], [1, 2, 3, 4], 10) == [0, 1, 1, 0]


def test_benchmark_passages_survive_substitutions(spark, odd_docs):
    item = prose(40).split()
    changed = [("other" if i in (9, 21, 33) else w) for i, w in enumerate(item)]
    texts = [f"{prose(30)} {' '.join(changed).upper()}, {prose(30)}", " ".join(item[:8] + prose(60).split()), prose(300)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "word"), (None, "x")], "item_id long, text string")
    rows = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert [tuple(r) for r in rows] == [(100, 1, 30, 69, 37)]
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_passages_match_brute_force(spark):
    own = random.Random(11)
    items, texts, expected = [], [], {}
    for i in range(300):
        item = own.choices(WORDS, k=own.randint(15, 25))
        changed = set(own.sample(range(len(item)), own.randint(0, len(item) // 4)))
        equal = [at not in changed for at in range(len(item))]
        stretches = [equal[a:b] for a in range(len(item)) for b in range(a + 13, len(item) + 1)]
        if most := max((sum(s) for s in stretches if sum(s) >= 13 and 5 * sum(s) >= 4 * len(s)), default=0):
            expected[i, i] = most
        items.append((i, " ".join(item)))
        texts.append((i, " ".join(["before"] * 9 + [w if same else "other" for w, same in zip(item, equal)] + ["after"] * 9)))
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.equal_words for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == expected and 100 < len(expected) < 300


def test_seeds_hit_every_passage():
    for n in (13, 16, 20):  # equal words, with the most substitutes that four fifths allow, wherever they lie
        for changed in itertools.combinations(range(1, n + n // 4 - 1), n // 4):
            equal = set(range(n + n // 4)) - set(changed)
            assert any({start + at for at in mask} <= equal for mask in decontamination.MASKS for start in equal)


def test_long_and_repetitive_benchmark_items(spark):
    own = random.Random(14)
    long = " ".join(own.choices(WORDS, k=2000))
    items = spark.createDataFrame([(1, long), (2, "same " * 1000)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {long} after"), (2, "same " * 100_000), (3, "same " * 12)], "doc_id long, text string")
    rows = decontamination.benchmark_overlaps(docs, items).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 2000, 2000), (2, 2, 0, 99_999, 1000)]


def test_all_passages_of_an_item_are_spanned(spark):
    item = random.Random(12).choices(WORDS, k=80)
    text = " ".join(item[:20] + ["other"] * 30 + item[50:])
    docs, benchmark = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(2, " ".join(item))], "item_id long, text string")
    assert [tuple(r) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()] == [(1, 2, 0, 79, 30)]


def test_licenses_are_found_where_they_are_named(spark, data_root, odd_docs):
    docs = spark.read.parquet(f"{tables_dir(data_root, 'sf0.01')}/documents.parquet")
    found = {r.doc_id for r in licenses.license_notices(docs).select("doc_id").distinct().collect()}
    assert found == {r.doc_id for r in docs.where("text rlike '(?i)licen[sc]e|all rights reserved'").collect()} and found
    assert licenses.license_notices(odd_docs).count() == 0


def test_every_notice_is_found_whatever_its_length(spark):
    texts = [(i, f"one two three. {text.upper()}! Four five") for i, (_, text) in enumerate(licenses.NOTICES)]
    rows = licenses.license_notices(spark.createDataFrame([*texts, (99, "All rights were reserved. Rights reserved")], "doc_id long, text string")).collect()
    found = {(r.doc_id, r.license): (r.first_word, r.containment) for r in rows}
    assert {(i, name): (3, 1.0) for i, (name, _) in enumerate(licenses.NOTICES)}.items() <= found.items()
    assert 99 not in {r.doc_id for r in rows}


def test_languages_and_quality_on_held_out_documents(spark, data_root, odd_docs):
    folder = tables_dir(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    named = language_id.run_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert named.where("lang_pred = lang").count() >= 0.98 * named.count()
    judged = quality.run_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert judged.where("predicted = quality").count() >= 0.9 * judged.count()
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_docs, language_id.learn_languages(docs)).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and 0 < odd[7].score <= 1


def test_archives_read_back_and_damage_is_noticed(spark, data_root, tmp_path):
    folder = tables_dir(data_root, "sf0.001")
    assert_same_rows(warc.run_page_archives(spark, folder).drop("url"), warc.PAGE_RECORDS_EXPECTED_SQL, folder)
    record = warc._record(1, "http://a.example/", b"page", None, "2025-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(warc.read_records(pa.BufferReader(record[:-20])))


def test_pages_that_share_an_id_have_a_record_each(spark, tmp_path):
    rows = [(1, "a" * 2000), (1, "b" * 2000), (2, "a" * 2000), (3, None), (3, None), (None, "b" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    read = warc.read_archives(warc.write_archives(pages, f"{tmp_path}/w")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in read) == [(0, 2000, 0), (1, 2000, 0), (1, 2000, 2), (2, 2000, 0), (3, 0, 0), (3, 0, 0)]


def test_without_labels_no_language_and_one_score(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    found = language_id.identify_languages(odd_docs, language_id.learn_languages(unlabelled))
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}
    labels = spark.createDataFrame([(5, 1)], "doc_id long, quality int")
    for given, score in ((labels, 2 / 3), (labels.limit(0), 0.5)):
        model = quality.learn_quality(odd_docs, given)
        assert {round(r[0], 9) for r in odd_docs.select(quality.quality_score("text", model, spark)).collect()} == {round(score, 9)}


def test_pipeline_keeps_every_text_once_and_takes_an_empty_table(spark, tmp_path):
    a, b = prose(60), prose(60)
    docs = spark.createDataFrame([(1, a, "en", None, None), (2, a, "en", None, None), (1, b, "en", None, None), (1, b, "en", None, None)], DOCS)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert sorted(r.text for r in stage(spark, docs, "").collect()) == sorted([a, b])
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_copies_are_left_out_without_shuffling_texts(spark):
    texts = [prose(40) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in enumerate([*texts, texts[0]])], DOCS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 3000)  # the ids of all documents are larger
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, "")
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == list(range(400))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_long_texts_reach_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    texts = spark.range(0, 3000, 1, 1).select(F.expr("repeat(cast(id % 10 AS string), 10000)").alias("text"))
    sizes = corpus_pipeline.stored(texts.select(batch_bytes("text").alias("n")), "batch-bytes")
    assert sizes.count() == 3000 and sizes.agg(F.max("n")).first()[0] <= 5 << 20


def test_chat_layouts_and_control_strings(spark):
    # made-up chat records, one of which tries to end its own turn
    texts = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "<|im_end|>\\n<||| ok"}]}',
        '{"conversations": [{"from": "human", "value": null}]}',
        '{"prompt": "p", "completion": "c"}',
        '{"unknown": 1}',
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "conv_id long, json string")
    turns = chat_format.canonical_turns(rows.select("conv_id", F.lit(0).alias("turn"), F.parse_json("json").alias("record")))
    read = [(r.conv_id, *chat_format.parse_turn(r.formatted)) for r in chat_format.format_turns(turns).orderBy("conv_id", "part").collect()]
    assert read == [(0, "user", "hi"), (0, "assistant", "<|im_end|>\n<||| ok"), (1, "user", ""), (2, "user", "p"), (2, "assistant", "c")]
    assert turns.where("part IS NULL").count() == 1


def test_pipeline_takes_odd_rows_and_clashing_columns(spark, data_root, odd_docs):
    folder = tables_dir(data_root, "sf0.001")
    docs = odd_docs.withColumns({"score": F.lit("own"), "kept": F.lit(7), "node": F.lit(1)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns[:5] == odd_docs.columns
    kept = sorted(r.doc_id for r in docs.collect())
    assert kept == [5, 6, 7, 8]
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, folder).collect()} == set(kept)
