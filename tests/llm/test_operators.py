"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import language_model, licences, quality_rules, repeated_text, simhash, toxicity, url_templates
from orderlens.llm.byte_bpe import decode, encode, load_bpe
from orderlens.llm.components import connected_components
from orderlens.llm.decontaminate import contaminated
from orderlens.llm.token_lengths import context_limits, length_histogram, length_quantile

SCHEMA = "doc_id long, text string, source string, label string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdfgst") for _ in range(rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    texts = [base, base, near, words(2, 200) + " " + base[:600], "", None, "  \n ", "é ß " * 80, "x" * 500, words(3, 40)]
    return spark.createDataFrame([(i, t, "a", "extra") for i, t in enumerate(texts)], SCHEMA).cache()


def test_bpe_round_trip_and_offsets(spark, docs):
    bpe = load_bpe(os.environ["TOKENIZER_DIR"])
    found = encode(docs, bpe)
    got = {r.doc_id: r.text for r in decode(found, bpe).collect()}
    assert got == {r.doc_id: r.text or "" for r in docs.collect()}
    [row] = encode(docs.filter("doc_id = 9"), bpe).collect()
    assert row.token_starts[0] == 0 and row.token_starts == sorted(row.token_starts)
    assert bpe.encode(["<|endoftext|>"])[0].tolist() != [50256]


def test_repeated_text_equals_brute_force(docs):
    rows, length = docs.collect(), repeated_text.LENGTH
    texts = [(r.text or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            seen[t[p : p + length]] = seen.get(t[p : p + length], 0) + 1
    expected = {}
    for r, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = True
        expected[r.doc_id] = bytes(b for b, g in zip(t, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.without_repeats(docs).collect()} == expected


def test_repeated_text_shuffles_the_texts_once(spark, docs):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_text.without_repeats(docs.select("doc_id", "text"))
        found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = found._jdf.queryExecution().executedPlan().executedPlan().toString()
    sent = re.findall(r"Exchange hashpartitioning\(__key#.*\n.*Project (\[.*\btext#.*)", plan)
    # Spark sends rows once for several joins only if all of them take the same columns.
    assert len({re.sub(r"#\d+L?", "", columns) for columns in sent}) == 1


def test_phrases_are_cut_into_blocks_all_at_once():
    length = 200
    phrases = np.array([[0, 0, 0], [5, 140, 141], [300, 331, 331], [400, 500, 520], [700, 763, 763]])
    phrase, first, last, start, end, whole = repeated_text._blocks(*phrases.T, length)
    for i, (low, high, _) in enumerate(phrases):
        blocks = (phrase == i) & (whole == 0)
        covered = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[blocks], last[blocks])])
        assert sorted(covered) == list(range(low, high + 1))
    shared = whole == 0
    assert (start[shared] >= last[shared]).all() and (end[shared] <= first[shared] + length).all()
    assert (start[~shared] == first[~shared]).all() and (end[~shared] == last[~shared] + length).all()
    assert {*zip(first[~shared], last[~shared])} <= {*zip(first[shared], last[shared])} and (~shared).any()


def test_repeated_text_counts_each_removed_run(spark):
    # Made up for the test: neighbouring rows that go whole, and runs at the start, inside and at the end of a text.
    copied = words(5, 60)[:250]
    texts = [copied, copied, copied + words(6, 9), words(7, 9) + copied + words(8, 9) + copied, "", None, words(9, 9)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (bytes(r.kept).decode(), r.n_spans) for r in repeated_text.without_repeats(rows).collect()}
    kept = [(t or "").replace(copied, "") for t in texts]
    assert got == {i: (k, (t or "").count(copied)) for i, (t, k) in enumerate(zip(texts, kept))}


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()
    prints = {r.doc_id: simhash.fingerprint((r.text or "").encode()) % 2**64 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.id: r.component for r in simhash.near_duplicates(docs).collect()} == group
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())


def test_components_of_a_chain(spark):
    links = spark.range(30).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in connected_components(links, "a", "b").collect()} == {(i, 0) for i in range(1, 31)}


def test_contamination_tolerates_changed_words(spark, docs):
    item = words(7, 30)
    leak = item.split()[5:25]
    leak[8] = "other"
    rows = [(1, words(8, 50) + " " + " ".join(leak) + " " + words(9, 50), "a", ""), (2, words(10, 80), "a", ""), (3, None, "a", "")]
    items = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(spark.createDataFrame(rows, SCHEMA), items).collect()] == [(1, 5)]


def test_toxicity_on_unseen_documents(spark):
    bad = ["foo", "bar", "vilest", "vileness"]
    text = lambda i: words(i, 30) + (f" {bad[i % 4]} " if i % 5 == 0 else " ") + words(i + 5000, 30)
    rows = [(i, text(i), i % 5 == 0) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "id long, text string, toxic boolean"))
    new = spark.createDataFrame([(i, text(i)) for i in range(1000, 1040)] + [(1, None), (2, "")], "id long, text string")
    found = {r.id: r.found for r in new.select("id", toxicity.toxicity_column(model).alias("found")).collect()}
    assert {i for i, f in found.items() if f.score >= toxicity.REJECT_FROM} == set(range(1000, 1040, 5))
    [span] = found[1000].spans
    assert text(1000)[span.start : span.end] == "foo"


def test_quality_counts_and_boilerplate(spark):
    line = "this line stands on every page of the host"
    rows = [(i, line + "\n" + words(i, 30 if i % 2 else 2), "h", "") for i in range(60)] + [(100, None, "h", ""), (101, "a b c d e a b c d e", None, "")]
    found = {r.doc_id: r for r in quality_rules.quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].kept and not found[0].kept and not found[0].base_failed
    assert (found[100].n_words, found[100].base_failed) == (0, True)
    assert (found[101].n_words, found[101].n_repeat_words) == (10, 10)


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    line = " ".join(["this long line stands on some pages of the host"] * 3)
    rows = [(i, (line if i < 30 else "") + "\nown words " + str(i), "h", "") for i in range(4000)]
    shares = quality_rules.quality(spark.createDataFrame(rows, SCHEMA)).filter("boilerplate > 0")
    assert {r.doc_id for r in shares.collect()} == set(range(30))


def test_boilerplate_lines_are_removed_from_the_text(spark):
    rows = [(i, f"Own  line {i}\n\n  Share this PAGE \nlast {i}", "h", "") for i in range(30)] + [(50, "share this page\n", "other", ""), (51, None, "h", "")]
    found = {r.doc_id: r for r in quality_rules.quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[7].cleaned_text == "Own  line 7\n\nlast 7"
    assert found[7].boilerplate == pytest.approx(18 / 35)
    assert (found[50].cleaned_text, found[51].cleaned_text) == ("share this page\n", None)


def test_full_licence_texts(spark):
    mine = licences.known_licences(spark)
    folder = "/usr/share/common-licenses"
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    if not all(os.path.exists(f"{folder}/{name}") for name in names):
        pytest.skip("needs the licence texts of a Debian system")
    texts = [open(f"{folder}/{name}", encoding="utf-8").read() for name in names]
    flat = [re.sub(r"(?<=\S)\n[ \t]*(?=\S)", " ", text) for text in texts]
    found = licences.find_licences(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts + flat)], SCHEMA), mine)
    assert {r.doc_id: r.licence for r in found.collect()} == dict(enumerate([*names.values()] * 2))


def test_licences(spark):
    mit = licences.LICENCE_TEXTS["MIT"]
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,"), "", ""), (2, "text\nReleased under the MIT Licence", "", ""), (3, None, "", ""), (4, "mit", "", ""), (5, " (c) 2020 A B\n" + mit, "", "")]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA), licences.known_licences(spark)).collect()
    assert {r.doc_id: (r.licence, r.notices) for r in found} == {1: ("MIT", []), 2: (None, ["MIT notice"]), 5: ("MIT", [])}


def test_url_rules_and_templates(spark):
    urls = [f"http://A.example.net/en/{i}" for i in range(9)] + [f"http://b.org/ads/{i}" for i in range(9)] + [None, "no url", "http://net"]
    rules = [url_templates.Rule("net", "/", True), url_templates.Rule("example.net", "/en/", False), url_templates.Rule("b.org", "/ads/1", True)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.net", "/en/0", "example.net/en/", "allow")
    assert (found[10].rule, found[10].verdict) == ("b.org/ads/1", "block")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (18, 19, 20)] == [("", "", None), ("", "", None), ("net", "", None)]


def test_blocked_section_does_not_block_its_siblings(spark):
    sections = [f"http://many.com/s{i}/{j}" for i in range(60) for j in range(3)] + [f"http://many.com/de/{j}" for j in range(6)]
    small = [f"http://small.com/{s}" for s in ("es/1", "fr/2", "fr/3", *(f"de/{j}" for j in range(8)))]
    ids = [f"http://ads.com/x/{i}" for i in range(100, 300)]
    rules = [url_templates.Rule("com", "/de/", True), url_templates.Rule("ads.com", "/x/1", True)]
    pages = spark.createDataFrame(list(enumerate(sections + small + ids)), "page_id long, url string")
    found = url_templates.judge_urls(pages, rules).collect()
    assert {r.path for r in found if r.host != "ads.com" and r.verdict == "block"} == {f"/de/{j}" for j in range(8)}
    assert {(r.template, r.verdict) for r in found if r.host == "ads.com"} == {("/x/*", "block")}


def test_context_limits(docs):
    bpe = load_bpe(os.environ["TOKENIZER_DIR"])
    lengths = [len(ids) for ids in bpe.encode([r.text for r in docs.collect()])]
    limits = context_limits(length_histogram(docs, bpe))
    for r in limits.collect():
        assert r.docs_within == sum(n <= r.context_limit for n in lengths)
        assert r.tokens_truncated == sum(min(n, r.context_limit) for n in lengths)
    assert length_quantile(limits, 0.5).first()[0] == sorted(lengths)[4]


def test_language_model_beats_word_frequencies(spark):
    rng = random.Random(3)
    text = lambda: " ".join(f"{a} {a}{a}" for a in rng.choices("abcdefgh", k=40))
    rows = [(i, text(), i < 80) for i in range(100)] + [(200, None, False)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()
    new = [r for r in found if 80 <= r.doc_id < 100]
    assert sum(r.score for r in new) > 0.75 * sum(r.base_score for r in new)
    assert {(r.n_tokens, r.n_known) for r in found if r.doc_id == 200} == {(1, 1)}


def test_language_model_blocks_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100)
    rows = spark.createDataFrame([(i, "one two three " * 10, True) for i in range(20)], "doc_id long, text string, learn boolean")
    assert language_model.n_blocks(rows, 8) == 28
    assert {r.n_tokens for r in language_model.score_texts(rows, F.col("learn")).collect()} == {31}
    chunks = pa.chunked_array([["a b"], ["c", None]])
    assert language_model.one_array(chunks).to_pylist() == ["a b", "c", None]


def test_empty_tables(docs):
    none, bpe = docs.limit(0), load_bpe(os.environ["TOKENIZER_DIR"])
    results = [encode(none, bpe), repeated_text.without_repeats(none), simhash.near_duplicates(none), quality_rules.quality(none)]
    results += [context_limits(length_histogram(none, bpe)), language_model.score_texts(none.withColumn("learn", F.lit(True)), F.col("learn"))]
    assert [r.count() for r in results] == [0] * len(results)
