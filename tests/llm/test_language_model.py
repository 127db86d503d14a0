"""The language model against counts made in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from orderlens.llm import language_model

SCHEMA = "doc_id long, text string, learn boolean, block string, words string"


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [""]


def test_counts_and_base_scores_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["One", "one", "É", "two two", "x" * 300, "three"], k=rng.randint(0, 30))) for _ in range(60)]
    texts += [None, "", " \n\t", "same text", "same text", "unheard of words", "very long " * 40_000]
    rows = [(i, t, None if i == 3 else i % 5 != 1, "mine", None) for i, t in enumerate(texts)]
    rows += [rows[-4], rows[0]]
    counts = Counter(t for row in rows if row[2] for t in tokens(row[1]))
    total, distinct = sum(counts.values()), len(counts)
    found = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect()
    assert sorted(r.doc_id for r in found) == sorted(row[0] for row in rows)
    for r in found:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert -math.inf < r.score < 0


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "a b", False, None, None), (2, None, None, None, None)], SCHEMA)
    found = {r.doc_id: r for r in language_model.score_texts(rows, F.col("learn")).collect()}
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in (1, 2)] == [(3, 0, 0), (1, 0, 0)]
    assert all(math.isfinite(r.score) for r in found.values())


def test_rare_words_are_contexts_too(spark):
    """Each of 2,000 words is always followed by a partner of its own, which only a context for every word can learn."""
    rng = random.Random(2)
    text = lambda: " ".join(f"left{i} right{i}" for i in rng.choices(range(2000), k=100))
    rows = [(i, text(), i < 300, None, None) for i in range(330)]
    found = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn")).filter("doc_id >= 300").collect()
    assert sum(r.score for r in found) > 0.75 * sum(r.base_score for r in found)


def test_probabilities_after_a_context_add_up_to_one():
    """All words that can follow, unseen ones as one word, over several shards."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)]
    learned = [" ".join(rng.choices(vocabulary, range(1, 13), k=50)) for _ in range(40)]
    other = [f"{a} {b}" for a in vocabulary for b in [*vocabulary, "new", ""]]
    learn = np.arange(len(learned) + len(other)) < len(learned)
    shards = 3
    sent = language_model._counted(0, pa.array(learned + other), learn, shards)
    by_shard = [sent.filter(pc.equal(sent["shard"], i)) for i in range(shards)]
    reports = pa.concat_tables([language_model._report(t["shard"], t, shards) for t in by_shard])
    sums = pa.concat_tables([language_model._sum_reports(None, reports.filter(pc.equal(reports["part"], i))) for i in range(shards)])
    for name in language_model.TOTALS:
        sums = sums.append_column(f"total_{name}", pa.array([pc.sum(sums[name]).as_py()] * len(sums)))
    mass, followers = Counter(), Counter()
    for i, t in enumerate(by_shard):
        [row] = language_model._answer(t["shard"], t, sums.filter(pc.equal(sums["shard"], i)), shards).to_pylist()
        for context, log in zip(t["contexts"][0].as_py(), row["logs"]):
            mass[context] += 10**log
            followers[context] += 1
    whole = [mass[c] for c, n in followers.items() if n == len(vocabulary) + 2]
    assert len(whole) == len(vocabulary) and whole == pytest.approx([1] * len(whole), abs=1e-5)
