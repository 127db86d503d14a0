"""Importance resampling against a plain computation. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from orderlens.llm.importance import feature_hashes, resample, words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text, longest):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def test_chained_hashes_are_those_of_the_joined_words():
    text = "The É-cat's 2nd\x00hat, THE hat"
    assert sorted(feature_hashes(words(text.encode()), 3)) == sorted(zlib.crc32(f.encode()) for f in plain_features(text, 3)[1])


def test_draw_equals_plain_computation(spark):
    draw = random.Random(3)
    vocabulary = ["river", "Stone", "ÉTÉ", "lamp", "42", "moss", "tide"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 9))) for _ in range(300)]
    docs = [*enumerate([*texts, None, "", "lamp, lamp " * 30_000, texts[0]])]
    target, buckets, longest, least, percent = ["moss tide moss", "tide 42", None], 50, 2, 3, 15

    def counts(some):
        out = np.zeros(buckets, int)
        for text in some:
            np.add.at(out, [zlib.crc32(f.encode()) % buckets for f in plain_features(text, longest)[1]], 1)
        return out

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((t[i] + 1) * (s.sum() + buckets) / ((s[i] + 1) * (t.sum() + buckets)))) for i in range(buckets)]
    expected = {}
    for doc, text in docs:
        n, features = plain_features(text, longest)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in features)
        expected[doc] = [n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((doc for doc in expected if expected[doc][0] >= least), key=lambda doc: (-expected[doc][3], doc))
    for rank, doc in enumerate(order[: len(order) * percent // 100], 1):
        expected[doc][4] = rank

    rows = spark.createDataFrame([(doc, text, doc, "x") for doc, text in docs], "doc_id long, text string, weight long, rank string")
    against = spark.createDataFrame([(text,) for text in target], "text string")
    found = resample(rows, against, percent=percent, least_words=least, longest=longest, buckets=buckets)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected


def test_empty_tables_and_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    nothing = rows.limit(0)
    assert resample(nothing, rows).count() == 0
    found = resample(rows, nothing, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert len({r.score for r in found if r.doc_id == 1}) == 1
