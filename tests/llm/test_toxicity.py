"""The toxicity field against all taggings of short chains, and the choice of features. All texts are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from orderlens.llm import toxicity


def test_marginals_equal_those_of_all_taggings():
    model = toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    model.stay = 0.7
    for scores in (np.array([0.3]), np.array([1.5, -2.0, 0.4, 0.1])):
        weight = {}
        for tags in product((0, 1), repeat=len(scores)):
            same = sum(a == b == 1 for a, b in zip(tags, tags[1:]))
            weight[tags] = np.exp(sum(s for s, t in zip(scores, tags) if t) + model.stay * same)
        total = sum(weight.values())
        tag, _, any_toxic = model.marginals(scores)
        expected = [sum(w for tags, w in weight.items() if tags[i]) / total for i in range(len(scores))]
        assert tag == pytest.approx(expected) and any_toxic == pytest.approx(1 - weight[(0,) * len(scores)] / total)


def test_many_rare_features_do_not_push_out_a_frequent_one(spark):
    """Each toxic text has words of its own besides the one that tells; equal texts with both labels are toxic."""
    rows = [(f"own{i} word{i} vilest thing{i}" if i % 2 else f"fine{i} day{i}", i % 2 == 1) for i in range(400)]
    rows += [("", None), (None, False), ("own1 word1 vilest thing1", False)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic boolean"))
    texts = spark.createDataFrame([(1, "some vilest remark"), (2, "some fine remark"), (3, None), (4, "")], "id long, text string")
    found = {r.id: r.found.score for r in texts.select("id", toxicity.toxicity_column(model).alias("found")).collect()}
    assert found[1] >= toxicity.REJECT_FROM > max(found[2], found[3], found[4])


def test_no_labels(spark):
    none = spark.createDataFrame([], "text string, toxic boolean")
    assert toxicity.fit_toxicity(none).unexplained == 0
