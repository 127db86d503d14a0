"""Benchmark passages in documents against a comparison of all stretches. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from orderlens.llm.decontaminate import MIN_EQUAL, MIN_WORDS, contaminated

DOCS, ITEMS = "doc_id long, text string, n_chars long", "item_id long, text string"


def shares_a_stretch(text, item) -> int:
    """Most equal words of a stretch that is long enough; 0 if too few agree."""
    ours, theirs = ((t or "").lower().split() for t in (text, item))
    size = min(MIN_WORDS, len(theirs))
    best = max(
        (sum(a == b for a, b in zip(ours[i : i + size], theirs[j : j + size])) for i in range(len(ours) - size + 1) for j in range(len(theirs) - size + 1)),
        default=0,
    )
    return best if size and best >= MIN_EQUAL * size else 0


@pytest.mark.parametrize("replaced", [0, 1])
def test_items_of_every_length(spark, replaced):
    """Items of 1 to 20 words, whole and with one word replaced at every place."""
    draw = random.Random(replaced)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=7))
    items = [(n, " ".join(word() for _ in range(n))) for n in range(1, 21)]
    docs = []
    for n, item in items:
        for place in range(n) if replaced else [0]:
            some = item.split()
            if replaced:
                some[place] = word()
            docs.append((len(docs), " ".join([*(word() for _ in range(9)), *some, *(word() for _ in range(9))]).upper(), n))
    docs += [(1000, None, 0), (1001, "", 0), (1002, items[4][1], 5), (1002, items[4][1], 5)]
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([*items, (98, None), (99, " \n")], ITEMS))
    expected = {(doc, item): best for doc, text, _ in docs for item, theirs in items if (best := shares_a_stretch(text, theirs))}
    rows = found.collect()
    assert {(r.doc_id, r.item_id): r.equal_words for r in rows} == expected and len(rows) == len(expected)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", 5)], DOCS), spark.createDataFrame([(1, "a b c")], ITEMS)
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in contaminated(docs, items).collect()] == [(1, 1, 0, 3)]
