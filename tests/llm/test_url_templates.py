"""URL templates on deep, long and missing paths. All urls are made up for the tests."""

from __future__ import annotations

from orderlens.llm.url_templates import Rule, judge_urls

SCHEMA = "page_id long, url string, host string"


def test_labels_differ_deep_in_the_path(spark):
    deep = "http://deep.com/a/b/c/d/e"
    blocked = [f"{deep}/ads/{i}" for i in range(40)]
    clean = [f"{deep}/news/{i}" for i in range(40)]
    rules = [Rule("deep.com", "/a/b/c/d/e/ads/1", True)]
    found = judge_urls(spark.createDataFrame([(i, u, "mine") for i, u in enumerate(blocked + clean)], SCHEMA), rules).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(40))
    assert {r.template for r in found} == {"/a/b/c/d/e/ads/*", "/a/b/c/d/e/news/**"}


def test_a_very_deep_path_and_missing_urls(spark):
    urls = ["http://trap.com" + "/again" * 3000, "http://trap.com/de/1", None, "", "no url", "http://trap.com", "http://trap.com/de/1"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], SCHEMA)
    found = {r.page_id: r for r in judge_urls(pages, [Rule("com", "/de/", True)]).collect()}
    assert {i: found[i].verdict for i in found} == {0: "allow", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
    assert found[0].template == "/again/**"
    assert judge_urls(pages.limit(0), []).count() == 0
