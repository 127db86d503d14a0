"""URL filter: explicit rules first, then path templates learned per host.

A template is a path in which variable segments are wildcards. The templates
of a host form a tree that is built level by level. Where a page shares its
segment with only a small share of its branch, as with ids and dates, the
segments are variable and become one wildcard, except those whose labels
differ from the others'. Elsewhere every segment is a section of its own. A
branch whose pages are all blocked, all allowed or all without a label is not
divided further. A template is rejected if the
smoothed share of blocked pages among its labelled pages is high. Pages that
an explicit rule judges are the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.runtime import cut_lineage
from orderlens.sources.tables import read_table

ANY = "*"
#: Segments are variable if a page's own segment holds, on average, at most this share of the branch's pages.
VARIABLE_SHARE = 0.05
#: Chance, for all segments of a branch together, of taking labels for different that are alike.
ERROR = 0.01
#: Labelled pages that the prior counts for, and its blocked share.
PRIOR_PAGES, PRIOR_SHARE = 4.0, 0.5
REJECT_FROM = 0.8


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("net", "/", True),
    Rule("example.net", "/en/", False),
    Rule("example.com", "/de/", True),
    Rule("org", "/fr/", False),
]


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path`` without query and fragment. Both are empty without a ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url_col), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def matching_rule(rules: list[Rule]) -> Column:
    """``rule`` and ``block`` of the longest rule that fits ``host`` and ``path``; null if none does."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        fits = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        cases.append(F.when(fits & F.startswith("path", F.lit(rule.path)), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.block).alias("block"))))
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule: string, block: boolean>")


def _surprise(found: Column, pages: Column, all_found: Column, all_pages: Column) -> Column:
    """Minus the log of a bound on the chance to find so many or few among a segment's pages, if they are like all pages."""
    term = lambda x, all_x: F.when(x > 0, x * F.log(x / pages * all_pages / all_x)).otherwise(0.0)
    return term(found, all_found) + term(pages - found, all_pages - all_found)


def path_templates(pages: DataFrame) -> DataFrame:
    """Adds ``template`` to rows of ``host``, ``path`` and ``block`` (null if not labelled).

    Each level joins the pages with the segments that stay apart there. The
    pages are stored after each level. The tree is as deep as labels differ
    within a branch; what follows in a path is one tail.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = pages.withColumns({"__segments": segments, "template": F.lit(""), "__open": F.lit(True)})
    level = 0
    while not (going_on := rows.filter(F.col("__open") & (F.size("__segments") > level))).isEmpty():
        labelled, blocked, segment = F.count("block"), F.count_if("block"), F.get("__segments", F.lit(level))
        branches = going_on.groupBy("host", "template", segment.alias("__segment")).agg(F.count("*").alias("pages"), labelled.alias("n"), blocked.alias("b"))
        squares = F.sum(F.col("pages").cast("double") * F.col("pages"))
        parents = branches.groupBy("host", "template").agg(
            F.count("*").alias("size"), F.sum("pages").alias("all_pages"), F.sum("n").alias("all_n"), F.sum("b").alias("all_b"), squares.alias("squares")
        )
        one_kind = F.greatest(F.col("all_b"), F.col("all_n") - F.col("all_b"), F.col("all_pages") - F.col("all_n")) == F.col("all_pages")
        mixed = parents.filter(~one_kind)
        variable = F.col("squares") <= VARIABLE_SHARE * F.col("all_pages") * F.col("all_pages")
        surprise = lambda found, all_found: _surprise(found, F.col("pages"), all_found, F.col("all_pages"))
        most = F.greatest(surprise(F.col("b"), F.col("all_b")), surprise(F.col("n") - F.col("b"), F.col("all_n") - F.col("all_b")))
        apart = branches.join(mixed, ["host", "template"]).filter(~variable | (most > F.log(F.col("size") / ERROR)))
        rows = rows.withColumn("__segment", F.when(F.col("__open"), segment))
        rows = rows.join(mixed.select("host", "template", F.lit(True).alias("__mixed")), ["host", "template"], "left")
        rows = rows.join(apart.select("host", "template", "__segment", F.lit(True).alias("__apart")), ["host", "template", "__segment"], "left")
        still_open = F.col("__segment").isNotNull() & F.col("__mixed").isNotNull()
        tail = F.when(F.col("__segment").isNull(), "").when(F.col("__mixed").isNull(), f"/{ANY}{ANY}")
        shown = tail.when(F.col("__apart"), F.concat(F.lit("/"), "__segment")).otherwise(f"/{ANY}")
        rows = rows.withColumns({"template": F.concat("template", shown), "__open": still_open}).drop("__mixed", "__apart", "__segment")
        rows = cut_lineage(rows)
        level += 1
    return rows.drop("__segments", "__open")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, rule, verdict, template and the template's blocked share (``purity``) for every page.

    Pages without a rule are blocked if their template's purity is at least
    ``REJECT_FROM``; a template without labelled pages has the prior share and
    is allowed. Null urls have an empty host and path.
    """
    pages = with_host_and_path(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    pages = pages.withColumn("found", matching_rule(rules)).select("id", "host", "path", "found.rule", "found.block")
    pages = path_templates(pages)
    labelled = pages.groupBy("host", "template").agg(F.count("block").alias("n"), F.count_if("block").alias("b"))
    purity = (F.col("b") + PRIOR_PAGES * PRIOR_SHARE) / (F.col("n") + PRIOR_PAGES)
    judged = pages.join(labelled.select("host", "template", purity.alias("purity")), ["host", "template"])
    verdict = F.when(F.coalesce("block", F.col("purity") >= REJECT_FROM), "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every stored page's url."""
    return judge_urls(read_table(spark, tables_dir, "pages"), RULES)
