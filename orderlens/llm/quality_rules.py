"""Quality rules for documents, in Spark expressions only.

Rules on a single text (too few words, too much repetition) come first. The
others look across documents: a line that many different documents of one
host share is boilerplate. Each distinct text of a host counts once, so a
document is not rejected for having copies. Boilerplate lines are removed from
the text, and a document that loses most of its text with them is rejected too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A line is boilerplate if more than this number of a host's distinct texts hold it, whatever the size of the host.
MAX_LINE_DOCS = 20
#: Share of a text's characters that must be left without its boilerplate lines.
MIN_LEFT = 0.3


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(windows: Column) -> Column:
    """Words covered by windows that occur at least twice, given the hash of the window at each word."""

    def of_sorted(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
        repeated = F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        add = lambda seen, at: F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), add, lambda seen: seen["n"])

    return _with(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), of_sorted)


def _word_counts(words: Column) -> Column:
    n = F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words))
    at = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    none = (n <= WINDOW) | (F.size(F.array_distinct(windows)) == n - WINDOW + 1)
    chars = F.char_length(F.array_join(words, ""))
    return F.struct(n.alias("words"), chars.alias("chars"), F.when(none, 0).otherwise(_covered(windows)).alias("repeated"))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def text_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds what the rules on single texts count, and ``base_failed``. A null text has no words and fails.

    ``word_chars``: characters in words; ``n_symbols``; ``n_dup_lines``: lines
    with a word that equal an earlier line; ``n_repeat_words``: words inside
    five-word windows that occur at least twice in the text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.split(F.btrim(text, F.lit(SPACES)), SPACE_RUN)
    counted = docs.withColumn("__words", _with(words, _word_counts)).withColumn(
        "__lines", _with(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    )
    n_words, repeated = F.col("__words.words").cast("long"), F.col("__words.repeated").cast("long")
    return counted.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.col("__words.chars").cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": F.col("__lines").cast("long"),
            "n_repeat_words": repeated,
            "base_failed": (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words),
        }
    ).drop("__words", "__lines")


def _line_hash(line: Column) -> Column:
    """Lines are compared in lower case without the spaces around them."""
    return F.xxhash64(F.lit("line"), F.lower(F.btrim(line, F.lit(SPACES))))


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``host_text`` (a hash of host and text) and the hashes of the text's boilerplate lines, where there are any.

    A null host is a host of its own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    host = F.xxhash64(F.lit("host"), host_col)
    lines = F.array_distinct(F.transform(_lines(text), _line_hash))
    texts = docs.select(_host_text(host_col, text_col), host.alias("host"), lines.alias("lines"))
    texts = texts.groupBy("host_text", "host").agg(F.any_value("lines").alias("lines"))
    held = texts.select("host_text", "host", F.explode("lines").alias("line"))
    shared = held.groupBy("host", "line").agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") > MAX_LINE_DOCS).select("host", "line")
    return held.join(shared, ["host", "line"]).groupBy("host_text").agg(F.collect_list("line").alias("shared_lines"))


def _host_text(host_col: str, text_col: str) -> Column:
    return F.xxhash64(host_col, F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("host_text")


def quality(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The id, counts and verdict ``kept`` of every row, and its text without the boilerplate lines of its host.

    ``boilerplate`` is the share of characters, in lines with a word, that were
    removed. A text without boilerplate lines is returned as it was.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"), _host_text(host_col, text_col))
    rows = text_rules(rows).join(boilerplate_lines(docs, host_col, text_col), "host_text", "left")
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("shared_lines", _line_hash(line)))
    cleaned = F.when(F.col("shared_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    chars = lambda text: F.aggregate(_lines(text), F.lit(0).cast("long"), lambda n, line: n + F.char_length(line))
    removed = F.when(F.col("shared_lines").isNull(), 0.0).otherwise(1 - chars(F.col("cleaned_text")) / chars(F.col("text")))
    rows = rows.withColumn("cleaned_text", cleaned).withColumn("boilerplate", removed)
    return rows.drop("host_text", "shared_lines", "text").withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate") <= 1 - MIN_LEFT))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; a document's host is its source."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality(read_table(spark, tables_dir, "documents")).select("doc_id", *counts, "base_failed", "kept", "boilerplate")
