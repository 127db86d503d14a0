"""Texts that are known licences, found by digests of their normal form.

Case, punctuation, copyright lines and spelling variants do not change what a
licence says, so they are normalised before a digest is taken. A digest is
compared for the whole text of a document, and for each of its lines, since
short licence notices stand on a line of their own. Spark expressions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.licence_digests import LICENCE_DIGESTS
from orderlens.llm.licence_texts import LICENCE_TEXTS
from orderlens.sources.tables import read_table

#: Spellings that count as the same, after case and punctuation are gone.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicense": "sub license",
    "sublicence": "sub license",
    "noncommercial": "non commercial",
    "percent": "per cent",
    "owner": "holder",
    "owners": "holders",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "authorised": "authorized",
    "http": "https",
}
#: A "(c)" counts if a year or the word follows: licences also number their clauses with letters.
COPYRIGHT_LINE = r"(?m)^[^\p{L}©\n]*(copyright\b(?! (holder|owner|notice))|©|\(c\)(?=\W*(\d{4}|copyright\b))).*$"


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case, with one space between words and no punctuation; copyright lines are empty."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    padded = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    same = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SPELLINGS.items(), padded)
    return F.filter(F.transform(F.split(same, "\n"), lambda line: F.btrim(line)), lambda line: line != "")


def digests(text: Column) -> Column:
    """SHA-256 of the whole normal form, then of each of its lines. A text without words has none."""
    all_of = lambda lines: F.array_union(F.array(F.sha2(F.array_join(lines, " "), 256)), F.transform(lines, lambda l: F.sha2(l, 256)))
    return F.element_at(F.transform(F.array(normal_lines(text)), lambda lines: F.when(F.size(lines) > 0, all_of(lines))), 1)


def known_licences(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of the given texts; by default of common notices and full licence texts."""
    rows = spark.createDataFrame(list((LICENCE_TEXTS if texts is None else texts).items()), "licence string, text string")
    rows = rows.select("licence", F.get(digests(F.col("text")), F.lit(0)).alias("digest"))
    if texts is None:
        full = [(licence, digest) for licence, found in LICENCE_DIGESTS.items() for digest in found]
        rows = rows.union(spark.createDataFrame(full, "licence string, digest string"))
    return rows.groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are or state a known licence.

    ``licence`` names the licence that the whole text is, or is null;
    ``notices`` lists the licences that single lines of a longer text are, by
    name. Null and empty texts are no licence. Rows that share an id are
    reported together.
    """
    found = docs.select(F.col(id_col).alias("id"), F.posexplode(digests(F.col(text_col).cast("string"))).alias("line", "digest"))
    whole = F.col("line") == 0
    return found.join(known, "digest").groupBy("id").agg(
        F.min(F.when(whole, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~whole, F.col("licence")))).alias("notices"),
    ).withColumnRenamed("id", id_col)


def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices among the documents."""
    # The list of licences is fixed and small, so it goes to every task and no document digest is shuffled.
    return find_licences(read_table(spark, tables_dir, "documents"), F.broadcast(known_licences(spark)))
