"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are counted by encoded length. Suffix sums over the histogram then
answer, for every length that occurs: how many documents are at least that
long, how many tokens remain if longer documents are cut there, and which
share of the documents fits. The histogram has one row per distinct length,
so its size follows the longest document and not the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.byte_bpe import ByteBpe, load_bpe, map_encoded
from orderlens.runtime import cut_lineage
from orderlens.sources.tables import read_table

#: Lengths whose suffix sums are made together; the sums of whole spans are added on top.
SPAN = 4096


def length_histogram(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_docs`` with that many tokens; null and empty texts have none.

    The histogram is stored, so its readers don't encode the texts again.
    """
    lengths = map_encoded(docs, bpe, lambda codec, ids: (len(ids),), "n_tokens long", id_col, text_col)
    return cut_lineage(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for each length of the histogram, taken as the context limit.

    ``docs_within`` and ``tokens_within`` count documents that fit whole;
    ``docs_cut`` are longer; ``tokens_truncated`` is what remains of all
    documents if each is cut at the limit; ``quantile`` is the share of
    documents that fit.
    """
    rows = histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN))
    docs, tokens = F.sum("n_docs"), F.sum(F.col("n_docs") * F.col("n_tokens"))
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("span").agg(docs.alias("d"), tokens.alias("t"))
    everything = Window.partitionBy()
    spans = spans.select(
        "span",
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    inside = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(docs.over(inside), F.lit(0))
    cut_tokens = F.coalesce(tokens.over(inside), F.lit(0))
    sums = rows.select("span", "n_tokens", "n_docs", cut.alias("cut"), cut_tokens.alias("cut_tokens")).join(spans, "span")
    docs_cut, tokens_cut = F.col("cut") + F.col("docs_after"), F.col("cut_tokens") + F.col("tokens_after")
    fits = F.col("all_docs") - docs_cut
    return sums.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        fits.alias("docs_within"),
        (F.col("all_tokens") - tokens_cut).alias("tokens_within"),
        docs_cut.alias("docs_cut"),
        (F.col("all_tokens") - tokens_cut + docs_cut * F.col("n_tokens")).alias("tokens_truncated"),
        (fits / F.col("all_docs")).alias("quantile"),
    )


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest context limit that holds at least ``share`` of the documents whole; one row, null if there are none."""
    return limits.filter(F.col("quantile") >= share).agg(F.min("context_limit").alias("context_limit"))


def run_context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact totals of the documents table for every context limit that occurs."""
    return context_limits(length_histogram(read_table(spark, tables_dir, "documents"), load_bpe()))
