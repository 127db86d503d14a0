"""Prepares the documents table for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and
the folder of stored tables. Its result is written as Parquet and read again
for the next stage, so a lost executor never repeats earlier stages. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.byte_bpe import encode, load_bpe
from orderlens.llm.decontaminate import contaminated
from orderlens.llm.repeated_text import without_repeats
from orderlens.llm.simhash import drop_near_duplicates
from orderlens.llm.toxicity import REJECT_FROM, fit_on_tables, toxicity_column
from orderlens.runtime import work_path
from orderlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = fit_on_tables(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_column(model)["score"] < REJECT_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without long passages that occur more than once. Characters that a cut splits go too."""
    # The other columns travel as one value, so none of them can clash with those of the operator.
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    cut = without_repeats(docs.select("doc_id", "text", others.alias("row")), as_text=True)
    text = F.when(F.col("n_spans") == 0, F.col("text")).otherwise(F.col("kept"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the character at which each token starts."""
    return encode(docs, load_bpe())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("repeated_text", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
