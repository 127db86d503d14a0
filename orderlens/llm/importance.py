"""Importance resampling: draws documents in proportion to how much they resemble a target corpus.

Words and word n-grams are hashed to buckets. A bucket's gain is the logarithm
of its smoothed share in the target over its share in all documents, and a
document's weight is the sum of the gains of its features. Weights with Gumbel
noise on top, taken from the largest, are a draw without replacement in
proportion to the exponential of the weights.

A text is split by a table of 256 bytes: it lower-cases A-Z and blanks
every ASCII character but digits and letters, and what lies between blanks is
a word. The CRC-32 of an n-gram continues that of the n-gram one word shorter.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_row_number
from orderlens.runtime import cut_lineage
from orderlens.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1
SEED = 2024
PERCENT = 10
LEAST_WORDS = 20
#: A gain is the logarithm times this, rounded down, so that sums are exact.
SCALE = 1000

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
WORD_BYTES = bytes(b if b in _KEPT else 0x20 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def feature_hashes(found: list[bytes], longest: int = LONGEST) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by one space."""
    hashes = [*map(zlib.crc32, found)]
    yield from hashes
    following = [b" " + word for word in found] if longest > 1 else []
    for n in range(1, longest):
        hashes = [*map(zlib.crc32, following[n:], hashes)]
        yield from hashes


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts per bucket. Each task sends at most one row per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch[0].cast(pa.binary()):
                counts.update(h % buckets for h in feature_hashes(words(text.as_py() or b""), longest))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])

    counts = texts.select(F.col(text_col).cast("string")).mapInArrow(counted, "bucket int, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log-ratio of each bucket's share in the target to its share in the corpus, with one added to each count."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(target.tolist(), corpus.tolist())
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for t, s in pairs], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST) -> DataFrame:
    """``n_words``, ``n_features`` and ``weight`` of every row, with its id; all zero for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            out = []
            for text in batch["text"].cast(pa.binary()):
                found = words(text.as_py() or b"")
                hashes = np.fromiter(feature_hashes(found, longest), np.int64)
                out.append((len(found), len(hashes), int(gains[hashes % len(gains)].sum())))
            columns = [pa.array(column, pa.int64()) for column in zip(*out)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_words", "n_features", "weight"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(weighed, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def gumbel_noise(id_col: str, seed: int = SEED) -> F.Column:
    """Scaled Gumbel noise that depends on the seed and the id alone, so a repeated run draws the same rows."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.ln(-F.ln((h + 0.5) / 2.0**32)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Every row's id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the drawn rows: of those with at least ``least_words``
    words, the given percent with the highest scores, rounded down, ties to
    the smaller id. All others have none. Rows that share an id get
    the same noise and are drawn each on its own. An empty target gives every
    feature the weight of its rarity.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    scored = importance_weights(docs, gains, id_col, text_col, longest)
    scored = cut_lineage(scored.withColumn("score", F.col("weight") + gumbel_noise(id_col, seed)))
    long_enough = F.col("n_words") >= least_words
    drawn = scored.agg(F.count_if(long_enough)).first()[0] * percent // 100
    order = [F.when(long_enough, 0).otherwise(1).asc(), F.desc("score"), F.asc_nulls_last(id_col)]
    ranked = global_row_number(scored, order, out="rank").drop("_rows_total")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def run_importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their weight towards the benchmark's texts, and the tenth that is drawn."""
    found = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
