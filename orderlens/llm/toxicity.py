"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so the words are labelled first. A word is
described by itself and by its first 4, 5 and 6 bytes, which covers inflected
forms. In a sample of labelled documents, a feature that occurs in toxic
documents far more often than chance gets evidence. In each toxic document
the words with nearly the most evidence are its toxic words; all others, and
all words of clean documents, are not.

The field tags chains of words. A run of words without a known feature is one
position. Forward and backward sums give each position's probability of being
toxic and the document's probability of holding a toxic position at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import LOWER_ASCII, SpanHashes, mix, text_chunks, word_bounds
from orderlens.sources.tables import read_table

PREFIXES = (4, 5, 6)
#: Labelled documents that the model is fitted on, at most, chosen by a hash of their ids.
MAX_FITTED = 20_000
#: Log-likelihood ratio that a feature needs; by chance, one in ten million features has it.
MIN_EVIDENCE = 28.0
REJECT_FROM = 0.7
RUN = -1


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: SpanHashes) -> np.ndarray:
    """One row of feature hashes per word. A word shorter than a prefix has the whole word there."""
    hashes.load(data)
    rows = [hashes.of(starts, ends)]
    for k, size in enumerate(PREFIXES, 1):
        rows.append(mix(hashes.of(starts, np.minimum(starts + size, ends)) + np.uint64(k)))
    return np.stack(rows, 1)


def _feature_counts(docs: DataFrame) -> DataFrame:
    """Toxic and clean documents per feature."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SpanHashes()
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
            for row, data, offsets in text_chunks(batch["text"]):
                starts, ends, first = word_bounds(data := LOWER_ASCII[data], offsets)
                features = word_features(data, starts, ends, hashes)
                for label in (True, False):
                    own = [np.unique(features[a:b]) for a, b, t in zip(first, first[1:], toxic[row:]) if t == label]
                    found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_counts=True)
                    columns = found.view(np.int64), n * label, n * (not label)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["feature", "toxic", "clean"])

    rows = docs.mapInArrow(counted, "feature long, toxic long, clean long")
    return rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, the weights of the chain, and the toxic share of documents without a toxic word."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = -4.0
    run_bias: float = -8.0
    stay: float = 0.0
    unexplained: float = 0.0

    def __post_init__(self) -> None:
        self.slots = np.zeros(1 << 16, bool)
        self.slots[self.features & np.uint64(0xFFFF)] = True

    def chains(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text with a known feature: its row, byte bounds of each position and the positions' feature numbers.

        A run of other words has the bounds (-1, -1) and no feature; absent features are -1.
        """
        hashes = SpanHashes()
        for row, data, offsets in text_chunks(texts):
            starts, ends, first = word_bounds(data := LOWER_ASCII[data], offsets)
            found = word_features(data, starts, ends, hashes)
            words = np.flatnonzero(self.slots[found & np.uint64(0xFFFF)].any(1))
            place = np.searchsorted(self.features, found[words])
            place[place == len(self.features)] = 0
            if len(words):
                place[self.features[place] != found[words]] = -1
            known = (place >= 0).any(1)
            words, place = words[known], place[known]
            texts_of = np.searchsorted(first, words, "right") - 1
            for text in np.unique(texts_of):
                own = np.arange(*np.searchsorted(texts_of, [text, text + 1]))
                gaps = np.diff(np.r_[first[text] - 1, words[own], first[text + 1]]) > 1
                at = np.arange(len(own)) + np.cumsum(gaps)[:-1]
                size = len(own) + int(gaps.sum())
                bounds = np.full((size, 2), RUN)
                bounds[at, 0], bounds[at, 1] = starts[words[own]] - offsets[text], ends[words[own]] - offsets[text]
                features = np.full((size, place.shape[1]), -1)
                features[at] = place[own]
                yield row + int(text), bounds, features

    def emissions(self, bounds: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Log weight of the toxic tag at each position; the other tag weighs 0."""
        weights = np.r_[self.weights, 0.0][features].sum(1)
        return np.where(bounds[:, 0] == RUN, self.run_bias, self.bias + weights)

    def marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Probability of the toxic tag at each position, of two in a row after each, and of any at all."""
        n, stay = len(emissions), math.exp(self.stay)
        toxic = np.exp(np.clip(emissions, -50, 50)).tolist()
        forward, log_sum = [(1.0, toxic[0])], 0.0
        for e in toxic[1:]:
            a, b = forward[-1]
            log_sum += math.log(a + b)
            a, b = a / (a + b), b / (a + b)
            forward.append((a + b, (a + b * stay) * e))
        back = [(1.0, 1.0)]
        for e in toxic[:0:-1]:
            a, b = back[-1]
            a, b = a + b * e, a + b * e * stay
            back.append((a / (a + b), b / (a + b)))
        back.reverse()
        log_sum += math.log(sum(forward[-1]))
        tag = [f[1] * g[1] / (f[0] * g[0] + f[1] * g[1]) for f, g in zip(forward, back)]
        both = []
        for i in range(n - 1):
            (a, b), (c, d), e = forward[i], back[i + 1], toxic[i + 1]
            both.append(b * e * stay * d / (a * (c + e * d) + b * (c + e * stay * d)))
        return np.array(tag), np.array(both), -math.expm1(-log_sum)

    def fit(self, chains: list[tuple[np.ndarray, np.ndarray, np.ndarray]], passes: int = 30, prior: float = 0.02) -> None:
        """Raise the likelihood of tagged chains (bounds, features, tags) by adaptive gradient steps."""
        squares = np.full(len(self.weights) + 4, 1e-8)
        for _ in range(passes):
            slope = np.zeros(len(self.weights) + 4)
            for bounds, features, tags in chains:
                tag, both, _ = self.marginals(self.emissions(bounds, features))
                miss, run = tags - tag, bounds[:, 0] == RUN
                np.add.at(slope, np.where(features < 0, len(self.weights), features), miss[:, None])
                slope[-3:] += miss[~run].sum(), miss[run].sum(), (tags[1:] * tags[:-1]).sum() - both.sum()
            slope[: len(self.weights)] -= prior * self.weights
            squares += slope**2
            step = slope / np.sqrt(squares)
            self.weights = self.weights + step[: len(self.weights)]
            self.bias, self.run_bias, self.stay = np.array([self.bias, self.run_bias, self.stay]) + step[-3:]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Document scores, and the toxic words of each text as character offsets with their probabilities."""
        scores, spans = np.full(len(texts), self.unexplained), [[] for _ in range(len(texts))]
        for row, bounds, features in self.chains(texts):
            tag, _, any_toxic = self.marginals(self.emissions(bounds, features))
            scores[row] = 1 - (1 - self.unexplained) * (1 - any_toxic)
            if len(hits := np.flatnonzero((tag >= 0.5) & (bounds[:, 0] != RUN))):
                data = np.frombuffer(texts[row].as_py().encode(), np.uint8)
                begun = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                spans[row] = [{"start": begun[a], "end": begun[b], "probability": p} for (a, b), p in zip(bounds[hits], tag[hits])]
        return scores, spans


def _evidence(share: float) -> Column:
    """Log-likelihood ratio of a feature's toxic share against the share of all documents; 0 if not above it."""
    toxic, clean = F.col("toxic"), F.col("clean")
    n = toxic + clean
    ratio = toxic * F.ln(toxic / (n * share)) + F.when(clean > 0, clean * F.ln(clean / (n * (1 - share)))).otherwise(0.0)
    return F.when(toxic > n * share, 2 * ratio).otherwise(0.0)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on labelled documents, which must be a bounded sample.

    Equal texts count once, as toxic if any label says so. Without toxic and clean documents the model scores
    every text with the toxic share that the sample has, or 0 if it is empty.
    """
    rows = labelled.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(label_col).cast("boolean").alias("toxic"))
    rows = rows.filter("toxic IS NOT NULL").groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    try:
        size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        n_toxic, n_clean = size.get(True, 0), size.get(False, 0)
        share = n_toxic / max(1, n_toxic + n_clean)
        if share in (0, 1):
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), unexplained=share)
        # The bounded sample bounds the features that enough of its documents speak for.
        counts = _feature_counts(rows).filter(F.col("toxic") >= 3).select("feature", _evidence(share).alias("evidence"))
        found = sorted((r["feature"] % 2**64, r["evidence"]) for r in counts.filter(F.col("evidence") >= MIN_EVIDENCE).collect())
        features, evidence = (np.array([r[i] for r in found], kind) for i, kind in enumerate((np.uint64, float)))
        model = ToxicityModel(features, np.zeros(len(features)))
        evidence = np.r_[evidence, 0.0]

        def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                toxic = batch["toxic"].to_pylist()
                found = [(toxic[row], b.ravel().tolist(), f.ravel().tolist()) for row, b, f in model.chains(batch["text"])]
                columns = list(zip(*found)) or [[], [], []]
                kinds = pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["toxic", "bounds", "features"])

        chains, explained = [], 0
        for row in rows.mapInArrow(chained, "toxic boolean, bounds array<long>, features array<long>").toLocalIterator():
            bounds = np.array(row["bounds"]).reshape(-1, 2)
            features = np.array(row["features"]).reshape(len(bounds), -1)
            best = evidence[features].max(1)
            chains.append((bounds, features, (best >= 0.5 * best.max()) * float(row["toxic"])))
            explained += row["toxic"]
        model.fit(chains)
        model.unexplained = (n_toxic - explained) / (n_toxic + n_clean - len(chains) + 1)
        return model
    finally:
        rows.unpersist()


def toxicity_column(model: ToxicityModel, text: str = "text"):
    """A column with ``score`` (0 to 1) and ``spans`` (start, end, probability) of each text. Null and empty texts have no spans."""
    kind = "score double, spans array<struct<start: int, end: int, probability: double>>"

    @F.arrow_udf(kind)
    def scored(texts: pa.Array) -> pa.Array:
        scores, spans = model.score(texts)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, pa.list_(span))], ["score", "spans"])

    return scored(F.col(text).cast("string"))


def held_out(id_col: str = "doc_id"):
    """Documents that are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``MAX_FITTED`` labelled documents outside the held-out third."""
    chosen = labels.filter(~held_out()).filter("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_FITTED)
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("__id"), F.col("toxic").alias("__toxic")))
    return fit_toxicity(docs.join(chosen, docs["doc_id"] == chosen["__id"]).select("text", "__toxic"), label_col="__toxic")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and toxic spans of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_tables(docs, read_table(spark, tables_dir, "labels"))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity_column(model).alias("found"))
    predicted = (F.col("found.score") >= REJECT_FROM).cast("int")
    return found.select("doc_id", "held_out", "found.score", predicted.alias("predicted"), "found.spans")
