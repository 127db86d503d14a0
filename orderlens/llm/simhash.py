"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the XXH64 hashes
of a text's word shingles. Texts whose fingerprints differ in few bits are
near copies. Equal fingerprints are merged first. The 64 bits are then cut
into twice as many pieces as bits may differ, so that two close fingerprints
agree on at least half of the pieces: each fingerprint gets one row per
choice of half the pieces, close pairs meet in a join on those bits, and the
join keeps a pair only if its Hamming distance is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.text_arrays import release_memory
from orderlens.runtime import cut_lineage
from orderlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    ones, n = np.zeros(64, np.uint64), 0
    while len(part := np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 65536)), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
        n += len(part)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())], ["id", "fingerprint"])
            release_memory()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, "id long, fingerprint long")


def _block_masks(max_bits: int) -> list[int]:
    pieces = 2 * max_bits
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    whole = [sum(some) for some in combinations(masks, pieces - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of ids whose distinct fingerprints differ in 1 to ``max_bits`` bits, each pair once.

    A pair that agrees on several choices of pieces is kept only at the first.
    """
    if max_bits < 1:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    masks = F.array(*(F.lit(m) for m in _block_masks(max_bits)))
    blocks = prints.select("id", "fingerprint", F.posexplode(masks).alias("piece", "mask")).select(
        "id", "fingerprint", "piece", F.expr("fingerprint & mask").alias("block")
    )
    a, b = blocks.alias("a"), blocks.alias("b")
    differ = F.expr("a.fingerprint ^ b.fingerprint")
    first = F.array_position(F.transform(masks, lambda m: m.bitwiseAND(differ)), F.lit(0).cast("long"))
    near = F.expr("a.piece = b.piece AND a.block = b.block AND a.fingerprint < b.fingerprint")
    close = F.bit_count(differ) <= max_bits
    return a.join(b, near & close & (first == F.col("a.piece") + 1)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every row.

    The component is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Texts without words have fingerprint zero and
    link like any other. A row without an id gets a fingerprint and the
    component of its equals, or null if no row with an id is in it. Rows that
    share an id are one node.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    merged = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    found = connected_components(close_pairs(merged.filter("id IS NOT NULL"), max_bits), "a", "b")
    found = merged.join(found, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return prints.join(found, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The documents with the smallest id of each group of near copies, in all their columns.

    Of rows that share an id one stays. Rows without an id all stay.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    surplus = found.filter("id > component").select(F.col("id").alias("__id")).distinct()
    kept = docs.join(surplus, F.col(id_col) == F.col("__id"), "left_anti")
    nameless = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return kept.withColumn("__nameless", nameless).dropDuplicates([id_col, "__nameless"]).drop("__nameless")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its group of near copies."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))
