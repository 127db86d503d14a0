"""Training documents that contain passages of a benchmark, found by spaced seeds.

A spaced seed is a fixed mask over consecutive words that ignores some of
them, so it also hits where a word was replaced. Hashes of the masked words
are joined between documents and benchmark items. Around each hit the words
are then compared one by one: a document is contaminated if a stretch of
``MIN_WORDS`` words, or a whole shorter item, agrees in at least
``MIN_EQUAL`` of its words.

Items too short for the masks are cut into one piece more than words may
differ, so one piece always agrees: up to 4 words the whole item, up to 7
words two halves. Documents look for such pieces only if there are such items.

Document hashes pass a bit table of the benchmark's hashes before the join.
The table has a fixed size; a large benchmark fills it and lets more hashes
through, but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import BASE, SpanHashes, mix, text_chunks, word_bounds
from orderlens.sources.tables import read_table

#: Words that a mask looks at (1) and ignores (0).
MASKS = ["11011011", "1110111", "111111"]
#: Items of fewer words are found by pieces of up to ``LONGEST_PIECE`` words.
PIECES_BELOW, LONGEST_PIECE = 8, 4
MIN_WORDS = 13
MIN_EQUAL = 0.8
#: Bits of the table, as a power of two.
TABLE_BITS = 22
PAD = 0


def seeds(words: np.ndarray, mask: str, number: int) -> np.ndarray:
    """Hash of the masked words that start at each word, as long as the mask fits."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, number + 1, np.uint64)
    for i, shown in enumerate(mask):
        if shown == "1":
            out = out * np.uint64(BASE) + words[i : i + n]
    return mix(out)


def _seed_rows(texts: DataFrame, table: np.ndarray | None, reach: int, pieces: list[int]) -> DataFrame:
    """``id``, ``seed``, ``at`` and the ``reach`` words on both sides of each seed, for seeds whose bit is set in the table.

    ``piece`` is the length of a seed that is one of ``pieces`` words in a row, and 0 for the spaced seeds.
    """
    masks = [(0, number, mask) for number, mask in enumerate(MASKS)]
    masks += [(n, len(MASKS) + n, "1" * n) for n in pieces]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SpanHashes()
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                starts, ends, first = word_bounds(data, offsets)
                words = hashes.load(data).of(starts, ends)
                padded = np.r_[np.zeros(reach, np.uint64), words, np.zeros(reach, np.uint64)]
                for piece, number, mask in masks:
                    found = seeds(words, mask, number)
                    at = np.arange(len(found))
                    if table is not None:
                        slot = found >> np.uint64(64 - TABLE_BITS)
                        at = np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    text = np.searchsorted(first, at, "right") - 1
                    inside = at + len(mask) <= first[text + 1]
                    at, text = at[inside], text[inside]
                    for i in range(0, len(at), 4096):
                        a, t = at[i : i + 4096], text[i : i + 4096]
                        place = a[:, None] + np.arange(2 * reach)
                        own = (place - reach >= first[t][:, None]) & (place - reach < first[t + 1][:, None])
                        near = np.where(own, padded[np.minimum(place, len(padded) - 1)], PAD).view(np.int64)
                        ids = batch["id"].take(pa.array(row + t))
                        lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), 2 * reach).cast(pa.list_(pa.int64()))
                        columns = ids, pa.array(found[a].view(np.int64)), pa.array(a - first[t]), lists, pa.array(np.full(len(a), piece, np.int32))
                        yield pa.RecordBatch.from_arrays(list(columns), ["id", "seed", "at", "near", "piece"])

    return texts.mapInArrow(hashed, "id long, seed long, at long, near array<long>, piece int")


def _is_piece() -> Column:
    """Whether a run of words is one of the pieces of its item: all of it, or a half."""
    n, half = F.col("item_words"), F.floor(F.col("item_words") / 2)
    whole = (n <= LONGEST_PIECE) & (F.col("piece") == n)
    first = (F.col("at") == 0) & (F.col("piece") == half)
    second = (F.col("at") == half) & (F.col("piece") == n - half)
    return whole | (n.between(LONGEST_PIECE + 1, PIECES_BELOW - 1) & (first | second))


def _bit_table(rows: DataFrame) -> np.ndarray:
    """One bit for every seed value's leading bits; at most 2**TABLE_BITS bits reach the driver, packed into long integers."""
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    bits = rows.select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - TABLE_BITS}) & 63 AS int))").alias("bit"))
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for at, packed in bits.groupBy("at").agg(F.bit_or("bit")).collect():
        table[at] = packed
    return table.view(np.uint8)


def _verify(pairs: DataFrame) -> DataFrame:
    """Pairs whose words around the seed agree well enough, with the first word and the equal words of the best stretch."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            flat = lambda name: batch[name].flatten().to_numpy().reshape(len(batch), -1)
            ours, theirs = flat("near"), flat("item_near")
            reach = ours.shape[1] // 2
            counted = np.cumsum(np.pad((ours == theirs) & (theirs != PAD), ((0, 0), (1, 0))), 1)
            long = np.minimum(MIN_WORDS, batch["item_words"].to_numpy())
            best, start = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for size in np.unique(long):
                own = long == size
                equal = counted[own, size:] - counted[own, :-size]
                best[own], start[own] = equal.max(1), equal.argmax(1)
            good = np.flatnonzero(best >= MIN_EQUAL * long)
            columns = batch["id"].take(pa.array(good)), batch["item_id"].take(pa.array(good)), pa.array((batch["at"].to_numpy() + start - reach)[good]), pa.array(best[good])
            yield pa.RecordBatch.from_arrays(list(columns), ["id", "item_id", "first_word", "equal_words"])

    return pairs.mapInArrow(verified, "id long, item_id long, first_word long, equal_words long")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Each document and benchmark item that share a passage, once, with the place and equal words of the best stretch.

    Words are compared in lower case. Null and empty texts match nothing.
    Rows that share an id are reported together.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.lower(F.col(item_text_col).cast("string")).alias("text"))
    n_words = F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")).cast("long")
    sizes = items.groupBy("id").agg(F.min(n_words).alias("item_words"))
    has_short = not sizes.filter(F.col("item_words").between(1, PIECES_BELOW - 1)).isEmpty()
    pieces = [*range(1, LONGEST_PIECE + 1)] if has_short else []
    known = _seed_rows(items, None, MIN_WORDS, pieces).join(sizes, "id").filter((F.col("piece") == 0) | _is_piece())
    known = known.select("seed", F.col("id").alias("item_id"), F.col("near").alias("item_near"), "item_words")
    hits = _seed_rows(texts, _bit_table(known), MIN_WORDS, pieces).join(known, "seed")
    best = F.max_by(F.struct("first_word", "equal_words"), F.struct("equal_words", -F.col("first_word")))
    found = _verify(hits).groupBy("id", "item_id").agg(best.alias("best"))
    return found.select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "best.first_word", "best.equal_words")


def run_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of the stored benchmark."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
