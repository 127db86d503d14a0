"""Removes long byte strings that occur more than once in a corpus.

Every byte inside a string of ``LENGTH`` bytes that also starts anywhere else
is removed; strings never cross documents.

The corpus is parsed into phrases. The trigger of a string is the smallest
rolling hash among its leading positions, so it depends on the string alone
and every string has one. Neighbouring strings with the same trigger form a
phrase. Repetitive text repeats whole phrases, so most of the work is done on
the dictionary of distinct phrases:

1. A phrase whose trigger text occurs once in the corpus holds no repeat.
2. A phrase that occurs twice consists of repeats only.
3. Where different phrases share a trigger text, as at the edges of a copied
   passage, one occurrence of each is looked at more closely: first at blocks
   of neighbouring strings by the bytes that all strings of a block share,
   then string by string in the blocks whose shared bytes repeat.

Order among strings matters only where they are equal over their whole
length, so equal strings are brought together by hash instead of by sorting
all suffixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_arrays import SpanHashes, text_chunks
from orderlens.runtime import work_path
from orderlens.sources.tables import read_table

LENGTH = 200
#: Bytes from a trigger on that every string with this trigger contains.
TRIGGER_TEXT = 64
GRAM = 16
#: Neighbouring strings per block, counted from the trigger.
BLOCK = 32
#: Bytes of text worked on at a time: the arrays made for them stay in the processor's cache.
CHUNK = 1 << 16
PLACE = np.uint64((1 << 28) - 1)


def triggers(data: np.ndarray, hashes: SpanHashes, length: int) -> np.ndarray:
    """For every string start the place of its trigger, the first smallest hash of ``GRAM`` bytes."""
    n, width = len(data) - length + 1, length - TRIGGER_TEXT + 1
    at = np.arange(len(data) - GRAM + 1)
    least = (hashes.of(slice(len(at)), slice(GRAM, None)) & ~PLACE) | (at.view(np.uint64) & PLACE)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    return at[:n] + ((least - at[:n].view(np.uint64)) & PLACE).view(np.int64)


def parse(data: np.ndarray, offsets: np.ndarray, hashes: SpanHashes, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last string start, trigger place, trigger text hash and whole hash of every phrase."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    hashes.load(data)
    trigger = triggers(data, hashes, length)
    new = np.r_[True, trigger[1:] != trigger[:-1], True]
    # A phrase also ends with its text, behind the last start that leaves room for a whole string.
    new[offsets[offsets < len(new)]] = True
    new[np.maximum(offsets[1:] - length + 1, 0)] = True
    bounds = np.flatnonzero(new)
    first, last = bounds[:-1], bounds[1:] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    valid = first + length <= offsets[text + 1]
    text, first, last = text[valid], first[valid], last[valid]
    place = trigger[first]
    return text, first, last, place, hashes.of(place, place + TRIGGER_TEXT), hashes.of(first, last + length)


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SpanHashes()
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"], CHUNK):
                text, first, last, place, trigger, phrase = parse(data, offsets, hashes, length)
                places = [(at - offsets[text]).astype(np.int32) for at in (first, last, place)]
                columns = map(pa.array, [trigger.view(np.int64), phrase.view(np.int64), *places])
                yield pa.RecordBatch.from_arrays([*columns, batch["key"].take(pa.array(row + text))], names)

    names = ["trigger", "phrase", "first", "last", "place", "key"]
    return texts.mapInArrow(parsed, "trigger long, phrase long, first int, last int, place int, key long")


def _listed(ranges: pa.Array) -> tuple[np.ndarray, ...]:
    """For every range in a column of lists the row that it stands in, and its fields."""
    rows = np.repeat(np.arange(len(ranges)), pc.fill_null(pc.list_value_length(ranges), 0))
    return rows, *(field.to_numpy().astype(np.int64) for field in ranges.flatten().flatten())


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from ``low`` to ``high`` of every row, each with its row."""
    n = high - low + 1
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) + (low - np.cumsum(n) + n)[row]


def _blocks(first: np.ndarray, last: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrase, first and last start of each block, bounds of bytes to compare, and whether they hold all of the block's strings.

    Each block has the bytes that its strings share, which must repeat if any
    string does. A full block also has all bytes of its strings, which repeat
    only if every string does.
    """
    phrase, number = _spread((place - last) // BLOCK, (place - first) // BLOCK)
    near = place[phrase] - BLOCK * number
    far = near - BLOCK + 1
    first, last = first[phrase], last[phrase]
    full = (far >= first) & (near <= last)
    shared = phrase, np.maximum(first, far), np.minimum(last, near), near, far + length, np.zeros_like(near)
    whole = phrase, far, near, far, near + length, np.ones_like(near)
    return tuple(np.r_[some, every[full]] for some, every in zip(shared, whole))


def _strings(first: np.ndarray, last: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    block, at = _spread(first, last)
    return block, at, at, at, at + length, np.ones_like(at)


def _repeated(keyed: DataFrame, text_col: str, ranges: DataFrame, cut: Callable[..., tuple[np.ndarray, ...]], length: int) -> DataFrame:
    """Pieces that ``cut`` makes of the given ranges and whose bytes occur at least twice among them.

    ``kind`` is 0 for pieces of which only shared bytes were compared, 2 for
    one of each group of equal whole pieces and 1 for the others.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SpanHashes()
        for batch in batches:
            batch = batch.filter(batch["__ranges"].is_valid())
            for row, data, offsets in text_chunks(batch[text_col], CHUNK):
                hashes.load(data)
                text, *bounds = _listed(batch["__ranges"].slice(row, len(offsets) - 1))
                piece, first, last, start, end, whole = cut(*bounds, length)
                text = text[piece]
                pieces = hashes.of(start + offsets[text], end + offsets[text]).view(np.int64)
                columns = [pa.array(pieces), *(pa.array(x.astype(np.int32)) for x in (first, last, whole))]
                yield pa.RecordBatch.from_arrays([*columns, batch["__key"].take(pa.array(row + text))], ["bytes", "first", "last", "whole", "key"])

    listed = ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last", "place")).alias("__ranges")).withColumnRenamed("key", "__key")
    rows = keyed.join(listed, "__key", "left").mapInArrow(hashed, "bytes long, first int, last int, whole int, key long")
    at = F.xxhash64("key", "first", "last")
    twice = rows.groupBy("bytes").agg(F.count("*").alias("n"), F.min(at).alias("leader")).filter("n > 1").select("bytes", "leader")
    leads = F.when(at == F.col("leader"), 2).otherwise(1)
    return rows.join(twice, "bytes").withColumn("kind", F.when(F.col("whole") == 1, leads).otherwise(0))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_starts(keyed: DataFrame, text_col: str, length: int = LENGTH) -> DataFrame:
    """``__key`` and ``__ranges`` (first, last) of the places where repeated strings start, for texts with a ``__key``.

    The texts are shuffled once, by key, for all steps that read them again, a
    later join of the caller by ``__key`` included. For that all of them take
    the same columns, so ``keyed`` should have few others.
    """
    phrases = _phrases(keyed.select(F.col("__key").alias("key"), F.col(text_col).alias("text")), length)
    seen = phrases.groupBy("trigger").agg(F.count("*").alias("n"), (F.min("phrase") != F.max("phrase")).alias("mixed"))
    shared = _stored(phrases.join(seen.filter("n > 1").select("trigger", "mixed"), "trigger"), "phrases")
    mixed = shared.filter("mixed")
    at = [F.first(c).alias(c) for c in ("key", "first", "last", "place")]
    distinct = _stored(mixed.groupBy("phrase").agg(F.count("*").alias("n"), *at), "dictionary")
    whole = mixed.join(distinct.filter("n > 1").select("phrase"), "phrase", "left_semi")
    blocks = _repeated(keyed, text_col, distinct, _blocks, length)
    # Both uses of the blocks take the same columns, so that Spark finds the blocks once.
    blocks = blocks.groupBy("key", "first", "last").agg(F.max("kind").alias("kind"))
    strings = _repeated(keyed, text_col, blocks.filter("kind != 1").withColumn("place", F.lit(0)), _strings, length)
    found = [rows.select("key", "first", "last") for rows in (shared.filter("NOT mixed"), whole, blocks.filter("kind > 0"), strings)]
    found = reduce(DataFrame.unionByName, found)
    return found.groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("first", "last")).alias("__ranges"))


def _cutter(as_text: bool, length: int) -> Callable[..., Column]:
    """Makes a column of what is outside repeated strings, as bytes or as the whole characters in them, and the number of gaps."""
    kind = (T.StringType(), pa.string()) if as_text else (T.BinaryType(), pa.binary())

    @F.arrow_udf(T.StructType().add("kept", kind[0]).add("n_spans", T.IntegerType()))
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, spans = [], [np.empty(0, np.int64)]
        for row, data, offsets in text_chunks(texts, CHUNK):
            text, first, last = _listed(ranges.slice(row, len(offsets) - 1))
            opened, closed = (np.bincount(at + offsets[text], minlength=len(data) + 1) for at in (first, last + length))
            gone = np.cumsum(opened - closed)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            starts = offsets[:-1][np.diff(offsets) > 0]
            begins[starts] = gone[starts]
            spans.append(np.diff(np.searchsorted(np.flatnonzero(begins), offsets)))
            rest, ends = data[~gone].tobytes(), np.r_[0, np.cumsum(~gone)][offsets].tolist()
            kept += [rest[start:end] for start, end in zip(ends, ends[1:])]
        if as_text:
            kept = [rest.decode("utf-8", errors="ignore") for rest in kept]
        return pa.StructArray.from_arrays([pa.array(kept, kind[1]), pa.array(np.concatenate(spans).astype(np.int32))], ["kept", "n_spans"])

    return cut


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, as_text: bool = False
) -> DataFrame:
    """Adds ``kept``, the remaining bytes of each text, and ``n_spans``, the number of removed runs.

    Null and empty texts keep no bytes. Repeated rows are repeats of each
    other. A cut may fall inside a character; with ``as_text``, ``kept`` is text
    and such characters go too.
    """
    if length < TRIGGER_TEXT:
        raise ValueError(f"repeated strings must have at least {TRIGGER_TEXT} bytes")
    text = F.col(text_col)
    keyed = docs.withColumn("__key", F.xxhash64(id_col, F.coalesce(text, F.lit(""))))
    cut = keyed.join(repeated_starts(keyed, text_col, length), "__key", "left").withColumn("__cut", _cutter(as_text, length)(text_col, "__ranges"))
    return cut.withColumns({"kept": F.col("__cut.kept"), "n_spans": F.col("__cut.n_spans")}).drop("__key", "__ranges", "__cut")


def run_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of the bytes that stay."""
    docs = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.col("n_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
