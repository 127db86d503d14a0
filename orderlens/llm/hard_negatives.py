"""Hard-negative mining: for an anchor and a like-labelled row, the unlike rows that score just below it.

Vectors are laid along a Hilbert curve, so rows near each other in the file
are near each other in space, and stored as blocks of one label. Each block
keeps the smallest and largest value of every dimension. Interval arithmetic
on these bounds the inner product of an anchor with all rows of a block, and
an anchor reads only the blocks whose bounds meet one of its score windows.

Both searches work this way. The positives' window reaches from the score
that the anchor's own block guarantees upwards; each negatives' window is a
range of shares of the positive's score. Scores are sums of whole numbers and
exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.runtime import work_path
from orderlens.sources.tables import read_table

#: Vector components are multiplied by this and rounded down.
SCALE = 256
BLOCK_ROWS = 2048
POSITIVES, NEGATIVES = 5, 10
#: Percent of the positive's score within which a negative's score lies.
LOWEST, HIGHEST = 30, 90
#: Bits per dimension that place a vector on the curve.
CURVE_BITS = 2
#: Zone maps that anchors meet in one group.
ZONES_TOGETHER = 256

BLOCKS = "block long, label long, width int, low binary, high binary, ids binary, anchors binary, vectors binary"
PACKS = "home long, label long, width int, anchors binary, vectors binary, lows binary, highs binary"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place on the Hilbert curve of each row of cell numbers below ``2**bits``, as bytes that sort alike."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    planes = np.concatenate([x >> level & 1 for level in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def curve_places(v: np.ndarray) -> list[bytes]:
    """Hilbert keys by direction: cells are as wide as a vector's mean component, two on either side of zero."""
    v = v / np.maximum(np.abs(v).max(axis=1, keepdims=True), 1e-300)
    v /= np.maximum(np.sqrt(np.square(v).mean(axis=1, keepdims=True)), 1e-300)
    half = 1 << (CURVE_BITS - 1)
    return hilbert_keys(np.clip(np.floor(v) + half, 0, 2 * half - 1).astype(np.int64))


@F.arrow_udf(T.BinaryType())
def _curve_key(vectors: pa.Array) -> pa.Array:
    widths, out = pc.list_value_length(vectors).to_numpy(), np.empty(len(vectors), object)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        out[at] = curve_places(vectors.take(pa.array(at)).flatten().to_numpy().astype(float).reshape(len(at), width))
    return pa.array(out, pa.binary())


def _usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str, anchor: Column) -> DataFrame:
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("v"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite)
    one = rows.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
    return one.select("id", "row.*")


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, widths = batch["label"].to_numpy(), batch["width"].to_numpy()
        edges = np.flatnonzero((np.diff(labels) != 0) | (np.diff(widths) != 0)) + 1
        blocks = []
        for start, end in zip(np.r_[0, edges], np.r_[edges, len(batch)]):
            for at in range(start, end, BLOCK_ROWS):
                part = batch.slice(at, min(BLOCK_ROWS, end - at))
                part = part.take(pc.sort_indices(part["id"]))
                v = part["v"].flatten().to_numpy().astype(float).reshape(len(part), -1)
                v = np.floor(SCALE * v)
                ids, anchors = part["id"].to_numpy(), np.flatnonzero(part["anchor"].to_numpy(zero_copy_only=False))
                data = [v.min(axis=0), v.max(axis=0), ids, anchors, v]
                blocks.append((int(ids[0]), int(labels[at]), v.shape[1], *(x.tobytes() for x in data)))
        yield from _as_batch(blocks, BLOCKS)


def _as_batch(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as one batch, if there are any."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, kinds[t]) for x, t in zip(zip(*rows), types)], names)


def _numbers(batch: pa.RecordBatch, row: int, column: str, width: int = 0, kind: type = np.float64) -> np.ndarray:
    found = np.frombuffer(batch[column][row].as_py(), kind)
    return found.reshape(-1, width) if width else found


def _packs(positives: int):
    """The anchors of a block, with the score from which a row may be among their first positives.

    That is the score of the last positive that the block itself offers.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                width = batch["width"][row].as_py()
                v, at = _numbers(batch, row, "vectors", width), _numbers(batch, row, "anchors", kind=np.int64)
                scores = v[at] @ v.T
                scores[np.arange(len(at)), at] = -np.inf
                lows = np.sort(scores, axis=1)[:, -positives] if len(v) > positives else np.full(len(at), -np.inf)
                ids = _numbers(batch, row, "ids", kind=np.int64)[at]
                data = [x.tobytes() for x in (ids, v[at], lows, np.full(len(at), np.inf))]
                yield from _as_batch([(batch["block"][row].as_py(), batch["label"][row].as_py(), width, *data)], PACKS)

    return packed


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (home, block) for which the block's bounds meet a window of one of the pack's anchors."""
    for batch in batches:
        chosen = np.zeros(len(batch), bool)
        for row in range(len(batch)):
            v = _numbers(batch, row, "vectors", batch["width"][row].as_py())
            low, high = _numbers(batch, row, "low"), _numbers(batch, row, "high")
            up, down = np.maximum(v, 0), np.minimum(v, 0)
            least, most = (up @ low + down @ high)[:, None], (up @ high + down @ low)[:, None]
            lows, highs = (_numbers(batch, row, c).reshape(len(v), -1) for c in ("lows", "highs"))
            chosen[row] = ((most >= lows) & (least <= highs) & (lows <= highs)).any()
        yield batch.select(["home", "block"]).filter(pa.array(chosen))


def _scan(wanted: int):
    """The first ``wanted`` rows of a block in each window of each anchor, by score, then id."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                width = batch["width"][row].as_py()
                anchors, ids = (_numbers(batch, row, c, kind=np.int64) for c in ("anchors", "ids"))
                scores = _numbers(batch, row, "vectors", width) @ _numbers(batch, row, "rows", width).T
                scores[anchors[:, None] == ids] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")
                scores = np.take_along_axis(scores, order, axis=1)
                lows, highs = (_numbers(batch, row, c).reshape(len(anchors), -1) for c in ("lows", "highs"))
                for window in range(lows.shape[1]):
                    low, high = lows[:, [window]], highs[:, [window]]
                    inside = (scores >= low) & (scores <= high) & (scores > -np.inf)
                    inside &= np.cumsum(inside, axis=1) <= wanted
                    who, place = np.nonzero(inside)
                    home = np.full(len(who), batch["home"][row].as_py())
                    found = [home, anchors[who], np.full(len(who), window, np.int32), ids[order[who, place]], scores[who, place].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["home", "anchor", "window", "other", "score"])

    return scanned


def _search(blocks: DataFrame, packs: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """Rows (home, anchor, window, other, score, rank): the first ``wanted`` rows in each window of every anchor.

    Every pack of anchors meets every zone map, in groups of zone maps; blocks
    are read only for the pairs that the bounds leave.
    """
    groups = 1 + blocks.count() // ZONES_TOGETHER
    group = F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")
    zones = blocks.select("block", F.col("label").alias("zone_label"), F.col("width").alias("zone_width"), "low", "high", group.alias("group"))
    sent = packs.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    fits = (F.col("label") == F.col("zone_label")) == F.lit(same_label)
    meets = sent.join(zones, "group").filter(fits & (F.col("width") == F.col("zone_width")))
    meets = meets.select("home", "block", "width", "vectors", "lows", "highs", "low", "high")
    chosen = meets.mapInArrow(_choose, "home long, block long")
    rows = blocks.select("block", "ids", F.col("vectors").alias("rows"))
    read = chosen.join(packs, "home").join(rows, "block").drop("block", "label")
    found = read.mapInArrow(_scan(wanted), "home long, anchor long, window int, other long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted)


def _share_windows(lowest: int, highest: int, positives: int):
    """Packs whose windows are shares of the scores of the positives found; none for a positive below zero."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                place = {a: i for i, a in enumerate(_numbers(batch, row, "anchors", kind=np.int64).tolist())}
                lows, highs = np.full((len(place), positives), np.inf), np.full((len(place), positives), -np.inf)
                for one in batch["found"][row].as_py():
                    at = place[one["anchor"]], one["rank"] - 1
                    lows[at], highs[at] = -(-lowest * one["score"] // 100), highest * one["score"] // 100
                data = [batch[c][row].as_py() for c in ("home", "label", "width", "anchors", "vectors")]
                yield from _as_batch([(*data, lows.tobytes(), highs.tobytes())], PACKS)

    return windows


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    For each row that meets the condition ``anchor``, its positives are the
    rows of its label with the highest scores, and each positive's negatives
    are the rows of other labels with the highest scores among those of
    ``lowest`` to ``highest`` percent of the positive's. Ties go to the smaller
    id. A score is the inner product of vectors multiplied by 256 and rounded down.

    Rows with a null id, label or vector, an empty vector, or a null or
    non-finite component take no part. Rows that share an id count once, as
    the one with the smallest label, then vector. Vectors meet only those of
    their own length.
    """
    spark = rows.sparkSession
    usable = _usable(rows, id_col, vector_col, label_col, anchor).withColumns({"width": F.size("v"), "key": _curve_key("v")})
    along = ["label", "width", "key", "id"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = usable.repartitionByRange(ranges, *along).sortWithinPartitions(*along)
    blocks = _stored(sorted_rows.select("id", "label", "width", "anchor", "v").mapInArrow(_to_blocks, BLOCKS), "vector_blocks")
    packs = _stored(blocks.filter(F.length("anchors") > 0).mapInArrow(_packs(positives), PACKS), "anchor_packs")
    first = _stored(_search(blocks, packs, True, positives), "positives")
    per_home = first.groupBy("home").agg(F.collect_list(F.struct("anchor", "rank", "score")).alias("found"))
    windows = packs.join(per_home, "home").mapInArrow(_share_windows(lowest, highest, positives), PACKS)
    found = _search(blocks, _stored(windows, "negative_windows"), False, negatives)
    positive = first.select("anchor", (F.col("rank") - 1).alias("window"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth stored vector, with a seventh of the labels moved on by one."""
    rows = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
