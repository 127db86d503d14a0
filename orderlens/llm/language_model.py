"""Scores texts with a hierarchical Pitman-Yor language model of words.

The model is a set of restaurants. Every word, as the word before, is a
context with a restaurant of its own, whose customers are the words after it.
All restaurants share a parent, whose customers are their tables. Gibbs sweeps
take up all customers of a dish and seat them anew one after another; the
predictive probabilities of several sweeps are averaged.

No task holds the whole vocabulary:

1. The corpus is dealt in blocks of documents. A block counts its distinct
   (context, word) pairs and sends them, by word, to shards.
2. A shard has all customers of its words, in all restaurants. It seats them
   and reports the customers of each context and how many joined a table.
3. The reports are added up and the totals go back to the shards. These repeat
   the same sweeps and send every block the probabilities of its pairs. With
   the true totals, the probabilities after each context add up to one.

Contexts are told apart by 32 bits of their hash, words by 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import LOWER_ASCII, SpanHashes, release_memory, text_chunks, word_bounds
from orderlens.sources.tables import read_table

#: Bytes of text that a block holds on average, at most.
BLOCK_BYTES = 16 << 20
DISCOUNT, STRENGTH = 0.75, 10.0
#: Sweeps over all customers, and how many of the last ones are averaged.
SWEEPS, AVERAGED = 5, 3
#: Customers of a dish that are seated singly; later ones come in groups of up to this part of those seated.
SINGLY = 64
#: Share of the parent's base distribution for all words that were never seen; the seen ones share the rest.
UNSEEN = 0.5
END = np.uint64(0x5851F42D4C957F2D)
HALF = np.uint64(32)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word and every end of a text, hash of the context before it, and its row."""
    found, before, rows, hashes = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)], [np.empty(0, np.int32)], SpanHashes()
    for row, data, offsets in text_chunks(texts):
        starts, ends, first = word_bounds(data := LOWER_ASCII[data], offsets)
        sizes = np.diff(first) + 1
        words = np.full(sizes.sum(), END, np.uint64)
        rows.append((row + np.repeat(np.arange(len(sizes)), sizes)).astype(np.int32))
        is_word = np.ones(len(words), bool)
        is_word[np.cumsum(sizes) - 1] = False
        words[is_word] = hashes.load(data).of(starts, ends)
        found.append(words)
        before.append((np.r_[END, words[:-1]] >> HALF).astype(np.uint32))
    return np.concatenate(found), np.concatenate(before), np.concatenate(rows)


def distinct_pairs(words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, ordered by word and context, and the place of each given pair among them."""
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
    place = np.empty(len(words), np.int64)
    place[order] = np.cumsum(new) - 1
    return words[new], contexts[new], place


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of equal values."""
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return first, np.diff(np.r_[first, len(values)])


def shard_of(top_bits: np.ndarray, shards: int) -> np.ndarray:
    """The shard for 32 bits of a hash; larger hashes have no smaller shard."""
    return ((top_bits.astype(np.uint64) * np.uint64(shards)) >> HALF).astype(np.int64)


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *(c.flatten().to_numpy() for c in table[name].chunks)])


def _list_ends(table: pa.Table, name: str) -> np.ndarray:
    return np.cumsum(np.concatenate([c.value_lengths().to_numpy() for c in table[name].chunks]))


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list for each end, of the values since the one before."""
    return pa.LargeListArray.from_arrays(pa.array(np.r_[0, ends], pa.int64()), pa.array(values, kind)).cast(pa.list_(kind))


COUNTED = "shard int, block int, words array<long>, sizes array<int>, contexts array<int>, counts array<int>"


def _counted(block: int, texts: pa.Array, learn: np.ndarray, shards: int) -> pa.Table:
    """One row for each shard: the block's distinct pairs and how often each occurs in texts to learn from.

    ``sizes`` is the number of contexts of each word.
    """
    words, before, rows = tokens(texts)
    words, contexts, place = distinct_pairs(words, before)
    counts = np.bincount(place, learn[rows], len(words)).astype(np.int32)
    first, sizes = runs(words)
    start, n_words = runs(shard := shard_of(words[first] >> HALF, shards))
    word_ends = start + n_words
    pair_ends = np.cumsum(sizes)[word_ends - 1]
    columns = [pa.array(shard[start], pa.int32()), pa.array(np.full(len(start), block), pa.int32())]
    columns += [_lists(words[first].view(np.int64), word_ends, pa.int64()), _lists(sizes, word_ends, pa.int32())]
    columns += [_lists(contexts.view(np.int32), pair_ends, pa.int32()), _lists(counts, pair_ends, pa.int32())]
    return pa.table(columns, ["shard", "block", "words", "sizes", "contexts", "counts"])


def seated_tables(customers: np.ndarray, new: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take, seated in turn; ``new`` weighs a new table. The first customer opens one."""
    tables, seated = np.minimum(customers, 1).astype(float), 1
    left = np.flatnonzero(customers > 1)
    while len(left):
        group = max(1, seated // SINGLY)
        chance = new[left] / (new[left] + np.maximum(seated - DISCOUNT * tables[left], 1e-9))
        if group == 1:
            tables[left] += rng.random(len(left)) < chance
        else:
            tables[left] += rng.binomial(np.minimum(group, customers[left] - seated), chance)
        seated += group
        left = left[customers[left] > seated]
    return tables


class Restaurants:
    """The customers of one shard's words in all restaurants, from the rows that blocks sent."""

    def __init__(self, table: pa.Table, seed: int) -> None:
        words = np.repeat(_flat(table, "words").view(np.uint64), _flat(table, "sizes"))
        words, contexts, self.place = distinct_pairs(words, _flat(table, "contexts").view(np.uint32))
        self.counts = np.bincount(self.place, _flat(table, "counts"), len(words)).astype(np.int64)
        first, sizes = runs(words)
        self.word = np.repeat(np.arange(len(first)), sizes)
        self.contexts, self.context = np.unique(contexts, return_inverse=True)
        self.word_counts = np.add.reduceat(self.counts, first)
        self.n_words = int((self.word_counts > 0).sum())
        self.rng = np.random.default_rng(seed)

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, len(self.contexts)).astype(np.int64)

    def sweeps(self, shards: int) -> Iterator[int]:
        """Seat all customers again and again, and stop at each sweep to average.

        Tables of other shards are estimated from the own ones; a context with
        one table here is taken to have none elsewhere.
        """
        seen = self.word_counts > 0
        base, parent = self.base(self.n_words * shards), self.word_counts / max(self.word_counts.sum() * shards, 1)
        self.tables, self.parent_tables = self.counts > 0, seen
        for i in range(SWEEPS):
            own = self.by_context(self.tables)
            others = (shards - 1) * np.maximum(own - 1, 0)
            self.tables = seated_tables(self.counts, (STRENGTH + DISCOUNT * (own + others))[self.context] * parent[self.word], self.rng)
            self.guests = np.bincount(self.word, self.tables, len(seen)).astype(np.int64)
            self.parent_tables = seated_tables(self.guests, (STRENGTH + DISCOUNT * self.parent_tables.sum() * shards) * base, self.rng)
            parent = self.parent_chance(base, self.guests.sum() * shards, self.parent_tables.sum() * shards)
            if i >= SWEEPS - AVERAGED:
                yield i - SWEEPS + AVERAGED

    def base(self, n_words: int) -> np.ndarray:
        """Probability of each word before anything is known but how many words there are."""
        return np.where(self.word_counts > 0, (1 - UNSEEN) / max(n_words, 1), UNSEEN)

    def parent_chance(self, base: np.ndarray, guests: int, parent_tables: int) -> np.ndarray:
        """Predictive probability of each word in the parent, given all its customers and tables."""
        return (self.guests - DISCOUNT * self.parent_tables + (STRENGTH + DISCOUNT * parent_tables) * base) / (STRENGTH + guests)

    def chance(self, parent: np.ndarray, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Predictive probability of every pair's word after its context, given all customers and tables of the contexts."""
        spread = (STRENGTH + DISCOUNT * tables)[self.context]
        return (self.counts - DISCOUNT * self.tables + spread * parent[self.word]) / (STRENGTH + customers[self.context])


def _numbered(name: str) -> list[str]:
    return [f"{name}_{i}" for i in range(AVERAGED)]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


#: Customers of a context and, for each sweep to average, those that joined a table; most contexts have none, which packs well.
BY_CONTEXT = ["customers", *_numbered("joined")]
#: Sums over a shard's words, and those over all contexts.
BY_SHARD = ["words", *_numbered("parent_tables")]
TOTALS = ["tokens", *_numbered("all_joined"), *BY_SHARD]
_columns = lambda names, kind: ", ".join(f"{name} {kind}" for name in names)
REPORTED = f"part int, shard int, contexts array<int>, {_columns(BY_CONTEXT, 'array<long>')}, {_columns(BY_SHARD, 'long')}"
SUMMED = f"part int, shard int, {_columns(BY_CONTEXT, 'array<long>')}, {_columns(TOTALS, 'long')}"


def _report(key: tuple, table: pa.Table, shards: int) -> pa.Table:
    """A shard's customers by context, one row for each part of the contexts. The first row has the shard's own sums."""
    own = Restaurants(table, key[0].as_py())
    values, sums = [own.by_context(own.counts)], [own.n_words]
    for _ in own.sweeps(shards):
        values.append(own.by_context(own.counts - own.tables))
        sums.append(own.parent_tables.sum())
    start, n = runs(part := shard_of(own.contexts, shards))
    columns = [pa.array(part[start], pa.int32()), pa.array([key[0].as_py()] * len(start), pa.int32())]
    columns += [_lists(own.contexts.view(np.int32), start + n, pa.int32()), *(_lists(x, start + n, pa.int64()) for x in values)]
    release_memory()
    return pa.table([*columns, *(_once(x, len(start)) for x in sums)], _names(REPORTED))


def _once(value: int, rows: int) -> pa.Array:
    """A column whose sum is the value."""
    return pa.array([int(value)] + [0] * (rows - 1), pa.int64())


def _sum_reports(key: tuple, table: pa.Table) -> pa.Table:
    """Every shard's contexts again, with the totals of all shards. The first row has the sums over this part's contexts."""
    contexts, place = np.unique(_flat(table, "contexts").view(np.uint32), return_inverse=True)
    sums = [np.bincount(place, _flat(table, name), len(contexts)).astype(np.int64) for name in BY_CONTEXT]
    ends = _list_ends(table, "contexts")
    columns = [table["part"], table["shard"], *(_lists(x[place], ends, pa.int64()) for x in sums)]
    return pa.table([*columns, *(_once(x.sum(), len(table)) for x in sums), *(table[name] for name in BY_SHARD)], _names(SUMMED))


ANSWERED = "block int, shard int, logs array<float>, seen array<long>, tokens long, words long"


def _answer(key: tuple, table: pa.Table, sums: pa.Table, shards: int) -> pa.Table:
    """For every block the log10 probabilities of the pairs it sent and the counts of their words."""
    own, sums = Restaurants(table, key[0].as_py()), sums.sort_by("part")
    total = {name: sums[f"total_{name}"][0].as_py() for name in TOTALS}
    customers, base, chance = _flat(sums, "customers"), own.base(total["words"]), np.zeros(len(own.counts))
    for i in own.sweeps(shards):
        parent = own.parent_chance(base, total["tokens"] - total[f"all_joined_{i}"], total[f"parent_tables_{i}"])
        chance += own.chance(parent, customers, customers - _flat(sums, f"joined_{i}")) / AVERAGED
    first = np.cumsum(np.r_[0, _flat(table, "sizes")])[:-1]
    logs = _lists(np.log10(chance).astype(np.float32)[own.place], _list_ends(table, "contexts"), pa.float32())
    seen = _lists(own.word_counts[own.word[own.place[first]]], _list_ends(table, "words"), pa.int64())
    same = lambda value: pa.array([value] * len(table), pa.int64())
    release_memory()
    return pa.table([table["block"], table["shard"], logs, seen, same(total["tokens"]), same(total["words"])], _names(ANSWERED))


SCORED = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over the tokens of every text in a block."""
    words, before, row = tokens(one_array(texts["text"]))
    words, _, place = distinct_pairs(words, before)
    answers = answers.sort_by("shard")
    n_tokens, n_words = answers["tokens"][0].as_py(), answers["words"][0].as_py()
    seen = np.repeat(_flat(answers, "seen"), runs(words)[1])
    base = np.log10((seen + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
    sums = lambda values: np.bincount(row, values[place], len(texts))
    whole = lambda values: pa.array(values.astype(np.int64))
    columns = [whole(np.bincount(row, minlength=len(texts))), whole(sums(seen > 0)), whole(np.full(len(texts), n_tokens))]
    columns += [pa.array(sums(base)), pa.array(sums(_flat(answers, "logs")))]
    return pa.table([texts["id"], *columns], _names(SCORED))


def n_blocks(docs: DataFrame, least: int) -> int:
    """Blocks to deal the texts in, so that a block stays small however much text there is."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(least, -(-size // BLOCK_BYTES))


def one_array(texts: pa.ChunkedArray) -> pa.Array:
    """All chunks of a column of texts as one array, which may exceed 2 GiB."""
    return pa.concat_arrays(texts.cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where the ``learn`` column is true.

    Ids must be whole numbers. Each text ends with an end token. ``n_known``
    counts tokens seen in training, ``train_tokens`` all of those;
    ``base_score`` is the score of smoothed word frequencies. Null and empty
    texts have the end token only.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    shards = n_blocks(rows, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(shards)).cast("int"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return _counted(key[0].as_py(), one_array(table["text"]), table["learn"].to_numpy(), shards)

    def report(key: tuple, table: pa.Table) -> pa.Table:
        return _report(key, table, shards)

    def answer(key: tuple, table: pa.Table, sums: pa.Table) -> pa.Table:
        return _answer(key, table, sums, shards)

    blocks = rows.groupBy("block")
    asked = blocks.applyInArrow(ask, COUNTED).groupBy("shard")
    sums = asked.applyInArrow(report, REPORTED).groupBy("part").applyInArrow(_sum_reports, SUMMED)
    totals = sums.agg(*(F.sum(name).alias(f"total_{name}") for name in TOTALS))
    sums = sums.drop(*TOTALS).crossJoin(F.broadcast(totals))
    answers = asked.cogroup(sums.groupBy("shard")).applyInArrow(answer, ANSWERED)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(_score, SCORED).withColumnRenamed("id", id_col)


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a checksum of the id, is never learned from."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold != 1).alias("learn"))
    found = score_texts(docs, "learn")
    return found.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
