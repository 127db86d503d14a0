"""Byte-level BPE encoding and decoding of whole texts.

Texts are encoded by the ``tokenizers`` library over Arrow batches. A text is
first cut before every white space that follows another character. No
piece of the vocabulary's split pattern crosses such a cut, so every distinct
part is encoded once and its ids are reused; in prose, most parts repeat.

Decoding maps ids to bytes through the byte-level alphabet, in which every
byte is written as one printable character. A token can end inside a
character, so ids are joined as bytes before they become text, and token
offsets in characters count the characters that have begun.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.part_cache import PartCache
from orderlens.llm.text_arrays import release_memory
from orderlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes and decodes with one vocabulary, given as the JSON text of a tokenizer file."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        alphabet, by_id = byte_alphabet(), {i: t for t, i in self.tokenizer.get_vocab().items()}
        self.token_bytes = [bytes(alphabet[c] for c in by_id.get(i, "")) for i in range(max(by_id) + 1)]
        self.widths = np.array([len(some) for some in self.token_bytes])
        self.parts = PartCache(SPACE, self._encode_whole, self.widths)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for an empty or null one. What looks like a special token is plain text."""
        return self.parts.ids([text or "" for text in texts])

    def _encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids. Bytes that form no character, as where a slice of ids cuts one, become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """For each token the characters (code points) that begin before it."""
        data = np.frombuffer(self.decode_bytes(ids), np.uint8)
        begun = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        lengths = self.widths[ids]
        return begun[np.cumsum(lengths) - lengths]


def load_bpe(folder: str | None = None, name: str = VOCABULARY) -> ByteBpe:
    """A vocabulary file of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return ByteBpe(file.read())


def map_encoded(
    docs: DataFrame,
    bpe: ByteBpe,
    summary: Callable[[ByteBpe, np.ndarray], tuple],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id of every row with the columns of ``schema`` that ``summary`` derives from the ids of its text.

    The vocabulary is broadcast: it has a fixed size of a few megabytes. Each
    worker builds the encoder from it once and keeps it for later tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": bpe.vocabulary})
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = shared.value
        if "codec" not in here:
            here["codec"] = ByteBpe(here["vocabulary"])
        codec = here["codec"]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = zip(*(summary(codec, ids) for ids in codec.encode(part["text"].to_pylist())))
                yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, found)], names)
            release_memory()

    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", *(field.split()[0] for field in schema.split(", "))]
    return rows.mapInArrow(encoded, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def encode(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``token_ids`` of every text and ``token_starts``, the character at which each token begins.

    Empty and null texts have no tokens. A token that starts inside a
    character starts after it.
    """

    def ids_and_starts(codec: ByteBpe, ids: np.ndarray) -> tuple:
        return ids.astype(np.int32), codec.offsets(ids).astype(np.int32)

    return map_encoded(docs, bpe, ids_and_starts, "token_ids array<int>, token_starts array<int>", id_col, text_col)


def decode(tokens: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``text`` of every row of token ids; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(bpe.vocabulary)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBpe(shared.value)
        for ids in batches:
            yield pa.array([codec.decode(np.array(some or [], np.int64)) for some in ids.to_pylist()], pa.string())

    return tokens.select(id_col, decoded(ids_col).alias("text"))


def encoding_digests(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every text and SHA-256 digests of its ids (little-endian, 32 bits each) and of the decoded bytes."""

    def digests(codec: ByteBpe, ids: np.ndarray) -> tuple:
        decoded = codec.decode_bytes(ids)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return map_encoded(docs, bpe, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def run_encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), load_bpe())
