"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

A text is normalised first: at every position the longest prefix that the
model's compiled character map knows is replaced, a space is put in front
where the model asks for one, and spaces become U+2581. On the way, each
normalised byte records the source byte that it comes from. The
``sentencepiece`` library then cuts the normalised text into pieces, and the
record carries the bounds of each piece back to bytes of the source.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from orderlens.llm.part_cache import PartCache
from orderlens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"


def read_character_map(compiled: bytes) -> dict[str, str]:
    """Source strings and their replacements, from the map's compiled form.

    The form is the size of a double-array trie, its 32-bit units, and the
    replacements, each ended by a zero byte. A unit holds the byte that leads
    to it, the distance to its children, and whether one of these is a leaf,
    which holds the place of a replacement.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts, labels = compiled[4 + size :], np.arange(1, 256)
    found, open_nodes = {}, [(0, b"")]
    while open_nodes:
        node, prefix = open_nodes.pop()
        unit = int(units[node])
        first = node ^ ((unit >> 10) << ((unit & 0x200) >> 6))
        if unit >> 8 & 1:
            at = int(units[first]) & 0x7FFFFFFF
            found[prefix.decode()] = texts[at : texts.index(b"\0", at)].decode()
        children = first ^ labels
        inside = children < len(units)
        real = units[np.where(inside, children, 0)] & 0x800000FF == labels
        open_nodes += [(int(first ^ c), prefix + bytes([c])) for c in labels[inside & real].tolist()]
    return found


def longest_prefixes(sources: list[str]) -> re.Pattern | None:
    """Finds the longest of the given strings at each position, from left to right."""
    if not sources:
        return None
    more = sorted((s for s in sources if len(s) > 1), key=len, reverse=True)
    # A class of characters up to U+FFFF is looked up in a table, a mixed one is searched through.
    low, high = ("".join(re.escape(s) for s in sources if len(s) == 1 and (s > "\uffff") == above) for above in (False, True))
    forms = [f"[{low}]"] * bool(low) + [f"(?=[\U00010000-\U0010ffff])[{high}]"] * bool(high)
    if more:
        first, second = ("".join(map(re.escape, sorted({s[i] for s in more}))) for i in (0, 1))
        forms.insert(0, f"(?=[{first}][{second}])(?:{'|'.join(map(re.escape, more))})")
    return re.compile("|".join(forms), re.DOTALL)


class PieceCodec:
    """Encodes and decodes with one model, given as the bytes of its file.

    Models that squeeze repeated white space or hold pieces of the user's own
    need further rules, and are refused.
    """

    def __init__(self, model: bytes) -> None:
        self.model, proto = model, sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.remove_extra_whitespaces or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models that squeeze white space or have user-defined pieces are not supported")
        self.replacements = read_character_map(rules.precompiled_charsmap)
        self.replaced = longest_prefixes(list(self.replacements))
        self.leading = " " if rules.add_dummy_prefix else ""
        self.decoder = SentencePieceProcessor(model_proto=model)
        self.end_id = self.decoder.eos_id()
        # The pieces are found in text that is normalised already.
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        # A piece that went on after a word into the next space would not end where a part does.
        if proto.trainer_spec.byte_fallback and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces):
            self.parts = PartCache(SPACE, self.pieces.encode, self.widths)
        else:
            self.parts = None

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte that it comes from.

        All bytes of a replacement come from the start of what they replace.
        """
        if not text:
            return "", np.zeros(1, np.int32)
        origins, done, out = [], 0, []
        at = 0
        for match in self.replaced.finditer(text) if self.replaced else ():
            kept, new = text[done : match.start()], self.replacements[match[0]]
            n = len(kept.encode())
            origins += [np.arange(at, at + n, dtype=np.int32), np.full(len(new.encode()), at + n, np.int32)]
            out += [kept, new]
            at, done = at + n + len(match[0].encode()), match.end()
        rest = text[done:]
        end = at + len(rest.encode())
        text = self.leading + "".join(out) + rest
        origin = np.concatenate([np.zeros(len(self.leading), np.int32), *origins, np.arange(at, end + 1, dtype=np.int32)])
        spaces = np.frombuffer(text.encode() + b".", np.uint8) == 0x20
        return text.replace(" ", SPACE), np.repeat(origin, np.where(spaces, len(SPACE.encode()), 1))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, without an end id, and the source bytes at which the pieces start, then the end.

        A piece ends where the next one starts. Pieces for single bytes of a
        character that the vocabulary lacks have those bytes as their places.
        """
        normal = [self.normalise(text or "") for text in texts]
        if self.parts:
            ids = self.parts.ids([text for text, _ in normal])
            return [(some, origin[np.r_[0, np.cumsum(self.widths[some])]]) for some, (_, origin) in zip(ids, normal)]
        return [self._encode_whole(text, origin) for text, origin in normal]

    def _encode_whole(self, text: str, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for models whose unknown pieces have no width of their own."""
        found = self.pieces.encode(text, return_type="proto").pieces
        return np.array([p.id for p in found], "<u4"), origin[[*(p.begin for p in found), len(text.encode())]]

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist())


def load_pieces(folder: str | None = None, name: str = MODEL) -> PieceCodec:
    """A model file of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return PieceCodec(file.read())


def _map_pieces(docs: DataFrame, codec: PieceCodec, summary: Callable, schema: str, id_col: str, text_col: str) -> DataFrame:
    """The id of every row with what ``summary`` makes of the ids and places of its text.

    The model is broadcast: it has a fixed size below a megabyte. Each worker
    loads it once and keeps it for later tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": codec.model})
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["id", *(field.split()[0] for field in schema.split(", "))]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = shared.value
        if "codec" not in here:
            here["codec"] = PieceCodec(here["model"])
        codec = here["codec"]
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                found = zip(*(summary(codec, *some) for some in codec.encode(part["text"].to_pylist())))
                yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, found)], names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def encode_pieces(docs: DataFrame, codec: PieceCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``piece_ids`` of every text, and ``piece_starts``, the byte of the text's UTF-8 form at which each piece starts.

    ``piece_starts`` has one more entry, the end of the text. Empty and null
    texts have no pieces. Rows keep their ids, also null or repeated ones;
    other columns are left out.
    """

    def ids_and_starts(codec: PieceCodec, ids: np.ndarray, starts: np.ndarray) -> tuple:
        return ids.astype(np.int32), starts

    return _map_pieces(docs, codec, ids_and_starts, "piece_ids array<int>, piece_starts array<int>", id_col, text_col)


def piece_digests(docs: DataFrame, codec: PieceCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and SHA-256 digests of every text's encoding, with an end id.

    ``ids_sha256`` is taken of the decimal ids with a space between them,
    ``decoded_sha256`` of the text that the ids decode to, and
    ``starts_sha256`` of the starts of the pieces in source bytes and the end
    of the text, as little-endian 32-bit integers.
    """

    def digests(codec: PieceCodec, ids: np.ndarray, starts: np.ndarray) -> tuple:
        ids = [*ids.tolist(), codec.end_id]
        forms = " ".join(map(str, ids)).encode(), codec.decoder.decode(ids).encode(), starts.astype("<i4").tobytes()
        return len(ids), *(hashlib.sha256(form).hexdigest() for form in forms)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string, starts_sha256 string"
    return _map_pieces(docs, codec, digests, schema, id_col, text_col)


def run_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece count and digests of every document, encoded and decoded again."""
    return piece_digests(read_table(spark, tables_dir, "documents"), load_pieces())
