"""SentencePiece encoding against the library itself. All texts are made up for the tests."""

import os
import random
import re

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from orderlens.llm.sentence_pieces import MODEL, encode_pieces, load_pieces, longest_prefixes, piece_digests, read_character_map


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def some_texts(alphabet, n, longest=12):
    draw = random.Random(7)
    return ["".join(draw.choices(alphabet, k=draw.randint(0, longest))) for _ in range(n)]


def test_ids_places_and_decoding_equal_the_library(library):
    codec = load_pieces()
    texts = ["", " ", "a  b", "word " * 70_000, *some_texts("   \t\n▁▁\x00\x85ab1'.,!é日\U0001f600s<0x41>", 3000)]
    for text, (ids, starts) in zip(texts, codec.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == library.decode(ids.tolist())
        assert starts[-1] == len(text.encode())
        for place, piece, start, end in zip(range(9), library.encode(text, return_type="proto").pieces, starts, starts[1:]):
            assert library.is_byte(int(ids[place])) or (piece.begin, piece.end) == (start, end)


def test_compiled_character_map_replaces_the_longest_known_prefix():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    rules = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    codec = load_pieces()
    codec.replacements = read_character_map(rules.precompiled_charsmap)
    codec.replaced = longest_prefixes(list(codec.replacements))
    for text in some_texts("aeó̈ﬁ①Ａ　\tがｶﾞ½㍿​\xadxyz각\U0001d400", 2000):
        found, origin = codec.normalise(text)
        # The library's rule also squeezes repeated white space, which is not the map's work.
        assert re.sub("▁+", "▁", found).strip("▁") == library.normalize(text).replace(" ", "▁").strip("▁")
        assert len(origin) == len(found.encode()) + 1
        assert (origin[1:] >= origin[:-1]).all() and origin[-1] == len(text.encode())
    found, origin = codec.normalise("xﬁy")
    assert (found, origin.tolist()) == ("▁xfiy", [0, 0, 0, 0, 1, 1, 4, 5])


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a b", "z"), (2, "a b", None)], "doc_id long, text string, id string")
    found = {(r.doc_id, tuple(r.piece_ids)): list(r.piece_starts) for r in encode_pieces(rows, load_pieces()).collect()}
    ids = next(k[1] for k in found if k[0] == 2)
    assert found == {(1, ()): [0], (None, ids): [0, 1, 3], (2, ids): [0, 1, 3]}
    assert {r.n_tokens for r in piece_digests(rows, load_pieces()).collect()} == {1, 3}
    assert piece_digests(rows.limit(0), load_pieces()).count() == 0
