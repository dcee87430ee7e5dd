import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from bankmart.llm.corpus import PIECE_MODEL, get_tokenizer_path
from bankmart.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples

EDGE_CASE_CHARACTERS = list("ab AE\n\t▁ﬁ①㍿ｶﾞ́̈ 　¨각\x01\x00🙂") + ["Ａ1"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_tokenizer_path(PIECE_MODEL)


def build_model_variant(path: str, variant: str) -> bytes:
    """Serialise the base model, or a variant using a character map bundled with SentencePiece."""
    model = ModelProto.FromString(Path(path).read_bytes())
    if variant != "plain":
        charsmap_path = (
            Path(sentencepiece.__file__).parent / "package_data" / "nmt_nfkc_cf.bin"
        )
        model.normalizer_spec.precompiled_charsmap = charsmap_path.read_bytes()
        model.normalizer_spec.remove_extra_whitespaces = variant != "mapped"
    if variant == "symbols":
        model.pieces.add(piece="Ａ1", type=ModelProto.SentencePiece.USER_DEFINED)
        model.trainer_spec.treat_whitespace_as_suffix = True
    if variant == "unknowns":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


@pytest.mark.parametrize("name", ["plain", "mapped", "trimmed", "symbols", "unknowns"])
def test_ids_and_spans_match_sentencepiece_under_any_normalisation(model_path, name):
    serialized = build_model_variant(model_path, name)
    codec = PieceCodec(serialized)
    reference = sentencepiece.SentencePieceProcessor(model_proto=serialized)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @example("\x08")
    @example(" \x08 a")
    @given(st.lists(st.sampled_from(EDGE_CASE_CHARACTERS)).map("".join) | st.text())
    def assert_matches_reference(text: str) -> None:
        ids, offsets = codec.encode(text)
        assert ids.tolist() == reference.encode(text)
        assert codec.decode(ids) == (reference.decode(ids.tolist()) or "")
        assert len(offsets) == len(ids) + 1 and offsets.tolist() == sorted(offsets)
        spans = [
            (piece.begin, piece.end) for piece in reference.encode_as_proto(text).pieces
        ]
        assert list(zip(offsets, offsets[1:])) == spans
        for start, end in zip(offsets, offsets[1:]):
            text.encode()[start:end].decode()

    assert_matches_reference()


def test_offsets_map_to_original_bytes_after_normalisation(model_path):
    text = "  Ｈello   ﬁne　CAFÉ "
    _, offsets = PieceCodec(build_model_variant(model_path, "trimmed")).encode(text)
    surfaces = [
        text.encode()[start:end].decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert surfaces == ["Ｈell", "o", "   ﬁne", "　CAFÉ"]


def test_documents_round_trip_and_match_sentencepiece_ids_and_spans(spark, model_path):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 30_000)]
    encoded_df = encode_pieces(documents(spark, texts), model_path, round_trip=True)
    rows = collect_sorted_tuples(encoded_df)
    assert collect_sorted_tuples(decode_pieces(encoded_df, model_path)) == rows
    for _, text, ids, offsets, decoded in rows:
        expected = reference.encode_as_proto(text or "").pieces
        assert list(zip(ids, offsets, offsets[1:])) == [
            (p.id, p.begin, p.end) for p in expected
        ]
        assert decoded == (text or "").replace("▁", " ")


def test_handles_edge_case_rows(spark, model_path):
    docs = make_dataframe(
        spark, "doc_id long, text string", [(None, None), (1, "a"), (1, "a")]
    )
    encoded_df = encode_pieces(with_conflicting_columns(docs, "IDS", "_0"), model_path)
    assert encoded_df.columns == ["doc_id", "text", "_0", "a.b c", "ids", "offsets"]
    assert collect_sorted_tuples(encoded_df, "doc_id", "offsets") == [
        (None, [0]),
        (1, [0, 1]),
        (1, [0, 1]),
    ]
    assert encode_pieces(documents(spark, []), model_path).isEmpty()

    ids_df = make_dataframe(
        spark, "n int, ids array<int>", enumerate([None, [], [None], [10**6], [0]])
    )
    decoded = [
        text
        for _, text in collect_sorted_tuples(
            decode_pieces(ids_df, model_path), "n", "decoded"
        )
    ]
    assert decoded == ["", "", " ⁇ ", " ⁇ ", " ⁇ "]
