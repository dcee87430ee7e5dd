"""SentencePiece encoding and decoding, with byte offsets from each piece into the original text.

Normalisation is done here so that the alignment to the source text is available. The sentencepiece
library then runs with its own normaliser disabled and only segments the result. Piece lengths are
mapped through the alignment to source offsets. The ids match those produced by the library alone.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from bankmart.llm.normalizer import Normalizer
from bankmart.llm.tasks import (
    WorkerSingleton,
    lengths_to_offsets,
    to_int_list_array,
    decode_text_column,
    with_computed_columns,
)


class PieceCodec:
    """Encodes and decodes individual texts with a serialised SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        model = schema.ModelProto.FromString(model_bytes)
        self._normalize = Normalizer(model)
        self._decoder = SentencePieceProcessor(model_proto=model_bytes)
        self._segmenter = SentencePieceProcessor(
            model_proto=_strip_normalizer(model_bytes)
        )
        self._unknown = self._decoder.unk_id()
        self._widths = np.array(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the ``len(ids) + 1`` byte offsets delimiting them in ``text``."""
        normalized = self._normalize(text)
        ids = np.array(self._segmenter.encode(normalized.text), np.int32)
        byte_lengths = self._widths[ids]
        unknown_indices = np.flatnonzero(ids == self._unknown)
        if unknown_indices.size:
            surface_forms = self._segmenter.encode(
                normalized.text.decode(), out_type=str
            )
            byte_lengths[unknown_indices] = [
                len(surface_forms[i].encode()) for i in unknown_indices
            ]
        return ids, normalized.origins[lengths_to_offsets(byte_lengths)]

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, treating out-of-vocabulary ids as the unknown piece."""
        in_vocabulary = (ids >= 0) & (ids < len(self._widths))
        return (
            self._decoder.decode(np.where(in_vocabulary, ids, self._unknown).tolist())
            or ""
        )


def encode_pieces(
    docs_df: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenise ``text`` and add ``ids`` (without BOS or EOS tokens) and ``offsets`` columns.

    Piece n covers the UTF-8 bytes from ``offsets[n]`` up to ``offsets[n + 1]`` of the original
    text. If a character is split into several pieces, the last covers its bytes and the rest are
    zero-width. ``round_trip`` also adds ``decoded``, the decoded text, in the same pass.

    Rows are encoded independently and in full. Null text is treated as empty: no ids, offsets [0].
    Existing columns with the same names are overwritten.
    """
    codec = WorkerSingleton(
        docs_df.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = zip(*map(codec.get().encode, decode_text_column(texts)))
        decoded = (
            [pa.array(map(codec.get().decode, ids), pa.string())] if round_trip else []
        )
        return [to_int_list_array(ids), to_int_list_array(offsets), *decoded]

    output_schema = "ids array<int>, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs_df, "text", output_schema, encode_batch)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, overwriting it if present.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece.
    """
    codec = WorkerSingleton(df.sparkSession, PieceCodec, Path(model_path).read_bytes())

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids = [
            id_list.values.fill_null(-1).to_numpy()
            for id_list in id_lists.fill_null([])
        ]
        return [pa.array(map(codec.get().decode, ids), pa.string())]

    return with_computed_columns(df, "ids", "decoded string", decode_batch)


def _strip_normalizer(model_bytes: bytes) -> bytes:
    model = schema.ModelProto.FromString(model_bytes)
    model.normalizer_spec.precompiled_charsmap = b""
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    return model.SerializeToString()
