import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from bankmart.llm import simple8b
from bankmart.llm.corpus import WORD_TOKENIZER, get_tokenizer_path
from bankmart.llm.shards import ShardReader, ShardWriter, open_file
from bankmart.llm.token_files import read_token_files, write_token_files
from bankmart.llm.tokenizing import WordEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=12
)


def generate_random_values(runs: list[tuple[int, int]]) -> np.ndarray:
    rng = random.Random(0)
    return np.array(
        [rng.getrandbits(bits) for bits, n in runs for _ in range(n)], np.uint64
    )


def test_packed_words_match_documented_layout():
    values = [0] * 120 + [1, 2, 3, 2**15 - 1] + [2**15, 5, 6] + [2**63] + [7]
    packed = simple8b.pack(np.array(values, np.uint64))
    assert packed.words.tolist() == [
        1 << 60,
        12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | 6 << 40 | 5 << 20 | 2**15,
        0,
        15 << 60 | 7,
    ]
    assert packed.escaped.tolist() == [2**63]


@HYPOTHESIS_SETTINGS
@given(RUNS_STRATEGY)
def test_pack_unpack_round_trip(runs):
    values = generate_random_values(runs)
    packed = simple8b.pack(values)
    assert simple8b.unpack(packed.words, packed.escaped).tolist() == values.tolist()


def test_shard_reader_reads_ranges_and_rejects_truncated_file(tmp_path):
    values = generate_random_values(
        [(16, 1_500), (64, 3), (0, 700), (9, 1_890), (63, 3)]
    )
    writer, path = ShardWriter(), tmp_path / "a shard"
    for doc_id, chunk in enumerate(np.array_split(values, 3)):
        writer.add(pa.array([doc_id]), np.array([len(chunk)]), chunk)
    writer.save(path.as_uri())
    with open_file(path.as_uri()) as file:
        reader = ShardReader(file)
        for start, stop in [
            (0, 4_096),
            (1_023, 1_025),
            (1_024, 2_048),
            (4_090, 4_096),
            (5, 5),
        ]:
            assert reader.tokens(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(ValueError, match="incomplete"):
        ShardReader(pa.BufferReader(path.read_bytes()[:-8]))


def test_word_encoder_handles_unknown_tokens():
    tokenizer = Tokenizer(
        models.WordLevel({"[UNK]": 0, "a": 1, "bb": 2}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    encoded = WordEncoder(tokenizer.to_str()).encode(
        pa.array(["a strange bb.", None, "bb é a"])
    )
    assert encoded.to_pylist() == [[1, 0, 2, 0], [], [2, 0, 1]]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr("bankmart.llm.tokenizing.REMEMBERED_WORDS", 50)
    tokenizer_json = Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @HYPOTHESIS_SETTINGS
    @given(st.lists(st.text("aJ's Σ\n\x1c\x85 ̌1.") | st.text(), min_size=2))
    def assert_encodings_match(texts: list[str]) -> None:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)[1:]).to_pylist() == expected[1:]

    assert_encodings_match()
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(
            Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
        )


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_file_round_trip_returns_documents_in_order(spark, folder, name, by_word):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *[random_text(rng, 200) for _ in range(40)],
    ]
    rows = [
        *enumerate(texts, -5),
        (99, "a tie"),
        (99, "b tie"),
        (99, "b tie"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows[::-1]), "ids", "start"
    )
    write_token_files(
        docs_df, folder, get_tokenizer_path(name), 1, by_word, shard_tokens=2_000
    )
    assert len(list(Path(folder).glob("*.s8b"))) > 4
    # Simulate an orphan file from a failed task; it is not listed in the manifest.
    Path(folder, "tokens-0000000-00000-lost.s8b").write_bytes(b"half")

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((start, doc_id, len(ids), checksum, ids))
        start += len(ids)
    result_df = read_token_files(spark, folder)
    assert (
        collect_sorted_tuples(
            result_df, "start", "doc_id", "n_tokens", "ids_crc32", "ids"
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, folder, get_tokenizer_path(name), 1)


def test_empty_input(spark, folder):
    write_token_files(
        documents(spark, []), folder, get_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, folder).isEmpty()
