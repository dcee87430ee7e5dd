"""Encode batches of text as token ids using a tokenizer file from the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bankmart.llm.tasks import (
    lengths_to_offsets,
    split_ranges_by_size,
    decode_text_column,
)

# A worker clears its word cache once it exceeds this many entries (about 100 MB).
REMEMBERED_WORDS = 2_000_000
# Limit the size of each call: the tokenizer needs about 100 bytes per input character.
_CALL_CHARS = 2**14
# Words per phrase. Encoding phrases is about twice as fast as encoding words individually.
_PHRASE_WORDS = 64
_PROBE_TEXT = "Ab  c'd\te, 12\né\r\n- f\x0b.\x0cg "


class TextEncoder:
    """Encodes each text as a whole, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._widths[token_id] = len(token.removesuffix(word_suffix))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        strings = decode_text_column(texts)
        ids, lengths = [np.empty(0, np.uint32)], []
        for start, stop in split_ranges_by_size(
            np.fromiter(map(len, strings), np.int64), _CALL_CHARS
        ):
            encodings = self._tokenizer.encode_batch_fast(
                strings[start:stop], add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths += map(len, encodings)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )

    def encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word, encoded as if surrounded by spaces."""
        is_printable = pc.ascii_is_printable(words).to_numpy(zero_copy_only=False)
        parts = [
            self._by_offsets(words.filter(~is_printable)),
            self._by_widths(words.filter(is_printable)),
        ]
        return pa.concat_arrays(parts).take(
            is_printable.argsort(kind="stable").argsort()
        )

    def _by_widths(self, words: pa.Array) -> pa.LargeListArray:
        """Align tokens to words by length to skip offset tracking; use offsets on a mismatch."""
        phrase_offsets = np.append(np.arange(0, len(words), _PHRASE_WORDS), len(words))
        phrases = pa.LargeListArray.from_arrays(phrase_offsets, words)
        ids = self.encode(pc.binary_join(phrases, pa.scalar(" ", words.type))).values
        token_starts = lengths_to_offsets(self._widths[ids.to_numpy()])
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        list_offsets = np.searchsorted(token_starts, word_starts, side="right") - 1
        if list_offsets[-1] < len(ids) or not np.array_equal(
            token_starts[list_offsets], word_starts
        ):
            return self._by_offsets(words)
        return pa.LargeListArray.from_arrays(list_offsets, ids)

    def _by_offsets(self, words: pa.Array) -> pa.LargeListArray:
        strings = decode_text_column(words)
        word_starts = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        ids, token_starts = [], []
        for word_index in range(0, len(strings), _PHRASE_WORDS):
            phrase = " ".join(strings[word_index : word_index + _PHRASE_WORDS])
            encoding = self._tokenizer.encode(phrase, add_special_tokens=False)
            phrase_start = int(word_starts[word_index])
            ids += encoding.ids
            token_starts += [phrase_start + offset for offset, _ in encoding.offsets]
        token_to_word = np.searchsorted(word_starts[1:] - 1, token_starts, side="right")
        lengths = np.bincount(token_to_word, minlength=len(strings))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(ids, np.uint32)
        )


class WordEncoder:
    """Caches token ids per word, matching ``TextEncoder`` for tokenizers that discard whitespace.

    This is several times faster because most words in a corpus are repeated.
    """

    def __init__(self, tokenizer_json: str):
        self._encoder = TextEncoder(tokenizer_json)
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        if self.encode(probe) != self._encoder.encode(probe):
            raise ValueError(
                "This tokenizer's ids depend on white space; encode whole texts."
            )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.large_string()).fill_null("")
        )
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids_by_word = self._ids.take(cache_indices).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.take(word_lists.offsets), ids_by_word.values
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return the cache index of each distinct word."""
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encoder.encode_words(new_words)])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
