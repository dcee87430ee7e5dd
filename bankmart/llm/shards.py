"""Binary shard format for the token ids of a sequence of documents.

A shard is a sequence of little-endian 64-bit integers:

==========================  ====================================================================
``MAGIC_BYTES``, 5 lengths  header with the number of integers in each of the following sections
document ids                documents with a null id come last and are omitted from this section
document bounds             start token offset of each document, plus the final end offset
block offsets               word offset of each ``BLOCK_VALUES``-token block, plus the final end
escaped values              values too wide to fit in a word
words                       the Simple-8b encoded tokens
==========================  ====================================================================
"""

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs

from bankmart.llm import simple8b
from bankmart.llm.simple8b import BLOCK_VALUES
from bankmart.llm.tasks import lengths_to_offsets

MAGIC_BYTES = b"S8BTOK01"
_NUM_SECTIONS = 5
_INT_DTYPE = np.dtype("<i8")


class ShardWriter:
    """Buffers documents for a shard, encoding their tokens as each block fills up."""

    def __init__(self) -> None:
        self.documents = self.tokens = 0
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self._coded: list[simple8b.Packed] = []
        self._waiting = np.empty(0, np.uint32)

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their unsigned ``token_ids`` as one concatenated array."""
        self.documents += len(lengths)
        self.tokens += len(token_ids)
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        buffer = np.concatenate([self._waiting, token_ids])
        aligned_length = len(buffer) - len(buffer) % BLOCK_VALUES
        self._coded.append(simple8b.pack(buffer[:aligned_length]))
        self._waiting = buffer[aligned_length:].copy()

    def save(self, uri: str) -> None:
        packed = simple8b.concatenate([*self._coded, simple8b.pack(self._waiting)])
        sections = [
            np.concatenate(self._doc_ids),
            lengths_to_offsets(np.concatenate(self._lengths)),
            np.append(packed.block_offsets, len(packed.words)),
            packed.escaped.view(np.int64),
            packed.words.view(np.int64),
        ]
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as file:
            file.write(MAGIC_BYTES)
            for section in [[len(values) for values in sections], *sections]:
                file.write(np.ascontiguousarray(section, _INT_DTYPE))


class ShardReader:
    """Reads an open shard. Only the index is held in memory; encoded words are read on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read(len(MAGIC_BYTES)) != MAGIC_BYTES:
            raise ValueError("This is not a token shard.")
        *section_lengths, num_words = self._read(_NUM_SECTIONS)
        self.doc_ids, self.bounds, self._block_offsets, self._escaped = map(
            self._read, section_lengths
        )
        self._words_at = file.tell()
        if file.size() != self._words_at + num_words * _INT_DTYPE.itemsize:
            raise ValueError("This token shard is incomplete.")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, decoding only the blocks that contain them."""
        start_word, stop_word = self._block_offsets[
            [start // BLOCK_VALUES, -(-stop // BLOCK_VALUES)]
        ]
        self._file.seek(self._words_at + start_word * _INT_DTYPE.itemsize)
        values = simple8b.unpack(
            self._read(stop_word - start_word).view("<u8"), self._escaped.view("<u8")
        )
        return values[start % BLOCK_VALUES :][: stop - start]

    def _read(self, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read(count * _INT_DTYPE.itemsize), _INT_DTYPE)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
