"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as schema

from bankmart.llm.tasks import lengths_to_offsets

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


@dataclass(frozen=True)
class AlignedText:
    """Normalised ``text`` with the source offset of each byte, followed by the end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's precompiled normalisation rules.

    The binary layout is the trie size, a double-array trie over bytes, and a pool of
    null-terminated replacement strings referenced by the trie's leaves.
    """

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & 0x800000FF
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._ends_rule = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self.pool = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.pool == 0)

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each start's longest match length in bytes (0 if none) and its range in the pool.

        The trie is traversed for all start offsets at once, one byte per iteration.
        """
        match_lengths, pool_starts = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while active.size:
            byte = data[starts[active] + depth]
            nodes = self._children[nodes] ^ byte
            has_edge = self._labels[nodes] == byte
            depth += 1
            is_match = has_edge & self._ends_rule[nodes]
            match_lengths[active[is_match]] = depth
            pool_starts[active[is_match]] = self._values[
                self._children[nodes[is_match]]
            ]
            can_advance = has_edge & (starts[active] + depth < len(data))
            active = active[can_advance]
            nodes = nodes[can_advance]
        return (
            match_lengths,
            pool_starts,
            self._terminators[np.searchsorted(self._terminators, pool_starts)],
        )


class Normalizer:
    """Applies a model's character map by longest-prefix match, then its whitespace rules."""

    def __init__(self, model: schema.ModelProto):
        self._rules = rules = model.normalizer_spec
        self._map = (
            CharacterMap(rules.precompiled_charsmap)
            if rules.precompiled_charsmap
            else None
        )
        self._mark = SPACE_MARK if rules.escape_whitespaces else b" "
        self._marks_end = model.trainer_spec.treat_whitespace_as_suffix
        symbols = [
            entry.piece.encode()
            for entry in model.pieces
            if entry.type == entry.USER_DEFINED
        ]
        longest_first = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%b))" % longest_first) if symbols else None

    def __call__(self, text: str) -> AlignedText:
        data = np.frombuffer(text.encode(), np.uint8)
        end = len(data)
        data, offsets, match_starts = self._rewritten(data)
        start = 0
        if self._rules.remove_extra_whitespaces:
            start = match_starts[~_yields_one_space(data, offsets, match_starts)].min(
                initial=end
            )
            keep_mask = ~_is_extra_space(data, offsets)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if start == end:
            return AlignedText(b"", np.zeros(1, np.int32))

        marker = self._mark
        escaped = data.tobytes().replace(b" ", marker)
        offsets = np.append(
            offsets.repeat(np.where(data == _SPACE, len(marker), 1)), np.int32(end)
        )
        if self._rules.add_dummy_prefix and not self._marks_end:
            escaped = marker + escaped
            offsets = np.append(np.full(len(marker), start, np.int32), offsets)
        if self._rules.remove_extra_whitespaces:
            escaped = escaped.decode().rstrip(marker.decode()).encode()
            offsets = offsets[: len(escaped) + 1]
        if self._rules.add_dummy_prefix and self._marks_end:
            escaped = escaped + marker
            offsets = np.append(offsets, offsets[-1:].repeat(len(marker)))
        return AlignedText(escaped, offsets)

    def _rewritten(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the character map to ``data``.

        Return the output bytes, the start offset of the match that produced each byte, and the
        start offsets of all matches, including those that produce no output.
        """
        starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        widths = np.diff(starts, append=len(data))
        if self._map:
            match_lengths, pool_starts, pool_ends = self._map.longest_rules(
                data, starts
            )
        elif self._symbols:
            match_lengths, pool_starts, pool_ends = np.zeros((3, len(starts)), np.int64)
        else:
            return data, starts.repeat(widths), starts

        is_replaced = match_lengths > 0
        input_lengths = np.where(is_replaced, match_lengths, widths)
        # User-defined symbols are passed through unchanged as a single match.
        for symbol in self._symbols.finditer(data.tobytes()) if self._symbols else ():
            index = np.searchsorted(starts, symbol.start())
            is_replaced[index], input_lengths[index] = False, len(symbol[1])
        output_lengths = np.where(is_replaced, pool_ends - pool_starts, input_lengths)
        is_covered = _is_inside_earlier_match(starts, input_lengths, widths)
        output_lengths[is_covered] = 0

        char_indices = np.arange(len(starts)).repeat(output_lengths)
        shifts = (
            np.where(is_replaced, pool_starts, starts)
            - lengths_to_offsets(output_lengths)[:-1]
        )
        positions = shifts[char_indices] + np.arange(len(char_indices))
        from_pool = is_replaced[char_indices]
        result = data.take(positions, mode="clip")
        if from_pool.any():
            result[from_pool] = self._map.pool[positions[from_pool]]
        return result, starts[char_indices], starts[~is_covered]


def _is_inside_earlier_match(
    starts: np.ndarray, input_lengths: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters covered by an earlier multi-character match."""
    is_covered = np.zeros(len(starts), bool)
    for index in np.flatnonzero(input_lengths > widths):
        if not is_covered[index]:
            is_covered[
                index
                + 1 : np.searchsorted(starts, starts[index] + input_lengths[index])
            ] = True
    return is_covered


def _yields_one_space(
    data: np.ndarray, offsets: np.ndarray, match_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the matches whose entire output is one space.

    Only these matches are skipped at the start of a text.
    """
    output_starts = np.searchsorted(offsets, match_starts)
    return (np.diff(output_starts, append=len(data)) == 1) & (
        np.append(data, 0)[output_starts] == _SPACE
    )


def _is_extra_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of leading spaces and spaces that extend a run started by an earlier match."""
    is_space = data == _SPACE
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    return is_space & (
        (run_starts == 0) | (offsets.take(run_starts, mode="clip") != offsets)
    )
