"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words").

The top 4 bits of each word are a selector for the number of values in its 60-bit payload, with the
first value in the lowest bits. Values are encoded in word-aligned blocks, so each block can be
decoded independently and encoding can be vectorised across blocks.
"""

from dataclasses import dataclass

import numpy as np

from bankmart.llm.tasks import lengths_to_offsets

BLOCK_VALUES = 1_024

# Values per word and bits per value, indexed by selector. Selector 0 is the escape: its payload is
# an index into a side table of values wider than 60 bits. Selector 1 encodes a run of zeros.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_ESCAPE = 0
_PAYLOAD_BITS = np.uint64(60)


@dataclass(frozen=True)
class Packed:
    """Encoded ``words``, the index of each block's first word, and the ``escaped`` values."""

    words: np.ndarray
    block_offsets: np.ndarray
    escaped: np.ndarray


def pack(values: np.ndarray) -> Packed:
    """Encode unsigned integers, greedily packing as many values as fit into each word."""
    selectors = _choose_densest_selectors(values)
    word_starts = _find_word_starts(selectors)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(np.uint64) << _PAYLOAD_BITS
    escape_indices = np.flatnonzero(word_selectors == _ESCAPE)
    words[escape_indices] |= np.arange(len(escape_indices), dtype=np.uint64)
    for selector in range(_ESCAPE + 1, len(COUNTS)):
        word_indices = np.flatnonzero(word_selectors == selector)
        fields = values[word_starts[word_indices] + _slot_indices(selector)].astype(
            np.uint64
        )
        words[word_indices] |= np.bitwise_or.reduce(fields << _bit_shifts(selector))
    block_offsets = np.searchsorted(
        word_starts, np.arange(0, len(values), BLOCK_VALUES)
    )
    return Packed(
        words, block_offsets, values[word_starts[escape_indices]].astype(np.uint64)
    )


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """Decode the values from any sequence of complete words."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(word_starts[-1], np.uint64)
    for selector, width in enumerate(WIDTHS.tolist()):
        word_indices = np.flatnonzero(selectors == selector)
        fields = (words[word_indices] >> _bit_shifts(selector)) & np.uint64(
            2**width - 1
        )
        values[word_starts[word_indices] + _slot_indices(selector)] = (
            escaped[fields] if selector == _ESCAPE else fields
        )
    return values


def concatenate(parts: list[Packed]) -> Packed:
    """Concatenate one or more packed parts. All but the last must contain only full blocks."""
    part_starts = lengths_to_offsets([len(part.words) for part in parts])
    words = np.concatenate([part.words for part in parts])
    escape_indices = np.flatnonzero(words < np.uint64(1) << _PAYLOAD_BITS)
    words[escape_indices] = np.arange(len(escape_indices))
    offsets = [part.block_offsets + start for part, start in zip(parts, part_starts)]
    return Packed(
        words, np.concatenate(offsets), np.concatenate([part.escaped for part in parts])
    )


def _slot_indices(selector: int) -> np.ndarray:
    return np.arange(COUNTS[selector])[:, np.newaxis]


def _bit_shifts(selector: int) -> np.ndarray:
    return (_slot_indices(selector) * WIDTHS[selector]).astype(np.uint64)


def _choose_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within its block.

    If a selector fits, all sparser ones fit too, so counting those that fit identifies the densest.
    """
    num_blocks = -(-len(values) // BLOCK_VALUES)
    fit_counts = np.zeros((num_blocks, BLOCK_VALUES), np.uint8)
    for count, width in zip(COUNTS[:_ESCAPE:-1].tolist(), WIDTHS[:_ESCAPE:-1].tolist()):
        fits = np.zeros(fit_counts.shape, bool)
        fits.reshape(-1)[: len(values)] = values < 2**width
        window_size = 1
        while window_size < count:
            step = min(window_size, count - window_size)
            fits = fits[:, :-step] & fits[:, step:]
            window_size = window_size + step
        if not fits.any():
            break
        fit_counts[:, : fits.shape[1]] += fits
    return (len(COUNTS) - fit_counts.reshape(-1)[: len(values)]) & (len(COUNTS) - 1)


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, scanning all blocks in lockstep."""
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_VALUES)
    block_ends = np.minimum(cursors + BLOCK_VALUES, len(selectors))
    while cursors.size:
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        is_active = cursors < block_ends
        cursors = cursors[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_word_start)
