"""Simple-8b word-aligned encoding of token ids (Anh and Moffat, 2010).

The top four bits of each 64-bit word are a selector that gives the number of equal-width codes in the other 60 bits.
Frequent ids are dictionary-encoded as small codes. Code 0 is an escape that refers to the next entry in a list of raw
32-bit ids, so a rare id does not increase the bit width of adjacent codes. Words never cross block boundaries, and
each block's word and escape offsets are stored. This allows vectorized packing and unpacking across blocks, as well
as random access to any block.
"""

from typing import NamedTuple

import numpy as np

from billsieve.llm.batches import offsets

IDS_PER_BLOCK = 480

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

_DICTIONARY_SIZE = 2**15 - 1
# Ids at or above this value are always escaped, which bounds the size of the frequency table.
_FREQUENCY_SAMPLE_SIZE = 2**20


class PackedIds(NamedTuple):
    """Simple-8b encoded ids. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    dictionary: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def _densest_selectors(codes: np.ndarray, num_blocks: int) -> np.ndarray:
    """For each start position, return the selector that packs the most codes without crossing a block boundary."""
    sentinel_width = 255
    max_widths = np.full((num_blocks, IDS_PER_BLOCK), sentinel_width, np.uint8)
    max_widths.ravel()[: len(codes)] = np.frexp(np.arange(_DICTIONARY_SIZE + 1))[
        1
    ].astype(np.uint8)[codes]
    selectors = np.full(max_widths.shape, len(COUNTS), np.uint8)
    window_size = 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist(), strict=True):
        if shift := count - window_size:
            max_widths[:, :-shift] = np.maximum(
                max_widths[:, :-shift], max_widths[:, shift:]
            )
            max_widths[:, -shift:] = sentinel_width
        selectors -= max_widths <= width
        window_size = count
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, using a scan vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while positions.size:
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_start)


def pack(ids: np.ndarray) -> PackedIds:
    """Pack unsigned 32-bit ids."""
    clipped_ids = np.minimum(ids, _FREQUENCY_SAMPLE_SIZE, dtype=np.intp)
    frequencies = np.bincount(clipped_ids)
    repeated_ids = np.flatnonzero(frequencies[:_FREQUENCY_SAMPLE_SIZE] > 1)
    dictionary = repeated_ids[np.argsort(-frequencies[repeated_ids], kind="stable")][
        :_DICTIONARY_SIZE
    ]
    id_to_code = np.zeros(len(frequencies), np.uint16)
    id_to_code[dictionary] = np.arange(1, len(dictionary) + 1)
    codes = id_to_code.take(clipped_ids)

    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    selectors = _densest_selectors(codes, len(block_bounds) - 1)
    starts = _word_starts(selectors, block_bounds)
    selectors = selectors[starts]
    words = selectors.astype("<u8") << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        shifted = codes.take(starts[word_indices] + slots) << slots * WIDTHS[selector]
        words[word_indices] |= np.bitwise_or.reduce(shifted).view(np.uint64)

    escape_indices = np.flatnonzero(codes == 0)
    arrays = (
        dictionary,
        ids[escape_indices],
        np.searchsorted(starts, block_bounds),
        np.searchsorted(escape_indices, block_bounds),
    )
    return PackedIds(words, *(array.astype("<u4") for array in arrays))


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions [`start`, `stop`), decoding only the blocks that contain them."""
    start_block = start // IDS_PER_BLOCK
    stop_block = -(-stop // IDS_PER_BLOCK)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> 60).astype(np.intp)
    starts = offsets(COUNTS[selectors])
    codes = np.empty(starts[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        width = WIDTHS[selector]
        codes[starts[word_indices] + slots] = (
            words[word_indices].view(np.int64) >> slots * width
        ) & (1 << width) - 1
    ids = np.insert(packed.dictionary, 0, 0).take(codes)
    ids[codes == 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return ids[start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK]
