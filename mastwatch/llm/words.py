"""Word and word-shingle hashing for full texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastwatch.llm.arrays import (
    RaggedArray,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)

CharacterPredicate = Callable[[np.ndarray], np.ndarray]

_CODE_POINT_BITS = 21
_CHARACTERS_PER_BATCH = 1 << 16


def is_visible(characters: np.ndarray) -> np.ndarray:
    return ~np.char.isspace(characters)


def is_alphanumeric(characters: np.ndarray) -> np.ndarray:
    return np.char.isalnum(characters)


def code_points(texts: pa.Array) -> RaggedArray:
    joined = str(RaggedArray.from_bytes(texts).values, "utf-8")
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def match_code_points(points: np.ndarray, predicate: CharacterPredicate) -> np.ndarray:
    """Return a mask of code points matching ``predicate``, which is evaluated on an alphabet rather than the full text."""
    alphabet = np.arange(points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    return predicate(alphabet)[points]


def word_hashes(
    texts: pa.Array, is_word_char: CharacterPredicate = is_visible
) -> RaggedArray:
    """Return a 64-bit hash of each lowercased word, defined as a maximal run of characters matching ``is_word_char``."""
    points = code_points(pc.utf8_lower(texts))
    word_mask = match_code_points(points.values, is_word_char)
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[points.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts

    hashes = np.empty(len(starts), np.uint64)
    for batch in bounded_slices(lengths, _CHARACTERS_PER_BATCH):
        positions = concat_ranges(0, lengths[batch])
        char_codes = points.values[positions + np.repeat(starts[batch], lengths[batch])]
        char_hashes = splitmix64(positions << _CODE_POINT_BITS | char_codes)
        hashes[batch] = np.add.reduceat(
            char_hashes, sizes_to_offsets(lengths[batch])[:-1]
        )
    return RaggedArray(splitmix64(hashes), np.searchsorted(starts, points.offsets))


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Return a 64-bit hash of each shingle of ``width`` consecutive words, in text order.

    A shorter text produces one shingle of all its words, and a text without words produces none.
    """
    padded_starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    padded = np.zeros(len(words.values) + (len(words) + 1) * (width - 1), np.uint64)
    padded[concat_ranges(padded_starts, words.sizes)] = words.values
    combined = np.zeros(len(padded) - width + 1, np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        combined += padded[offset : offset + len(combined)] * multiplier
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return RaggedArray(
        splitmix64(combined[concat_ranges(padded_starts, counts)]),
        sizes_to_offsets(counts),
    )
