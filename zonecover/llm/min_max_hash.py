"""Text shingling and min-max hash signatures (Ji et al., 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their
Jaccard similarity, and the same holds for the maximum. Using both halves the number of
permutations, and lowers the variance because the two samples are different elements.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

N_PERMUTATIONS = 120
MAX_FALSE_NEGATIVE_RATE = 1e-5

_SHINGLES_PER_BLOCK = 1024

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    produces a single shingle of all its words, and a text with no words produces an empty set.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    shingles = _hash_windows(word_hashes, shingle_words)
    for start, end in pairwise(
        text_indices.searchsorted(np.arange(len(texts) + 1)).tolist()
    ):
        if end - start < shingle_words:
            yield _hash_windows(word_hashes[start:end], max(end - start, 1))
        else:
            text_shingles = np.sort(shingles[start : end - shingle_words + 1])
            yield text_shingles[
                np.append(True, text_shingles[1:] != text_shingles[:-1])
            ]


class MinMaxHash:
    """Compute min-max hash signatures and locality-sensitive hashing (LSH) bucket keys.

    Bands are sized so that a pair at ``similarity`` shares no bucket with a probability of at most
    ``MAX_FALSE_NEGATIVE_RATE``.
    """

    def __init__(
        self, similarity: float, permutations: int = N_PERMUTATIONS, seed: int = 0
    ):
        valid_band_sizes = [
            rows
            for rows in range(1, permutations + 1)
            if permutations % rows == 0
            and (1 - similarity**rows) ** (2 * permutations // rows)
            <= MAX_FALSE_NEGATIVE_RATE
        ]
        if not valid_band_sizes:
            raise ValueError(f"A similarity of {similarity} needs more permutations")
        # No band contains both the min and max of one permutation, so its values are independent.
        self.band_rows = max(valid_band_sizes)
        rng = np.random.default_rng(seed)
        self._factors, self._shifts = rng.integers(
            0, 1 << 32, (2, permutations, 1), "u4"
        )
        self._factors |= 1
        self._place_values = (
            rng.integers(1 << 64, size=2 * permutations, dtype="u8") | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty set, followed by the maxima."""
        hashes = shingles.astype(np.uint32)
        minima, maxima = [], []
        for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
            permuted = self._factors * hashes[start : start + _SHINGLES_PER_BLOCK]
            permuted += self._shifts
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        weighted = self.signature(shingles) * self._place_values
        return weighted.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` word hashes."""
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> 31
    return hashes.view(np.int64)
