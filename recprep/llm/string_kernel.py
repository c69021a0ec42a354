"""Gap-weighted subsequence kernel between words and a fixed set of landmark words.

Word similarity is based on shared subsequences, each discounted by the number of characters it
skips (Lodhi et al., "Text classification using string kernels", JMLR 2002). An inserted letter
therefore down-weights a word's features without removing them. Subsequences that skip more than
``MAX_SKIPS`` characters are pruned, which makes the cost linear in word length (Seewald and
Kleedorfer, "Lambda pruning", 2007). The kernel is normalized, so a word's self-similarity is 1.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recprep.llm.hashing import code_points, mix64

SUBSEQUENCE_LENGTH = 4
MAX_SKIPS = 2
DECAY = 0.8

# Each feature is packed into one integer sort key: word index, subsequence hash and skip count.
_CODE_BITS = 48
_SKIP_BITS = 2
_WORDS_PER_CHUNK = 2048


def _extract_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (word index, subsequence hash, weight) arrays, L2-normalized per word.

    Each word is padded with a space on both sides to mark its boundaries.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    symbols = code_points(f" {'  '.join(words)} ").astype(np.uint64)
    remaining_chars = np.repeat(lengths.cumsum(), lengths) - np.arange(len(symbols)) - 1
    head_hashes, *tail_hashes = (
        (mix64(symbols * SUBSEQUENCE_LENGTH + position) >> 64 - _CODE_BITS).view(
            np.int64
        )
        for position in range(SUBSEQUENCE_LENGTH)
    )
    head_hashes |= np.repeat(np.arange(len(words)), lengths) << _CODE_BITS
    key_arrays = []
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
    ):
        count = max(len(symbols) - offsets[-1], 0)
        keys = head_hashes[:count]
        for hashes, offset in zip(tail_hashes, offsets, strict=True):
            keys = keys ^ hashes[offset : offset + count]
        in_word_keys = keys.compress(remaining_chars[:count] >= offsets[-1])
        key_arrays.append(
            in_word_keys << _SKIP_BITS | offsets[-1] + 1 - SUBSEQUENCE_LENGTH
        )
    keys = np.sort(np.concatenate(key_arrays))
    group_starts = np.flatnonzero(np.diff(keys >> _SKIP_BITS, prepend=-1))
    discounts = DECAY ** np.arange(MAX_SKIPS + 1)
    weights = np.add.reduceat(discounts[keys & 2**_SKIP_BITS - 1], group_starts)
    unique_keys = keys[group_starts] >> _SKIP_BITS
    word_ids = unique_keys >> _CODE_BITS
    codes = unique_keys & 2**_CODE_BITS - 1
    return (
        word_ids,
        codes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """A fixed set of non-empty reference words against which the kernel is evaluated."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, codes, weights = _extract_subsequence_features(self.words)
        order = np.argsort(codes, kind="stable")
        self._owners = word_ids[order]
        self._weights = weights[order]
        self._codes, self._firsts, self._counts = np.unique(
            codes[order], return_index=True, return_counts=True
        )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between the given non-empty words and the landmarks."""
        values = np.zeros((len(words), len(self.words)), np.float32)
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            block = values[start : start + _WORDS_PER_CHUNK]
            word_ids, feature_ids, weights = self._shared(
                words[start : start + _WORDS_PER_CHUNK]
            )
            counts = self._counts[feature_ids]
            entries = np.repeat(
                self._firsts[feature_ids] - (counts.cumsum() - counts), counts
            )
            entries += np.arange(len(entries))
            flat_indices = (
                np.repeat(word_ids, counts) * len(self.words) + self._owners[entries]
            )
            products = np.repeat(weights, counts) * self._weights[entries]
            block[:] = np.bincount(flat_indices, products, block.size).reshape(
                block.shape
            )
        return values

    def expansion(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` at a per-word cost independent of landmark count."""
        feature_weights = np.add.reduceat(
            self._weights * coefficients[self._owners], self._firsts
        )
        values = np.zeros(len(words))
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            block = values[start : start + _WORDS_PER_CHUNK]
            word_ids, feature_ids, weights = self._shared(
                words[start : start + _WORDS_PER_CHUNK]
            )
            block[:] = np.bincount(
                word_ids, weights * feature_weights[feature_ids], len(block)
            )
        return values

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix for the Nystroem approximation.

        Inner products of the rows of ``kernel(words) @ whitening()`` approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        above_tolerance = eigenvalues > 1e-5
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def _shared(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_ids, codes, weights = _extract_subsequence_features(words)
        feature_ids = (
            pc.index_in(pa.array(codes), pa.array(self._codes)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(feature_ids >= 0)
        return word_ids[matched], feature_ids[matched], weights[matched]
