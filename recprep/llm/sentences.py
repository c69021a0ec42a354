"""Split texts into sentences of normalized words, stored as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentences and words over these limits are split rather than truncated, which bounds their size.
MAX_SENTENCE_WORDS = 12
MAX_WORD_CHARS = 40


class Sentences(NamedTuple):
    """Distinct (``sentence``, ``word``) index pairs as parallel arrays, sorted by sentence."""

    vocabulary: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    text_of_sentence: np.ndarray

    def spelled(self, sentence_ids: np.ndarray) -> pa.Array:
        """Decode the given sentences into lists of their distinct words."""
        offsets = np.searchsorted(
            self.sentence, np.arange(len(self.text_of_sentence) + 1)
        )
        word_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), self.word).take(
            sentence_ids
        )
        return pa.ListArray.from_arrays(
            word_ids.offsets, self.vocabulary.take(word_ids.values)
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split non-null texts into sentences at line breaks and after ".", "!" or "?".

    Words are lowercased and stripped to letters and digits, and consecutive single characters are
    merged, so "F.o.o.l" and "f o o l" normalize to the same word.
    """
    delimited = pc.replace_substring(texts.cast(pa.string()), "\n", " . ")
    tokens = pc.ascii_split_whitespace(delimited)
    if (pc.max(pc.binary_length(tokens.values)).as_py() or 0) > MAX_WORD_CHARS:
        tokens = _split_long_tokens(tokens)
    encoded = tokens.values.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    cleaned = _strip_non_alphanumeric(encoded.dictionary)
    is_sentence_end = pc.not_equal(
        pc.ascii_rtrim(encoded.dictionary, ".!?"), encoded.dictionary
    )
    lengths = np.minimum(pc.utf8_length(cleaned).to_numpy(), 2).astype(np.int8)[
        token_ids
    ]

    # From here on, positions count only tokens that are non-empty after cleaning.
    positions = np.append(np.int32(0), np.cumsum(lengths > 0, dtype=np.int32))
    text_starts = positions[tokens.offsets.to_numpy()]
    is_sentence_start = np.zeros(positions[-1] + 1, bool)
    is_sentence_start[text_starts] = True
    is_sentence_start[
        positions[1:][is_sentence_end.to_numpy(zero_copy_only=False)[token_ids]]
    ] = True
    token_ids = token_ids[lengths > 0]
    is_single_char = lengths[lengths > 0] == 1
    is_sentence_start = is_sentence_start[:-1]

    is_word_start = _split_long_runs(
        is_sentence_start | ~(is_single_char & np.roll(is_single_char, 1)),
        MAX_WORD_CHARS,
    )
    run_positions = np.flatnonzero(~(is_word_start & np.roll(is_word_start, -1)))
    run_starts = np.flatnonzero(is_word_start[run_positions])
    run_offsets = np.append(run_starts, len(run_positions)).astype(np.int32)
    char_runs = pa.ListArray.from_arrays(
        run_offsets, cleaned.take(token_ids[run_positions])
    )
    token_ids[run_positions[run_starts]] = len(cleaned) + np.arange(len(run_starts))
    words = pa.concat_arrays(
        [cleaned, pc.binary_join(char_runs, "")]
    ).dictionary_encode()

    is_sentence_start = _split_long_runs(
        is_sentence_start[is_word_start], MAX_SENTENCE_WORDS
    )
    pairs = is_sentence_start.cumsum() - 1 << 32
    pairs |= words.indices.to_numpy()[token_ids[is_word_start]]
    pairs.sort()
    word_ids, sentence_ids = (
        pairs[np.diff(pairs, prepend=-1) != 0].view("<i4").reshape(-1, 2).T
    )
    next_text_ids = np.searchsorted(
        text_starts, np.flatnonzero(is_word_start)[is_sentence_start], side="right"
    )
    return Sentences(words.dictionary, sentence_ids, word_ids, next_text_ids - 1)


def _strip_non_alphanumeric(tokens: pa.Array) -> pa.Array:
    trimmed = pc.utf8_lower(pc.ascii_rtrim(tokens, ".,!?"))
    needs_cleaning = pc.invert(pc.utf8_is_alnum(trimmed))
    cleaned = pc.replace_substring_regex(
        trimmed.filter(needs_cleaning), r"[^\pL\pN\pM]", ""
    )
    return pc.replace_with_mask(trimmed, needs_cleaning, cleaned)


def _split_long_runs(is_start: np.ndarray, max_length: int) -> np.ndarray:
    """Mark extra run starts in ``is_start``, in place, so that no run exceeds ``max_length``."""
    starts = np.flatnonzero(is_start)
    num_splits = (np.diff(starts, append=len(is_start)) - 1) // max_length
    split_ranks = (
        np.arange(num_splits.sum())
        - np.repeat(num_splits.cumsum() - num_splits, num_splits)
        + 1
    )
    is_start[np.repeat(starts, num_splits) + split_ranks * max_length] = True
    return is_start


def _split_long_tokens(tokens: pa.ListArray) -> pa.ListArray:
    is_long = pc.greater(pc.binary_length(tokens.values), MAX_WORD_CHARS)
    delimited = pc.replace_substring_regex(
        tokens.values.filter(is_long), f"(.{{{MAX_WORD_CHARS}}})", r"\1 "
    )
    parts = pc.split_pattern(
        pc.replace_with_mask(tokens.values, is_long, delimited), " "
    )
    return pa.ListArray.from_arrays(parts.offsets.take(tokens.offsets), parts.values)
