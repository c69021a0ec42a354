"""Encode texts as token ids using the vocabulary file of a public tokenizer."""

import os
import string
from array import array
from collections.abc import Callable
from functools import partial
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from recprep.llm.batches import WordCache, iter_text_chunks

# Token ids are stored as packed little-endian unsigned 32-bit integers.
ID_BYTES = 4

_ENCODE_CHUNK_BYTES = 1 << 16
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")#$%&*'
_PROBE_TEXT = f" It's  a\tTest,\n\n12 étés. {_LETTERS}{_PUNCTUATION} "


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` definition file from ``folder``, which defaults to TOKENIZER_DIR.

    Operators ship the definition with their tasks, so executors do not need access to the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text("utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        # The BPE word cache outlives the model, so each task would leak one in its worker.
        tokenizer.model._resize_cache(0)
    return tokenizer


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as packed token ids, without adding special tokens.

    Uses word-level encoding if it matches the tokenizer's own output on a probe text.
    """
    text_encoder = partial(_encode, tokenizer)
    if tokenizer.pre_tokenizer is None:
        return text_encoder
    word_encoder = (
        _ByteLevelWordEncoder if _splits_on_spaces(tokenizer) else _WordEncoder
    )(tokenizer)
    probe = pa.array([_PROBE_TEXT, " ".join(_PROBE_TEXT.split())])
    return (
        word_encoder
        if word_encoder(probe).equals(text_encoder(probe))
        else text_encoder
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded = []
    for chunk in iter_text_chunks(texts, _ENCODE_CHUNK_BYTES):
        encodings = tokenizer.encode_batch_fast(
            chunk.to_pylist(), add_special_tokens=False
        )
        encoded += [array("I", encoding.ids).tobytes() for encoding in encodings]
    return pa.array(encoded, pa.binary())


def _make_stem_encoder(
    tokenizer: Tokenizer, alphabet: str
) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder for strings over ``alphabet`` that need no normalization or splitting."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {ord(char): pre_tokenize(char)[0][0] for char in alphabet}
    tokenize = tokenizer.model.tokenize
    get_id = attrgetter("id")

    def encode(stems: pa.Array) -> pa.Array:
        strings = stems.to_pylist()
        mapped = (
            s if s.isascii() and s.isalpha() else s.translate(char_map) for s in strings
        )
        return pa.array(
            [array("I", map(get_id, tokenize(s))).tobytes() for s in mapped], "binary"
        )

    return encode


def _splits_on_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or " " in token.content for token in added_tokens)
        and not any(token.content.isalpha() for token in added_tokens)
    )


class _ByteLevelWordEncoder:
    """Word-level encoder for byte-level tokenizers, where a word's leading space starts a token.

    Each distinct word is encoded only once. A space that follows other whitespace may belong to
    the previous token, so texts containing one fall back to full-text tokenization.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._encode = partial(_encode, tokenizer)
        self._encode_stems = _make_stem_encoder(tokenizer, f" {_LETTERS}")
        self._word_ids = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(texts, r"[\s\pZ\x0B\x85] ")
        words = pc.split_pattern(
            pc.if_else(needs_fallback, "", texts.cast(pa.string())), " "
        )
        is_first_word = np.zeros(len(words.values), bool)
        is_first_word[words.offsets.to_numpy()[:-1]] = True
        prefixed = pc.binary_join_element_wise(
            pc.if_else(is_first_word, "", " "), words.values, ""
        )
        ids = pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, self._word_ids(prefixed)), b""
        )
        return pc.replace_with_mask(
            ids, needs_fallback, self._encode(texts.filter(needs_fallback))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        has_nonletter = pc.not_equal(pc.utf8_ltrim(words, f" {_LETTERS}"), "")
        ids = self._encode_stems(pc.if_else(has_nonletter, "", words))
        return pc.replace_with_mask(
            ids, has_nonletter, self._encode(words.filter(has_nonletter))
        )


class _WordEncoder:
    """Word-level encoder for uncased tokenizers that drop whitespace and split on punctuation.

    A text's ids are the concatenated ids of its words, so each distinct word is encoded only once.
    Most words are an alphabetic stem with optional trailing punctuation. These stems only need
    lowercasing and are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._stem_ids = WordCache(_make_stem_encoder(tokenizer, _LETTERS))
        self._other_ids = WordCache(partial(_encode, tokenizer))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.values.dictionary_encode()
        vocabulary = encoded.dictionary
        suffixes = pc.utf8_ltrim(vocabulary, _LETTERS)
        is_simple = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(
            is_simple, pc.utf8_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_simple, suffixes, vocabulary)
        ids = pc.binary_join_element_wise(
            self._stem_ids(stems), self._other_ids(remainders), b""
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"")
