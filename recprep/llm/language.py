"""Language identification using rank-order n-gram profiles.

A profile lists character n-grams by descending frequency. A document is assigned the language
whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle, "N-gram-based
text categorization", 1994).

Edge cases: text that is null or has no letters is labelled ``und`` with score 0, as is all text
when there are no profiles. Training ignores rows with no text or language. Text is never
truncated. Frequency ties are broken by n-gram code, and distance ties by language name. Duplicate
rows each count in training and each get a result. Ids are passed through, including nulls. Empty
input produces an empty result. Other columns are ignored, regardless of their names.
"""

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from recprep.llm.batches import make_text_udf, iter_text_chunks
from recprep.llm.documents import text_or_empty
from recprep.llm.hashing import code_points
from recprep.operators.skew import top_k

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 3000
DOCUMENT_PROFILE_SIZE = 400

# Profiles are sent to every task, so cap their total size (500 languages at the default size).
MAX_PROFILE_ROWS = 1_500_000

_WORD_BOUNDARY = ord(" ")
_SYMBOL_BITS = 16
_MAX_NGRAM_LENGTH = 4
_SYMBOLS_PER_CHUNK = 1 << 18
_RANKING_SHARDS = 32


def _build_symbol_table() -> np.ndarray:
    """Map code points to 16-bit symbols. Letters above U+FFFF share the unused surrogate range."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    symbols = np.where(points > 0xFFFF, 0xD800 + points % 0x800, points)
    return np.where(
        np.strings.isalpha(points.view("<U1")), symbols, _WORD_BOUNDARY
    ).astype(np.uint16)


def _count_ngrams(text: str, symbol_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes and counts of the 1- to 4-grams in a text's space-padded words."""
    symbols = symbol_table[code_points(f" {text.lower()} ")]
    chunk_counts = [
        np.unique(
            _encode_ngrams(symbols, start, start + _SYMBOLS_PER_CHUNK),
            return_counts=True,
        )
        for start in range(0, len(symbols), _SYMBOLS_PER_CHUNK)
    ]
    return chunk_counts[0] if len(chunk_counts) == 1 else _merge_counts(chunk_counts)


def _encode_ngrams(symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Encode the n-grams starting in ``[start, stop)`` as integers."""
    chunk = symbols[start : stop + _MAX_NGRAM_LENGTH - 1].astype(np.int64)
    is_letter = chunk != _WORD_BOUNDARY
    in_word_masks = [
        is_letter,
        is_letter[:-1] | is_letter[1:],
        is_letter[1:-1],
        is_letter[1:-2] & is_letter[2:-1],
    ]
    codes, encoded = chunk, []
    for length, mask in enumerate(in_word_masks, start=1):
        encoded.append(codes[: stop - start].compress(mask[: stop - start]))
        if length < _MAX_NGRAM_LENGTH:
            codes = codes[:-1] << _SYMBOL_BITS | chunk[length:]
    return np.concatenate(encoded)


def _merge_counts(
    chunk_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse, counts).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = _build_symbol_table()
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            joined = (" ".join(chunk.to_pylist()) for chunk in iter_text_chunks(texts))
            grams, counts = _merge_counts(
                [_count_ngrams(text, symbol_table) for text in joined]
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
            )


def learn_profiles(
    labelled: DataFrame, grams: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return each language's most frequent n-grams as (lang, gram, rank), given (text, lang) rows.

    ``gram`` packs up to four 16-bit characters. Counts are pre-aggregated before the shuffle, and
    each language is first ranked in shards, so skew towards one language causes no bottleneck.
    """
    counts = (
        labelled.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = [desc("n"), "gram"]
    sharded = counts.withColumn("shard", pmod(F.hash("gram"), lit(_RANKING_SHARDS)))
    top_per_shard = top_k(sharded, ["lang", "shard"], order, grams)
    return top_k(top_per_shard, ["lang"], order, grams).select("lang", "gram", "rank")


@dataclass
class _LanguageClassifier:
    """Nearest-profile classifier that stores the entries of all profiles sorted by n-gram."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    document_grams: int
    penalty: int
    symbol_of: np.ndarray | None = None

    def __call__(self, text: str) -> tuple[str, float, float]:
        if self.symbol_of is None:
            self.symbol_of = _build_symbol_table()
        grams, counts = _count_ngrams(text, self.symbol_of)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self.document_grams]]
        distances = self._out_of_place(profile)
        nearest, second_nearest = np.sort(np.append(distances, 1.0))[:2]
        margin = 1 - nearest / second_nearest if second_nearest else 0.0
        return self.languages[distances.argmin()], margin, 1 - nearest

    def _out_of_place(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language, where 1 means no shared n-grams."""
        starts = np.searchsorted(self.grams, profile)
        n_matches = np.searchsorted(self.grams, profile, side="right") - starts
        indices = np.arange(n_matches.sum()) + np.repeat(
            starts - (n_matches.cumsum() - n_matches), n_matches
        )
        doc_ranks = np.repeat(np.arange(1, len(profile) + 1), n_matches)
        match_scores = self.penalty - np.abs(self.ranks[indices] - doc_ranks)
        totals = np.bincount(self.owners[indices], match_scores, len(self.languages))
        return 1 - totals / (self.penalty * len(profile))


def _predict_language(profiles: DataFrame, document_grams: int) -> Column:
    entries = (
        profiles.select("lang", "gram", "rank").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if len(entries) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have over {MAX_PROFILE_ROWS} n-grams; learn shorter ones"
        )
    entries = entries.sort_by("gram")
    languages = entries["lang"].unique().sort()
    ranks = entries["rank"].to_numpy()
    classifier = _LanguageClassifier(
        languages=languages.to_pylist(),
        grams=entries["gram"].to_numpy(),
        owners=pc.index_in(entries["lang"], languages).to_numpy(),
        ranks=ranks,
        document_grams=document_grams,
        penalty=int(ranks.max(initial=document_grams)),
    )
    return make_text_udf(classifier, "lang_pred string, score double, fit double")(
        text_or_empty()
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, document_grams: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Return (doc_id, lang_pred, score, fit) for each row, using only its text and no shuffle.

    ``score`` is the relative distance margin between the nearest and second-nearest languages.
    ``fit`` is 1 if the text's n-gram ranks match the predicted language's, and 0 if they share no
    n-grams.
    """
    predictions = docs.select(
        "doc_id", _predict_language(profiles, document_grams).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    profiles: DataFrame,
    languages: Collection[str] | None = None,
    min_fit: float = 0.3,
    document_grams: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Return the rows written in one of ``languages`` (default: any learned language), unchanged.

    A row is dropped if its prediction is ``und`` or its fit to the nearest language is below
    ``min_fit``, as happens with unseen scripts and random letters.
    """
    prediction = _predict_language(profiles, document_grams)
    is_accepted = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["fit"] >= min_fit
    )
    if languages is not None:
        is_accepted &= prediction["lang_pred"].isin(list(languages))
    return docs.filter(is_accepted)
