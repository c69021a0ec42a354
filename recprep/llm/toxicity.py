"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel between two sentences sums the string kernel over their words, and is approximated with
Nyström landmarks (Williams and Seeger, NIPS 2000). A sentence's margin is then a sum over its
words, so a task evaluates the kernel once per distinct word, and scoring needs no shuffle.

Labels may apply to sentences or whole documents. Every sentence of a clean text is negative. In a
toxic text, the highest-margin sentence is positive, as are a few more if clean texts rarely reach
their margins. Training alternates between selecting sentences and fitting the SVM (Andrews et al.,
"Support vector machines for multiple-instance learning", NIPS 2002).

Edge cases: texts that are null or have no words score 0 and are ignored in training. Unlabelled
rows are also ignored in training. Texts are scored without truncation. If there are no toxic
examples, every text scores 0. Examples are deduplicated, and margin ties go to the first sentence.
Every row is scored, even if its id is null or duplicated. An empty table gives an empty result,
and other columns are never read, regardless of their names.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    length,
    lit,
    sqrt,
    tanh,
    xxhash64,
)

from recprep.llm.batches import WordCache, iter_text_chunks
from recprep.llm.documents import text_or_empty
from recprep.llm.sentences import Sentences, split_sentences
from recprep.llm.string_kernel import Landmarks
from recprep.runtime import materialize_lookup, materialize

# Maximum number of training texts per class.
EXAMPLES_PER_CLASS = 2000
NUM_LANDMARKS = 384

# Besides its maximum margin, a text is scored on the mean margin of its top 1/N sentences.
_TOP_SENTENCE_DIVISOR = 12
_CLEAN_SENTENCES_PER_TEXT = 2
_TOXIC_SENTENCES_PER_TEXT = 4
# Extra sentences from toxic texts must exceed this quantile of the clean texts' maximum margins,
# and are only used if there are at least this many per toxic text on average.
_CLEAN_QUANTILE = 0.995
_EXTRA_SENTENCES_PER_TEXT = 0.25
_TEXT_CHUNK_BYTES = 4 << 20
_SENTENCES_PER_CHUNK = 2000
_SELECTED_SENTENCES_SCHEMA = "toxic int, rank long, margin double, words array<string>"

Sentence = tuple[str, ...]


@dataclass(frozen=True)
class ToxicityModel:
    """SVM whose sentence margin is ``bias`` plus a weighted sum of word-landmark kernel values.

    ``calibration`` holds the weights that map (maximum margin, mean top margin, 1) to log odds.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float = 0.0
    calibration: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def word_margins(self, words: pa.Array) -> pa.Array:
        return pa.array(self.landmarks.expansion(words.to_pylist(), self.coefficients))


def sample_examples(
    docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS
) -> DataFrame:
    """Return (text, toxic) for at most ``per_class`` ids per class in the (doc_id, toxic) labels.

    Ids are sampled by hash before any text is read. An id with conflicting labels is treated as
    toxic.
    """
    doc_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = materialize_lookup(
        _sample_per_class(doc_labels, "doc_id", per_class)
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )


def _sample_per_class(df: DataFrame, hash_column: str, per_class: int) -> DataFrame:
    clean, toxic = (
        df.filter(col("toxic").cast("int") == label)
        .orderBy(xxhash64(hash_column))
        .limit(per_class)
        for label in (0, 1)
    )
    return clean.union(toxic)


def train_toxicity(
    examples: DataFrame,
    per_class: int = EXAMPLES_PER_CLASS,
    landmarks: int = NUM_LANDMARKS,
    cost: float = 3.0,
    num_iterations: int = 3,
) -> ToxicityModel | None:
    """Fit a model on at most ``per_class`` distinct (text, toxic) rows per class.

    Word counting and sentence selection run in Spark. Only the selected sentences are collected
    for the solver: per iteration, up to six for each clean/toxic pair of texts, with at most twelve
    words each. Half the landmarks are the words most associated with toxic texts, and half are the
    clean words most easily confused with them. Returns None if no word indicates toxicity.
    """
    deduplicated = examples.select("text", col("toxic").cast("int")).dropna().distinct()
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    sample = materialize(
        _sample_per_class(materialize(deduplicated), "text", per_class).repartition(
            num_partitions
        )
    )
    toxic_words = _top_toxic_words(sample, landmarks // 2)
    if not toxic_words:
        return None
    initial_basis = Landmarks(list(toxic_words))
    whitening = initial_basis.whitening()
    model = ToxicityModel(
        initial_basis, whitening @ whitening.T @ np.square(list(toxic_words.values()))
    )
    clean = set()
    for _ in range(num_iterations):
        select_sentences = partial(_select_top_sentences, model)
        candidates = (
            sample.mapInArrow(select_sentences, _SELECTED_SENTENCES_SCHEMA)
            .toArrow()
            .to_pylist()
        )
        toxic = _select_positive_sentences(candidates)
        clean |= {tuple(sorted(row["words"])) for row in candidates if not row["toxic"]}
        confusable = [
            word for word in _confusable_words(model, clean) if word not in toxic_words
        ]
        basis = Landmarks([*toxic_words, *confusable[: landmarks - len(toxic_words)]])
        model = _fit_sentence_model(sorted(toxic), sorted(clean), basis, cost)
    scored = (
        sample.select("toxic", _margin_features(model).alias("of"))
        .select("toxic", "of.*")
        .dropna()
    )
    columns = (
        scored.toArrow()
        .sort_by([(name, "ascending") for name in scored.columns])
        .columns
    )
    return replace(
        model, calibration=_calibrate(*(column.to_numpy() for column in columns))
    )


def _top_toxic_words(sample: DataFrame, max_words: int) -> dict[str, float]:
    """Return the words most overrepresented in toxic texts, mapped to their scores."""
    base_rate = sample.agg(avg("toxic")).first()[0] or 0.0
    excess = (F.sum("toxic") - F.sum("texts") * min(base_rate, 0.9)) / sqrt(
        F.sum("texts") + 3
    )
    word_scores = (
        sample.mapInArrow(_count_words, "word string, texts long, toxic double")
        .filter(length("word") > 1)
        .groupBy("word")
        .agg(excess.alias("excess"))
        .filter(col("excess") > 0)
    )
    return dict(word_scores.orderBy(desc("excess"), "word").limit(max_words).collect())


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Sentences, np.ndarray]]:
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            yield split_sentences(texts), labels[: len(texts)]
            labels = labels[len(texts) :]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sentences, labels in _iter_labelled_chunks(batches):
        vocab_size = len(sentences.vocabulary)
        pairs = np.sort(
            sentences.text_of_sentence[sentences.sentence] * vocab_size + sentences.word
        )
        text_idx, word_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], vocab_size
        )
        doc_freq = np.bincount(word_idx, minlength=vocab_size)
        toxic_freq = np.bincount(word_idx, labels[text_idx], vocab_size)
        counts = {
            "word": sentences.vocabulary,
            "texts": doc_freq,
            "toxic": toxic_freq.astype(float),
        }
        yield pa.record_batch(counts)


def _rank_sentences(
    sentences: Sentences, margin_cache: WordCache
) -> tuple[np.ndarray, ...]:
    """Return sentence indices, margins without bias, and ranks, by descending margin per text."""
    word_margins = margin_cache(sentences.vocabulary).to_numpy()
    margins = np.bincount(sentences.sentence, word_margins[sentences.word]).round(9)
    text_idx = sentences.text_of_sentence
    order = np.lexsort((-margins, text_idx))
    return (
        order,
        margins[order],
        np.arange(len(order)) - np.searchsorted(text_idx, text_idx),
    )


def _select_top_sentences(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    margin_cache = WordCache(model.word_margins)
    for sentences, labels in _iter_labelled_chunks(batches):
        order, margins, rank = _rank_sentences(sentences, margin_cache)
        text_idx = sentences.text_of_sentence
        toxic_limits = np.minimum(
            1 + np.bincount(text_idx) // _TOP_SENTENCE_DIVISOR,
            _TOXIC_SENTENCES_PER_TEXT,
        )
        is_selected = rank < np.where(
            labels[text_idx], toxic_limits[text_idx], _CLEAN_SENTENCES_PER_TEXT
        )
        ranked = pa.record_batch(
            {"toxic": labels[text_idx], "rank": rank, "margin": margins}
        )
        if is_selected.any():
            yield ranked.filter(is_selected).append_column(
                "words", sentences.spelled(order[is_selected])
            )


def _select_positive_sentences(candidates: list[dict]) -> set[Sentence]:
    """Select the sentences from toxic texts to use as positive examples.

    Using only the top sentence would mostly reinforce the current model and miss rarer insults.
    Extra sentences are included only if they are common in toxic texts. When each text has a
    single insult, the few that exceed the threshold do so by chance and are not toxic.
    """
    clean_margins = [
        row["margin"] for row in candidates if not row["toxic"] and row["rank"] == 0
    ]
    threshold = np.quantile(clean_margins, _CLEAN_QUANTILE) if clean_margins else np.inf
    top = [row for row in candidates if row["toxic"] and row["rank"] == 0]
    extra = [
        row
        for row in candidates
        if row["toxic"] and row["rank"] > 0 and row["margin"] > threshold
    ]
    include_extra = len(extra) >= _EXTRA_SENTENCES_PER_TEXT * len(top)
    return {
        tuple(sorted(row["words"])) for row in (top + extra if include_extra else top)
    }


def _confusable_words(model: ToxicityModel, clean: set[Sentence]) -> list[str]:
    counts = Counter(word for sentence in clean for word in sentence if len(word) > 1)
    words = sorted(counts)
    margins = np.maximum(model.landmarks.expansion(words, model.coefficients), 0)
    confusion_scores = margins**2 * np.sqrt([counts[word] for word in words])
    return [words[i] for i in np.argsort(-confusion_scores, kind="stable")]


def _insert_random_letter(word: str, seed: int) -> str:
    position, letter = divmod(zlib.crc32(word.encode(), seed), 26)
    position = 1 + position % max(len(word) - 1, 1)
    return word[:position] + chr(ord("a") + letter) + word[position:]


def _fit_sentence_model(
    toxic: Sequence[Sentence],
    clean: Sequence[Sentence],
    landmarks: Landmarks,
    cost: float,
) -> ToxicityModel:
    """Fit the SVM, augmenting toxic sentences with a random letter per word to resist typos."""
    augmented = [
        [_insert_random_letter(word, n) for word in words]
        for n, words in enumerate(toxic)
    ]
    sentences = [*toxic, *augmented, *clean]
    sizes = [len(toxic), len(toxic), len(clean)]
    whitening = landmarks.whitening().astype(np.float32)
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_CHUNK):
        word_to_idx = {}
        chunk = sentences[start : start + _SENTENCES_PER_CHUNK]
        word_indices = [
            [word_to_idx.setdefault(word, len(word_to_idx)) for word in words]
            for words in chunk
        ]
        kernel = landmarks.kernel(list(word_to_idx))
        kernel_sums = np.array(
            [kernel[indices].sum(axis=0) for indices in word_indices]
        )
        features[start : start + len(chunk), :-1] = kernel_sums @ whitening
    weights = _solve_svm(
        features, np.repeat([1, 1, -1], sizes), np.repeat([1, 0.1, 1], sizes), cost
    )
    return ToxicityModel(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, margins: np.ndarray, cost: float
) -> np.ndarray:
    """Minimize the squared hinge loss with Newton steps until convergence (Chapelle, 2007)."""

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(margins - labels * (features @ weights.astype(np.float32)), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / cost + np.square(hinge_losses(weights)).sum()

    weights, ridge = np.zeros(features.shape[1]), np.eye(features.shape[1]) / cost
    targets = (labels * margins).astype(np.float32)
    while True:
        is_support = hinge_losses(weights) > 0
        support = features[is_support]
        step = (
            np.linalg.solve(
                support.T @ support + ridge, support.T @ targets[is_support]
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(5)), key=loss
        )
        if not loss(next_weights) < 0.999 * loss(weights):
            return min(weights, next_weights, key=loss)
        weights = next_weights


def _calibrate(labels: np.ndarray, *feature_columns: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling. L2 regularization keeps the weights finite for separable classes."""
    features = np.column_stack([*feature_columns, np.ones(len(labels))])
    weights = np.zeros(features.shape[1])
    step = np.inf
    # This upper bound on the Hessian guarantees that every step reduces the loss.
    inverse = np.linalg.inv(features.T @ features / 4 + np.eye(len(weights)))
    while np.abs(step).max() > 1e-5:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        step = inverse @ (features.T @ (labels - probabilities) - weights)
        weights += step
    return tuple(weights.tolist())


def _margin_features(model: ToxicityModel) -> Column:
    """Return the maximum margin and mean top margin of ``text``; null if it has no sentences."""

    def featurize_texts(texts: pa.Array, margin_cache: WordCache) -> pa.Array:
        sentences = split_sentences(texts)
        _, margins, rank = _rank_sentences(sentences, margin_cache)
        text_idx = sentences.text_of_sentence
        counts = np.bincount(text_idx, minlength=len(texts))
        means = [
            np.bincount(text_idx, margins * (rank < top_k[text_idx]), len(texts))
            / top_k
            + model.bias
            for top_k in (np.ones_like(counts), 1 + counts // _TOP_SENTENCE_DIVISOR)
        ]
        columns = [pa.array(mean, mask=counts == 0) for mean in means]
        return pa.StructArray.from_arrays(columns, ["worst", "mean"])

    def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margin_cache = WordCache(model.word_margins)
        for batch in batches:
            chunks = iter_text_chunks(batch, _TEXT_CHUNK_BYTES)
            yield pa.concat_arrays(
                [featurize_texts(texts, margin_cache) for texts in chunks]
            )

    return arrow_udf(featurize_batches, "worst double, mean double")(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return (doc_id, score) for every row, where score is the probability of a toxic label."""
    if model is None:
        return docs.select("doc_id", lit(0.0).alias("score"))
    max_weight, mean_weight, intercept = model.calibration
    log_odds = col("of.worst") * max_weight + col("of.mean") * mean_weight + intercept
    score = coalesce((1 + tanh(log_odds / 2)) / 2, lit(0.0))
    features = docs.select("doc_id", _margin_features(model).alias("of"))
    return features.select("doc_id", score.alias("score"))
