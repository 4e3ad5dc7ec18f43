"""Language identification with a mixture model.

Each language is a distribution over hashed character n-grams, estimated from all labelled texts. A
document is split into short segments, and each segment is scored under every language.
Expectation-maximisation then fits the mixing proportions. Languages are added by forward selection
while each improves the log-likelihood by more than a penalty. A uniform background component
absorbs gibberish and scripts not seen in training.

A prediction uses the full text and nothing else, so it is independent of the other rows in the
table. Null texts and texts without letters are ``und`` with score 0, as is every text if the model
is empty, e.g. when trained on an empty table. Training rows are not deduplicated. Ties go to the
language that sorts first.
"""

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinetally.llm.tasks import Batches, map_partitions, map_text, iter_tuples

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 4)
SEGMENT_CHARS = 24
# Caps the model size sent to tasks (4 bytes per cell). More languages means fewer buckets each.
MAX_MODEL_CELLS = 1 << 24

_MAX_BUCKET_BITS = 18
# Log-likelihood gain required to add a language, on top of the BIC term log(num_segments) / 2.
_LANGUAGE_PENALTY = 3.0
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3
_CHARS_PER_BATCH = 2048 * SEGMENT_CHARS
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass
class NGramHasher:
    """Hashes character n-grams of a text normalized to lowercase words separated by single spaces."""

    bucket_bits: int

    def __call__(self, text: str) -> np.ndarray:
        """Return the hash buckets, with one row per n-gram length and one column per character."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        chars = self._folded.take(code_points)
        if not chars.all():
            for code_point in np.unique(code_points[chars == 0]):
                is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
                )
            chars = self._folded.take(code_points)
        is_letter = chars != _SPACE
        chars = chars[:-1][is_letter[:-1] | is_letter[1:]]
        hashes, rows = np.ones(len(chars), np.uint32), []
        for offset in range(max(NGRAM_LENGTHS)):
            num_in_bounds = max(len(chars) - offset, 0)
            hashes[:num_in_bounds] += chars[offset:]
            hashes[num_in_bounds:] += _SPACE
            hashes *= _HASH_MULTIPLIER
            if offset + 1 in NGRAM_LENGTHS:
                rows.append(hashes >> (32 - self.bucket_bits))
        return np.array(rows, np.intp)

    @cached_property
    def _folded(self) -> np.ndarray:
        """Lazily filled lookup table of normalized code points; 0 means not yet computed."""
        return np.zeros(0x110000, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against a uniform distribution, per n-gram bucket and language."""

    languages: Sequence[str]
    evidence: np.ndarray
    ngrams: NGramHasher

    def identify(self, text: Column) -> Column:
        """Return a struct of the dominant ``lang``, its share as ``score``, and the full ``mixture``.

        The shares sum to less than 1 if part of the text matches no trained language.
        """
        return map_text(text, self.infer, _PREDICTION_SCHEMA)

    def infer(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the :meth:`identify` prediction for a single text."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        log_likelihoods = self._segment_scores(text)
        shares = select_mixture(log_likelihoods)[:-1]
        ranked = np.lexsort((-log_likelihoods[:, :-1].sum(axis=0), -shares))
        mixture = [
            (self.languages[i], float(shares[i])) for i in ranked if shares[i] > 0
        ]
        return self.languages[ranked[0]], float(shares[ranked[0]]), mixture

    def _segment_scores(self, text: str) -> np.ndarray:
        """Score each segment (row) under each language (column); the last column is the uniform model."""
        buckets = self.ngrams(text)
        scores = np.zeros(
            (math.ceil(buckets.shape[1] / SEGMENT_CHARS), len(self.languages) + 1)
        )
        for start in range(0, buckets.shape[1], _CHARS_PER_BATCH):
            char_scores = self.evidence.take(
                buckets[:, start : start + _CHARS_PER_BATCH], 0
            ).sum(axis=0)
            segment_sums = np.add.reduceat(
                char_scores, np.arange(0, len(char_scores), SEGMENT_CHARS)
            )
            scores[start // SEGMENT_CHARS :][: len(segment_sums), :-1] = segment_sums
        # N-grams overlap, so divide by the number of times each character was counted.
        return scores / sum(NGRAM_LENGTHS)


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters."""
    training_df = labelled_docs.select("lang", "text").dropna()
    cells_per_language = MAX_MODEL_CELLS // max(
        labelled_docs.select("lang").dropna().distinct().count(), 1
    )
    if cells_per_language < 2:
        raise ValueError(
            "The column lang holds millions of values, which cannot be languages"
        )
    bits = min(_MAX_BUCKET_BITS, cells_per_language.bit_length() - 1)
    counts = (
        map_partitions(
            training_df,
            _count_ngrams,
            "lang string, bucket bigint, n bigint",
            bits=bits,
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    count_matrix = np.zeros((1 << bits, len(languages)), np.float32)
    lang_indices = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    count_matrix[counts["bucket"].to_numpy(), lang_indices.to_numpy()] = counts[
        "n"
    ].to_numpy()
    # Witten-Bell smoothing: languages with less training data reserve more mass for unseen n-grams.
    num_types = np.count_nonzero(count_matrix, axis=0)
    totals = count_matrix.sum(axis=0, dtype=np.float64)
    log_ratios = np.log(
        (count_matrix * len(count_matrix) + num_types) / (totals + num_types),
        dtype=np.float32,
    )
    return LanguageModel(languages, log_ratios, NGramHasher(bits))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose dominant language has a share of at least ``min_score``, with all columns.

    An empty model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.identify(col("text"))
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def select_mixture(log_likelihoods: np.ndarray) -> np.ndarray:
    """Return each component's (column's) share of the segments (rows), or 0 if it is not selected."""
    shifted = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    likelihoods = np.exp(np.maximum(shifted, -500.0))
    penalty = _LANGUAGE_PENALTY + math.log(len(likelihoods)) / 2
    candidates = np.argsort(-fit_proportions(likelihoods)[0], kind="stable")
    best_proportions = np.ones(1)
    best_log_likelihood = shifted[:, candidates[0]].sum()
    for num_components in range(2, len(candidates) + 1):
        proportions, log_likelihood = fit_proportions(
            likelihoods[:, candidates[:num_components]]
        )
        if log_likelihood - penalty <= best_log_likelihood:
            break
        best_proportions = proportions
        best_log_likelihood = log_likelihood
    shares = np.zeros(len(candidates))
    shares[candidates[: len(best_proportions)]] = (
        best_proportions / best_proportions.sum()
    )
    return shares


def fit_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the columns' mixing proportions with EM and return them with their log-likelihood."""
    num_segments, num_components = likelihoods.shape
    proportions = np.full(num_components, 1 / num_components)
    for _ in range(_MAX_ITERATIONS):
        previous = proportions
        proportions = (
            previous * ((1 / (likelihoods @ previous)) @ likelihoods) / num_segments
        )
        if abs(proportions - previous).max() < _TOLERANCE:
            break
    return proportions, float(np.log(likelihoods @ proportions).sum())


def _count_ngrams(batches: Batches, bits: int) -> Batches:
    hasher = NGramHasher(bits)
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = np.zeros(1 << bits, np.int64)
            for _, text in iter_tuples([batch.filter(pc.equal(batch["lang"], lang))]):
                np.add.at(counts, hasher(text).ravel(), 1)
            buckets = np.flatnonzero(counts)
            columns = {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
            yield pa.record_batch(columns)
