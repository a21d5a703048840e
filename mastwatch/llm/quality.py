"""A document quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod, size, xxhash64

from mastwatch.llm.arrays import RaggedArray, make_struct_array
from mastwatch.llm.factorisation import (
    FactorisationMachine,
    TrainingConfig,
    fit_machine,
    sigmoid,
)
from mastwatch.llm.frames import join_sparse_lookup, make_text_udf, sanitize_text
from mastwatch.llm.words import (
    code_points,
    match_code_points,
    shingle_hashes,
    word_hashes,
)
from mastwatch.session import materialize

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
STATISTICS = (
    "characters",
    "words",
    "word_length",
    "letters",
    "capitals",
    "digits",
    "sentence_marks",
    "line_breaks",
    "symbols",
    "richness",
    "commonest_word",
    "repeated_phrases",
)
_FEATURE_COLUMNS = (
    "statistics array<double>, buckets array<int>, strengths array<float>"
)


class StatisticsScaler:
    """Standardises statistics after clipping them to the sample's range, to avoid extrapolating on outliers."""

    def __init__(self, sample: np.ndarray) -> None:
        sample = sample if len(sample) else np.zeros((1, len(STATISTICS)))
        self.least = sample.min(axis=0)
        self.centre = sample.mean(axis=0)
        self.most = sample.max(axis=0)
        # The added constant avoids amplifying noise in low-variance statistics.
        self.spread = sample.std(axis=0) + 0.05

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return (statistics.clip(self.least, self.most) - self.centre) / self.spread


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine, its statistics scaler and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    scale: StatisticsScaler
    metadata: tuple[str, ...]

    def score(self, texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        model_input = _build_model_input(_extract_features(texts, metadata), self.scale)
        return pa.array(sigmoid(self.machine.logits(*model_input)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    max_entries: int = 5_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a classifier to ``labels`` (``doc_id``, ``quality`` of 0 or 1) using each document's full ``text``.

    ``metadata`` lists SQL expressions over ``docs`` whose values, including null, are categorical features. The
    model is fitted on a sample selected by a hash of ``doc_id``: at most ``max_rows`` labelled documents with at
    most ``max_entries`` features in total. Features are computed in Spark, so no text is collected to the driver.

    Labels that are null, have a null id or match no document are ignored. Duplicate rows count once, and a document
    with both labels is an example of both classes. With no labels, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .distinct()
        .withColumn("draw", xxhash64(lit(training.seed), "doc_id"))
        .orderBy("draw", "quality")
        .limit(max_rows)
    )
    features_udf = make_text_udf(lambda: _extract_features, _FEATURE_COLUMNS)
    inputs = docs.select(
        "doc_id", "text", _metadata_buckets(metadata).alias("metadata")
    )
    examples = materialize(
        join_sparse_lookup(inputs, sampled_labels, "doc_id", "inner")
        .select(
            "draw",
            "quality",
            features_udf(sanitize_text(), col("metadata")).alias("features"),
        )
        .distinct()
    )
    machine, scaler = _fit_sample(
        _collect_training_sample(examples, max_entries), training
    )
    pa.default_memory_pool().release_unused()
    return QualityModel(machine, scaler, tuple(metadata))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that a row's full ``text`` is high quality. Null text is treated as empty."""
    return make_text_udf(lambda: model.score, "double")(
        sanitize_text(), _metadata_buckets(model.metadata)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add :func:`quality_score` as ``score``, and ``predicted``: 1 if the score is at least 0.5, otherwise 0.

    Rows are scored independently, including duplicates. Existing columns with the output names are overwritten.
    """
    return docs.withColumn("score", quality_score(model)).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(expression), expr(expression).cast("string"))
        for expression in metadata
    )
    return array(
        *(pmod(value, METADATA_BUCKETS) + WORD_BUCKETS for value in hashes)
    ).cast("array<int>")


def _collect_training_sample(examples: DataFrame, max_entries: int) -> pa.Table:
    """Collect the examples with the lowest ``draw`` hashes that fit within ``max_entries``, in deterministic order."""
    entry_count = F.sum(size("features.buckets") + len(STATISTICS)).alias("entries")
    sizes = examples.groupBy("draw").agg(entry_count).toArrow().sort_by("draw")
    excluded_keys = sizes["draw"].filter(
        np.cumsum(sizes["entries"].to_numpy()) > max_entries
    )
    sample = (
        examples.filter(col("draw") < excluded_keys[0].as_py())
        if len(excluded_keys)
        else examples
    )
    return (
        sample.withColumn("order", xxhash64(*examples.columns))
        .toArrow()
        .sort_by("order")
    )


def _fit_sample(
    sample: pa.Table, training: TrainingConfig
) -> tuple[FactorisationMachine, StatisticsScaler]:
    features = sample["features"].combine_chunks()
    scaler = StatisticsScaler(_statistics_matrix(features))
    feature_count = WORD_BUCKETS + METADATA_BUCKETS + len(STATISTICS)
    return (
        fit_machine(
            *_build_model_input(features, scaler),
            sample["quality"].to_numpy(),
            feature_count,
            training,
        ),
        scaler,
    )


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> pa.StructArray:
    """Extract each text's statistics and its hashed metadata and word features. Word weights are L2-normalised."""
    words = word_hashes(texts)
    buckets, counts = words.with_values(
        (words.values % WORD_BUCKETS).astype(np.int32)
    ).tally()
    weights = np.sqrt(counts.values / np.repeat(words.sizes, buckets.sizes)).astype(
        np.float32
    )
    categories = metadata.flatten().to_numpy().reshape(len(texts), -1)
    buckets, weights = _prepend_features(
        buckets, weights, categories, np.ones(categories.shape)
    )
    statistics = RaggedArray(
        _compute_text_statistics(texts, words).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )
    return make_struct_array(
        statistics=statistics.to_lists(),
        buckets=buckets.to_lists(),
        strengths=buckets.with_values(weights).to_lists(),
    )


def _compute_text_statistics(texts: pa.Array, words: RaggedArray) -> np.ndarray:
    """Compute ``STATISTICS``. Sizes are log-scaled, and ratios use a square root to spread out small values."""
    chars = code_points(texts)
    char_count = np.maximum(chars.sizes, 1)
    word_count = np.maximum(words.sizes, 1)
    letters, uppercase, digits, spaces, punctuation, newlines = (
        chars.with_values(match_code_points(chars.values, predicate)).reduce()
        for predicate in (
            np.char.isalpha,
            np.char.isupper,
            np.char.isdigit,
            np.char.isspace,
            lambda alphabet: np.isin(alphabet, list(".,;:?")),
            lambda alphabet: alphabet == "\n",
        )
    )
    symbols = chars.sizes - letters - digits - spaces - punctuation
    _, term_counts = words.tally()
    trigrams = shingle_hashes(words, 3)
    duplicate_trigrams = trigrams.sizes - trigrams.tally()[0].sizes
    log_sizes = np.log1p(
        [chars.sizes, words.sizes, (chars.sizes - spaces) / word_count]
    )
    char_ratios = np.sqrt(
        np.array([letters, uppercase, digits, punctuation, newlines, symbols])
        / char_count
    )
    # The type-token ratio decreases with text length, whereas the ratio of the logarithms is nearly constant.
    lexical_diversity = np.log1p(term_counts.sizes) / np.log1p(word_count)
    word_ratios = np.sqrt(
        np.array([term_counts.reduce(np.maximum), duplicate_trigrams]) / word_count
    )
    return np.vstack([log_sizes, char_ratios, lexical_diversity, word_ratios]).T


def _statistics_matrix(features: pa.StructArray) -> np.ndarray:
    return (
        features.field("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
    )


def _build_model_input(
    features: pa.StructArray, scaler: StatisticsScaler
) -> tuple[RaggedArray, np.ndarray]:
    """Build the sparse model input: the standardised statistics, followed by the hashed features."""
    standardised = scaler(_statistics_matrix(features))
    stat_indices = np.broadcast_to(
        WORD_BUCKETS + METADATA_BUCKETS + np.arange(len(STATISTICS)), standardised.shape
    )
    buckets, weights = (
        RaggedArray.from_lists(features.field(name))
        for name in ("buckets", "strengths")
    )
    return _prepend_features(buckets, weights.values, stat_indices, standardised)


def _prepend_features(
    features: RaggedArray,
    values: np.ndarray,
    new_features: np.ndarray,
    new_values: np.ndarray,
) -> tuple[RaggedArray, np.ndarray]:
    """Prepend each row of ``new_features`` and ``new_values`` to the matching row of ``features`` and ``values``."""
    width = new_features.shape[1]
    positions = np.repeat(features.offsets[:-1], width)
    offsets = features.offsets + width * np.arange(len(features) + 1)
    combined = RaggedArray(
        np.insert(features.values, positions, new_features.ravel()), offsets
    )
    return combined, np.insert(values, positions, new_values.ravel())
