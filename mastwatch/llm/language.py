"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, after
one escape from each longer context. Escapes follow method C with exclusions (Moffat, "Implementing the PPM data
compression scheme", 1990). The counts are frozen after training, so a text's code length is a plain sum over its
bytes, and the language with the shortest code length is predicted.

An n-gram (``gram``) is a byte and its context, packed into an integer whose lowest byte is the one being encoded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from mastwatch.llm.arrays import RaggedArray, make_struct_array
from mastwatch.llm.frames import join_skewed_lookup, make_text_udf, sanitize_text
from mastwatch.session import materialize

UNDETERMINED = "und"
# Padding for the context of a text's first bytes. This byte never occurs in UTF-8.
_BEFORE_TEXT = 0xFF
_WINDOW_BYTES = 1 << 21


@dataclass(frozen=True)
class ContextLevel:
    """One level of a context tree: sorted n-grams and contexts, with their code lengths in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A context tree (root level first) and a prior cost in bits for each language, in alphabetical order."""

    order: int
    trees: dict[str, list[ContextLevel]]
    prior_bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (row) under each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for window in _iter_ngram_windows(texts, self.order):
            encoded = pa.array(window.values).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += window.with_values(
                    _ngram_code_lengths(tree, unique_ngrams)[indices]
                ).reduce()
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, with its posterior probability and code length."""
        bits = self.code_lengths(texts)
        total_bits = bits + self.prior_bits
        best_idx = total_bits.argmin(axis=1)
        posterior = 1 / np.exp2(total_bits.min(axis=1, keepdims=True) - total_bits).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return make_struct_array(
            lang_pred=pc.if_else(
                has_letter, pa.array(list(self.trees)).take(best_idx), UNDETERMINED
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
            code_bits=pc.if_else(
                has_letter, bits[np.arange(len(texts)), best_idx], None
            ),
        )


def fit_languages(
    docs: DataFrame,
    order: int = 3,
    rows_per_language: int = 20_000,
    max_grams: int = 4_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on the full ``text`` of documents with a ``lang``.

    A language with more than ``rows_per_language`` documents is downsampled to about that many by a hash of
    ``doc_id``. N-grams are counted in Spark. If there are more than ``max_grams`` distinct n-grams, ``ValueError``
    is raised before they are collected to the driver; the model is never pruned.

    Rows with a null language are ignored, as are languages whose texts are all null or empty. Duplicate rows are
    counted each time. Empty input produces a model with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6, so that a gram fits a long")
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), 1 << 53) / (1 << 53)
    labelled = docs.select(
        col("lang").cast("string"), sample_key.alias("draw"), "text"
    ).filter("lang IS NOT NULL")
    doc_counts = labelled.groupBy("lang").agg(count("*").alias("documents"))
    sample = join_skewed_lookup(labelled, doc_counts, "lang", ["draw"]).filter(
        col("draw") * col("documents") < rows_per_language
    )
    ngram_counts = materialize(
        sample.select("lang", sanitize_text().alias("text"))
        .mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, count long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    if (size := ngram_counts.count()) > max_grams:
        raise ValueError(
            f"the model would hold {size} grams; lower order or rows_per_language, or raise max_grams"
        )

    table = ngram_counts.toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], language))
        trees[language] = _build_context_tree(
            lang_table["gram"].to_numpy(), lang_table["count"].to_numpy(), order
        )
    docs_per_lang = dict(doc_counts.filter(col("lang").isin(list(trees))).collect())
    priors = np.array(
        [docs_per_lang[language] / sum(docs_per_lang.values()) for language in trees]
    )
    return LanguageModel(order, trees, -np.log2(priors))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and its ``code_bits``, based only on the full ``text``.

    A text that is null or has no letters gets ``und``, with score 0 and null bits, as does every text if the model
    has no languages. Ties are broken alphabetically. All rows are preserved, and existing columns with the output
    names are overwritten. Long texts are processed in windows of bounded size.
    """
    if not model.trees:
        defaults = {
            "lang_pred": lit(UNDETERMINED),
            "score": lit(0.0),
            "code_bits": lit(None).cast("double"),
        }
        return docs.withColumns(defaults)
    predict = make_text_udf(
        lambda: model.predict,
        "lang_pred string, score double, code_bits double",
        _WINDOW_BYTES,
    )
    prediction = predict(sanitize_text())
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "code_bits")}
    )


def _iter_ngram_windows(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield the n-gram of every byte, in windows. Each window has one row per text, empty for texts outside it."""
    data = RaggedArray.from_bytes(texts)
    for start in range(0, len(data.values), _WINDOW_BYTES):
        context_start = max(start - order, 0)
        stop = min(start + _WINDOW_BYTES, len(data.values))
        text_starts = (
            data.offsets[(data.offsets >= context_start) & (data.offsets < stop)]
            - context_start
        )
        lagged_bytes = data.values[context_start:stop]
        ngrams = np.zeros((stop - context_start, 8), np.uint8)
        for lag in range(order + 1):
            ngrams[:, lag] = lagged_bytes
            lagged_bytes = np.roll(lagged_bytes, 1)
            lagged_bytes[text_starts] = _BEFORE_TEXT
        yield RaggedArray(
            ngrams.view("<i8").ravel()[start - context_start :],
            data.offsets.clip(start, stop) - start,
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for window in _iter_ngram_windows(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                ngrams, counts = np.unique(window.values, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _truncate_contexts(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each n-gram's context to its last ``depth`` bytes."""
    return ngrams & ((1 << 8 * (depth + 1)) - 1)


def _build_context_tree(
    full_ngrams: np.ndarray, full_counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Compute the code lengths at every depth from the counts of the highest-order n-grams.

    An escape excludes the bytes observed in its context, which scales up all remaining probabilities in the next
    shorter context by the same factor. That factor is included in the escape cost.
    """
    tree: list[ContextLevel] = []
    for depth in range(order + 1):
        ngrams, ngram_idx = np.unique(
            _truncate_contexts(full_ngrams, depth), return_inverse=True
        )
        counts = np.bincount(ngram_idx, full_counts)
        contexts, context_idx, num_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + num_symbols
        if tree:
            parent_bits = tree[-1].gram_bits[
                np.searchsorted(tree[-1].grams, _truncate_contexts(ngrams, depth - 1))
            ]
            excluded_mass = np.bincount(context_idx, np.exp2(-parent_bits))
        else:
            excluded_mass = num_symbols / 256
        escape_bits = np.log2(totals / num_symbols * (1 - excluded_mass))
        tree.append(
            ContextLevel(
                ngrams, np.log2(totals[context_idx] / counts), contexts, escape_bits
            )
        )
    return tree


def _ngram_code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the bits needed for each n-gram's last byte, escaping to shorter contexts until one predicts it."""
    bits = np.zeros(len(ngrams))
    pending = np.argsort(ngrams)
    for depth, level in reversed(list(enumerate(tree))):
        truncated = _truncate_contexts(ngrams[pending], depth)
        ngram_found, ngram_bits = _lookup_sorted(
            level.grams, level.gram_bits, truncated
        )
        context_found, escape_bits = _lookup_sorted(
            level.contexts, level.escape_bits, truncated >> 8
        )
        bits[pending] += np.where(ngram_found, ngram_bits, escape_bits * context_found)
        pending = pending[~ngram_found]
    bits[pending] += math.log2(256)
    return bits


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the sorted ``keys``. Return a match mask and values that are valid only for matches."""
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return keys[indices] == queries, values[indices]
