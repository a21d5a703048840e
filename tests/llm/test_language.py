"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from mastwatch.llm import language
from mastwatch.llm.language import fit_languages, identify_languages
from mastwatch.llm.plans import language_predictions, read_table
from mastwatch.session import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
TRAINING_DOCS = [
    (seed, prose(seed, 40, lang), lang)
    for seed, lang in enumerate(sorted(SYLLABLES) * 3)
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusions."""

    def get_context_byte_pairs(sample: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + sample.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for start in range(order + 1):
            counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(20, None, "xx"), (21, "", "xx"), (None, prose(0, lang="ru"), None)]
    return fit_languages(
        with_conflicting_columns(
            create_small_df(spark, TRAINING_DOCS + invalid_rows, SCHEMA)
        )
    )


@pytest.mark.parametrize("window_bytes", [7, 1 << 20])
def test_code_lengths_match_reference_ppm(model, monkeypatch, window_bytes):
    monkeypatch.setattr(language, "_WINDOW_BYTES", window_bytes)
    texts = [
        prose(50, 30),
        "",
        "a",
        "th",
        f"Unseen 😀 {prose(51, 20, 'ru')}",
        TRAINING_DOCS[0][1],
    ]
    assert list(model.trees) == sorted(SYLLABLES)
    for lang, bits in zip(
        model.trees, model.code_lengths(pa.array(texts)).T, strict=True
    ):
        training_texts = [
            text for _, text, doc_lang in TRAINING_DOCS if doc_lang == lang
        ]
        assert bits == pytest.approx(
            [reference_ppm_bits(training_texts, text, model.order) for text in texts]
        )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mostly_german = f"{prose(1, 2000)} {prose(2, 300_000, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, prose(9, lang="ru")),
        (5, mostly_german),
        *[(6, prose(7))] * 2,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    results = predictions_df.select("lang_pred", "score").collect()
    assert [row.lang_pred for row in results] == [
        "und",
        "und",
        "und",
        "ru",
        "de",
        "en",
        "en",
    ]
    assert [row.score for row in results] == pytest.approx([0, 0, 0, 1, 1, 1, 1])
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_breaks_ties_alphabetically(spark):
    same_text_df = create_small_df(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    assert identify_languages(same_text_df, fit_languages(same_text_df)).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_languages(create_small_df(spark, [], SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_model_exceeding_max_grams(spark):
    with pytest.raises(ValueError, match="max_grams"):
        fit_languages(create_small_df(spark, TRAINING_DOCS, SCHEMA), max_grams=10)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = (
        language_predictions(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
