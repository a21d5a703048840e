"""Tests for benchmark decontamination using synthetic benchmark items."""

from __future__ import annotations

import re

import pytest

from mastwatch.llm.contamination import (
    ContainmentSearch,
    drop_contaminated,
    find_contamination,
)
from mastwatch.llm.plans import contamination_report, read_table
from mastwatch.session import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    prose(1000 + num_words, num_words)
    for num_words in (5, 6, 9, 14, 21, 37, 60, 200, 700)
]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_containment(docs: list, items: list) -> dict[tuple[int, int], float]:
    item_shingles = [
        (item_id, item_set) for item_id, text in items if (item_set := shingles(text))
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in docs]
    scores = {
        (doc_id, item_id): len(item_set & doc_set) / len(item_set)
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [12_000, 1 << 20])
def test_containment_search_matches_brute_force(spark, block_bytes):
    texts = [f"{prose(0, 200_000)} {BENCHMARK_ITEMS[0]}", " ".join(BENCHMARK_ITEMS)]
    for seed, item in enumerate(BENCHMARK_ITEMS * 4, 1):
        words = item.split()
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        texts += [
            f"{prose(seed, 37 * seed)} {item.upper().replace(' ', ', ')} {prose(-seed)}",
            f"{prose(seed)} {replace_random_words(item, seed % 4, seed)}",
            f"{halves[1]} {prose(seed, 900)} {halves[0]}",
            f"{prose(seed)} {' '.join(words[:-2])}",
        ]
    docs = list(enumerate(texts))
    items = list(enumerate(BENCHMARK_ITEMS))
    search = ContainmentSearch(block_bytes=block_bytes)
    matches = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), search
    )
    matches = matches.selectExpr("doc_id", "inline(contained)").collect()
    expected = brute_force_containment(docs, items)
    assert 0.8 in expected.values() and len(matches) == len(expected)
    assert {(row.doc_id, row.item_id): row.containment for row in matches} == expected


def test_drop_contaminated_handles_edge_case_rows(spark):
    items_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEMS[3]),
            (1, BENCHMARK_ITEMS[3]),
            (None, BENCHMARK_ITEMS[4]),
            (3, None),
            (4, "..."),
            (5, "two words"),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, "two words and more"),
        (None, prose(1)),
        *[(7, prose(2))] * 2,
    ]
    contaminated_rows = [
        (5, "Two words!"),
        (None, BENCHMARK_ITEMS[4]),
        *[(7, BENCHMARK_ITEMS[3])] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    clean_df = drop_contaminated(docs_df, with_conflicting_columns(items_df))
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == sorted(
        clean_rows, key=repr
    )


def test_duplicate_rows_list_each_item_once_across_blocks(spark):
    docs_df = make_documents_df(spark, [(None, " ".join(BENCHMARK_ITEMS))] * 3)
    items_df = make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    matches_df = find_contamination(
        docs_df, items_df, ContainmentSearch(block_bytes=12_000)
    ).select("contained.item_id")
    assert [row.item_id for row in matches_df.collect()] == [
        list(range(len(BENCHMARK_ITEMS)))
    ] * 3


def test_drop_contaminated_scans_corpus_once_without_shuffle(spark, sample_dir, capsys):
    drop_contaminated(
        read_table(spark, sample_dir, "documents"),
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[0])]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    contaminated_ids = {
        doc_id
        for doc_id, _ in brute_force_containment(
            docs, read_table(spark, sample_dir, "benchmark").collect()
        )
    }
    report = {
        row.doc_id: row.contaminated
        for row in contamination_report(spark, sample_dir).collect()
    }
    assert contaminated_ids and report == {
        doc_id: doc_id in contaminated_ids for doc_id, _ in docs
    }
