"""Tests for tree-concatenated encoding, decoding and token counts against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from tokenizers import Tokenizer

from mastwatch.llm.arrays import RaggedArray
from mastwatch.llm.bpe import TreeEncoder, decode_token_ids, encode_documents
from mastwatch.llm.plans import TOKENIZER, encoding_digests, read_table, token_budget
from mastwatch.llm.token_counts import TokenCounter, count_merges, count_tokens
from mastwatch.llm.vocabulary import (
    read_tokenizer_definition,
    token_ids,
    resolve_tokenizer_path,
)
from mastwatch.session import create_small_df
from tests.builders import settings as session_settings
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns

# Synthetic fragments that tokenize differently when split or concatenated.
TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "'s",
        "'",
        "ll",
        "!",
        "...",
        "12",
        "\x00",
    ),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\x1c",
        "\x85",
        " " * 70,
        "a" * 90,
        "ab" * 60,
        "-" * 75,
    ),
    *(
        "the",
        "Tion",
        "é",
        "e",
        "\u0301",
        "\u0323" * 60,
        "İ",
        "ΑΣ",
        "ß",
        "中文",
        "😀",
        "\u1100",
        "\u1161",
        "\u11a8",
    ),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 60))
        for seed in range(150)
    ),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, EDGE_CASE_TEXTS[40]),
    (4, EDGE_CASE_TEXTS[50]),
    (4, EDGE_CASE_TEXTS[50]),
    (4, EDGE_CASE_TEXTS[51]),
]
EDGE_CASE_ROWS += [
    (5, prose(1, 30_000)),
    (6, prose(2, 8000).replace(" ", "")),
    (7, "😀a" * 20_000),
    (8, "short"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.mark.parametrize("leaf_chars", [23, 101, 10_000])
def test_concatenated_leaves_match_full_text_encoding(path, library, leaf_chars):
    encoder = TreeEncoder(read_tokenizer_definition(path))
    for text in EDGE_CASE_TEXTS[1:]:
        leaves = [
            text[start : start + leaf_chars]
            for start in range(0, len(text), leaf_chars)
        ]
        ids = RaggedArray.from_lists(encoder.encode_leaves(pa.array(leaves)))
        assert encoder.concatenate(leaves, ids).tolist() == token_ids(
            library, text
        ), text


def test_concatenation_inside_long_word_reencodes_only_boundary_window(
    path, library, monkeypatch
):
    encoder = TreeEncoder(read_tokenizer_definition(path))
    text = prose(3, 4000).replace(" ", "")
    window_sizes = []
    halves = [text[:9001], text[9001:]]
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda window: window_sizes.append(len(window)) or original_encode(window),
    )
    ids = encoder.concatenate(
        halves, RaggedArray.from_lists(encoder.encode_leaves(pa.array(halves)))
    )
    assert ids.tolist() == token_ids(library, text) and 0 < max(window_sizes) < 500


def test_edge_case_encoding_and_decoding_match_reference_tokenizer(
    spark, path, library
):
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        path,
        leaf_chars=500,
        decode=True,
    )
    actual = encoded_df.withColumn(
        "decoded_later", decode_token_ids(col("ids"), path)
    ).collect()
    assert all(row.decoded == row.decoded_later for row in actual)
    expected = [
        (doc_id, token_ids(library, text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(
        (doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_duplicate_long_rows_are_distributed_across_tasks(spark):
    path = resolve_tokenizer_path(TOKENIZER)
    text = prose(4, 40)
    docs = spark.range(0, 100, 1, 8).select(
        lit(None).cast("long").alias("doc_id"), lit(text).alias("text")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = (
            encode_documents(docs, path, leaf_chars=100)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert [row.ids for row in actual] == [
        token_ids(Tokenizer.from_file(path), text)
    ] * 100
    assert len({row.task for row in actual}) > 1


def test_decoding_skips_unknown_token_ids(spark, path, library):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([None, -5, 300, 10**6],)], "ids array<int>"
    )
    decoded = [
        text for (text,) in ids_df.select(decode_token_ids(col("ids"), path)).collect()
    ]
    assert decoded == ["", "", library.decode([300])]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    symbols = list("aaabc")
    assert (
        count_merges(
            symbols, {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("a", "bc"): 3}
        )
        == 3
    )
    assert list(filter(None, symbols)) == ["aa", "abc"]


def test_token_counts_match_reference_tokenizer(spark, path, library):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    actual = (
        count_tokens(with_conflicting_columns(make_documents_df(spark, rows)), path)
        .select("n_tokens")
        .collect()
    )
    assert [row.n_tokens for row in actual] == [
        len(token_ids(library, text or "")) for _, text in rows
    ]


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(TOKENIZER)
    assert encode_documents(make_documents_df(spark, []), path).collect() == []
    assert count_tokens(make_documents_df(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    config = json.loads(read_tokenizer_definition(resolve_tokenizer_path(TOKENIZER)))
    (tmp_path / "unsplit.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer_definition(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="options"):
        TokenCounter.check(
            json.dumps(config | {"model": config["model"] | {"ignore_merges": True}})
        )


def test_digest_and_token_budget_reports_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected_digests, expected_budgets = [], []
    for row in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = token_ids(tokenizer, row.text or "")
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected_digests.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
        expected_budgets.append(
            (row.doc_id, len((row.text or "").encode()), len(ids), len(ids) > 2048)
        )
    assert sorted(encoding_digests(spark, sample_dir).collect()) == expected_digests
    assert sorted(token_budget(spark, sample_dir).collect()) == expected_budgets
