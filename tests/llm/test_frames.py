"""Tests that joining findings back to documents returns the same rows below and above the broadcast threshold."""

from __future__ import annotations

import pytest

from mastwatch.llm import frames
from mastwatch.llm.credentials import redact_secrets
from tests.llm.corpus import make_documents_df, with_conflicting_columns


@pytest.mark.parametrize("how", ["inner", "semi", "anti", "left"])
def test_bitmap_false_positives_do_not_affect_join_results(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", 10)
    monkeypatch.setattr(frames, "_MAX_PAGES", 2)
    df = spark.range(30_000).selectExpr("nullif(id, 7) AS key", "id AS wide")
    lookup_df = spark.range(0, 60_000, 3).selectExpr("id AS key", "-id AS finding")
    assert frames.join_sparse_lookup(df, lookup_df, "key", how).orderBy(
        "wide"
    ).collect() == (df.join(lookup_df, "key", how).orderBy("wide").collect())


def test_redacts_secrets_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", 0)
    # The token is a fake test value.
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "token=made-up-long-token"), (2, "clean"), (3, None)]
        )
    )
    assert sorted(row[:2] for row in redact_secrets(docs_df, "#").collect()) == [
        (1, "token=#"),
        (2, "clean"),
        (3, None),
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted for the test.
    invalid_df = spark.sql("SELECT string(x'61ff') AS text")
    assert (
        invalid_df.select(frames.sanitize_text()).first()[0]
        == "a\N{REPLACEMENT CHARACTER}"
    )
