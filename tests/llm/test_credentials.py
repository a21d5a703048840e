"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from mastwatch.llm import credentials
from mastwatch.llm.credentials import find_secrets, redact_secrets
from mastwatch.llm.plans import credential_report
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp0MadeUp1MadeUp2MadeUp3MadeUp4/Key+"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

LINKING_CASES = {
    "password=hunter2": [],
    "user=alice": [],
    f"see https://docs.example/page and {FAKE_SECRET_KEY}": [],
    "user=alice host=db.example": [],
    "user=alice password=hunter2": [("user", "alice"), ("password", "hunter2")],
    "😀é pwd: 'h@ck!'\nhost=db.example:5432": [
        ("password", "h@ck!"),
        ("endpoint", "db.example:5432"),
    ],
    "db://bob:pa$$@db.example/x": [
        ("user", "bob"),
        ("password", "pa$$"),
        ("endpoint", "db.example"),
    ],
    f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID),
        ("key", FAKE_SECRET_KEY),
    ],
    f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
    "user=alice\r\n[other]\r\npassword=hunter2": [],
    "user=alice\n---\npassword=hunter2": [],
    f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID),
        ("key", FAKE_SECRET_KEY),
    ],
    f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": [
        ("key", FAKE_SECRET_KEY),
        ("access", FAKE_ACCESS_KEY_ID),
    ],
    f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID)
    ],
    "login=al token=made-up-long-token": [
        ("user", "al"),
        ("assign", "made-up-long-token"),
    ],
    "user=x0123456789abcdef": [("hex", "0123456789abcdef")],
}


def reference_strong_spans(text: str) -> list[str]:
    spans = [
        (*match.span(2), 0, "assign")
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 12
    ]
    spans += [
        (*match.span(), 1, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        (*match.span(), 2, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, _, kind in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


def test_weak_candidates_require_nearby_counterpart_in_same_scope(spark):
    texts = list(LINKING_CASES)
    findings = {text: [] for text in texts}
    for row in (
        find_secrets(make_documents_df(spark, enumerate(texts)))
        .orderBy("start")
        .collect()
    ):
        findings[texts[row.doc_id]].append(
            (row.kind, texts[row.doc_id][row.start : row.end])
        )
    assert findings == LINKING_CASES


def test_report_matches_brute_force_scan(spark, tmp_path):
    fragments = ["token", "API_key", "Secret", "=", ": ", '"', " ", "\n", "é😀"]
    fragments += ["AKIA", "01234567", "abcdef01", "XYZ-", "user"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        'token=secret="0123456789abc"',
        *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = credential_report(spark, str(tmp_path)).collect()
    assert len(report) == len(texts) and all(
        sum(row[count_column] for row in report)
        for count_column in (1, 2, 3, "n_linked")
    )
    for row in report:
        expected = reference_strong_spans(texts[row.doc_id] or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_report_preserves_duplicate_documents(spark, tmp_path):
    text_with_secrets = f"token=0123456789abcdef0123 {FAKE_ACCESS_KEY_ID}"
    rows = [(1, text_with_secrets)] * 3 + [
        (1, "clean"),
        (2, None),
        (2, ""),
        (None, text_with_secrets),
        (None, text_with_secrets),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = ",".join(reference_strong_spans(text or ""))
        expected.append(
            (
                doc_id,
                *[int(text == text_with_secrets)] * 3,
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
                0,
            )
        )
    report = credential_report(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, report), key=repr) == sorted(expected, key=repr)


def test_redaction_preserves_all_rows_and_columns(spark):
    filler = f"é😀 {prose(1, 12)} "
    secret = "token=0123456789abcdef0123"
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, filler, filler),
        (4, f"{secret}-x é {FAKE_ACCESS_KEY_ID}", "token=# é #"),
        (4, f"{secret}-x é {FAKE_ACCESS_KEY_ID}", "token=# é #"),
        (4, "another text under the same id", "another text under the same id"),
        (None, f"{FAKE_ACCESS_KEY_ID} end", "# end"),
        (6, f"{filler}{secret} " * 3000, f"{filler}token=# " * 3000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    redacted_df = redact_secrets(docs_df, "#")
    expected = [
        (doc_id, text, *["own"] * len(CONFLICTING_COLUMNS)) for doc_id, _, text in cases
    ]
    assert redacted_df.columns == docs_df.columns
    assert sorted(map(tuple, redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_scan_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(credentials, "materialize", lambda df: df)
    findings_df = find_secrets(make_documents_df(spark, []))
    assert findings_df.count() == 0
    assert not re.search(
        "Python|Arrow|Pandas", findings_df._jdf.queryExecution().toString()
    )
    assert redact_secrets(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_secrets(make_documents_df(spark, []), reach=0)
