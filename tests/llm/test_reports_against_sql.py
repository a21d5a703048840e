"""Tests for the corpus reports against their DuckDB SQL equivalents, using sample data plus synthetic rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from mastwatch.llm import plans
from tests.compare import assert_same_rows
from tests.llm.corpus import replace_random_words, prose


def write_extended_dataset(
    sample_dir: str, output_dir: Path, name: str, extra_rows: list[dict]
) -> None:
    samples = pq.read_table(Path(sample_dir, f"{name}.parquet"))
    pq.write_table(
        pa.concat_tables([samples, pa.Table.from_pylist(extra_rows, samples.schema)]),
        output_dir / f"{name}.parquet",
    )


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for file in data_dir.iterdir():
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(sql))


def test_contamination_report_matches_sql(spark, sample_dir, tmp_path):
    items = [prose(1, 60), prose(2, 200), "two words", "", None]
    texts = [
        f"{prose(9, 3000)} {replace_random_words(items[1], edits, edits)}, {prose(edits + 10)}"
        for edits in range(14)
    ]
    texts += [
        f"{items[0].upper()}\n{items[1]}",
        "Two words!",
        "just two words",
        "",
        None,
    ]
    write_extended_dataset(
        sample_dir,
        tmp_path,
        "benchmark",
        [{"item_id": -n, "text": text} for n, text in enumerate(items, 1)] * 2,
    )
    write_extended_dataset(
        sample_dir,
        tmp_path,
        "documents",
        [{"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)],
    )
    expected = run_sql(plans.CONTAMINATION_REPORT_SQL, tmp_path)
    assert (
        set(expected["n_items"].to_pylist()) >= {0, 1, 2}
        and len(expected["containment"].unique()) > 5
    )
    assert_same_rows(plans.contamination_report(spark, str(tmp_path)), expected)


def test_embedding_components_match_sql(spark, sample_dir, tmp_path):
    rng = np.random.default_rng(0)
    random_walks = rng.normal(size=(5, 1, 64)) + rng.normal(0, 0.3, (5, 12, 64)).cumsum(
        axis=1
    )
    vectors = (
        rng.permutation(random_walks.reshape(-1, 64)).tolist()
        + [None, [], [0.0], [1.0, None], [np.nan], [1.0]] * 2
    )
    write_extended_dataset(
        sample_dir,
        tmp_path,
        "embeddings",
        [{"vec_id": -n, "embedding": vector} for n, vector in enumerate(vectors, 1)],
    )
    expected = run_sql(plans.EMBEDDING_COMPONENTS_SQL, tmp_path)
    assert set(expected["n_links"].to_pylist()) >= {0, 1, 2}
    assert_same_rows(plans.embedding_components(spark, str(tmp_path)), expected)
