"""End-to-end pipeline tests on sample data plus injected rows, whose low-quality text and credential are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from mastwatch.llm.plans import TOKENIZER, read_table
from mastwatch.llm.vocabulary import token_ids, resolve_tokenizer_path
from mastwatch.session import materialize, create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import replace_random_words, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    samples_df = read_table(spark, sample_dir, "documents")
    benchmark_text = (
        read_table(spark, sample_dir, "benchmark").orderBy("item_id").first().text
    )
    high_quality_df = samples_df.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id", "semi"
    )
    candidates_df = high_quality_df.filter("n_chars > 1500 AND text NOT RLIKE '[0-9]'")
    clean_df = corpus_pipeline.keep_uncontaminated(spark, candidates_df, sample_dir)
    first, second, third = [
        text for (text,) in clean_df.select("text").distinct().orderBy("text").collect()
    ][::3][:3]
    texts = {
        1: first,
        2: first,
        3: replace_random_words(first, 1, 0),
        4: second.upper().replace(" ", "!! "),
        5: f"{second} {benchmark_text}",
        6: f'{third} token = "made-up-for-the-test"',
        7: None,
        8: "",
        None: first,
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df, outputs = (
        with_conflicting_columns(
            create_small_df(spark, [*rows, rows[0]], samples_df.schema)
        ),
        [],
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        outputs.append(
            [
                row
                for row in docs_df.orderBy("doc_id").collect()
                if row.doc_id not in (7, 8)
            ]
        )

    doc_ids_by_stage = [[row.doc_id for row in output] for output in outputs]
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 5, 6],
        [1, 5, 6],
        [1, 6],
        [1, 6],
        [1, 6],
    ]
    expected_texts = [first, f'{third} token = "<SECRET>"']
    assert [(row.text, row.n_chars) for row in outputs[3]] == [
        (text, len(text)) for text in expected_texts
    ]
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    assert [row.ids for row in outputs[4]] == [
        token_ids(reference_tokenizer, text) for text in expected_texts
    ]


def test_rerun_resumes_from_failed_stage(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn(
            "text", raise_error(lit("made-up failure")).cast("string")
        )

    expected_df = corpus_pipeline.run(spark, sample_dir)
    cli_args = ["--data", sample_dir, "--output", str(tmp_path)]
    stage_spies = [(name, Mock(wraps=stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stage_spies[:3], ("secret_scan", failing_stage)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.main(cli_args)
    monkeypatch.setattr(corpus_pipeline, "STAGES", stage_spies)
    corpus_pipeline.main(cli_args)
    assert [stage.call_count for _, stage in stage_spies] == [1] * 5
    assert capsys.readouterr().out.endswith(
        f"bpe_encoding: {expected_df.count()} documents\n"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "bpe_encoding")), expected_df)


def test_handles_empty_inputs(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and "ids" in result_df.columns
