"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, redact secrets, tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. Its output is
materialized before the next stage starts. All stages except the last preserve their input columns, regardless of
column names, and empty input produces empty output.

Run as a resumable job: ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from mastwatch.llm.contamination import drop_contaminated
from mastwatch.llm.credentials import redact_secrets
from mastwatch.llm.near_duplicates import drop_near_duplicates
from mastwatch.llm.plans import encoded_documents, quality_model, read_table
from mastwatch.llm.quality import quality_score
from mastwatch.session import build_session, materialize, own_scratch
from mastwatch.sources.filesystem import FileSystem

PLACEHOLDER = "<SECRET>"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. The classifier is fitted on the labelled data in ``sf_dir``.

    Null text is scored as empty, a score of exactly 0.5 is kept, and duplicate rows get the same result.
    """
    return docs.filter(quality_score(quality_model(spark, sf_dir)) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping the smallest id in each group.

    Null and empty texts form one group. A row with a null id is kept only if its group has no non-null id.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows containing a benchmark item from ``sf_dir``, including duplicates. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    n_chars = when(col("text").contains(PLACEHOLDER), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs, PLACEHOLDER).withColumn("n_chars", n_chars)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return encoded_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``. Their outputs are stored under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_into(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but write each stage to ``<output_dir>/<name>`` and return the outputs by stage name.

    A stage's directory is published only once complete, and stages with existing output are skipped. A failed run
    therefore resumes where it stopped, and different input needs a new ``output_dir``. Nothing in it is deleted.
    """
    fs = FileSystem(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    outputs = {}
    for name, stage in STAGES:
        stage_dir = posixpath.join(output_dir, name)
        if not fs.exists(stage_dir):
            temp_dir = posixpath.join(output_dir, f"_draft-{uuid.uuid4().hex}")
            with own_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_dir)
            fs.publish(temp_dir, stage_dir)
        docs = outputs[name] = spark.read.parquet(stage_dir)
    return outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a subfolder for each stage"
    )
    args = parser.parse_args(argv)
    for name, df in run_into(
        SparkSession.getActiveSession() or build_session(), args.data, args.output
    ).items():
        print(f"{name}: {df.count()} documents")


if __name__ == "__main__":
    main()
