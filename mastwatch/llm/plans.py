"""Predefined reports over a directory of corpus tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from mastwatch.llm.bpe import encode_documents
from mastwatch.llm.contamination import find_contamination
from mastwatch.llm.credentials import KINDS, STRONG_KINDS, find_secrets
from mastwatch.llm.frames import join_sparse_lookup, row_key, sanitize_text
from mastwatch.llm.language import fit_languages, identify_languages
from mastwatch.llm.near_duplicates import find_near_duplicates
from mastwatch.llm.quality import QualityModel, fit_quality, score_quality
from mastwatch.llm.range_join import link_similar_vectors
from mastwatch.llm.sharding import assign_shards
from mastwatch.llm.token_counts import count_tokens
from mastwatch.llm.vocabulary import resolve_tokenizer_path
from mastwatch.sources.datasets import dataset_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 16
# Language and source are deliberately excluded: with those features, the classifier would learn to drop whole groups.
QUALITY_METADATA = ("floor(log2(n_chars))",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(dataset_path(data_dir, name))


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts, a digest of its strong matches, and all ``spans`` as ``kind:start:end``.

    Duplicate documents produce one output row per input row.
    """
    docs = read_table(spark, data_dir, "documents")

    def format_spans(condition: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), col("kind"))
        span = struct(
            "start",
            kind_rank,
            "end",
            concat_ws(":", "kind", "start", "end").alias("label"),
        )
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    kind = col("kind")
    predicates = {f"n_{strong}": kind == strong for strong in STRONG_KINDS} | {
        "n_linked": ~kind.isin(*STRONG_KINDS)
    }
    secrets_by_doc = find_secrets(docs).groupBy("row_key")
    summaries = secrets_by_doc.agg(
        *(count_if(condition).alias(name) for name, condition in predicates.items()),
        format_spans(kind.isin(*STRONG_KINDS)).alias("base_spans"),
        format_spans(lit(True)).alias("spans"),
    )
    *strong_counts, linked_count = (
        coalesce(name, lit(0)).alias(name) for name in predicates
    )
    joined = join_sparse_lookup(
        docs.select(row_key()),
        summaries,
        "row_key",
        "left",
        entries=sum(map(col, predicates)),
    )
    return joined.select(
        "row_key.doc_id",
        *strong_counts,
        sha2(coalesce("base_spans", lit("")), 256).alias("base_sha256"),
        coalesce("spans", lit("")).alias("spans"),
        linked_count,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the highest containment score."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        (size("contained") > 0).alias("contaminated"),
        size("contained").alias("n_items"),
        coalesce(array_max("contained.containment"), lit(0.0)).alias("containment"),
    )


# DuckDB reference query: compares every document shingle with every benchmark item, without sketches.
CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents),
lists AS (SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM texts),
words AS (SELECT is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM lists),
shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
            AS shingle
    FROM words WINDOW w AS (PARTITION BY is_item, id ORDER BY place) QUALIFY place <= greatest(size - 5, 0)),
items AS (SELECT id AS item, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
contained AS (
    SELECT id AS doc_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item GROUP BY id, item, size HAVING containment >= 0.8)
SELECT doc_id, count(containment) > 0 AS contaminated, CAST(count(containment) AS INT) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id"""


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier for a corpus, holding out a third of the labels to measure accuracy."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_quality(
        read_table(spark, data_dir, "documents"), labels, QUALITY_METADATA
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key", "repeats"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether deduplication keeps it."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"))


# DuckDB reference query: compares all pairs of vectors, without pivots.
EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.vec_id != other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.95 END),
reached AS (
    SELECT vec_id, vec_id AS via FROM embeddings
    UNION SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = via)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(via) AS component_id, vec_id = min(via) AS kept
FROM reached GROUP BY vec_id"""


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum needed to verify the shard.

    The size includes one separator byte. Shards are balanced by row count, so adding a shard redistributes rows
    across all shards and ``grown_shard`` is null.
    """
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
    )
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )
    return assign_shards(entries, SHARDS).selectExpr(*columns)


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    # Serializing through JSON avoids allocating a string for each token id.
    ids_string = expr("replace(btrim(to_json(ids), '[]'), ',', ' ')")
    return encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, for comparison with another tokenizer build."""
    return encoded_documents(read_table(spark, data_dir, "documents")).drop("ids")


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold`` out of ``of`` folds. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
