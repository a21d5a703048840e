"""Secret scanning by multipart credential linking, using only built-in DataFrame functions.

Strong candidates are secrets on their own. Weak ones, such as a short password, a username or a host, form a
credential only in combination. All candidates are located first. An interval join then links nearby candidates
within the same scope, and a weak candidate is reported only if it is linked to a complementary part.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from mastwatch.llm.frames import (
    chunk_text,
    evaluate_once,
    join_sparse_lookup,
    row_key,
    sanitize_text,
)
from mastwatch.session import materialize


@dataclass(frozen=True)
class DetectionRule:
    """Regex rule for detecting candidate secrets.

    The candidate is capture group ``group`` of ``pattern``, if it has at least ``min_length`` characters. The group
    must end where the match ends. Every match contains one of the ``clues`` substrings, so texts without any are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ("",)


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_SETTING, _URL = (":", "="), ("://",)
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*(?::\d+)?"
_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED = rf"(?={_BASE64}*\d)(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])"

RULES = (
    DetectionRule(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)",
        2,
        12,
        _SETTING,
    ),
    DetectionRule("access", "AKIA[A-Z0-9]{14,}", clues=("AKIA",)),
    DetectionRule("hex", "[0-9a-f]{16,}"),
    DetectionRule(
        "user",
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_IS}([\w.@+-]+)",
        1,
        2,
        _SETTING,
    ),
    DetectionRule("user", r"://([^\s:/@]+)(?=:[^\s/@]+@)", 1, clues=_URL),
    DetectionRule(
        "password",
        rf"""(?i)(?:pass(?:word|wd)?|pwd|secret|token|api_?key){_IS}([^\s"',;]+)""",
        1,
        4,
        _SETTING,
    ),
    DetectionRule("password", r"://[^\s:/@]*:([^\s/@]+)(?=@)", 1, clues=_URL),
    DetectionRule(
        "key", rf"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED}{_BASE64}+={{0,2}}"
    ),
    DetectionRule("endpoint", rf"://(?:[^\s/@]+@)?({_HOST})", 1, clues=_URL),
    DetectionRule(
        "endpoint",
        rf"(?i)(?:host(?:_?name)?|server|endpoint){_IS}(?![\w+]+://)({_HOST})",
        1,
        3,
        _SETTING,
    ),
)
# A blank line, a line of dashes or a "[section]" heading starts a new scope.
SCOPE_BREAK = DetectionRule(
    "scope", r"\n[ \t]*(?:-{3,}[ \t]*|\[[^\]\n]*\][ \t]*)?\r?(?=\n)", clues=("\n",)
)

KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))
# Complementary kinds for each weak kind. The relation is symmetric between weak kinds, so both parts are reported.
COMPLETED_BY = {
    "user": ("assign", "hex", "password", "key"),
    "password": ("access", "user", "endpoint"),
    "key": ("access", "user"),
    "endpoint": ("assign", "access", "password"),
}
STRONG_KINDS = tuple(kind for kind in KINDS if kind not in COMPLETED_BY)

REACH = 200
_BLOCK_CHARACTERS = 4096


def find_secrets(docs_df: DataFrame, reach: int = REACH) -> DataFrame:
    """Find secrets in each document's full ``text``, returning ``doc_id``, ``row_key``, ``kind``, ``start``, ``end``.

    Offsets are zero-based, end-exclusive and in code points; for a key-value setting they cover only the value.
    Strong kinds are always reported. A weak kind requires a non-overlapping complementary part in the same scope,
    at most ``reach`` characters away.

    Null and empty texts have no secrets. Rows with null ids are scanned normally, rows with the same id and text
    are reported once, and other columns are ignored. If several kinds match the same span, it is assigned to all
    the strong ones, or else to the first weak one in ``KINDS``. Empty input produces an empty result.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    candidates_df = materialize(_find_candidates(docs_df))
    is_strong = col("kind").isin(*STRONG_KINDS)
    output_cols = ("row_key", "kind", "start", "end")
    linked_df = (
        _join_nearby_parts(candidates_df.filter(~is_strong), candidates_df, reach)
        .select(*output_cols)
        .distinct()
    )
    return (
        candidates_df.filter(is_strong)
        .select(*output_cols)
        .union(linked_df)
        .select("row_key.doc_id", *output_cols)
    )


def redact_secrets(
    docs_df: DataFrame, placeholder: str = "<SECRET>", reach: int = REACH
) -> DataFrame:
    """Replace every span of ``text`` reported by :func:`find_secrets` with ``placeholder``.

    Overlapping or adjacent spans are merged into one placeholder. All rows, including duplicates, and all other
    columns are preserved. Texts without secrets, including null and empty ones, are unchanged.
    """
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = find_secrets(docs_df, reach).withColumn(
        "covered", F.max("end").over(preceding_window)
    )
    gap = struct(coalesce("covered", lit(0)).alias("start"), col("start").alias("end"))
    gaps_df = spans_df.groupBy("row_key").agg(
        sort_array(
            collect_list(when(expr("covered IS NULL OR covered < start"), gap))
        ).alias("gaps"),
        F.max("end").alias("last_end"),
    )
    keyed_df = docs_df.select(struct("*").alias("row"), row_key())
    joined_df = join_sparse_lookup(
        keyed_df, gaps_df, "row_key", "left", entries=size("gaps")
    )

    text = sanitize_text("row.text")
    tail = struct(
        col("last_end").alias("start"), length(text).cast("long").alias("end")
    )
    redacted = array_join(
        _extract_substrings(text, array_append("gaps", tail)), placeholder
    )
    new_text = when(col("gaps").isNull(), col("row.text")).otherwise(redacted)
    return joined_df.select(col("row").withField("text", new_text).alias("row")).select(
        "row.*"
    )


def _extract_rule_matches(rule_idx: int, rule: DetectionRule) -> Column:
    """Extract the rule's matches in ``text``, with candidate lengths and end offsets relative to the previous match's end."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(segment: Column, ordinal: Column) -> Column:
        return struct(
            lit(rule_idx).alias("rule"),
            when(length(segment["value"]) >= rule.min_length, rule.kind).alias("kind"),
            ordinal.alias("ordinal"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["value"]).alias("length"),
        )

    has_match = reduce(operator.or_, map(text.contains, rule.clues)) & regexp_like(
        text, pattern
    )
    return when(has_match, transform(segments, to_match_struct)).otherwise(array())


def _find_candidates(docs_df: DataFrame) -> DataFrame:
    """Find all strong and weak candidates with their offsets and scope, without shuffling any text."""

    def append_scope_breaks(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            concat(matches, _extract_rule_matches(len(RULES), SCOPE_BREAK)),
        )

    all_matches = concat(
        *(_extract_rule_matches(rule_idx, rule) for rule_idx, rule in enumerate(RULES))
    )
    rule_window = Window.partitionBy("row_key", "rule").orderBy("ordinal")
    span_window = Window.partitionBy("row_key", "start", "end").orderBy("rule")
    doc_window = Window.partitionBy("row_key").orderBy("start")
    is_break = col("kind") == SCOPE_BREAK.kind
    return (
        docs_df.select(row_key(), sanitize_text().alias("text"))
        .select("row_key", inline(evaluate_once(all_matches, append_scope_breaks)))
        .filter(col("advance").isNotNull())
        .distinct()
        .repartition("row_key")
        .withColumn("end", F.sum("advance").over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .filter(col("kind").isNotNull())
        .withColumns(
            {
                "scope": count_if(is_break).over(doc_window),
                "claim": row_number().over(span_window),
            }
        )
        .filter(~is_break & (col("kind").isin(*STRONG_KINDS) | (col("claim") == 1)))
        .select("row_key", "scope", "kind", "start", "end")
    )


def _join_nearby_parts(
    weak_df: DataFrame, parts_df: DataFrame, reach: int
) -> DataFrame:
    """Run the interval join as an equi-join on bins of ``reach`` characters, each holding only a few parts."""

    def explode_bins(spans_df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / reach)
        last_bin = floor((col("end") + margin) / reach)
        return spans_df.withColumn("cell", explode(sequence(first_bin, last_bin)))

    part = col("part")
    same_bin = [part[key] == col(key) for key in ("row_key", "scope", "cell")]
    distance = greatest(part["start"] - col("end"), col("start") - part["end"])
    kind_conditions = [
        (col("kind") == kind) & part["kind"].isin(*kinds)
        for kind, kinds in COMPLETED_BY.items()
    ]
    join_conditions = [
        *same_bin,
        distance.between(0, reach),
        reduce(operator.or_, kind_conditions),
    ]
    return explode_bins(weak_df, reach).join(
        explode_bins(parts_df, 0).select(struct("*").alias("part")),
        join_conditions,
        "semi",
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the text of each span. ``substring`` scans from the start of its input, so it is run on short blocks."""

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            floor(span[field] / _BLOCK_CHARACTERS).cast("int")
            for field in ("start", "end")
        )
        enclosing_text = array_join(
            transform(sequence(first_block, last_block), lambda i: get(blocks, i)), ""
        )
        offset = span["start"] % _BLOCK_CHARACTERS
        return substring(
            enclosing_text,
            (offset + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )

    text_blocks = chunk_text(text, lit(_BLOCK_CHARACTERS))
    return evaluate_once(
        text_blocks,
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )
