"""Chat formatting by columnar byte assembly.

A formatted turn has five segments: three markers, the role and the text. Offsets are computed as the cumulative
sum of segment lengths across a batch of conversations, and each segment type is then scattered into a single
preallocated Arrow buffer. This avoids building a string per turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from mastwatch.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
)
from mastwatch.llm.frames import join_skewed_lookup, text_group_slices, sanitize_text
from mastwatch.operators.sequences import ChunkedWindow, row_number
from mastwatch.session import materialize

_SEGMENTS, _TEXT_SEGMENT = 5, 3
_MAX_TURN = 2**63 - 1
_TURN_ORDER = ("turn", "role", "text")
_DIGESTS = ("turns_sha256", "loss_sha256")
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_PARSED_PART_TYPE = pa.struct(
    {"n_turns": pa.int64(), "listed": pa.string(), "learnt": pa.string()}
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    These markers and the ``reserved`` strings are control strings. To prevent content from injecting a turn,
    roles and texts are escaped: backslashes are doubled, and a backslash is inserted after the first character
    of each control string. Loss is computed on the texts of ``trained_roles``.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )
        suffix_chars = "".join(control[1:] for control in self.controls)
        if any(
            control[0] in suffix_chars or other.startswith(control)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("control strings must not be able to overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, contents: pa.Array) -> pa.Array:
        contents = pc.replace_substring(contents, "\\", "\\\\")
        for control in self.controls:
            contents = pc.replace_substring(
                contents, control, f"{control[0]}\\{control[1:]}"
            )
        return contents

    def unescape(self, content: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", content)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = (
            turn.removesuffix(self.closing).split(self.separator)
            for turn in formatted.split(self.opening)[1:]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) as training texts.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the ``start`` and ``end`` code point offsets
    in ``formatted`` of each training target. Each conversation yields one row with a null ``part``, unless it has
    more than ``turns_per_part`` turns. In that case it is distributed across tasks, regardless of how its turns
    are numbered, as zero-indexed parts that concatenate to the full conversation.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are separate
    turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and text
    is never truncated. Other columns are ignored, and empty input produces an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    normalized_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    parts_df = (
        _with_part(normalized_df, turns_per_part)
        .groupBy("conversation", "part")
        .agg(sorted_turns.alias("turns"))
    )

    @arrow_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _render_conversations(chunk, template)
            for batch in batches
            for chunk in text_group_slices(batch)
        )

    rendered_df = parts_df.select(
        "conversation.conv_id", "part", render_batches("turns").alias("output")
    )
    return rendered_df.select("conv_id", "part", "output.*")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute counts and checksums per conversation.

    ``turns_sha256`` hashes role, newline, text, newline for every turn, and ``loss_sha256`` hashes the unescaped
    text under the loss mask. Parts are parsed before any shuffle. Hashing is sequential, so the parsed parts of a
    long conversation are then streamed through one task in order. Unsplit conversations are not shuffled.
    """

    @arrow_udf("n_turns long, listed string, learnt string")
    def parse_parts(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(texts, masks, strict=True)
        return pa.array(
            (
                _parse_formatted_part(text.as_py(), mask.as_py(), template)
                for text, mask in rows
            ),
            _PARSED_PART_TYPE,
        )

    def select_audit_columns(parts_df: DataFrame) -> DataFrame:
        """Select the audit columns. The digest columns still hold unhashed text."""
        return parts_df.withColumn(
            "found", parse_parts("formatted", "loss_spans")
        ).select(
            "part",
            "conv_id",
            "found.n_turns",
            col("found.listed").alias("turns_sha256"),
            length("found.learnt").cast("long").alias("loss_chars"),
            col("found.learnt").alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
        )

    digests = {name: sha2(name, 256) for name in _DIGESTS}
    unsplit_df = (
        select_audit_columns(formatted_df.where("part IS NULL"))
        .withColumns(digests)
        .drop("part")
    )
    split_df = select_audit_columns(formatted_df.where("part IS NOT NULL")).repartition(
        "conv_id"
    )
    split_df = split_df.sortWithinPartitions("conv_id", "part")
    schema = to_arrow_schema(unsplit_df.schema)
    return unsplit_df.union(
        split_df.mapInArrow(
            lambda batches: _aggregate_parts(batches, schema), unsplit_df.schema
        )
    )


def _with_part(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``. Distributed row numbering is applied only to long conversations."""
    long_conversations_df = (
        turns_df.groupBy("conversation").count().where(col("count") > turns_per_part)
    )
    joined_df = join_skewed_lookup(
        turns_df, long_conversations_df, "conversation", _TURN_ORDER, "left"
    )
    # The order of duplicate turns is irrelevant, so any unique id works as a tiebreaker once it is materialized.
    long_turns_df = materialize(
        joined_df.where("count IS NOT NULL").withColumn(
            "tie", monotonically_increasing_id()
        )
    )
    numbered_df = (
        ChunkedWindow.of(long_turns_df, ["conversation"], [*_TURN_ORDER, "tie"])
        .with_columns(place=row_number())
        .rows
    )
    split_df = numbered_df.selectExpr(
        *turns_df.columns, f"(place - 1) DIV {turns_per_part} AS part"
    )
    return (
        joined_df.where("count IS NULL")
        .drop("count")
        .unionByName(split_df, allowMissingColumns=True)
    )


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    turns = conversations.flatten()
    turn_counts = conversations.value_lengths().to_numpy()
    first_segments = sizes_to_offsets(turn_counts) * _SEGMENTS
    segments = (
        pa.repeat(template.opening, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.separator, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.closing, len(turns)),
    )
    byte_offsets, char_offsets = (
        sizes_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_idx, segment in enumerate(map(RaggedArray.from_bytes, segments)):
        output[concat_ranges(byte_offsets[segment_idx:-1:_SEGMENTS], segment.sizes)] = (
            segment.values
        )
    row_offsets = pa.py_buffer(byte_offsets[first_segments])
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), row_offsets, buffer
    ).cast(pa.string())

    loss_turns = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    row_starts = np.repeat(char_offsets[first_segments[:-1]], turn_counts)[loss_turns]
    loss_segments = loss_turns * _SEGMENTS + _TEXT_SEGMENT
    spans = make_struct_array(
        start=char_offsets[loss_segments] - row_starts,
        end=char_offsets[loss_segments + 1] - row_starts,
    )
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_segments, first_segments), spans
    )
    return make_struct_array(formatted=formatted, loss_spans=loss_spans)


def _parse_formatted_part(
    formatted: str, loss_spans: list[dict], template: ChatTemplate
) -> tuple[int, str, str]:
    turns = template.parse(formatted)
    loss_text = "".join(
        template.unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
    )
    return len(turns), "".join(f"{role}\n{text}\n" for role, text in turns), loss_text


def _aggregate_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        counts, hashers = dict.fromkeys(_COUNTS, 0), {
            name: hashlib.sha256() for name in _DIGESTS
        }
        for part in conv_parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
