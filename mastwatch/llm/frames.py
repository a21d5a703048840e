"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    format_string,
    getbit,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from mastwatch.llm.arrays import RaggedArray, bounded_slices, sizes_to_offsets
from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize

# Broadcast threshold, in table entries of a few dozen bytes each.
BROADCAST_ENTRIES = 1_000_000
# Bytes of text converted to arrays at a time, sized so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Key bitmap pages match Spark's bitmap size. The full bitmap is capped at 256 MiB.
_PAGE_BITS = 1 << 15
_MAX_PAGES = 1 << 16
_BITS_PER_KEY = 32


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def text_digest() -> Column:
    """Return a 128-bit hash of a document's text."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def row_key() -> Column:
    """Build a join key from the document id and text digest, so results match their row despite null or duplicate ids."""
    return struct("doc_id", text_digest().alias("digest")).alias("row_key")


def chunk_text(text: Column, length: Column) -> Column:
    """Split ``text`` into an array of chunks of up to ``length`` characters in a single pass."""
    return regexp_extract_all(text, format_string("(?s).{1,%d}+", length), 0)


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once regardless of how often ``fn`` references it."""
    return transform(array(value), fn)[0]


def make_text_udf(
    fn_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns.

    ``fn_factory`` runs once per non-empty task and returns the function to apply to the arrays. To bound memory, that
    function receives whole texts totalling at most ``slice_bytes`` per call, unless a single text is larger.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for batch in batches:
            compute = compute or fn_factory()
            columns = batch.flatten()
            for row_slice in bounded_slices(
                pc.binary_length(columns[0]).to_numpy(), slice_bytes
            ):
                yield compute(*(column[row_slice] for column in columns))
            # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()

    udf = arrow_udf(process_batches, return_type)
    return lambda *columns: udf(
        struct(*(column.alias(f"input_{n}") for n, column in enumerate(columns)))
    )


def text_group_slices(groups: pa.ListArray) -> Iterator[pa.ListArray]:
    """Split an array of struct lists into slices bounded by the total byte size of their ``text`` fields."""
    text_bytes = pc.binary_length(groups.flatten().field("text")).to_numpy()
    group_bytes = RaggedArray(
        text_bytes, sizes_to_offsets(groups.value_lengths().to_numpy())
    ).reduce()
    return (groups[row_slice] for row_slice in bounded_slices(group_bytes, SLICE_BYTES))


def join_sparse_lookup(
    df: DataFrame, table: DataFrame, key: str, how: str, entries: Column | None = None
) -> DataFrame:
    """Join a narrow lookup table to a wide, mostly unmatched ``df``, avoiding a shuffle of the unmatched rows.

    A small table is broadcast; ``entries`` gives the per-row entry count when rows hold arrays. For a larger table,
    a bitmap of hashed keys is broadcast as a prefilter, and only the rows whose bit is set are shuffled.
    """
    lookup_df = materialize(table)
    num_entries = (
        lookup_df.count()
        if entries is None
        else lookup_df.agg(F.sum(entries)).first()[0] or 0
    )
    if num_entries <= BROADCAST_ENTRIES:
        return df.join(broadcast(lookup_df), key, how)

    bit_idx = pmod(
        xxhash64(key),
        min(_MAX_PAGES, math.ceil((num_entries + 1) * _BITS_PER_KEY / _PAGE_BITS))
        * _PAGE_BITS,
    )
    page = floor(bit_idx / _PAGE_BITS)
    bit_offset = (bit_idx % _PAGE_BITS).cast("int")
    bitmap_df = materialize(
        lookup_df.groupBy(page.alias("page")).agg(
            bitmap_construct_agg(bit_offset).alias("bits")
        )
    )
    with_bitmap_df = df.join(broadcast(bitmap_df), page == col("page"), "left")
    byte = conv(
        F.hex(substring("bits", shiftright(bit_offset, 3) + 1, 1)), 16, 10
    ).cast("int")
    may_match = getbit(byte, bit_offset % 8).eqNullSafe(1)
    joined_df = (
        with_bitmap_df.filter(may_match).select(df.columns).join(lookup_df, key, how)
    )
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        with_bitmap_df.filter(~may_match).select(df.columns), allowMissingColumns=True
    )


def join_skewed_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table on a possibly skewed key: broadcast it if small, otherwise use a salted join."""
    lookup_df = materialize(table)
    if lookup_df.count() <= BROADCAST_ENTRIES:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], spread_by, how)


def filter_by_keys(docs_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``semi`` or ``anti`` join of their :func:`row_key` with the ``row_key`` column of ``keys``."""
    keyed_df = docs_df.select(struct("*").alias("row"), row_key())
    return join_sparse_lookup(keyed_df, keys.select("row_key"), "row_key", how).select(
        "row.*"
    )


def assign_tiles(is_probe: Column, member_col: str) -> Column:
    """Return the tiles that a group member belongs to, as an array of (``probe_block``, ``target_block``).

    A group's probes and targets are hash-partitioned into the number of blocks given by the ``probe_blocks`` and
    ``target_blocks`` columns respectively. Each probe-target pair falls in exactly one tile of bounded size.
    """

    def make_tile(probe_block: Column, target_block: Column) -> Column:
        return struct(
            probe_block.cast("int").alias("probe_block"),
            target_block.cast("int").alias("target_block"),
        )

    def hash_to_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64(member_col), num_blocks_col)

    def list_blocks(num_blocks_col: str) -> Column:
        return sequence(lit(0), col(num_blocks_col) - 1)

    probe_tiles = transform(
        list_blocks("target_blocks"),
        lambda block: make_tile(hash_to_block("probe_blocks"), block),
    )
    target_tiles = transform(
        list_blocks("probe_blocks"),
        lambda block: make_tile(block, hash_to_block("target_blocks")),
    )
    return when(is_probe, probe_tiles).otherwise(target_tiles)
