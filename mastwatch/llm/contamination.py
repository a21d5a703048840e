"""Benchmark decontamination by size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short test item and a long document that contains
it. Following Zhu et al. ("LSH Ensemble", VLDB 2016), containment is therefore converted to a similarity per size
partition. Items are partitioned by shingle count, and for each partition a document is split into windows whose
length is the partition's upper bound ``u``.

If a document contains a fraction ``t`` of an item's ``q`` shingles, anywhere and in any order, then under each hash
function the item's MinHash value collides with that of some window with a probability of at least
``t * q / (q + u - 1)``, regardless of document length. Documents whose collision count with an item is consistent
with this bound become candidates, and are verified by computing the exact containment.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from mastwatch.llm.arrays import (
    RaggedArray,
    binomial_lower_bound,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    make_struct_array,
)
from mastwatch.llm.frames import (
    join_sparse_lookup,
    row_key,
    make_text_udf,
    sanitize_text,
)
from mastwatch.llm.words import is_alphanumeric, shingle_hashes, word_hashes
from mastwatch.session import materialize

# Estimated index size of one item's signature, excluding its text.
_SIGNATURE_BYTES = 2048
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ContainmentSearch:
    """Match criteria and resource limits for the contamination search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles of
    ``shingle_words`` words. Words are lowercased alphanumeric runs. The false negative probability for such a
    pair is at most ``miss_rate``. Items are indexed in blocks of about ``block_bytes``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, and shingle_words positive"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return shingle_hashes(word_hashes(texts, is_alphanumeric), self.shingle_words)

    def multipliers(self) -> np.ndarray:
        """Return the hash multipliers: 1.5 times the number needed if one collision qualified a candidate."""
        num_hashes = math.ceil(
            1.5 * math.log(self.miss_rate) / math.log1p(-self.threshold / 3)
        )
        return splitmix64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Add ``contained``: the test items in ``items_df`` (``item_id``, ``text``) found in each document's full ``text``.

    The column is an array of ``item_id`` and exact ``containment``. Items are collected and sent to the tasks one
    block at a time, and the corpus is scanned once per block.

    Null, empty and wordless texts match nothing. An item shorter than a shingle matches only documents with exactly
    the same words. Items are deduplicated, and tied items are all listed. All documents are retained, including
    duplicates and those with null ids, and an existing ``contained`` column is replaced. Either input may be empty.
    """
    annotated_df = _with_contained_items(docs_df, items_df, search)
    return annotated_df.select(
        col("row").withField("contained", col("contained")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds an item, preserving all columns."""
    return (
        _with_contained_items(docs_df, items_df, search)
        .filter(size("contained") == 0)
        .select("row.*")
    )


def _with_contained_items(
    docs_df: DataFrame, items_df: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return each document as a ``row`` struct, with its matching items in ``contained``."""
    items_df = materialize(
        items_df.select("item_id", sanitize_text().alias("text")).distinct()
    )
    index_bytes = (
        items_df.agg(F.sum(octet_length("text") + _SIGNATURE_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(index_bytes / search.block_bytes)
    return_type = f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, containment: double>>"

    def match_block(block: int) -> Column:
        index = _ItemIndex(
            items_df.filter(
                pmod(xxhash64("item_id", "text"), num_blocks) == block
            ).toArrow(),
            search,
        )
        return make_text_udf(lambda: index.contained_items, return_type)(col("text"))

    keyed_df = docs_df.select(
        struct("*").alias("row"), row_key(), sanitize_text().alias("text")
    )
    if num_blocks == 1:
        return keyed_df.select("row", match_block(0).alias("contained"))
    block_dfs = (
        materialize(keyed_df.select("row_key", explode(match_block(block))))
        for block in range(1, num_blocks)
    )
    matches_df = (
        reduce(DataFrame.union, block_dfs)
        .groupBy("row_key")
        .agg(collect_set("col").alias("earlier"))
    )
    contained = sort_array(concat(match_block(0), coalesce("earlier", array())))
    return join_sparse_lookup(
        keyed_df, matches_df, "row_key", "left", size("earlier")
    ).select("row", contained.alias("contained"))


class _SizePartition:
    """MinHash signatures of the items with more than ``bound / 2`` and at most ``bound`` shingles."""

    def __init__(
        self,
        bound: int,
        item_idx: np.ndarray,
        shingles: RaggedArray,
        search: ContainmentSearch,
    ) -> None:
        self.bound = bound
        self.multipliers = search.multipliers()
        min_size = int(shingles.sizes.min())
        collision_prob = search.threshold * min_size / (min_size + bound - 1)
        self.least_votes = binomial_lower_bound(
            len(self.multipliers), collision_prob, search.miss_rate
        )

        hashes32 = shingles.values.astype(np.uint32)
        minhashes = np.stack(
            [
                shingles.with_values(hashes32 * factor).reduce(np.minimum)
                for factor in self.multipliers
            ]
        )
        keys = (np.arange(len(minhashes))[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = item_idx[order % len(item_idx)]
        # Few document MinHash values match an item. A low-bit prefilter rejects most without a binary search.
        self.low_bits = np.uint32((8 << keys.size.bit_length()) - 1)
        self.may_match = np.zeros(int(self.low_bits) + 1, bool)
        self.may_match[minhashes & self.low_bits] = True

    def candidates(self, shingles: RaggedArray) -> np.ndarray:
        """Return the pairs that collide under enough hash functions, packed as ``text_idx << 32 | item_idx``."""
        window_counts = -(-shingles.sizes // self.bound)
        window_to_text = np.repeat(np.arange(len(shingles)), window_counts)
        starts = (
            shingles.offsets[window_to_text]
            + concat_ranges(0, window_counts) * self.bound
        )
        last_idx = shingles.offsets[window_to_text + 1] - 1
        collisions = [np.empty(0, np.int64)]
        batch_size = max(1, _SHINGLES_PER_BATCH // self.bound)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(window_to_text), batch_size)
        ):
            # One column per window. A text's last window is padded with its last shingle.
            shingle_idx = np.minimum(
                starts[batch] + np.arange(self.bound)[:, None], last_idx[batch]
            )
            window_idx, key_idx = self._known_minima(
                shingles.values[shingle_idx].astype(np.uint32)
            )
            collisions.append(window_to_text[batch][window_idx] << 32 | key_idx)

        text_idx, bucket_starts = np.divmod(
            np.unique(np.concatenate(collisions)), 1 << 32
        )
        bucket_sizes = (
            np.searchsorted(self.keys, self.keys[bucket_starts], "right")
            - bucket_starts
        )
        colliding_pairs = (
            np.repeat(text_idx, bucket_sizes) << 32
            | self.items[concat_ranges(bucket_starts, bucket_sizes)]
        )
        pairs, collision_counts = np.unique(colliding_pairs, return_counts=True)
        return pairs[collision_counts >= self.least_votes]

    def _known_minima(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and first matching ``keys`` index for each MinHash value shared with an item."""
        minhashes = np.concatenate(
            [(windows * factor).min(axis=0) for factor in self.multipliers]
        )
        candidate_idx = np.flatnonzero(self.may_match.take(minhashes & self.low_bits))
        hash_idx, window_idx = np.divmod(candidate_idx, windows.shape[1])
        keys = hash_idx << 32 | minhashes[candidate_idx]
        key_idx = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        is_match = self.keys[key_idx] == keys
        return window_idx[is_match], key_idx[is_match]


class _ItemIndex:
    """MinHash index over one block of test items, partitioned by shingle count."""

    def __init__(self, items: pa.Table, search: ContainmentSearch) -> None:
        self.search = search
        self.ids = items["item_id"].combine_chunks()
        self.shingles, _ = search.shingles(items["text"].combine_chunks()).tally()
        nonempty_idx = np.flatnonzero(self.shingles.sizes)
        bounds = 1 << np.ceil(np.log2(self.shingles.sizes[nonempty_idx])).astype(
            np.int64
        )
        items_by_bound = {
            bound: nonempty_idx[bounds == bound] for bound in np.unique(bounds).tolist()
        }
        self.partitions = [
            _SizePartition(bound, item_idx, self.shingles.take(item_idx), search)
            for bound, item_idx in items_by_bound.items()
        ]

    def contained_items(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids and exact containment scores of the items contained in each text."""
        shingles = self.search.shingles(texts)
        pairs = [
            np.empty(0, np.int64),
            *(partition.candidates(shingles) for partition in self.partitions),
        ]
        text_idx, item_idx = np.divmod(np.sort(np.concatenate(pairs)), 1 << 32)
        containment = np.empty(len(item_idx))
        for row_idx, start, count in zip(
            *np.unique(text_idx, return_index=True, return_counts=True), strict=True
        ):
            item_shingles = self.shingles.take(item_idx[start : start + count])
            is_present = item_shingles.with_values(
                np.isin(item_shingles.values, shingles[row_idx])
            )
            containment[start : start + count] = (
                is_present.reduce() / item_shingles.sizes
            )
        is_match = containment >= self.search.threshold
        matches = make_struct_array(
            item_id=self.ids.take(item_idx[is_match]), containment=containment[is_match]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_idx[is_match], minlength=len(texts))),
            matches,
        )
