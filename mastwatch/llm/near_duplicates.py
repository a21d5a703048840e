"""Near-duplicate detection with ProbMinHash: weighted shingle signatures, LSH banding and exact verification.

Identical texts are deduplicated into one node before any comparison. Nodes whose signatures match in a whole band
share an LSH bucket. They are linked in two stages, neither of which materializes all pairs in a bucket:

1. Each node is verified against one candidate, the most frequent leader among its buckets. This merges even a
   very large cluster of near duplicates in linear time.
2. Buckets that still contain multiple components are split into tiles of bounded size, in which the nodes outside
   the bucket's largest component are compared with all others. Bucket size is not capped, so the clusters are the
   same as if every pair in every bucket had been verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    to_json,
    xxhash64,
)

from mastwatch.llm.arrays import (
    RaggedArray,
    binomial_lower_bound,
    sizes_to_offsets,
    make_struct_array,
)
from mastwatch.llm.frames import (
    filter_by_keys,
    join_sparse_lookup,
    join_skewed_lookup,
    row_key,
    make_text_udf,
    text_group_slices,
    assign_tiles,
    sanitize_text,
)
from mastwatch.llm.probminhash import probability_jaccard, compute_signatures
from mastwatch.llm.words import shingle_hashes, word_hashes
from mastwatch.operators.components import connected_components
from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize

# Per-node overhead added to the text size when sizing blocks. It bounds the number of short texts in a tile.
_NODE_BYTES = 4096
# Probability that signature screening discards a pair at the similarity threshold before verification.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Similarity criteria and resource limits for near-duplicate detection.

    Two texts are linked if the probability Jaccard similarity of their shingles is at least ``threshold``. A
    shingle is ``shingle_words`` lowercased, whitespace-delimited words. Its weight is ``1 + log(count)``, so that a
    frequently repeated line does not dominate. LSH banding misses a pair of similarity ``s`` with probability
    ``(1 - s ** band_width) ** bands``: by default 6e-5 at the threshold and 3e-11 at 0.9. A tile holds two blocks
    of about ``block_bytes`` each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError("threshold must be a share, and the sizes positive")

    @property
    def registers(self) -> int:
        return self.bands * self.band_width

    def weighted_shingles(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        shingles, counts = shingle_hashes(
            word_hashes(texts), self.shingle_words
        ).tally()
        return shingles, counts.with_values(1 + np.log(counts.values))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the signature of each text, or null if it has no words."""
        shingles, weights = self.weighted_shingles(texts)
        signatures = compute_signatures(shingles, weights.values, self.registers)
        return pa.array(
            [signature.tobytes() for signature in signatures],
            pa.binary(),
            mask=shingles.sizes == 0,
        )


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Cluster documents into connected components of identical or similar full texts.

    Returns one row per document: ``doc_id``, ``row_key``, ``class_id`` (the smallest id in its cluster),
    ``class_size``, ``kept`` (true for exactly one document per cluster, the one with that id) and ``repeats``.

    Null text is treated as empty, and a text with no words matches only identical texts. A text shorter than a
    shingle matches texts with the same words. Rows with the same id and text are one document, counted in
    ``repeats``. Null ids sort last, and ties between ids are broken by the smaller text digest. Other columns are
    ignored, and empty input produces an empty result.
    """
    signature_udf = make_text_udf(lambda: config.sketch, "binary")
    size = octet_length("text").alias("size")
    signatures = materialize(
        docs.select(row_key(), size, signature_udf(sanitize_text()).alias("signature"))
    )
    doc_nodes = signatures.withColumn("node", col("row_key.digest"))
    nodes = materialize(
        doc_nodes.filter("signature IS NOT NULL")
        .groupBy("node")
        .agg(*(F.min(name).alias(name) for name in ("row_key", "size", "signature")))
    )
    members = _assign_lsh_buckets(nodes, config)
    texts = _fetch_node_texts(
        docs,
        join_sparse_lookup(nodes, members.select("node").distinct(), "node", "semi"),
    )

    leader_edges = _verify_candidates(_build_leader_candidates(members), texts, config)
    remaining_candidates = _build_remaining_candidates(
        _with_component(members, leader_edges, "bucket"), nodes, config
    )
    edges = leader_edges.union(_verify_candidates(remaining_candidates, texts, config))

    distinct_docs = doc_nodes.groupBy("row_key", "node").agg(
        count("*").alias("repeats")
    )
    clustered = materialize(_with_component(distinct_docs, edges, "row_key"))
    min_key = F.min(struct(col("row_key.doc_id").isNull(), "row_key"))["row_key"]
    clusters = (
        clustered.groupBy("component")
        .agg(min_key.alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_key = coalesce("first", "row_key")
    return join_skewed_lookup(
        clustered, clusters, "component", ["row_key"], "left"
    ).select(
        "row_key.doc_id",
        "row_key",
        canonical_key["doc_id"].alias("class_id"),
        coalesce("size", lit(1)).alias("class_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "repeats",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per :func:`find_near_duplicates` cluster, preserving all columns.

    If several rows share the kept id and text, the one whose other columns give the lowest hash is retained.
    """
    clusters = find_near_duplicates(docs, config)
    unique_docs = filter_by_keys(
        docs, clusters.filter("NOT kept OR repeats > 1"), "anti"
    )
    duplicate_keys = clusters.filter("kept AND repeats > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = filter_by_keys(docs, duplicate_keys, "semi").select(
        struct("*").alias("row"), row_key()
    )
    deduplicated = duplicate_rows.groupBy("row_key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_lsh_buckets(nodes: DataFrame, config: NearDuplicateSearch) -> DataFrame:
    """Return ``bucket``, ``node`` and ``size`` for buckets with multiple nodes. ``bucket % bands`` is the band."""

    def hash_band(band: int) -> Column:
        registers = substring(
            "signature", band * config.band_width + 1, config.band_width
        )
        return (
            pmod(xxhash64(registers), 2**63 // config.bands - 1) * config.bands + band
        )

    members = nodes.select(
        "node",
        "size",
        explode(array(*map(hash_band, range(config.bands)))).alias("bucket"),
    )
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return materialize(join_skewed_lookup(members, shared_buckets, "bucket", ["node"]))


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``text`` for the given nodes, using one additional scan of the corpus."""
    matched = join_sparse_lookup(
        docs.select(row_key(), "text"), nodes.select("row_key"), "row_key", "semi"
    )
    return materialize(
        matched.select(
            col("row_key.digest").alias("node"), sanitize_text().alias("text")
        ).distinct()
    )


def _with_component(df: DataFrame, edges: DataFrame, salt_col: str) -> DataFrame:
    """Add the connected ``component`` of each row's ``node`` in the graph defined by ``edges``."""
    labelled = join_skewed_lookup(
        df, connected_components(edges), "node", [salt_col], "left"
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def _build_leader_candidates(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent leader, where a bucket's leader is its smallest node.

    Candidate rows have ``tile``, ``place`` (position in the tile), ``node``, ``component`` and ``partners`` (the
    positions of the nodes to verify it against).
    """
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"))
    pair_counts = (
        join_skewed_lookup(members, leaders, "bucket", ["node"])
        .filter("node != leader")
        .groupBy("node", "leader")
        .count()
    )
    pairs = pair_counts.groupBy("node").agg(
        F.max(struct("count", "leader"))["leader"].alias("leader")
    )
    entries = pairs.select(
        col("node").alias("tile"),
        posexplode(array("leader", "node")).alias("place", "node"),
    )
    return entries.selectExpr(
        "*", "node AS component", "if(place = 0, array(), array(0)) AS partners"
    )


def _build_remaining_candidates(
    members: DataFrame, nodes: DataFrame, config: NearDuplicateSearch
) -> DataFrame:
    """Build candidates for pairs that share a bucket but not yet a component, and that pass signature screening."""
    members = materialize(members)
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum(col("size") + _NODE_BYTES).alias("weight")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / config.block_bytes).alias(
            "probe_blocks"
        ),
        ceil(F.sum("weight") / config.block_bytes).alias("target_blocks"),
    )
    entry = struct("probe", "node", "component", "outside", "signature")
    tiles_df = (
        join_skewed_lookup(
            members, bucket_stats.filter("probe_blocks > 0"), "bucket", ["node"]
        )
        .join(nodes.select("node", "signature"), "node")
        .withColumn("outside", col("component") != col("largest"))
        .withColumn("probe", explode(array_distinct(array(lit(False), "outside"))))
        .withColumn("blocks", explode(assign_tiles(col("probe"), "node")))
        .groupBy("bucket", "blocks")
        .agg(sort_array(collect_list(entry)).alias("seats"))
    )

    @arrow_udf(
        "array<struct<place: int, node: binary, component: binary, partners: array<int>>>"
    )
    def screen(tiles: pa.Array, bands: pa.Array) -> pa.Array:
        return _screen_candidates(tiles, bands.to_pylist(), config)

    candidates = inline(screen("seats", col("bucket") % config.bands))
    return tiles_df.select(struct("bucket", "blocks").alias("tile"), candidates)


def _screen_candidates(
    tiles: pa.ListArray, bands: list[int], config: NearDuplicateSearch
) -> pa.ListArray:
    """Return each tile's entries that belong to a pair with sufficiently similar signatures.

    Each tile must list targets before probes, with both groups sorted by node.
    """
    entries = tiles.flatten()
    offsets = sizes_to_offsets(tiles.value_lengths().to_numpy())
    signatures = RaggedArray.from_bytes(entries.field("signature")).values.reshape(
        -1, config.registers
    )
    is_probe, is_outside = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("probe", "outside")
    )
    nodes, components = (
        pc.rank(entries.field(name), tiebreaker="dense").to_numpy()
        for name in ("node", "component")
    )
    min_matches = binomial_lower_bound(
        config.registers, config.threshold, _SCREENING_FALSE_NEGATIVE_RATE
    )

    is_candidate = np.zeros(len(entries), bool)
    partners = {}
    for start, stop, band in zip(
        offsets[:-1].tolist(), offsets[1:].tolist(), bands, strict=True
    ):
        targets = slice(start, stop - int(is_probe[start:stop].sum()))
        for probe in range(targets.stop, stop):
            register_matches = signatures[targets] == signatures[probe]
            similar = register_matches.sum(axis=1, dtype=np.int32) >= min_matches
            # A pair with both nodes outside the largest component appears in both directions. Keep only one.
            similar = np.flatnonzero(
                similar
                & (~is_outside[targets] | (components[targets] < components[probe]))
            )
            # Deduplicate pairs that share several buckets by keeping only the first matching band.
            matches_by_band = register_matches[similar].reshape(
                len(similar), config.bands, config.band_width
            )
            similar = similar[~matches_by_band[:, :band].all(axis=2).any(axis=1)]
            if len(similar):
                # If the probe is also a target in this tile, reuse that entry so its text is fetched only once.
                target_idx = start + np.searchsorted(nodes[targets], nodes[probe])
                entry_idx = (
                    int(target_idx) if nodes[target_idx] == nodes[probe] else probe
                )
                is_candidate[entry_idx] = is_candidate[start + similar] = True
                partners[entry_idx] = similar

    selected = np.flatnonzero(is_candidate)
    selected_offsets = np.searchsorted(selected, offsets)
    candidates = make_struct_array(
        place=(selected - np.repeat(offsets[:-1], np.diff(selected_offsets))).astype(
            np.int32
        ),
        node=entries.field("node").take(selected),
        component=entries.field("component").take(selected),
        partners=pa.array(
            [list(partners.get(entry_idx, ())) for entry_idx in selected.tolist()],
            pa.list_(pa.int32()),
        ),
    )
    return pa.ListArray.from_arrays(selected_offsets, candidates)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: NearDuplicateSearch
) -> DataFrame:
    """Verify candidates by exact similarity and return the edges (``source``, ``target``) that merge components."""

    @arrow_udf("array<struct<source: binary, target: binary>>")
    def verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _verify_tiles(chunk, config)
            for batch in batches
            for chunk in text_group_slices(batch)
        )

    entries = sort_array(
        collect_list(struct("place", "node", "component", "partners", "text"))
    )
    tiles = (
        salted_join(materialize(candidates), texts, ["node"], ["tile"])
        .groupBy("tile")
        .agg(entries.alias("seats"))
    )
    return materialize(tiles.select(inline(verify("seats"))))


def _verify_tiles(tiles: pa.ListArray, config: NearDuplicateSearch) -> pa.ListArray:
    """Return a spanning forest of verified edges for each tile, skipping pairs that are already connected."""
    entries = tiles.flatten()
    offsets = sizes_to_offsets(tiles.value_lengths().to_numpy())
    shingles, weights = config.weighted_shingles(entries.field("text"))
    positions = entries.field("place").to_numpy()
    partners = RaggedArray.from_lists(entries.field("partners"))
    components = (
        pc.rank(entries.field("component"), tiebreaker="dense").to_numpy().copy()
    )
    # Allow for floating-point error so that a pair exactly at the threshold is not rejected.
    min_similarity = config.threshold - 1e-12

    edges = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        tile_components = components[start:stop]
        for i in range(start, stop):
            for j in (
                start + np.searchsorted(positions[start:stop], partners[i])
            ).tolist():
                if components[i] == components[j]:
                    continue
                similarity = probability_jaccard(
                    shingles[i], weights[i], shingles[j], weights[j]
                )
                if similarity >= min_similarity:
                    tile_components[tile_components == components[i]] = components[j]
                    edges.append((i, j))
    source, target = np.array(edges, np.int64).reshape(-1, 2).T
    endpoints = make_struct_array(
        source=entries.field("node").take(source),
        target=entries.field("node").take(target),
    )
    return pa.ListArray.from_arrays(np.searchsorted(source, offsets), endpoints)
