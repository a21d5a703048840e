"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a cosine similarity of at least ``t`` is a distance of at most ``r = sqrt(2 - 2t)``. Each vector
is assigned to the Voronoi cell of its nearest pivot (its home cell), and the triangle inequality is used twice:

* The segment between vectors in two cells crosses their boundary, so if the vectors are linked, one of them lies
  within ``r / 2`` of it. A vector therefore probes only the cells whose boundary is within that distance.
* Vectors within half the threshold angle of their pivot form the cell's core and are all linked to each other.
  Their links are counted without pairwise comparison, so a large group of duplicates takes linear time.

Cells are then joined independently, in tiles of bounded size. Pivot selection affects only cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    forall,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from mastwatch.llm.arrays import RaggedArray, sizes_to_offsets, make_struct_array
from mastwatch.llm.frames import join_skewed_lookup, assign_tiles
from mastwatch.operators.components import connected_components, label_components
from mastwatch.session import materialize, get_shuffle_parallelism

# Safety margin for both triangle inequality bounds, well above floating-point rounding error.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 128


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 4096,
    max_pivots: int = 2048,
    block_values: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Link all ``vectors`` (``vec_id``, ``embedding``) whose float64 cosine similarity is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (the minimum id
    in its connected component) and ``kept`` (true for the vector with that id). One pivot is sampled per
    ``cell_rows`` vectors, up to ``max_pivots``, and a tile holds two blocks of about ``block_values`` values.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither are
    vectors of different dimensions. Rows are deduplicated by id, keeping the greatest embedding. Null ids are never
    linked. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    id_col = col("vec_id").cast("long").alias("vec_id")
    valid_df = (
        vectors.select(id_col, "embedding")
        .filter("vec_id IS NOT NULL")
        .filter(
            forall("embedding", lambda x: F.abs(x) < math.inf)
            & exists("embedding", lambda x: x != 0)
        )
    )
    valid_df = materialize(
        valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )
    pivot_count = min(max_pivots, math.ceil(valid_df.count() / cell_rows))
    assigned_df = _assign_cells(
        valid_df, _choose_pivots(valid_df, pivot_count, threshold, seed), threshold
    )

    core_stats = (
        assigned_df.filter("core")
        .groupBy("home")
        .agg(F.count("*").alias("size"), F.min("vec_id").alias("target"))
    )
    core_links = join_skewed_lookup(
        assigned_df.filter("core"), core_stats, "home", ["vec_id"]
    ).selectExpr("vec_id", "size - 1", "target")
    links = materialize(
        _join_within_cells(assigned_df, threshold, block_values).union(core_links)
    )

    components = connected_components(links.selectExpr("vec_id AS source", "target"))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labels = join_skewed_lookup(
        components, component_ids, "component", ["node"]
    ).selectExpr("node AS vec_id", "component_id")
    return (
        vectors.select(id_col, lit(0).alias("n_links"))
        .union(links.select("vec_id", "n_links"))
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(labels, "vec_id", "left")
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return equal-length vectors as a matrix of L2-normalised rows. Scaling first prevents overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    valid_df: DataFrame, count: int, threshold: float, seed: int
) -> np.ndarray:
    """Sample up to ``count`` pivots of the most common dimension, keeping one per group of near-duplicates."""
    sample = (
        valid_df.orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(count)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1))
    lengths = sample.value_lengths()
    candidates = _normalise_vectors(
        sample.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"]))
    )
    is_duplicate = np.tril(
        candidates @ candidates.T >= min(threshold, 1 - _TOLERANCE), -1
    ).any(axis=1)
    return candidates[~is_duplicate]


def _assign_cells(
    valid_df: DataFrame, pivots: np.ndarray, threshold: float
) -> DataFrame:
    """Add each vector's ``home`` cell, its ``core`` membership flag, and the other cells to probe (``visits``)."""
    half_radius = math.sqrt(2 - 2 * threshold) / 2
    half_angle = math.acos(threshold) / 2

    @arrow_udf("pivot int, core boolean, visits array<int>")
    def assign_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Distance to a cell boundary is the difference of the two pivot cosines divided by the distance between the pivots.
        max_cosine_gaps = (
            np.sqrt((2 - 2 * pivots @ pivots.T).clip(0)) * half_radius + _TOLERANCE
        )
        np.fill_diagonal(max_cosine_gaps, -1)
        for batch in batches:
            for start in range(0, len(batch), 8 * _ROWS_PER_BATCH):
                cosines = _pivot_cosines(
                    batch[start : start + 8 * _ROWS_PER_BATCH], pivots
                )
                home_cells = cosines.argmax(axis=1)
                max_cosines = cosines.max(axis=1)
                probe_mask = (
                    max_cosines[:, None] - cosines <= max_cosine_gaps[home_cells]
                )
                neighbour_cells = RaggedArray(
                    probe_mask.nonzero()[1].astype(np.int32),
                    sizes_to_offsets(probe_mask.sum(axis=1)),
                )
                is_core = max_cosines >= math.cos(half_angle) + _TOLERANCE
                yield make_struct_array(
                    pivot=home_cells.astype(np.int32),
                    core=is_core,
                    visits=neighbour_cells.to_lists(),
                )

    assigned_df = valid_df.withColumn("place", assign_cell("embedding"))
    home_cell = struct(size("embedding").alias("length"), "place.pivot")
    return materialize(
        assigned_df.select(
            "vec_id", "embedding", home_cell.alias("home"), "place.core", "place.visits"
        )
    )


def _pivot_cosines(vectors: pa.ListArray, pivots: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each vector to each pivot, zero-padding the shorter of the two."""
    lengths = vectors.value_lengths().to_numpy()
    cosines = np.empty((len(vectors), len(pivots)))
    for length in np.unique(lengths):
        unit_vectors = _normalise_vectors(vectors.filter(lengths == length))
        cosines[lengths == length] = (
            unit_vectors[:, : pivots.shape[1]] @ pivots[:, :length].T
        )
    return cosines


def _join_within_cells(
    assigned_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Compare each cell's members with its probes: nearby vectors from other cells and its own non-core members."""

    def make_entry(pivot: Column, is_probe: bool) -> Column:
        return struct(
            col("home").withField("pivot", pivot).alias("cell"),
            lit(is_probe).alias("probe"),
        )

    probe_pivots = when(col("core"), col("visits")).otherwise(
        array_append("visits", col("home.pivot"))
    )
    entries = array_append(
        transform(probe_pivots, lambda pivot: make_entry(pivot, True)),
        make_entry(col("home.pivot"), False),
    )
    exploded_df = assigned_df.select(
        "vec_id", "embedding", "home.pivot", "core", "visits", inline(entries)
    )
    block_counts = exploded_df.groupBy("cell").agg(
        ceil(count_if("probe") * col("cell.length") / block_values).alias(
            "probe_blocks"
        ),
        ceil(count_if(~col("probe")) * col("cell.length") / block_values).alias(
            "target_blocks"
        ),
    )
    tile_keys = ("length", "cell_pivot", "probe_block", "target_block")
    return (
        join_skewed_lookup(
            exploded_df,
            block_counts.filter("probe_blocks > 0 AND target_blocks > 0"),
            "cell",
            ["vec_id"],
        )
        .withColumns({"length": col("cell.length"), "cell_pivot": col("cell.pivot")})
        .withColumn("visits", when(~col("probe"), col("visits")))
        .select("*", inline(assign_tiles(col("probe"), "vec_id")))
        .drop("cell", "probe_blocks", "target_blocks")
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        .repartition(get_shuffle_parallelism(assigned_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "vec_id long, n_links long, target long",
        )
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's degree and component representative within one tile."""
    ids, nodes = np.unique(tile["vec_id"].to_numpy(), return_inverse=True)
    is_probe = tile["probe"].to_numpy()
    probe_nodes = nodes[is_probe]
    member_nodes = nodes[~is_probe]
    degrees = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for probe_idx, member_idx in _iter_tile_links(
        tile.filter(is_probe), tile.filter(~is_probe), threshold
    ):
        source = probe_nodes[probe_idx]
        target = member_nodes[member_idx]
        degrees += np.bincount(np.concatenate([source, target]), minlength=len(ids))
        labels = label_components(len(ids), labels[source], labels[target])[labels]
    is_linked = degrees > 0
    return pa.table(
        {
            "vec_id": ids[is_linked],
            "n_links": degrees[is_linked],
            "target": ids[labels[is_linked]],
        }
    )


def _iter_tile_links(
    probes: pa.Table, members: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the links owned by this tile as (probe, member) row indices, in batches of bounded size.

    Two non-core members of a cell are compared twice, as are vectors that probe each other's cells. To avoid double
    counting, such a link is emitted only when the probe has the smaller id or the smaller home cell index, respectively.
    """
    if not len(probes) or not len(members):
        return
    cell = members["pivot"][0].as_py()
    probe_vectors, member_vectors = (
        _normalise_vectors(side["embedding"].combine_chunks())
        for side in (probes, members)
    )
    probe_ids = probes["vec_id"].to_numpy()
    home_cells = probes["pivot"].to_numpy()
    member_ids = members["vec_id"].to_numpy()
    is_core = members["core"].to_numpy()
    neighbour_cells = RaggedArray.from_lists(members["visits"].combine_chunks())
    member_probes_cell = np.zeros(
        (
            len(members),
            max(home_cells.max(), neighbour_cells.values.max(initial=0)) + 1,
        ),
        bool,
    )
    member_probes_cell[neighbour_cells.owners, neighbour_cells.values] = True

    candidates = _prefilter_probes(
        probe_vectors, member_vectors, probes["vec_id"], members["vec_id"], threshold
    )
    for start in range(0, len(candidates), _ROWS_PER_BATCH):
        batch = candidates[start : start + _ROWS_PER_BATCH]
        matches = np.flatnonzero(probe_vectors[batch] @ member_vectors.T >= threshold)
        probe_idx = batch[matches // len(members)]
        member_idx = matches % len(members)
        keep_same_cell = is_core[member_idx] | (
            probe_ids[probe_idx] < member_ids[member_idx]
        )
        keep_cross_cell = ~member_probes_cell[member_idx, home_cells[probe_idx]] | (
            home_cells[probe_idx] < cell
        )
        keep_mask = np.where(
            home_cells[probe_idx] == cell, keep_same_cell, keep_cross_cell
        )
        yield probe_idx[keep_mask], member_idx[keep_mask]


def _prefilter_probes(
    probes: np.ndarray,
    members: np.ndarray,
    probe_ids: pa.Array,
    member_ids: pa.Array,
    threshold: float,
) -> np.ndarray:
    """Return the indices of probes that may match a cell member other than themselves.

    Uses float32, which is twice as fast. The threshold is lowered by more than the worst-case rounding error, so
    there are no false negatives.
    """
    relaxed_threshold = threshold - (probes.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )
    probes, members_t = probes.astype(np.float32), members.T.astype(np.float32)
    self_columns = pc.index_in(probe_ids, member_ids).fill_null(-1).to_numpy()
    max_cosines = np.empty(len(probes))
    for batch in (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(probes), _ROWS_PER_BATCH)
    ):
        cosines = probes[batch] @ members_t
        self_rows = np.flatnonzero(self_columns[batch] >= 0)
        cosines[self_rows, self_columns[batch][self_rows]] = -1
        max_cosines[batch] = cosines.max(axis=1)
    return np.flatnonzero(max_cosines >= relaxed_threshold)
