"""Exact Jaccard similarity within candidate groups, without materializing a row per pair.

Two texts are linked if their similarity meets the threshold. Each group is compared in tiles of
bounded size. A tile multiplies its text-shingle matrix by its transpose and emits only a link count
and one connecting edge per text.

Groups too large for one tile are reduced first, without affecting the result:

- Each text is encoded as its ``marks``: the symmetric difference between its shingles and the
  group's majority shingles. Marks unique to one text are dropped and only count towards its
  ``distance``.
- Texts with too many unique shingles to reach the threshold are pruned.
- *Inner* texts are close enough to the majority set that, by the triangle inequality, they are all
  linked. These links are counted directly, so inner texts are only compared with outer texts.
- Texts with the same size, distance and marks, such as instances of a template, are equally similar
  to every other text. They are deduplicated to one representative, ``first_twin``.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.components import connected_components, find_local_roots
from loadbay.llm.tables import prepare_for_skew_join, stored, materialize_narrow
from loadbay.llm.tasks import Batches, Columns, map_partitions, rebatch_by_group

_TILE_KEY = ["group", "row_block", "column_block"]
_TEXT_COLUMNS = ["vertex", "twin_copies", "size", "distance", "block"]
_LINKS_SCHEMA = "first_twin long, root long, links long"
# Sentinel vertex ID for shingles that occur in more than half of a group's texts.
_MAJORITY = -1
# Per-text overhead added to the shingle count, which also bounds the number of texts per block.
_TEXT_WEIGHT = 256
_MATRIX_COLUMNS = 2048
_TEXTS_PER_BATCH = 1024


def verify_groups(
    members: DataFrame, threshold: float, block_shingles: int, scratch_dir: str
) -> DataFrame:
    """Return the ``component`` and number of ``links`` for each ``vertex`` with at least one link.

    ``members`` must be materialized and contain ``vertex``, ``group``, sorted distinct
    ``shingles``, and the number of ``copies`` the vertex represents. A link to a vertex is counted
    once per copy.
    """
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    features = stored(
        _build_candidate_features(members, fraction, block_shingles), scratch_dir
    )
    profile_stats = features.groupBy("profile").agg(
        F.min("vertex").alias("first_twin"), F.sum("copies").alias("twin_copies")
    )
    profiles = stored(
        features.join(prepare_for_skew_join(profile_stats), "profile").drop("profile"),
        scratch_dir,
    )
    representatives = profiles.filter(col("vertex") == col("first_twin"))
    links = materialize_narrow(
        _find_links(representatives, fraction, block_shingles), scratch_dir
    )

    components = connected_components(links.select("first_twin", "root"), scratch_dir)
    link_totals = (
        links.groupBy("first_twin")
        .agg(F.sum("links").alias("other_links"))
        .join(
            components.toDF("first_twin", "component").hint("merge"),
            "first_twin",
            "left",
        )
    )
    is_profile_linked = _is_similar(col("shared"), 2 * col("size"), fraction)
    profile_links = when(
        is_profile_linked, col("twin_copies") - col("copies")
    ).otherwise(0)
    return (
        profiles.join(prepare_for_skew_join(link_totals), "first_twin")
        .select(
            "vertex",
            coalesce("component", "first_twin").alias("component"),
            (col("other_links") + profile_links).alias("links"),
        )
        .filter(col("links") > 0)
    )


def _is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Test Jaccard similarity in integer arithmetic so pairs exactly at the threshold match."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _sum_text_weights(shingles: str, condition: Column | bool = True) -> Column:
    return F.sum(when(lit(condition), F.size(shingles) + _TEXT_WEIGHT))


def _build_candidate_features(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Compute comparison features and prune texts that cannot reach the threshold.

    In small groups, ``marks`` is simply the text's shingles.
    """
    large_groups = (
        members.groupBy("group")
        .agg(count("*").alias("texts"), _sum_text_weights("shingles").alias("weight"))
        .filter(col("weight") > block_shingles)
    )
    doc_freq = count("*")
    # Tag unique and majority shingles in one column so that both reuse the same shuffle.
    owner = when(doc_freq == 1, F.min("vertex")).when(
        2 * doc_freq > col("texts"), _MAJORITY
    )
    shingle_owners = (
        members.join(prepare_for_skew_join(large_groups), "group")
        .select("group", "texts", "vertex", explode("shingles").alias("shingle"))
        .groupBy("group", "texts", "shingle")
        .agg(owner.alias("vertex"))
    )
    shingle_list = sort_array(collect_list("shingle"))
    is_majority = col("vertex") == _MAJORITY
    unique = (
        shingle_owners.filter(~is_majority)
        .groupBy("vertex")
        .agg(shingle_list.alias("private"))
    )
    majority = (
        shingle_owners.filter(is_majority)
        .groupBy("group")
        .agg(shingle_list.alias("majority"))
    )

    def set_diff(shingles: Column | str, exclude_col: str) -> Column:
        return coalesce(array_except(shingles, exclude_col), shingles, array())

    size = col("size")
    distance = col("distance")
    shared = col("shared")
    symmetric_diff = concat(
        set_diff("shingles", "majority"), set_diff("majority", "shingles")
    )
    hash_cols = (xxhash64(lit(seed), "marks").alias(f"hash{seed}") for seed in range(2))
    return (
        members.join(unique.hint("merge"), "vertex", "left")
        .join(prepare_for_skew_join(majority), "group", "left")
        .withColumn("differing", symmetric_diff)
        .select(
            "group",
            "vertex",
            "copies",
            F.size("shingles").cast("long").alias("size"),
            F.size("differing").cast("long").alias("distance"),
            set_diff("differing", "private").alias("marks"),
        )
        .withColumn("shared", size - distance + F.size("marks"))
        .filter(_is_similar(shared, shared + size, threshold))
        .withColumn("is_inner", _is_similar(size - distance, 2 * size, threshold))
        .withColumn("profile", struct("group", size, distance, *hash_cols))
    )


def _find_links(
    texts: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return partial link counts per text, each with a ``root`` vertex in the same component."""
    is_inner = col("is_inner")
    block = col("block")
    other = col("other")

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(_sum_text_weights("marks", condition) / block_shingles),
            count_if(condition),
        )

    group_stats = texts.groupBy("group").agg(
        count_blocks(~is_inner).alias("outer_blocks"),
        count_blocks(is_inner).alias("inner_blocks"),
        F.min(when(is_inner, col("vertex"))).alias("first_inner"),
        F.sum(when(is_inner, col("twin_copies"))).alias("inner_copies"),
    )
    texts = texts.join(prepare_for_skew_join(group_stats), "group")
    inner_link_count = col("inner_copies") - col("twin_copies")
    inner_links = texts.filter(is_inner).select(
        "vertex", "first_inner", inner_link_count
    )

    # Outer blocks are numbered first and pair with all blocks; inner blocks only with outer ones.
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    vertex_hash = xxhash64("vertex")
    block_id = when(is_inner, n_outer + pmod(vertex_hash, n_inner)).otherwise(
        pmod(vertex_hash, n_outer)
    )
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    tiles = (
        texts.filter(n_outer > 0)
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"row_block": least(block, other), "column_block": greatest(block, other)}
        )
        .select(*_TILE_KEY, *_TEXT_COLUMNS, "marks")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "vertex")
    )
    return map_partitions(
        tiles, partial(_compare_tiles, threshold), _LINKS_SCHEMA
    ).union(inner_links)


def _compare_tiles(threshold: Fraction, batches: Batches) -> Iterator[Columns]:
    for batch, tile_ids in rebatch_by_group(batches, _TILE_KEY, _TEXTS_PER_BATCH):
        vertices, copies, sizes, distances, blocks = (
            batch[name].to_numpy() for name in _TEXT_COLUMNS
        )
        is_row, is_column = (blocks == batch[name].to_numpy() for name in _TILE_KEY[1:])
        link_counts = np.zeros(len(batch), np.int64)
        roots = vertices.copy()
        for indices in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(tile_ids)) + 1
        ):
            rows = np.flatnonzero(is_row[indices])
            columns = np.flatnonzero(is_column[indices])
            diff_overlap = _count_intersections(
                batch["marks"].slice(indices[0], len(indices)), rows, columns
            )
            distance_sum = np.add.outer(
                distances[indices[rows]], distances[indices[columns]]
            )
            size_sum = np.add.outer(sizes[indices[rows]], sizes[indices[columns]])
            overlap = (size_sum - distance_sum) // 2 + diff_overlap
            adjacency = _is_similar(overlap, size_sum, threshold) & (
                rows[:, None] != columns
            )
            link_counts[indices[rows]] = adjacency @ copies[indices[columns]]
            link_counts[indices[columns]] = copies[indices[rows]] @ adjacency
            src, dst = np.nonzero(adjacency)
            roots[indices] = vertices[indices][
                find_local_roots(len(indices), rows[src], columns[dst])
            ]
        yield {"first_twin": vertices, "root": roots, "links": link_counts}


def _count_intersections(
    shingle_sets: pa.Array, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by ``rows`` and ``columns``.

    Shingles found in only one set are skipped, so counts are only valid between different texts.
    """
    text_idx = np.repeat(
        np.arange(len(shingle_sets)), shingle_sets.value_lengths().to_numpy()
    )
    values = shingle_sets.flatten().to_numpy()
    sort_idx = np.argsort(values)
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = np.diff(values[sort_idx]) != 0
    is_shared = ~(is_first[:-1] & is_first[1:])
    text_idx = text_idx[sort_idx][is_shared]
    shingle_idx = np.cumsum(is_first[:-1][is_shared]) - 1

    counts = np.zeros((len(rows), len(columns)), np.int64)
    for offset in range(0, shingle_idx.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = np.searchsorted(shingle_idx, [offset, offset + _MATRIX_COLUMNS])
        matrix = np.zeros(
            (len(shingle_sets), shingle_idx[end - 1] - offset + 1), np.float32
        )
        matrix[text_idx[start:end], shingle_idx[start:end] - offset] = 1
        counts += (matrix[rows] @ matrix[columns].T).astype(np.int64)
    return counts
