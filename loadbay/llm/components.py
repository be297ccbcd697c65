"""Connected components for distributed edge tables and for small graphs within a single task."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from loadbay.llm.tables import prepare_for_skew_join, materialize_narrow


def connected_components(edges: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Label each non-isolated ``vertex`` with the smallest vertex in its ``component``.

    ``edges`` must have two columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which in practice takes a logarithmic number of
    iterations. Neighbours are only aggregated to their minimum, so the adjacency list of a
    high-degree vertex is never collected. Each iteration is materialized under ``scratch_dir``.
    """
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    child = greatest("one", "other")
    parent = least("one", "other")
    links = non_loop_edges.select(child.alias("child"), parent.alias("parent"))
    for step in cycle([_small_star, _large_star]):
        links = materialize_narrow(links.distinct(), scratch_dir)
        if _is_star_forest(links):
            break
        links = step(links)
    roots = links.select("parent").distinct()
    return links.union(roots.select("parent", "parent")).toDF("vertex", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child vertex appears in exactly one edge, counting both endpoints."""
    nodes = links.select(posexplode(array("child", "parent")).alias("side", "vertex"))
    is_non_star = (F.min("side") == 0) & (count("*") > 1)
    return (
        nodes.groupBy("vertex")
        .agg(is_non_star.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )


def _get_min_parents(links: DataFrame, join_key: str) -> DataFrame:
    by_child = links.groupBy(col("child").alias(join_key))
    return prepare_for_skew_join(by_child.agg(F.min("parent").alias("lowest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest parent, if there is one."""
    joined = links.join(_get_min_parents(links, "parent"), "parent", "left")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each child and its other parents to the child's smallest parent."""
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    joined = links.join(_get_min_parents(links, "child"), "child")
    return joined.select(child.alias("child"), col("lowest").alias("parent"))


def find_local_roots(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest vertex in the component of each vertex in ``range(num_vertices)``."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
