"""Find near-duplicate documents with a Jaccard similarity self-join on word shingles.

Exact duplicates are first collapsed into one vertex, so extra copies add no comparisons. An LSH
forest groups candidate vertices, their shingle sets are compared exactly, and the verified edges
are merged into clusters. Shingles are compared by their 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from loadbay.llm import arrays
from loadbay.llm.components import connected_components
from loadbay.llm.jaccard import verify_groups
from loadbay.llm.lsh_forest import SIGNATURE_SCHEMA, LshForest
from loadbay.llm.shingles import hash_shingles
from loadbay.llm.tables import (
    prepare_for_skew_join,
    stored,
    materialize_narrow,
    text_digest,
    text_or_empty,
)
from loadbay.llm.tasks import Columns, map_texts
from loadbay.operators.sizing import broadcast_if_small
from loadbay.workspace import scratch_folder

BLOCK_SHINGLES = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``n_links``, ``class_size`` for each.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the forest's
    threshold. There are no false positives, and each true link is found with the forest's recall.
    A cluster is a connected component, and its ``class_id`` is its smallest ``doc_id``.

    Text is split on ASCII whitespace and lowercased; a text with fewer than ``shingle_words`` words
    is a single shingle. Null, empty and blank texts have no shingles and form singleton clusters.
    Duplicate rows are linked to each other. ``class_id`` is null only if every ID in the cluster is
    null. Other columns are dropped. ``block_shingles`` limits how many shingles a task compares at
    once and does not affect the result.
    """
    keys, clusters = _run_similarity_join(docs, forest, shingle_words, block_shingles)
    return keys.join(
        clusters.hint("merge"), keys.key.digest == clusters.digest, "left"
    ).select(
        "key.doc_id",
        coalesce("first.key.doc_id", "key.doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the full row with the smallest ID in each cluster from :func:`cluster_near_duplicates`.

    On ties, such as duplicate rows, exactly one row is kept. All documents without words are kept.
    """
    keys, clusters = _run_similarity_join(docs, forest, shingle_words, block_shingles)
    is_representative = col("key") == col("first.key")
    duplicate_keys = stored(
        keys.groupBy("key")
        .count()
        .join(clusters.hint("merge"), col("key.digest") == col("digest"))
        .filter(~is_representative | (col("count") > 1))
        .select("key", is_representative.alias("is_first"))
    )
    rows = docs.select(struct("*").alias("row"), _row_key())
    unique_rows = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    tied_rows = rows.join(
        broadcast_if_small(duplicate_keys.filter("is_first")), "key", "left_semi"
    )
    return unique_rows.unionByName(tied_rows.dropDuplicates(["key"])).select("row.*")


def _row_key() -> Column:
    """Build a join key shared only by rows with the same ID and text.

    The key is null-safe because joins treat null struct fields as equal.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, text_digest().alias("digest")).alias("key")


def _run_similarity_join(
    docs: DataFrame, forest: LshForest, shingle_words: int, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return all row keys, and the link count and cluster representative of each linked text."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    keyed_docs = docs.select(_row_key(), make_valid_utf8(text_or_empty()).alias("text"))
    with scratch_folder(docs.sparkSession, "similarity") as scratch_dir:
        signature_fn = partial(_compute_signatures, forest, shingle_words)
        signatures = map_texts(
            keyed_docs,
            signature_fn,
            f"has_words boolean, {SIGNATURE_SCHEMA}",
            keep=["key"],
        )
        signatures = stored(
            signatures.withColumn("vertex", monotonically_increasing_id()), scratch_dir
        )
        unique_texts = stored(
            _deduplicate_texts(signatures.filter("has_words")), scratch_dir
        )

        groups = connected_components(
            forest.candidate_edges(unique_texts, scratch_dir), scratch_dir
        )
        candidates = unique_texts.join(
            groups.toDF("vertex", "group").hint("merge"), "vertex"
        )
        candidates = materialize_narrow(
            candidates.select("first.key", "vertex", "group", "copies"), scratch_dir
        )
        candidate_shingles = map_texts(
            keyed_docs.join(broadcast_if_small(candidates), "key").dropDuplicates(
                ["key"]
            ),
            partial(_compute_shingle_sets, shingle_words),
            "shingles array<long>",
            keep=["vertex", "group", "copies"],
        )
        verified = verify_groups(
            stored(candidate_shingles, scratch_dir),
            forest.threshold,
            block_shingles,
            scratch_dir,
        )
        return stored(signatures.select("key")), materialize_narrow(
            _build_clusters(unique_texts, verified, scratch_dir)
        )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    representative = F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key"))
    return signatures.groupBy(col("key.digest").alias("digest")).agg(
        F.min("vertex").alias("vertex"),
        count("*").alias("copies"),
        representative.alias("first"),
        any_value("labels").alias("labels"),
        any_value("sketch").alias("sketch"),
    )


def _build_clusters(
    unique_texts: DataFrame, verified: DataFrame, scratch_dir: str
) -> DataFrame:
    members = unique_texts.join(verified.hint("merge"), "vertex", "left").select(
        "digest",
        "copies",
        "first",
        coalesce("component", "vertex").alias("component"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    members = materialize_narrow(members.filter(col("n_links") > 0), scratch_dir)
    clusters = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return members.drop("copies", "first").join(
        prepare_for_skew_join(clusters), "component"
    )


def _compute_signatures(
    forest: LshForest, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    hashes, offsets = hash_shingles(batch["text"], shingle_words)
    return {"has_words": np.diff(offsets) > 0} | forest.sign(hashes, offsets)


def _compute_shingle_sets(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    hashes, offsets = hash_shingles(batch["text"], shingle_words)
    sorted_hashes = [
        np.sort(part) for part in np.split(hashes.view(np.int64), offsets[1:-1])
    ]
    shingle_sets = [
        np.append(part[:1], part[1:][part[1:] != part[:-1]]) for part in sorted_hashes
    ]
    set_offsets = arrays.sizes_to_offsets([len(part) for part in shingle_sets])
    return {"shingles": arrays.to_list_array(np.concatenate(shingle_sets), set_offsets)}
