import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import jaccard, queries
from loadbay.llm.components import connected_components, find_local_roots
from loadbay.llm.lsh_forest import LshForest
from loadbay.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from loadbay.llm.shingles import hash_shingles, min_hashes
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_text,
    read_corpus_rows,
)
from tests.support import bag, collect_column, make_df, values


def reference_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(rows):
    sizes, inverted_index = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        (a, b) for docs in inverted_index.values() for a in docs for b in docs if a != b
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (sizes[a] + sizes[b] - n)
    ]
    degrees = Counter(a for a, _ in edges)
    components = reference_components(range(len(rows)), edges)
    for row_index, (doc_id, _) in enumerate(rows):
        ids = [rows[member][0] for member in components[row_index]]
        yield doc_id, min(set(ids) - {None}, default=None), degrees[row_index], len(ids)


def test_minhash_match_rate_estimates_jaccard_similarity():
    words = generate_text("estimate", 104).split()
    texts = pa.array(
        [" ".join(words[:94]), " ".join(words[10:]), "", generate_text("other", 50)]
    )
    hashes = min_hashes(*hash_shingles(texts, 5), count=4096)
    assert np.mean(hashes[0] == hashes[1]) == pytest.approx(0.8, abs=0.025)
    assert np.mean(hashes[0] >> 63 == hashes[3] >> 63) == pytest.approx(0.5, abs=0.03)


def test_higher_recall_or_lower_threshold_shortens_prefixes():
    assert list(LshForest().depths()) == [5, 4, 3]
    assert [LshForest().spare_trees(depth) for depth in (6, 5, 4, 3)] == [-1, 0, 1, 4]
    assert LshForest(recall=0.9).depths()[0] == 8 and list(
        LshForest(threshold=0.6).depths()
    ) == [2]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1)


def test_shortens_prefixes_only_for_texts_below_target_recall(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_leaves = LshForest._leaves
    forest = LshForest(node_leaves=4)

    def spy_leaves(self, signatures_df, depth):
        calls.append((depth, set(collect_column(signatures_df.select("vertex")))))
        return original_leaves(self, signatures_df, depth)

    monkeypatch.setattr(LshForest, "_leaves", spy_leaves)
    near_duplicates = [f"{generate_text('copy', 100)} {n}" for n in range(20)]
    with_footer = [
        f"{generate_text(n, 50)} {generate_text('footer', 50)}" for n in range(20, 300)
    ]
    texts = pa.array(
        [
            *near_duplicates,
            *with_footer,
            *(generate_text(n, 100) for n in range(300, 400)),
        ]
    )
    signatures = pa.table(
        {"vertex": range(400), **forest.sign(*hash_shingles(texts, 5))}
    )
    edges = values(
        forest.candidate_edges(spark.createDataFrame(signatures), str(tmp_path))
    )

    depths, (first_pass, second_pass, third_pass, in_oversized_nodes) = zip(*calls)
    assert depths == (5, 4, 3, 5) and first_pass == set(range(400))
    assert (
        set(range(300))
        > second_pass
        > third_pass
        > in_oversized_nodes
        >= set(range(20))
    )
    assert len(in_oversized_nodes) - len(near_duplicates) < len(with_footer) / 2
    assert reference_components(range(400), edges)[0] == set(range(20))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(20)] + [(199, n) for n in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    expected = reference_components(range(300), edges)
    assert find_local_roots(300, *np.array(edges).T).tolist() == [
        min(expected[n]) for n in range(300)
    ]
    components = values(connected_components(make_df(spark, "a long, b long", edges)))
    assert sorted(components) == [
        (n, min(members)) for n, members in expected.items() if len(members) > 1
    ]


def test_clusters_match_brute_force_in_oversized_nodes_and_at_threshold(spark):
    base = generate_text("base", 150)
    footer = generate_text("footer", 60)
    words = generate_text("edge", 105).split()
    texts = [
        *(replace_words(base, n, 1 + n % 3) for n in range(70)),
        *[base] * 20,
        *(f"{generate_text('form', 60)} ticket{n}" for n in range(50)),
        *(
            f"{generate_text('loose', 44)} {generate_text(f'filled{n}', 7)}"
            for n in range(30)
        ),
        generate_text("loose", 44),
        *(f"{generate_text(n // 2, 40)} end{n} {footer}" for n in range(80)),
        # A Jaccard similarity of 80/100 shingles is exactly at the threshold; 80/101 is below it.
        *(" ".join(words[:count]) for count in (84, 104, 105)),
        "Two  words",
        "two\nWORDS",
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), LshForest(node_leaves=6), block_shingles=4000
    )
    assert bag(clusters_df) == Counter(brute_force(rows))


def test_counts_large_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    compared_count = spark.sparkContext.accumulator(0)
    original_compare = jaccard._compare_tiles

    def spy_compare(threshold, batches):
        for columns in original_compare(threshold, batches):
            compared_count.add(len(columns["links"]))
            yield columns

    monkeypatch.setattr(jaccard, "_compare_tiles", spy_compare)
    rows = [
        (n, replace_words(generate_text("original", 300), n, changes=3))
        for n in range(1500)
    ]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows))
    assert bag(clusters_df.drop("doc_id")) == {(0, 1499, 1500): 1500}
    assert compared_count.value == 0


def test_edge_case_documents(odd_rows, odd_docs):
    assert bag(cluster_near_duplicates(odd_docs)) == Counter(brute_force(odd_rows))


def test_deduplication_keeps_one_complete_row_per_cluster(odd_docs):
    originals_df = odd_docs.filter(
        "length(text) BETWEEN 300 AND 500 AND doc_id IS NOT NULL"
    )
    overrides = {
        "doc_id": originals_df.doc_id + 100,
        "text": originals_df.text.substr(1, 358),
    }
    null_id_df = originals_df.withColumn("doc_id", originals_df.doc_id + None)
    deduplicated_df = drop_near_duplicates(
        odd_docs.union(originals_df.withColumns(overrides)).union(null_id_df)
    )
    assert deduplicated_df.columns == odd_docs.columns
    assert bag(deduplicated_df) == Counter(set(values(odd_docs)))


def test_job_matches_brute_force(spark, generated_dir):
    clusters_df = queries.near_duplicate_classes(spark, generated_dir)
    assert bag(clusters_df) == Counter(brute_force(read_corpus_rows(generated_dir)))
