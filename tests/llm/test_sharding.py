import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loadbay.llm import queries
from loadbay.llm.bin_packing import best_fit_decreasing, find_min_capacity
from loadbay.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_corpus_rows
from tests.support import bag, make_df, values

SIZES = st.lists(st.integers(1, 30), max_size=60).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], []
    for size in sizes:
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


def assert_slots_follow_ids(sharded_df):
    shards = defaultdict(list)
    for shard, slot, doc_id in values(
        sharded_df.select("shard", "slot", "doc_id").orderBy("slot")
    ):
        assert slot == len(shards[shard])
        shards[shard].append((doc_id is not None, doc_id or 0))
    assert all(sort_keys == sorted(sort_keys) for sort_keys in shards.values())


@given(SIZES, st.integers(1, 60))
def test_run_length_packing_matches_per_item_packing(sizes, capacity):
    runs = best_fit_decreasing(list(Counter(sizes).items()), capacity)
    assert [
        bin_id for bin_id, count in runs for _ in range(count)
    ] == reference_bin_packing(sizes, capacity)


@given(SIZES, st.integers(1, 8))
def test_min_capacity_is_tight_for_bin_count(sizes, num_bins):
    capacity = find_min_capacity(list(Counter(sizes).items()), num_bins)
    assert len(set(reference_bin_packing(sizes, capacity))) <= num_bins
    assert (
        capacity == 1
        or len(set(reference_bin_packing(sizes, capacity - 1))) > num_bins
        or len(sizes) <= num_bins
    )


def test_shards_match_reference_packing_and_are_written_in_order(many_tasks, tmp_path):
    rng = random.Random(0)
    rows = [(n, 0 if n % 3 == 0 else rng.randrange(300), n % 9 + 1) for n in range(900)]
    docs_df = make_df(
        many_tasks, "doc_id long, site long, weight long", rows
    ).repartition(4)
    sharded_df = assign_shards(
        docs_df, capacity=101, group=col("site"), size=col("weight")
    )
    sizes = Counter()
    for _, site, weight in rows:
        sizes[site] += weight
    sites = sorted(sizes, key=lambda site: (-sizes[site], site))
    expected = zip(sites, reference_bin_packing([sizes[site] for site in sites], 101))
    assert set(values(sharded_df.select("site", "shard"))) == set(expected)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = many_tasks.read.parquet(str(tmp_path / "shards"))
    assert_slots_follow_ids(written_df)
    assert bag(written_df.select(docs_df.columns)) == Counter(rows)


def test_edge_case_documents(odd_rows, odd_docs):
    sharded_df = assign_shards(
        odd_docs.withColumns({"shard": lit(9), "slot": lit(9)}), shards=3
    )
    assert sharded_df.columns == [*odd_docs.columns, "shard", "slot"]
    assert bag(sharded_df.drop("shard", "slot")) == bag(odd_docs)
    assert_slots_follow_ids(sharded_df)
    counts = dict(values(sharded_df.groupBy("shard").count()))
    # The longest text exceeds the mean shard size, so it gets its own shard. The others fill the rest.
    assert not odd_rows or (counts.keys(), counts[0]) == ({0, 1, 2}, 1)


def test_requires_exactly_one_of_capacity_or_shard_count(spark):
    for kwargs in ({}, {"capacity": 5, "shards": 5}, {"shards": 0}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(spark.range(1), **kwargs)


def test_job_balances_bytes_and_colocates_duplicate_texts(spark, generated_dir):
    sharded_df = queries.balanced_shards(spark, generated_dir)
    assert_slots_follow_ids(sharded_df)
    texts = dict(read_corpus_rows(generated_dir))
    shard_sizes = Counter()
    shard_by_content = {}
    for doc_id, size, checksum, size_model, shard, _, growth in values(sharded_df):
        content = texts.pop(doc_id).encode()
        assert (size, checksum) == (len(content) + 1, zlib.crc32(content))
        assert (size_model, growth) == ("bytes", None)
        assert shard_by_content.setdefault(content, shard) == shard
        shard_sizes[shard] += size
    assert not texts and sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())
