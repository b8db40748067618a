import random
import zlib
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from accrete.llm import jobs
from accrete.llm.sharding import plan_shards
from accrete.sources.literals import literal_rows
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def min_max_shard_size(sizes, num_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1)) for end in ends
        )

    return solve(0, num_shards)


def compute_shard_sizes(spark, sizes, num_shards):
    keys = sorted(random.Random(0).sample(range(-(2**61), 2**61), len(sizes)))
    input_df = literal_rows(spark, zip(keys, sizes), "key long, size long")
    plan = plan_shards(input_df, col("key"), col("size"), num_shards, probes_per_cut=4)
    shard_sizes = [0] * num_shards
    for key, size in zip(keys, sizes):
        shard_sizes[sum(boundary <= key for boundary in plan.first_keys)] += size
    return shard_sizes


@pytest.mark.parametrize("seed, count, shards", [(0, 150, 7), (1, 90, 20), (2, 40, 1)])
def test_range_partitioning_minimizes_max_shard_size(spark, seed, count, shards):
    rng = random.Random(seed)
    sizes = [int(rng.lognormvariate(4, 1)) + 1 for _ in range(count)]
    shard_sizes = compute_shard_sizes(spark, sizes, shards)
    assert max(shard_sizes) == min_max_shard_size(sizes, shards)
    assert min(shard_sizes) > 0


def test_isolates_skewed_key_and_balances_remaining_shards(spark):
    assert compute_shard_sizes(spark, [1] * 20 + [1000] + [1] * 20, 5) == [
        10,
        10,
        1000,
        10,
        10,
    ]


def test_no_empty_shards_unless_fewer_keys_than_shards(spark):
    assert compute_shard_sizes(spark, [5] * 6, 5) == [5, 5, 10, 5, 5]
    assert compute_shard_sizes(spark, [3, 1, 1], 5) == [3, 1, 1, 0, 0]


def test_spare_capacity_is_distributed_evenly_across_shards(spark):
    assert sorted(compute_shard_sizes(spark, [100] * 401, 40)) == [1000] * 39 + [1100]


def test_each_document_has_one_slot_and_duplicate_texts_share_a_shard(
    spark, odd_dir, odd_rows
):
    sharded_df = jobs.document_shards(spark, odd_dir)
    sharded_rows = sharded_df.collect()
    encoded = [(row[0], (row[1] or "").encode()) for row in odd_rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)

    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert sorted(slots_by_shard) == list(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_checksum.values())
    assert "Python" not in get_physical_plan(sharded_df)


def test_preserves_columns_and_partitions_output_by_shard(spark, tmp_path):
    input_df = with_conflicting_columns(
        spark.range(12).withColumn("bytes", lit(None).cast("int"))
    )
    plan = plan_shards(input_df, col("id"), col("bytes"), 3)
    sharded_df = plan.place(input_df, col("id"), col("id"))
    assert sharded_df.columns == input_df.columns
    assert_same_rows(
        sharded_df.select("id", "shard", "key"),
        [(n, n // 4, "extra") for n in range(12)],
    )

    plan.write(input_df.select("id"), col("id"), str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards/shard=1")), zip(range(4, 8))
    )


def test_empty_input_returns_no_shards(spark, empty_dir):
    assert jobs.document_shards(spark, empty_dir).count() == 0
