import random

import pytest
from pyspark.sql.functions import array, col, rand

from accrete.operators import matrix
from accrete.operators.keyed import deduplicate, upsert
from accrete.operators.ordering import make_range_bucketizer, with_rank, with_row_index
from accrete.plans import box_scores
from accrete.sources.inputs import read_input
from accrete.sources.literals import literal_rows
from tests.support import assert_same_rows, to_sorted_rows, run_sql

LARGE_ROW_COUNT = 160_000


@pytest.fixture
def tall_matrix(spark):
    """Return a matrix whose row IDs grow cubically, so equal-width buckets would be very skewed."""
    index = col("id")
    centred = index - LARGE_ROW_COUNT // 2
    row_id = (centred * centred * centred).alias("row_id")
    return (
        spark.range(LARGE_ROW_COUNT)
        .select(row_id, array(index, -index).alias("xs"))
        .repartition(3)
    )


def test_deduplication_ignores_row_order_and_is_idempotent(spark, awkward_dir):
    details_df = read_input(spark, awkward_dir, "game_details")
    deduped_df = deduplicate(details_df, box_scores.GAME_DETAILS_KEY)
    shuffled_df = details_df.repartition(7).sortWithinPartitions(rand(3))
    assert_same_rows(deduplicate(shuffled_df, box_scores.GAME_DETAILS_KEY), deduped_df)
    assert_same_rows(deduplicate(deduped_df, box_scores.GAME_DETAILS_KEY), deduped_df)
    assert deduped_df.exceptAll(details_df).isEmpty()


def test_deduplication_keeps_same_row_with_column_projection(spark, awkward_dir):
    details_df = read_input(spark, awkward_dir, "game_details")
    subset_df = deduplicate(
        details_df, ["game_id"], ["pts"], columns=["comment_text", "team_id"]
    )
    assert_same_rows(
        subset_df,
        deduplicate(details_df, ["game_id"], ["pts"]).select(subset_df.columns),
    )


def test_upsert_inserts_new_keys_and_updates_only_specified_columns(spark):
    schema = "a int, key string, b int"
    target_df = literal_rows(
        spark, [(1, "kept", 1), (2, "hit", 2), (3, None, 3)], schema
    )
    updates_df = literal_rows(
        spark, [(None, "hit", 9), (8, None, 8), (7, "new", 7)], schema
    )
    assert_same_rows(
        upsert(target_df, updates_df, ["key"], ["a"]),
        [(1, "kept", 1), (None, "hit", 2), (8, None, 3), (7, "new", 7)],
    )


def test_ties_share_rank_across_buckets(spark):
    rng = random.Random(2)
    values = [rng.choice([0, rng.randint(-(10**5), 10**5), 2**62]) for _ in range(300)]
    df = literal_rows(spark, [(None,), *zip(values)], "score bigint")
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    assert_same_rows(with_rank(df, "score"), [(None, None), *expected])


def test_range_buckets_are_roughly_balanced(tall_matrix):
    bucket = make_range_bucketizer(tall_matrix, "row_id", LARGE_ROW_COUNT)(
        col("row_id")
    )
    sizes = [size for _, size in to_sorted_rows(tall_matrix.groupBy(bucket).count())]
    assert len(sizes) == 16 and max(sizes) < LARGE_ROW_COUNT / 12


def test_row_index_is_contiguous_across_buckets(tall_matrix):
    indexed_df = with_row_index(tall_matrix, "row_id", "position")
    assert indexed_df.where(col("position") == col("xs")[0]).count() == LARGE_ROW_COUNT


def test_transpose_scans_input_twice_regardless_of_action_count(
    spark, tall_matrix, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    cells_df = matrix.transpose(
        tall_matrix.mapInArrow(count_rows, tall_matrix.schema), "row_id", "xs"
    )
    assert cells_df.count() == 2 * LARGE_ROW_COUNT
    assert (
        cells_df.where("row_index = 0 AND cell = column_index").count()
        == LARGE_ROW_COUNT
    )
    assert rows_read.value == 2 * LARGE_ROW_COUNT


def test_take_rows_and_gather_cells_handle_large_and_out_of_range_indices(tall_matrix):
    indices = [
        70_000,
        -70_000,
        LARGE_ROW_COUNT,
        -LARGE_ROW_COUNT,
        -LARGE_ROW_COUNT - 1,
        70_000,
    ]
    rows_df = matrix.take_rows(tall_matrix, "row_id", indices).select(
        "request_no", col("xs")[0]
    )
    assert to_sorted_rows(rows_df) == [(0, 70_000), (1, 90_000), (3, 0), (5, 70_000)]
    cells_df = matrix.gather_cells(
        tall_matrix, "row_id", "xs", [(-1, -1), (5, 2), (5, -3), (LARGE_ROW_COUNT, 0)]
    )
    assert [row[-1] for row in to_sorted_rows(cells_df)] == [
        1 - LARGE_ROW_COUNT,
        None,
        None,
        None,
    ]


def test_fact_load_quarantines_undated_rows_and_reports_duplicates(
    spark, awkward_dir, warehouse
):
    box_scores.fact_game_details_load(spark, awkward_dir, warehouse)
    undated_sql = """SELECT * FROM game_details
        WHERE game_id NOT IN (SELECT game_id FROM games WHERE game_date_est IS NOT NULL)"""
    quarantined_df = box_scores.GAME_DETAILS_WITHOUT_DATED_GAME.open(
        spark, warehouse
    ).read()
    assert_same_rows(quarantined_df, run_sql(undated_sql, awkward_dir))

    duplicate_keys_df = box_scores.fact_primary_key_audit(spark, awkward_dir).dropna()
    assert not duplicate_keys_df.isEmpty()
    assert_same_rows(
        box_scores.FACT_KEY_REPORT.open(spark, warehouse).read(), duplicate_keys_df
    )


def test_rows_with_invalid_start_position_are_quarantined(
    spark, awkward_dir, warehouse
):
    box_scores.start_position_enum_check(spark, awkward_dir, warehouse)
    invalid_sql = (
        "SELECT * FROM game_details WHERE start_position IN ('g', 'F-C', '', 'G ')"
    )
    quarantined_df = box_scores.GAME_DETAILS_WITH_BAD_POSITION.open(
        spark, warehouse
    ).read()
    assert_same_rows(quarantined_df, run_sql(invalid_sql, awkward_dir))
