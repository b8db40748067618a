from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from accrete.sources.catalog import sandbox_table
from accrete.sources.folders import (
    Folder,
    materialize,
    scratch,
    get_checkpoint_folder,
    transient,
)
from accrete.sources.literals import literal_rows, period_spine
from accrete.sources.tables import LoadValidationError, TableSpec
from tests.support import assert_same_rows, to_sorted_rows

COLUMNS = "name string, grade string, year int"
SPEC = TableSpec(
    "grades",
    COLUMNS,
    key=["name", "year"],
    partition="year",
    labels={"grade": ["A", "B"]},
)
STORED_ROWS = [("x", "A", 2000), ("x", "B", 2001), ("y", None, 2001)]


@pytest.fixture
def rows(spark):
    return lambda *values: literal_rows(spark, values, COLUMNS)


@pytest.fixture
def table(spark, warehouse, rows):
    table = SPEC.open(spark, warehouse)
    table.overwrite(rows(*STORED_ROWS), mark="first")
    return table


def test_new_table_is_empty_with_declared_schema(spark, warehouse):
    table = SPEC.open(spark, warehouse)
    assert not table.exists() and table.mark() is None
    assert table.read().schema == SPEC.schema and table.read().isEmpty()


def test_partition_overwrite_preserves_other_partition_files(table, rows):
    original_files = table.read([2000]).inputFiles()
    table.overwrite(rows(("z", "A", 2001)), [2001])
    assert_same_rows(table.read(), [("x", "A", 2000), ("z", "A", 2001)])
    assert table.read([2000]).inputFiles() == original_files
    assert table.mark() == "first"


def test_overwrite_supports_empty_partitions(table, rows):
    table.overwrite(rows(), [2001, 2002])
    assert table.has_partition(2002) and not table.has_partition(2003)
    assert_same_rows(table.read(), STORED_ROWS[:1])


def test_full_overwrite_clears_old_partitions_and_marker(table, rows):
    table.overwrite(rows(("z", "A", 1999)))
    assert_same_rows(table.read(), [("z", "A", 1999)])
    assert table.mark() is None


def test_overwrite_can_read_its_target_and_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(table.read([2001]).withColumn("grade", lit("A")), [2001])
    assert_same_rows(table.read([2001]), [("x", "A", 2001), ("y", "A", 2001)])
    assert_same_rows(snapshot_df, STORED_ROWS)


def test_columns_are_matched_by_name(spark, table):
    reordered_schema = "year bigint, extra int, grade string, name string"
    table.append(literal_rows(spark, [(2005, 1, "B", "A")], reordered_schema))
    partitions, appended_df = table.latest_load()
    assert partitions == ["2005"]
    assert_same_rows(appended_df, [("A", "B", 2005)])


@pytest.mark.parametrize(
    "load",
    [
        [("z", "A", 2001), ("z", "B", 2001)],
        [(None, "A", 2001)],
        [("z", "A", None)],
        [("z", "A", 2000)],
    ],
    ids=["repeated key", "null key", "null partition", "other partition"],
)
def test_invalid_load_leaves_table_unchanged(table, rows, load):
    with pytest.raises(LoadValidationError):
        table.overwrite(rows(*load), [2001, None], mark="second")
    assert_same_rows(table.read(), STORED_ROWS)
    assert table.mark() == "first"


def test_append_rejects_existing_key(table, rows):
    with pytest.raises(LoadValidationError):
        table.append(rows(("x", "B", 2000)))


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="Expected one of A, B but found: a"):
        table.overwrite(rows(("v", "A", 2001), ("w", "a", 2001)), [2001])
    assert_same_rows(table.read(), STORED_ROWS)


def test_unused_paths_lists_exactly_the_unreferenced_paths(spark, table, rows):
    (first_path,) = [path for path in table.paths() if path.endswith("2001")]
    table.overwrite(rows(("z", "A", 2001)), [2001])
    assert table.unused_paths() == [first_path]
    (second_path,) = [path for path in table.paths() if path.endswith("2001")]
    table.overwrite(rows(("z", "B", 2001)), [2001])
    assert sorted(table.unused_paths()) == sorted(
        [first_path, str(Path(second_path).parent)]
    )


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "other")
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == "é"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    first_file, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in first_file


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_sandbox_table_keeps_schema_on_truncate_and_is_dropped_on_exit(spark, rows):
    with sandbox_table(spark, SPEC) as table:
        table.drop()
        table.create()
        table.insert(rows(*STORED_ROWS).select("year", "grade", "name"))
        assert_same_rows(spark.sql(f"SELECT * FROM {table.name}"), STORED_ROWS)
        with sandbox_table(spark, SPEC) as other_table:
            assert not other_table.exists()
        table.truncate()
        assert table.read().isEmpty() and table.read().schema == SPEC.schema
    assert not spark.catalog.databaseExists(table.database)


def test_period_spine_is_inclusive_and_empty_for_reversed_range(spark):
    spine_df = period_spine(spark, date(2024, 2, 28), date(2024, 3, 1), "day")
    assert [day.day for (day,) in to_sorted_rows(spine_df)] == [28, 29, 1]
    assert period_spine(spark, 2001, 2000, "year").isEmpty()


def test_scratch_cleans_up_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), scratch(spark) as store:
        [file] = store(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(file).path).exists()
        raise InterruptedError
    assert not Path(urlparse(file).path).exists()
    assert retained_df.count() == 3


def test_transient_cleans_up_materialized_files_on_exit(spark):
    with transient(spark):
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert not Path(urlparse(file).path).exists()
    assert materialize(spark.range(3)).count() == 3
