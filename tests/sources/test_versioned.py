import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from millrace.errors import JobError
from millrace.operators.execution import in_parallel
from millrace.sources.files import StoragePath
from millrace.sources.versioned import (
    VersionedTable,
    read_versioned,
    superseded_folders,
)
from tests.support import Stop, create_df, raise_on_nth_call, collect_sorted_tuples

SCHEMA = "id int, label string"


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path, SCHEMA, partition_by=col("label"))
    versioned_table.commit(create_df(spark, SCHEMA, (1, "a")), notes={"loaded": 1})
    return versioned_table


def test_reopening_table_preserves_rows_and_metadata(spark, tmp_path, table):
    reopened = VersionedTable(spark, tmp_path, SCHEMA)
    assert (collect_sorted_tuples(reopened.read()), reopened.notes) == (
        [(1, "a")],
        {"loaded": 1},
    )


def test_raises_on_schema_mismatch_or_missing_table(spark, tmp_path, table):
    with pytest.raises(JobError, match="another schema"):
        VersionedTable(spark, tmp_path, "id bigint")
    with pytest.raises(JobError, match="no versioned table"):
        read_versioned(spark, tmp_path / "missing")


def test_self_overwrite_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("id", col("id") + 1))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(1, "a")], [(2, "a")])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, table):
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id", "'b' AS label"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df)
    assert collect_sorted_tuples(read_versioned(spark, tmp_path)) == [(1, "a")]


def test_uncommitted_files_are_ignored_and_eligible_for_cleanup(
    spark, tmp_path, table, monkeypatch
):
    raise_on_nth_call(monkeypatch, StoragePath, "publish", 1)
    with pytest.raises(Stop):
        table.commit(create_df(spark, SCHEMA, (2, "b")))
    assert collect_sorted_tuples(read_versioned(spark, tmp_path)) == [(1, "a")]
    assert [
        folder.rpartition("/")[2]
        for (folder,) in collect_sorted_tuples(superseded_folders(spark, tmp_path))
    ] == ["part=b"]


def test_rejects_commit_from_stale_writer(spark, tmp_path, table):
    VersionedTable(spark, tmp_path, SCHEMA).commit(create_df(spark, SCHEMA, (2, "b")))
    with pytest.raises(FileExistsError):
        table.overwrite(create_df(spark, SCHEMA))


def test_concurrent_commits_to_shared_table_are_not_lost(spark, table):
    in_parallel(
        spark,
        lambda row_id: table.commit(create_df(spark, SCHEMA, (row_id, "a"))),
        [2, 3, 4],
    )
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,), (3,), (4,)]
    assert len(table.version.folders["a"]) == 4


def test_partition_values_can_be_null_or_contain_reserved_characters(spark, table):
    df = create_df(spark, SCHEMA, (2, "x/y=100%"), (3, None))
    table.commit(df)
    assert collect_sorted_tuples(
        table.read(table.partitions_of(df))
    ) == collect_sorted_tuples(df)
