import pytest
from pyspark.errors import AnalysisException

from millrace.errors import JobError, MissingColumnsError
from millrace.sources.parquet import read_parquet, write_parquet
from tests.support import data_files, create_df, collect_sorted_tuples, write_rows


def test_reads_columns_case_insensitively_and_reports_missing_columns(spark, tmp_path):
    path = write_rows(tmp_path / "codes.parquet", "IATA_CODE string", [])
    assert read_parquet(spark, path, ["iata_code"]).columns == ["iata_code"]
    with pytest.raises(MissingColumnsError, match="airline, country"):
        read_parquet(spark, path, ["iata_code", "airline", "country"])


def test_overwrites_existing_output_only_when_allowed(spark, tmp_path):
    write_parquet(spark.range(5), tmp_path / "result")
    assert (
        write_parquet(spark.range(3), tmp_path / "result", single_file=True).count()
        == 3
    )
    (file,) = data_files(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(9), tmp_path / "result", replace=False)
    assert data_files(tmp_path) == [file]


@pytest.mark.parametrize("target", ["", "input dir", "notes.txt"])
def test_mistyped_output_path_does_not_delete_data(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    input_df = write_parquet(spark.range(5), tmp_path / "input dir")
    with pytest.raises(JobError, match="is not replaced"):
        write_parquet(input_df.groupBy().count(), tmp_path / target)
    assert (input_df.count(), (tmp_path / "notes.txt").read_text()) == (5, "keep")


def test_partitioned_write_overwrites_only_matching_partitions(spark, tmp_path):
    write_parquet(
        create_df(spark, "id int, day int", (1, 1), (2, 2)),
        tmp_path,
        partition_by=["day"],
    )
    result_df = write_parquet(
        create_df(spark, "id int, day int", (3, 2)), tmp_path, partition_by=["day"]
    )
    assert collect_sorted_tuples(result_df) == [(1, 1), (3, 2)]
