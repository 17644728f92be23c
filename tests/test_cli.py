import pytest

from millrace.cli import JOBS, build_parser, main
from tests.support import data_files, collect_sorted_tuples


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for domain, jobs in JOBS.items():
        for name, job in jobs.items():
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([domain, name, "--help"])
            assert job.__doc__.split()[0] in capsys.readouterr().out


def test_prints_and_writes_report(run, tmp_path, odd_dir, capsys):
    assert (
        run(
            "flights",
            "top-tails",
            "--flights_path",
            f"{odd_dir}/flights.parquet",
            "--result-path",
            tmp_path,
        )
        == 0
    )
    assert "|tail_number|count|" in capsys.readouterr().out
    assert len(data_files(tmp_path)) == 1


def test_columns_and_named_conditions_override_defaults(spark, run, tmp_path, odd_dir):
    path_args = (
        "--data-path",
        f"{odd_dir}/shop_users.parquet",
        "--report-path",
        tmp_path,
    )
    condition_args = "--conditions", "always=1 = 1", "--conditions", "never=1 = 0"
    assert (
        run("users", "metrics", *path_args, "--columns", "loaded_at", *condition_args)
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path)).filter("entity = 'Column'")
    assert collect_sorted_tuples(report_df, "instance", "value") == [
        ("always", 1),
        ("loaded_at", 1),
        ("never", 0),
    ]


def test_invalid_input_logs_single_error_and_exits_nonzero(
    run, tmp_path, odd_dir, caplog
):
    path_args = (
        "--pages-path",
        f"{odd_dir}/location_pages.parquet",
        "--table-path",
        tmp_path,
    )
    assert run("locations", "top-three", *path_args, "--run-date", "1999-01-01") == 1
    assert caplog.messages == [
        "load_top_three failed: The crawl of 1999-01-01 has no entries"
    ]
    assert run("flights", "top-tails", "--flights-path", tmp_path / "missing") == 1


def test_named_query_saves_result_and_fails_if_output_exists(
    spark, run, tmp_path, odd_dir
):
    args = (
        "query",
        "users_column_profile",
        "--data-dir",
        odd_dir,
        "--save-to",
        tmp_path / "profile",
    )
    assert (run(*args), run(*args)) == (0, 1)
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 11
