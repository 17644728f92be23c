from datetime import datetime

from millrace.plans.runs import exports, queries
from millrace.sources.parquet import read_table
from millrace.sql_definitions import load_sql_definition
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def test_deduplicates_runs_across_overlapping_exports(spark, tmp_path, odd_dir):
    read_table(spark, odd_dir, "model_runs").filter("run_id < '8'").write.parquet(
        str(tmp_path / "half")
    )
    for export_path in (
        tmp_path / "half",
        f"{odd_dir}/model_runs.parquet",
        tmp_path / "half",
    ):
        runs_df = exports.load_runs(spark, export_path, tmp_path / "table")
    assert_same_rows(
        runs_df, run_sql(odd_dir, load_sql_definition(queries.run_log_load))
    )


def test_maps_csv_export_columns_to_correct_parameter_names(spark, tmp_path):
    # This export is synthetic.
    (tmp_path / "export.csv").write_text(
        "Start Time,Duration,Run ID,Status,Impurity,MaxDepth,MaxNumTrees,stage_3_type,accuracy,f1\n"
        '2024-01-02 03:04:05,1.5min,abc,FINISHED,0.25,4,64,"Booster: numTrees=7, numClasses=2",0.5,\n'
    )
    runs_df = exports.load_runs(
        spark, tmp_path / "export.csv", tmp_path / "table", csv_experiment="trial"
    )
    assert collect_sorted_tuples(runs_df) == [
        (
            "abc",
            "trial",
            datetime(2024, 1, 2, 3, 4, 5),
            "FINISHED",
            90,
            4,
            64,
            0.25,
            7,
            0.5,
            None,
        )
    ]


def test_model_promotion_is_idempotent(spark, tmp_path, odd_dir):
    first_df, second_df = (
        exports.promote_best_versions(spark, f"{odd_dir}/model_runs.parquet", tmp_path)
        for _ in range(2)
    )
    promoted_stages = collect_sorted_tuples(first_df, "run_id", "new_stage")
    assert promoted_stages != collect_sorted_tuples(first_df, "run_id", "old_stage")
    assert (
        promoted_stages
        == collect_sorted_tuples(second_df, "run_id", "old_stage")
        == collect_sorted_tuples(second_df, "run_id", "new_stage")
    )
