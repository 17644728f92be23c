import math
import re
from statistics import fmean
from unittest.mock import patch

from pyspark.sql.functions import udf, when

from millrace.ml.scoring import load_model
from millrace.plans.taxi import loading, queries, records, tip_model, tips
from millrace.sources.versioned import read_versioned
from millrace.sql_definitions import load_sql_definition
from tests.brute_force import rmse
from tests.odd_tables import TAXI_HEADER, make_taxi_line
from tests.support import (
    data_files,
    create_df,
    get_physical_plan,
    run_sql,
    count_shuffles,
    collect_sorted_tuples,
)

# The malformed lines are synthetic.
REJECT_REASONS = {
    make_taxi_line(flag='"N, maybe"', payment=" 01", tip="1e1"): None,
    make_taxi_line(zone="?", distance="", fare="nan").rsplit(",", 4)[0]: None,
    make_taxi_line().rsplit(",", 5)[0]: "too_few_fields",
    "": "too_few_fields",
    TAXI_HEADER: "bad_payment_type",
    make_taxi_line(payment="1.0", tip=""): "bad_payment_type",
    make_taxi_line(tip="inf", pickup=""): "bad_tip",
    make_taxi_line(pickup="2020-02-30 00:00:00", payment="7"): "bad_pickup_time",
    make_taxi_line(pickup="2021-1-1 0:0:0", payment="7"): "other_year",
    make_taxi_line(payment="99999999999"): "unknown_payment_type",
}


def write_csv(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([TAXI_HEADER, *lines]) + "\n")
    return path


def test_reject_reason_is_first_violated_rule(spark):
    lines_df = create_df(spark, "raw_line string", *([line] for line in REJECT_REASONS))
    assert (
        dict(
            collect_sorted_tuples(
                records.with_trip_fields(lines_df), "raw_line", "reason"
            )
        )
        == REJECT_REASONS
    )


def test_aggregates_csv_files_into_single_sorted_report_with_two_decimals(
    spark, tmp_path
):
    write_csv(
        tmp_path / "in/b.csv",
        make_taxi_line("2020-10-01 00:00:00", tip="1234.5"),
        "cut",
        make_taxi_line(tip="1"),
        "cut",
    )
    write_csv(
        tmp_path / "in/a.csv",
        make_taxi_line(tip="1"),
        make_taxi_line(tip="0"),
        make_taxi_line(payment="2", tip="0"),
    )
    report_df = tips.publish_tip_report(
        spark,
        tmp_path / "in",
        tmp_path / "report",
        tmp_path / "rejects",
        csv_files=True,
    )

    (report_file,) = data_files(tmp_path / "report")
    assert report_file.read_text().splitlines() == [
        "Month,Payment type,Tips average amount",
        "2020-01,Cash,0.00",
        "2020-01,Credit card,0.67",
        "2020-10,Credit card,1234.50",
    ]
    assert ("2020-01", "Credit card", 2 / 3) in collect_sorted_tuples(report_df)
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).drop(
        "line_id", "line_no"
    )
    assert (
        collect_sorted_tuples(rejects_df)
        == [(f"file:{tmp_path}/in/b.csv", "cut", "too_few_fields")] * 2
    )


def test_report_reads_csv_directly_without_shuffling_raw_lines(spark, tmp_path):
    path = write_csv(tmp_path / "in/a.csv", make_taxi_line(), "cut")
    with patch.object(tips, "checkpoint", wraps=tips.checkpoint) as avg_tips:
        with patch.object(tips, "write_parquet", wraps=tips.write_parquet) as rejects:
            tips.publish_tip_report(
                spark, path, tmp_path / "report", tmp_path / "rejects", csv_files=True
            )
    avg_tips = avg_tips.call_args.args[0]
    rejects = rejects.call_args.args[0]
    assert avg_tips.inputFiles() == rejects.inputFiles() == [path.as_uri()]
    exchange_inputs = re.findall(r"\) Exchange\n(.*)", get_physical_plan(avg_tips))
    assert (
        exchange_inputs
        and "raw_line" not in str(exchange_inputs)
        and count_shuffles(rejects) == 0
    )


def test_same_named_files_in_different_directories_each_load_once(spark, tmp_path):
    files = [
        write_csv(
            tmp_path / f"{month}/trips.csv", make_taxi_line(f"2020-{month}-01 00:00:00")
        )
        for month in (1, 2)
    ]
    for path in files * 2:
        trips_df = loading.load_trips(
            spark, path, tmp_path / "trips", tmp_path / "rejects", csv_files=True
        )
    assert collect_sorted_tuples(trips_df, "month") == [("2020-01",), ("2020-02",)]


def test_repeated_load_parses_each_line_at_most_once_per_table(
    spark, tmp_path, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    split_csv = records.split_csv
    counting_udf = udf(lambda line: parse_count.add(1) or line).asNondeterministic()
    monkeypatch.setattr(
        records,
        "split_csv",
        lambda line: when(counting_udf(line).isNotNull(), split_csv(line)),
    )
    path = write_csv(
        tmp_path / "in/trips.csv", make_taxi_line(), make_taxi_line(), "cut"
    )
    for load_count in (1, 2):
        loading.load_trips(
            spark, path, tmp_path / "trips", tmp_path / "rejects", csv_files=True
        )
        assert parse_count.value == load_count * 2 * 3


def test_load_is_idempotent_and_appends_late_arriving_trips(spark, tmp_path):
    january_path = write_csv(
        tmp_path / "in/trips_2020-01.csv",
        make_taxi_line(tip="1"),
        make_taxi_line(tip="1"),
        "cut",
    )
    write_csv(
        tmp_path / "in/trips_2020-02.csv",
        make_taxi_line(tip="2"),
        make_taxi_line("2020-02-01 00:00:00", tip="3"),
    )
    for path in (january_path, tmp_path / "in", january_path):
        trips_df = loading.load_trips(
            spark, path, tmp_path / "trips", tmp_path / "rejects", csv_files=True
        )
    assert collect_sorted_tuples(trips_df, "month", "tip_amount") == [
        ("2020-01", 1),
        ("2020-01", 1),
        ("2020-01", 2),
        ("2020-02", 3),
    ]
    assert collect_sorted_tuples(
        read_versioned(spark, tmp_path / "rejects"), "raw_line"
    ) == [("cut",)]


def test_tip_model_beats_mean_baseline_on_holdout_card_trips(
    spark, tmp_path, learnable_dir
):
    trips = run_sql(
        learnable_dir, load_sql_definition(queries.taxi_trips_load)
    ).to_pylist()
    card_trips = [trip for trip in trips if trip["payment_type"] == "Credit card"]
    usable_trips = [
        trip
        for trip in card_trips
        if None not in (trip["trip_distance"], trip["fare_amount"])
    ]
    holdout_tips = sorted(
        (trip["line_id"], trip["tip_amount"])
        for trip in usable_trips
        if trip["month"] >= "2020-10"
    )
    train_mean = fmean(
        trip["tip_amount"] for trip in usable_trips if trip["month"] < "2020-10"
    )

    predictions = collect_sorted_tuples(
        tip_model.fit_tip_model(
            spark, f"{learnable_dir}/taxi_lines.parquet", tmp_path / "model"
        )
    )
    assert [row[:2] for row in predictions] == holdout_tips
    assert all(math.isfinite(prediction) for *_, prediction in predictions)
    assert load_model(tmp_path / "model").stages[-1].numFeatures == 3
    assert rmse(row[1:] for row in predictions) <= 0.85 * rmse(
        (tip, train_mean) for _, tip in holdout_tips
    )


def test_predictions_are_null_without_training_data(spark, tmp_path):
    path = write_csv(tmp_path / "trips.csv", make_taxi_line("2020-10-01 00:00:00"))
    predictions_df = tip_model.fit_tip_model(
        spark, path, tmp_path / "model", csv_files=True
    )
    assert collect_sorted_tuples(predictions_df, "tip_amount", "prediction") == [
        (2.0, None)
    ]


def test_tip_model_fits_large_fares_and_is_robust_to_extreme_outliers(spark, tmp_path):
    def make_trip_lines(month, fares):
        return [
            make_taxi_line(
                f"2020-{month}-01 00:00:00", fare=str(fare), tip=str(fare / 5)
            )
            for fare in fares
        ]

    outlier_lines = [
        make_taxi_line(fare="1e308", tip="1"),
        make_taxi_line(fare="700", tip="1e308"),
        make_taxi_line(fare="800", tip="-1e9"),
    ]
    lines = [
        *make_trip_lines(1, range(500, 9000, 5)),
        *outlier_lines,
        *make_trip_lines(11, [*range(503, 9000, 50), 1.7e308]),
    ]
    path = write_csv(tmp_path / "trips.csv", *lines)
    predictions_df = tip_model.fit_tip_model(
        spark, path, tmp_path / "model", csv_files=True
    )
    *inlier_rows, (_, outlier_prediction) = collect_sorted_tuples(
        predictions_df, "tip_amount", "prediction"
    )
    assert rmse(inlier_rows) < 25 and math.isfinite(outlier_prediction)
