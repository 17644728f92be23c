"""Jobs that publish the five standard flight reports, individually or together."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.execution import in_parallel
from millrace.plans.flights import reports
from millrace.plans.flights.measures import ROUTE_KEY
from millrace.sources.files import StoragePath, overwrites
from millrace.sources.local import local_frame
from millrace.sources.parquet import read_parquet, write_parquet

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Report:
    """A report definition. ``needs`` maps each input table to its required columns, in ``build`` argument order."""

    name: str
    build: Callable[..., DataFrame]
    needs: Mapping[str, Sequence[str]]
    single_file: bool = True

    def from_paths(self, spark: SparkSession, *paths: str) -> DataFrame:
        return self.build(
            *(
                read_parquet(spark, path, columns)
                for path, columns in zip(paths, self.needs.values())
            )
        )


TOP_TAILS_REPORT = Report(
    "flights_top_tails", reports.top_tails, {"flights": ["tail_number"]}
)
TOP_ROUTES_REPORT = Report(
    "flights_top_routes",
    reports.top_routes,
    {"flights": [*ROUTE_KEY, "tail_number", "air_time"]},
)
LONG_DELAYS_REPORT = Report(
    "flights_long_delay_stats",
    reports.long_delay_stats,
    {"flights": ["origin_airport", "departure_delay", "day_of_week"]},
)
FLIGHT_DASHBOARD = Report(
    "flights_dashboard",
    reports.flight_dashboard,
    {
        "flights": ["airline", "tail_number", *ROUTE_KEY],
        "airlines": ["iata_code"],
        "airports": ["iata_code", "airport", "country", "latitude", "longitude"],
    },
    single_file=False,
)
CARRIER_DASHBOARD = Report(
    "carrier_dashboard",
    reports.carrier_dashboard,
    {
        "flights": [
            "airline",
            "diverted",
            "cancelled",
            "cancellation_reason",
            "distance",
            "air_time",
        ],
        "airlines": ["iata_code", "airline"],
    },
)
STANDARD_REPORTS = (
    TOP_TAILS_REPORT,
    TOP_ROUTES_REPORT,
    LONG_DELAYS_REPORT,
    FLIGHT_DASHBOARD,
    CARRIER_DASHBOARD,
)


@overwrites("result_path")
def publish_top_tails(
    spark: SparkSession, flights_path: str, result_path: str | None = None
) -> DataFrame:
    """Return the top ten aircraft by flight count, writing them to a single file if ``result_path`` is given."""
    report_df = TOP_TAILS_REPORT.from_paths(spark, flights_path)
    return (
        write_parquet(report_df, result_path, single_file=True)
        if result_path
        else report_df
    )


@overwrites("result_path")
def publish_top_routes(
    spark: SparkSession, flights_path: str, result_path: str
) -> DataFrame:
    """Write the ten busiest routes to a single file, overwriting any existing output."""
    return write_parquet(
        TOP_ROUTES_REPORT.from_paths(spark, flights_path), result_path, single_file=True
    )


@overwrites("result_path")
def publish_long_delay_stats(
    spark: SparkSession, flights_path: str, result_path: str
) -> DataFrame:
    """Write long-delay statistics per origin to a single file, overwriting any existing output."""
    return write_parquet(
        LONG_DELAYS_REPORT.from_paths(spark, flights_path),
        result_path,
        single_file=True,
    )


@overwrites("result_path")
def publish_flight_dashboard(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    airports_path: str,
    result_path: str,
    single_file: bool = False,
) -> DataFrame:
    """Write flights enriched with airport details, overwriting any existing output.

    The output is as large as the feed, so writing a single file is opt-in.
    """
    report_df = FLIGHT_DASHBOARD.from_paths(
        spark, flights_path, airlines_path, airports_path
    )
    return write_parquet(report_df, result_path, single_file=single_file)


@overwrites("result_path")
def publish_carrier_dashboard(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    result_path: str,
    replace: bool = False,
) -> DataFrame:
    """Write the carrier dashboard to a single file. Fail if the output exists, unless ``replace`` is set."""
    report_df = CARRIER_DASHBOARD.from_paths(spark, flights_path, airlines_path)
    return write_parquet(report_df, result_path, replace=replace, single_file=True)


@overwrites(*(f"output_dir/{report.name}" for report in STANDARD_REPORTS))
def publish_all_reports(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    airports_path: str,
    output_dir: str,
) -> DataFrame:
    """Write the five standard reports to separate directories and return the row count read back from each.

    A report is complete once its directory contains a ``_PUBLISHED`` marker, which is written last and records
    the input fingerprints. A rerun skips reports whose marker matches the current inputs.
    """
    paths = {
        "flights": flights_path,
        "airlines": airlines_path,
        "airports": airports_path,
    }
    inputs = {
        table: read_parquet(spark, path, _get_required_columns(table))
        for table, path in paths.items()
    }
    input_fingerprints = json.dumps(
        {table: StoragePath(spark, path).fingerprint() for table, path in paths.items()}
    )

    def publish_report(report: Report) -> dict:
        report_dir = StoragePath(spark, output_dir) / report.name
        marker = report_dir / COMPLETION_MARKER
        if marker.exists() and marker.read_text() == input_fingerprints:
            log.info("Report %s is already complete", report.name)
            published_df = read_parquet(spark, str(report_dir))
        else:
            report_df = report.build(*(inputs[table] for table in report.needs))
            published_df = write_parquet(
                report_df, str(report_dir), single_file=report.single_file
            )
            marker.publish(input_fingerprints.encode())
        return {"report": report.name, "row_count": published_df.count()}

    return local_frame(
        spark,
        in_parallel(spark, publish_report, STANDARD_REPORTS),
        "report string, row_count bigint",
    )


def _get_required_columns(table: str) -> list[str]:
    return sorted(
        {
            column
            for report in STANDARD_REPORTS
            for column in report.needs.get(table, ())
        }
    )
