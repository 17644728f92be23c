"""Command-line interface: ``millrace SUBJECT JOB --option VALUE ...``.

A job is a function that takes a Spark session followed by plain Python arguments. Those parameters become its CLI
options, and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from millrace.errors import JobError
from millrace.ml import inspection, registry
from millrace.named_queries import QUERIES
from millrace.plans.articles import schedule
from millrace.plans.bots import detection, selection
from millrace.plans.credit import logged_search, offers
from millrace.plans.credit import models as credit
from millrace.plans.flights import delay_model, feed_checks, publishing, store
from millrace.plans.flowers import species
from millrace.plans.insurance import lifecycle
from millrace.plans.locations import catalog, snapshots, top_table
from millrace.plans.locations import reports as crawls
from millrace.plans.passengers import survival
from millrace.plans.runs import exports
from millrace.plans.taxi import loading, tip_model, tips
from millrace.plans.users import cleaning, monitoring, suggested_rules
from millrace.session import create_session
from millrace.sources import versioned
from millrace.sources.parquet import write_parquet
from millrace.streaming import bots, flights, locations, taxi, users

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOBS: Mapping[str, Mapping[str, Job]] = {
    "flights": {
        "top-tails": publishing.publish_top_tails,
        "top-routes": publishing.publish_top_routes,
        "long-delays": publishing.publish_long_delay_stats,
        "dashboard": publishing.publish_flight_dashboard,
        "carriers": publishing.publish_carrier_dashboard,
        "all-reports": publishing.publish_all_reports,
        "check": feed_checks.publish_feed_checks,
        "load": store.load_delivery,
        "backfill": store.load_deliveries,
        "monthly-report": store.publish_monthly_report,
        "fit": delay_model.fit_delay_model,
    },
    "taxi": {
        "tips": tips.publish_tip_report,
        "load": loading.load_trips,
        "quarantine": loading.quarantine_lines,
        "fit": tip_model.fit_tip_model,
    },
    "locations": {
        "flatten": crawls.publish_entries,
        "top-three": top_table.load_top_three,
        "backfill-top-three": top_table.backfill_top_three,
        "catalog": catalog.load_catalog,
        "listings": snapshots.load_listings,
    },
    "articles": {"backfill": schedule.backfill_articles},
    "users": {
        "metrics": monitoring.publish_metrics,
        "check": monitoring.publish_checks,
        "history": monitoring.update_history,
        "publish": cleaning.publish_clean_users,
        "suggest-rules": suggested_rules.derive_rules,
        "verify-rules": suggested_rules.verify_loads,
    },
    "bots": {
        "select": selection.select_model,
        "cross-validate": selection.select_model_by_cross_validation,
        "predict": detection.predict_bots,
    },
    "insurance": {
        "fit": lifecycle.fit_accident_model,
        "predict": lifecycle.predict_accidents,
        "retrain": lifecycle.retrain_and_predict,
    },
    "credit": {
        "fit-closure": credit.train_closure_model,
        "fit-amount": credit.train_amount_model,
        "search-autologged": logged_search.log_closure_search,
        "offers": offers.publish_offers,
    },
    "passengers": {
        "fit": survival.fit_survival_model,
        "fit-autologged": survival.fit_survival_model_autologged,
    },
    "flowers": {
        "score": species.score_with_model_file,
        "fit": species.fit_species_tree,
    },
    "models": {
        "describe": inspection.stage_report,
        "importance": inspection.feature_importance,
        "set-stage": registry.set_model_stage,
        "load-runs": exports.load_runs,
        "promote": exports.promote_best_versions,
    },
    "follow": {
        "tips": taxi.follow_tips,
        "carriers": flights.follow_carrier_dashboard,
        "delays": flights.follow_airport_delays,
        "locations": locations.follow_locations,
        "users": users.follow_user_quality,
        "bots": bots.follow_sessions,
    },
    "table": {
        "read": versioned.read_versioned,
        "superseded": versioned.superseded_folders,
    },
    "query": QUERIES,
}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Mapping[str, Job]] = JOBS
) -> int:
    """Run one job, print the first rows of its result, and return the exit status."""
    options = vars(build_parser(offered).parse_args(argv))
    job, spark_conf, rows_to_show, save_to = (
        options.pop(name) for name in ("job", "conf", "show", "save_to")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        result_df = job(
            create_session(f"millrace {job.__name__}", spark_conf), **options
        )
        if save_to:
            result_df = write_parquet(result_df, save_to, replace=False)
        if rows_to_show:
            result_df.show(rows_to_show, truncate=False)
    except (JobError, AnalysisException) as error:
        log.error("%s failed: %s", job.__name__, error)
        return 1
    return 0


def build_parser(
    offered: Mapping[str, Mapping[str, Job]] = JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "millrace", description="Reporting, loading, data-quality and model jobs."
    )
    subject_parsers = parser.add_subparsers(required=True, metavar="SUBJECT")
    for subject, jobs in offered.items():
        subject_help = textwrap.shorten(", ".join(jobs), 120, placeholder=" ...")
        job_parsers = subject_parsers.add_parser(
            subject, help=subject_help
        ).add_subparsers(required=True, metavar="JOB")
        for name, job in jobs.items():
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            _add_job_arguments(
                job_parsers.add_parser(name, help=summary, description=description), job
            )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flags = dict.fromkeys(
            [f"--{parameter.name.replace('_', '-')}", f"--{parameter.name}"]
        )
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(
            *flags, **option_kwargs, **_argparse_kwargs(parameter.annotation)
        )
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--conf", help="Spark settings", **_argparse_kwargs(Mapping[str, str])
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    common.add_argument(
        "--save-to",
        metavar="PATH",
        help="also write the result to this new Parquet folder",
    )


def _argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    arg_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence: {"nargs": "+"},
        Mapping: {"nargs": "+", "action": _NamedValues, "metavar": "NAME=VALUE"},
    }
    return kwargs_by_type.get(get_origin(arg_type) or arg_type, {"type": arg_type})


class _NamedValues(argparse.Action):
    """Merge ``NAME=VALUE`` pairs from every occurrence of an option into a dict that replaces its default."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        current_value = getattr(namespace, self.dest)
        existing_pairs = {} if current_value is self.default else current_value
        setattr(
            namespace,
            self.dest,
            existing_pairs | dict(value.split("=", 1) for value in values),
        )
