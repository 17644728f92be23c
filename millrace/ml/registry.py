"""Model registry: a table of model versions and their lifecycle stages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)

from millrace.errors import ModelNotFoundError
from millrace.functions.logic import decode
from millrace.functions.numeric import is_finite
from millrace.ml.tracking import FINISHED
from millrace.operators.merging import append_new
from millrace.operators.skew import join_summary
from millrace.sources.local import local_frame
from millrace.sources.versioned import VersionedTable

UNASSIGNED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"

VERSION_SCHEMA = "run_id string, model_name string, model_version bigint, stage string, status string, f1 double, model_path string"


def has_valid_score() -> Column:
    """Return true for runs that finished with a finite F1 and can therefore be ranked."""
    return (col("status") == FINISHED) & is_finite(col("f1"))


def production_versions(versions: DataFrame) -> DataFrame:
    """Return each model's latest version, plus the number, run ID and F1 of its latest Production version, if any."""
    in_production = col("stage") == PRODUCTION
    newest_first = struct(bitwise_not("model_version"), "run_id", "model_version", "f1")
    latest_production = F.min(when(in_production, newest_first))
    return versions.groupBy("model_name").agg(
        F.max("model_version").alias("latest_version"),
        latest_production["model_version"].alias("production_version"),
        latest_production["run_id"].alias("run_id"),
        latest_production["f1"].alias("f1"),
    )


def with_best_promoted(versions: DataFrame) -> DataFrame:
    """Promote each model's highest-F1 version (the oldest on ties) to Production and archive those it replaces."""
    best_first = struct(-col("f1"), "model_version", "run_id")
    best_runs = versions.groupBy("model_name").agg(
        F.min(when(has_valid_score(), best_first))["run_id"].alias("winner"),
        count("*").alias("versions"),
    )
    stage = (
        when(col("run_id") == col("winner"), PRODUCTION)
        .when(col("winner").isNotNull() & (col("stage") == PRODUCTION), ARCHIVED)
        .otherwise(col("stage"))
    )
    joined_df = join_summary(versions, best_runs, "model_name", "versions")
    return joined_df.withColumn("stage", stage).select(*versions.columns)


class ModelRegistry:
    """Model registry stored in a tracking directory.

    Promoting a version to Production archives the model's existing Production versions. Every change is a single
    commit, so stage transitions are atomic.
    """

    def __init__(self, spark: SparkSession, tracking_dir: str):
        self._table = VersionedTable(spark, f"{tracking_dir}/registry", VERSION_SCHEMA)

    def versions(self, name: str | None = None) -> DataFrame:
        df = self._table.read()
        return df if name is None else df.filter(col("model_name") == name)

    def register(
        self,
        name: str,
        run_id: str,
        model_path: str,
        f1: float | None,
        stage: str = UNASSIGNED,
    ) -> Row:
        """Register a run's model as the next version and return it. Idempotent per model name and run ID."""
        existing = self.versions(name).filter(col("run_id") == run_id).first()
        if existing:
            return existing
        (latest,) = self.versions(name).agg(F.max("model_version")).first()
        version = Row(
            run_id=run_id,
            model_name=name,
            model_version=(latest or 0) + 1,
            stage=stage,
            status=FINISHED,
            f1=f1,
            model_path=model_path,
        )
        new_df = local_frame(self._table.spark, [version.asDict()], VERSION_SCHEMA)
        self._table.overwrite(
            _with_stages(
                self.versions().union(new_df), name, {version.model_version: stage}
            )
        )
        return version

    def import_versions(self, versions: DataFrame) -> None:
        """Import versions from another registry, skipping runs that are already registered."""
        append_new(self._table, versions, "run_id")

    def find(self, name: str, stage: str = PRODUCTION) -> Row | None:
        """Return the model's latest version in the given stage, or None."""
        return (
            self.versions(name)
            .filter(col("stage") == stage)
            .orderBy(desc("model_version"), "run_id")
            .first()
        )

    def resolve(self, name: str, stage: str = PRODUCTION) -> Row:
        """Like :meth:`find`, but raise ``ModelNotFoundError`` if no version matches."""
        version = self.find(name, stage)
        if version is None:
            raise ModelNotFoundError(f"Model {name} has no version in stage {stage}")
        return version

    def set_stages(self, name: str, stages: Mapping[int, str]) -> None:
        """Transition versions of a model to new stages."""
        version = col("model_version")
        if self.versions(name).filter(version.isin(*stages)).select(
            version
        ).distinct().count() < len(stages):
            raise ModelNotFoundError(
                f"Model {name} lacks one of the versions {sorted(stages)}"
            )
        self._table.overwrite(_with_stages(self.versions(), name, stages))

    def promote_best(self) -> None:
        """Apply :func:`with_best_promoted` to all models."""
        self._table.overwrite(with_best_promoted(self.versions()))


def set_model_stage(
    spark: SparkSession, tracking_dir: str, name: str, version: int, stage: str
) -> DataFrame:
    """Transition one version of a registered model to a stage and return all of the model's versions."""
    registry = ModelRegistry(spark, tracking_dir)
    registry.set_stages(name, {version: stage})
    return registry.versions(name)


def _with_stages(
    versions: DataFrame, name: str, stages: Mapping[int, str]
) -> DataFrame:
    archived_stage = when(
        (col("stage") == PRODUCTION) & lit(PRODUCTION in stages.values()), ARCHIVED
    )
    new_stage = when(
        col("model_name") == name,
        coalesce(decode(col("model_version"), stages), archived_stage),
    )
    return versions.withColumn("stage", coalesce(new_stage, "stage"))
