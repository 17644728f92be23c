"""Prepare training data once and reuse it to fit multiple models."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from millrace.errors import NothingToLearnError
from millrace.ml.task import Task
from millrace.ml.tracking import autolog_model
from millrace.operators.categories import Vocabulary, collect_vocabularies
from millrace.operators.execution import (
    DEFAULT_PARALLEL_JOBS,
    MemoryReservations,
    storage_memory,
)
from millrace.operators.splits import DEFAULT_SEED
from millrace.sources.workspace import checkpoint

# Training makes hundreds of short passes. Below the minimum, scheduling overhead exceeds a task's run time; the
# maximum limits each cached partition to a few hundred megabytes.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000

# At this depth or more, caching each row's node ID per tree is cheaper than traversing from the root at every level.
MIN_DEPTH_FOR_NODE_IDS = 8

# Concurrent fits leave memory headroom because partitions are unevenly distributed across executors.
SHARED_MEMORY_FRACTION = 0.75


@dataclass(frozen=True)
class Learner:
    """An MLlib estimator class and its parameter values."""

    estimator: type[Estimator]
    params: Mapping = field(default_factory=dict)

    @property
    def is_boosting(self) -> bool:
        return self.estimator is GBTClassifier

    def with_params(self, **params) -> "Learner":
        return Learner(self.estimator, {**self.params, **params})

    def with_node_ids(self) -> "Learner":
        """Enable node ID caching for deep random forests, trading memory for training speed.

        The fitted model is unchanged, and explicitly set parameters take precedence.
        """
        is_forest = self.estimator in (RandomForestClassifier, RandomForestRegressor)
        if not is_forest or self.params.get("maxDepth", 0) < MIN_DEPTH_FOR_NODE_IDS:
            return self
        # The node ID lineage is bounded by the tree depth, so checkpointing is unnecessary.
        return Learner(
            self.estimator,
            {"cacheNodeIds": True, "checkpointInterval": -1, **self.params},
        )

    def cached_bytes(self, num_rows: int, features: int) -> int:
        """Estimate a fit's cache size: binned rows with per-tree sample counts, plus node IDs or boosting errors."""
        num_trees = self.params.get(
            "numTrees", 20 if hasattr(self.estimator, "numTrees") else 1
        )
        node_id_bytes = (
            3 * (20 + 4 * num_trees) if self.params.get("cacheNodeIds") else 0
        )
        error_bytes = 120 if self.is_boosting else 0
        return num_rows * (
            100 + 4 * (features + num_trees) + node_id_bytes + error_bytes
        )

    def build(self, label: str) -> Estimator:
        """Build the estimator, seeding it where supported: MLlib's default seed differs between Python processes."""
        seed = {"seed": DEFAULT_SEED} if hasattr(self.estimator, "seed") else {}
        return self.estimator(labelCol=label, **{**seed, **self.params})


@dataclass(frozen=True)
class TrainingSet:
    """Usable rows as ``key, features, label``, with the stages that encode raw columns into feature vectors."""

    task: Task
    vocabulary: Vocabulary
    encoders: list[Transformer]
    vectors: DataFrame
    size: int
    reservations: MemoryReservations = field(
        default_factory=MemoryReservations, compare=False, repr=False
    )

    @property
    def parallel_fits(self) -> int:
        """Maximum number of concurrent fits. Each caches a copy of the data, and a large fit saturates the cluster."""
        row_capacity = (
            self.vectors.sparkSession.sparkContext.defaultParallelism
            * MAX_ROWS_PER_TASK
        )
        return min(max(row_capacity // self.size, 1), DEFAULT_PARALLEL_JOBS)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the vectors as columnar batches on executor disks, leaving memory free for training.

        A tree learner reads its input three times, and the checkpoint is deserialized row by row. The cache preserves
        partitioning and row order, so it produces the same models.
        """
        self.vectors.persist(StorageLevel.DISK_ONLY)
        try:
            yield
        finally:
            self.vectors.unpersist()

    def outside(self, folds: Sequence[Column]) -> list["TrainingSet"]:
        """Return each fold's training split: the rows that are not in that fold."""
        sizes = self.vectors.agg(*(count_if(~fold) for fold in folds)).first()
        return [
            replace(self, vectors=self.vectors.filter(~fold), size=size)
            for fold, size in zip(folds, sizes)
        ]

    def fit(self, learner: Learner) -> Model:
        """Fit only the predictor, directly on :attr:`vectors`.

        A cache that spills to disk is deserialized at every tree level. To avoid this, a forest caches node IDs only
        if they fit in memory, and a fit blocks until concurrent fits on this data leave enough memory for it.
        """
        memory = storage_memory(self.vectors.sparkSession)
        shape = (self.size, len(self.task.features))
        if learner.with_node_ids().cached_bytes(*shape) <= memory:
            learner = learner.with_node_ids()
        with self.reservations.hold(
            learner.cached_bytes(*shape), memory * SHARED_MEMORY_FRACTION
        ):
            return learner.build(self.task.label).fit(self.vectors)

    def pipeline(self, predictor: Model) -> PipelineModel:
        """Chain the encoders and predictor, so the model accepts raw rows and is saved with its category encodings."""
        return PipelineModel([*self.encoders, predictor])


def build_training_set(df: DataFrame, task: Task) -> TrainingSet:
    """Filter out invalid rows, fit category encodings on the rest, and checkpoint their feature vectors.

    Bagging samples rows by position. The checkpoint restores a lost partition in the same order, and sorting
    by key first makes the model independent of the input file layout.

    Categorical features are encoded by frequency rank and treated as numeric, regardless of cardinality or bin count.
    """
    valid_df = task.usable(df).select(*task.columns)
    vocabulary = (
        collect_vocabularies(valid_df, task.categories) if task.categories else {}
    )
    size = (
        sum(vocabulary[task.categories[0]].values()) if vocabulary else valid_df.count()
    )
    if size == 0:
        raise NothingToLearnError(f"No usable rows to learn {task.label} from")
    encoders = [
        *(category_encoder(name, labels) for name, labels in vocabulary.items()),
        VectorAssembler(
            inputCols=task.vector_columns, outputCol="features", handleInvalid="keep"
        ),
    ]
    sorted_df = valid_df.repartition(
        training_partition_count(size), task.key
    ).sortWithinPartitions(task.key)
    numeric_attrs = [
        {"idx": index, "name": name} for index, name in enumerate(task.features)
    ]
    feature_metadata = {
        "ml_attr": {
            "attrs": {"numeric": numeric_attrs},
            "num_attrs": len(numeric_attrs),
        }
    }
    features = col("features").alias("features", metadata=feature_metadata)
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": task.classes}}
        if task.classes
        else {}
    )
    label = col(task.label).cast("double").alias(task.label, metadata=label_metadata)
    vectors = (
        PipelineModel(encoders).transform(sorted_df).select(task.key, features, label)
    )
    return TrainingSet(task, vocabulary, encoders, checkpoint(vectors), size)


def training_partition_count(size: int) -> int:
    """Derive the partition count from the row count, not the cluster size, because bagging is seeded per partition."""
    return math.ceil(max(math.sqrt(size / MIN_ROWS_PER_TASK), size / MAX_ROWS_PER_TASK))


def category_encoder(column: str, labels: Mapping[str, int]) -> StringIndexerModel:
    """Build the indexer that adds ``<column>_index``. Null and unseen values map to ``len(labels)``."""
    return StringIndexerModel.from_labels(
        list(labels), column, f"{column}_index", handleInvalid="keep"
    )


def fit_model(df: DataFrame, task: Task, learner: Learner) -> PipelineModel:
    """Fit a pipeline on the usable rows."""
    data = build_training_set(df, task)
    model = data.pipeline(data.fit(learner))
    autolog_model(model, data.size)
    return model


def fit_if_possible(
    df: DataFrame, task: Task, learner: Learner
) -> PipelineModel | None:
    """Like :func:`fit_model`, but return None if there are no usable rows."""
    try:
        return fit_model(df, task, learner)
    except NothingToLearnError:
        return None
