"""Supervised learning task definition: label, features and row validity checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from millrace.functions.logic import all_of
from millrace.functions.numeric import all_finite, is_finite


@dataclass(frozen=True)
class Task:
    """A supervised learning task over rows with a unique ``key``.

    ``features`` are in vector order, and those also listed in ``categories`` are categorical strings. The label is a
    class from 0 to ``classes - 1``, or a regression target if ``classes`` is None.
    """

    key: str
    label: str
    features: tuple[str, ...]
    categories: tuple[str, ...] = ()
    classes: int | None = 2

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.features, self.label]

    @property
    def numbers(self) -> list[str]:
        return [name for name in self.features if name not in self.categories]

    @property
    def vector_columns(self) -> list[str]:
        """Feature column names, with each categorical column replaced by its index column."""
        return [
            f"{name}_index" if name in self.categories else name
            for name in self.features
        ]

    def has_features(self) -> Column:
        """Return true if no feature is null or non-finite."""
        not_null_checks = [col(name).isNotNull() for name in self.categories]
        return all_of([*not_null_checks, all_finite(self.numbers)])

    def is_usable(self) -> Column:
        """Return true if the row has all features and a valid label; never null."""
        label = col(self.label)
        has_valid_label = (
            is_finite(label)
            if self.classes is None
            else label.isNotNull() & label.isin(*range(self.classes))
        )
        return has_valid_label & self.has_features()

    def usable(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_usable())

    def feature_array(self) -> Column:
        """Return an encoded row's feature vector as an array; null if any element is null or non-finite."""
        values = [col(name).cast("double") for name in self.vector_columns]
        return when(all_finite(self.vector_columns), array(*values))
