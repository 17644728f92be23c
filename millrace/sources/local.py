"""Build small DataFrames from in-memory rows on the driver, such as scores or model metadata."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def local_frame(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a DataFrame from dicts. Missing keys become null and keys not in the schema are ignored.

    Converting through Arrow gives a local relation whose size the optimizer knows and that needs no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
