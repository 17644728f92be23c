"""Read and write Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.errors import MissingColumnsError
from millrace.sources.files import require_safe_overwrite


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory: ``NAME.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def get_table_paths(data_dir: str, *tables: str) -> list[str]:
    return [get_table_path(data_dir, table) for table in tables]


def read_parquet(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet dataset, lowercase its column names and check that the required columns are present."""
    df = spark.read.parquet(str(path))
    lowercase_columns = [name.lower() for name in df.columns]
    missing_columns = [
        name for name in required_columns if name.lower() not in lowercase_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_datasets(
    spark: SparkSession, data_dir: str, table: str, *datasets: str
) -> list[DataFrame]:
    """Read a table that combines several source files and return one DataFrame per requested ``dataset`` value."""
    df = read_table(spark, data_dir, table)
    return [df.filter(col("dataset") == dataset) for dataset in datasets]


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = True,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame as Parquet and return the dataset read back from ``path``.

    ``replace`` allows overwriting a previous output, but no other data; with ``partition_by`` it uses dynamic partition
    overwrite. ``single_file`` repartitions to a single write task and is only suitable for small reports; upstream
    stages still run in parallel. Local DataFrames are always coalesced to one partition.
    """
    if replace:
        entry_pattern = f"{partition_by[0]}=.*" if partition_by else r"part-.*\.parquet"
        require_safe_overwrite(rows.sparkSession, path, entry_pattern, rows)
    if rows.isLocal():
        rows = rows.coalesce(1)
    elif single_file:
        rows = rows.repartition(1)
    writer = rows.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
