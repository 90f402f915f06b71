"""Read and write input and intermediate tables as Parquet, or as CSV if the path ends in .csv."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast import schemas
from panelcast.runtime import create_local_dataframe, scratch_path
from panelcast.sources import files
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.versioned import VersionedTable


def table_path(base_dir: str, table_name: str) -> str:
    """Return the path of a table in ``base_dir``, which may be a single Parquet file or a directory."""
    return f"{base_dir.rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_or_empty(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table like ``read_input``, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, table_path(data_dir, table_name)):
        return read_input(spark, data_dir, table_name)
    return create_local_dataframe(spark, [], schemas.INPUT_SCHEMAS[table_name])


def read_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide sales table, inferring only the day column names from the files."""
    path = table_path(data_dir, "sales_wide")
    return spark.read.schema(
        schemas.wide_sales_schema(spark.read.parquet(path).columns)
    ).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an upstream job's output, stored as CSV, a versioned table or plain Parquet."""
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists():
        return versioned_table.read().select(schema.names)
    return spark.read.schema(schema).parquet(path)


def _parquet_options(columns: list[str]) -> dict[str, bool]:
    """Return writer options that disable size and non-key column statistics for daily tables.

    These tables are filtered by series and date, so other statistics only slow down writes.
    """
    if not set(schemas.DAY_KEYS) <= set(columns):
        return {}
    non_key_options = (
        f"parquet.column.statistics.enabled#{name}"
        for name in columns
        if name not in schemas.DAY_KEYS
    )
    return dict.fromkeys(["parquet.size.statistics.enabled", *non_key_options], False)


def write_table(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the data read back from storage."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    if path.endswith(".csv"):
        return write_csv(df, path)
    files.check_safe_to_overwrite(spark, path)
    df.write.mode("overwrite").options(**_parquet_options(df.columns)).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_new_rows(df: DataFrame, path: str | None, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` are not already in the Parquet table at ``path``."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    if files.exists(spark, path):
        df = df.join(
            spark.read.schema(df.schema).parquet(path), keys, "left_anti"
        ).select(df.columns)
    df.write.mode("append").parquet(path)


def append_once(df: DataFrame, path: str, idempotency_key: str) -> None:
    """Atomically append a small DataFrame as a single file, unless ``idempotency_key`` was already used."""
    spark = df.sparkSession
    target_path = f"{path}/{idempotency_key}.parquet"
    if files.exists(spark, target_path):
        return
    staging_dir = f"{path}/_drafts/{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(staging_dir)
    (part_file,) = (
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("part-")
    )
    files.publish(spark, f"{staging_dir}/{part_file}", target_path)


def copy_tables_if_absent(
    spark: SparkSession, source_dir: str, target_dir: str, *table_names: str
) -> None:
    """Atomically copy each table from ``source_dir`` to ``target_dir``, skipping those that already exist."""
    for table_name in table_names:
        if not files.exists(spark, table_path(target_dir, table_name)):
            staging_dir = f"{target_dir}/_drafts/{uuid.uuid4().hex}"
            read_or_empty(spark, source_dir, table_name).write.parquet(staging_dir)
            files.publish(spark, staging_dir, table_path(target_dir, table_name))
