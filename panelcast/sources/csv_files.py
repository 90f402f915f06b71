"""Read and write CSV files with a header row, ISO dates and empty fields for nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from panelcast import schemas
from panelcast.functions.calendar import DATE_FORMAT, parse_date
from panelcast.sources.files import check_safe_to_overwrite

MAX_PLAIN_ROWS = 5_000_000  # about half a gigabyte of panel rows

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_DIALECT = {
    "header": True,
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _create_csv_reader(spark: SparkSession, multiline: bool):
    return spark.read.options(
        **_DIALECT,
        multiLine=multiline,
        recursiveFileLookup=True,
        mode="FAILFAST",
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check whether any line is an incomplete record. Only then must each file be parsed by a single task."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    line = F.col("value")
    return not lines_df.where(
        line.contains('"') & ~line.rlike(_COMPLETE_RECORD)
    ).isEmpty()


def _fill_null_ids(df: DataFrame) -> DataFrame:
    """Fill null IDs with empty strings. IDs are never null, so an empty CSV field means an empty string."""
    id_columns = [name for name in schemas.ID_COLUMNS if name in df.columns]
    return df.fillna("", id_columns) if id_columns else df


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercased column names of a CSV file."""
    return [
        name.lower()
        for name in _create_csv_reader(spark, multiline=True).csv(path).columns
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    infer_types: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` from CSV, matching them by name.

    A malformed value or missing column fails the job, except that missing SNAP columns are filled with nulls.

    With ``infer_types``, numeric columns are read with inferred types and then cast to the declared ones.
    This costs an extra pass but accepts 3.0 as an integer. Large files are split across tasks unless a
    value contains a line break, which is detected by a quick scan if ``multiline`` is None.
    """
    multiline = _has_quoted_line_breaks(spark, path) if multiline is None else multiline
    header = read_header(spark, path)
    declared_types = schemas.column_types(schema)
    if missing := sorted(
        declared_types.keys() - {*header, *schemas.SNAP_COLUMNS.values()}
    ):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
    read_types = {name: declared_types.get(name, schemas.STRING) for name in header}
    if infer_types:
        for name, inferred in zip(
            header,
            _create_csv_reader(spark, multiline).csv(path, inferSchema=True).schema,
        ):
            read_types[name] = (
                inferred.dataType
                if isinstance(read_types[name], NumericType)
                else schemas.STRING
            )
    raw_df = (
        _create_csv_reader(spark, multiline)
        .schema(schemas.build_schema(**read_types))
        .csv(path)
    )
    date_exprs = {
        name: parse_date(F.col(name))
        for name in header
        if declared_types.get(name) == schemas.DATE != read_types[name]
    }
    cast_exprs = (
        f"CAST({name if name in read_types else 'NULL'} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in declared_types.items()
    )
    return _fill_null_ids(raw_df.withColumns(date_exprs).selectExpr(*cast_exprs))


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), n_rows: int = 0
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV and return the data read back with its original types.

    Sort order is preserved across part files in filename order. The ``partition_by`` columns become partition
    directories and are not stored in the files. Output is gzip-compressed if the expected row count ``n_rows``
    exceeds ``MAX_PLAIN_ROWS``.
    """
    spark = df.sparkSession
    check_safe_to_overwrite(spark, path)
    compression = _GZIP if n_rows > MAX_PLAIN_ROWS else {}
    df.write.mode("overwrite").options(
        **_DIALECT, **compression, emptyValue=""
    ).partitionBy(*partition_by).csv(path)
    schema = StructType(
        [field for field in df.schema if field.name not in partition_by]
    )
    # Gzip files are not splittable anyway, so skip the scan for line breaks.
    multiline = bool(compression) or _has_quoted_line_breaks(spark, path)
    return _fill_null_ids(_create_csv_reader(spark, multiline).schema(schema).csv(path))
