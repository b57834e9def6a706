"""Typed reads of the raw credit tables and typed copies for later jobs."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.schemas import KEY_COLUMNS, TABLES
from creditlens.sources.sinks import write_table


class SchemaMismatch(ValueError):
    """A file's layout differs from the declared one."""

    def __init__(self, table: str, missing: list[str], unexpected: list[str],
                 retyped: list[str]):
        self.table, self.missing, self.unexpected, self.retyped = table, missing, unexpected, retyped
        super().__init__(
            f"{table}: missing columns {missing}, unexpected columns {unexpected}, "
            f"columns of another type {retyped}")


@dataclass(frozen=True)
class SchemaDiff:
    missing: list[str]
    unexpected: list[str]
    retyped: list[str]

    @property
    def ok(self) -> bool:
        return not (self.missing or self.unexpected or self.retyped)


def diff_schema(actual: T.StructType, declared: T.StructType) -> SchemaDiff:
    """Names missing from ``actual``, names it should not have, and type changes."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = [n for n in want if n not in have]
    unexpected = [n for n in have if n not in want]
    retyped = [n for n in want if n in have and have[n] != want[n]]
    return SchemaDiff(missing, unexpected, retyped)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column (NULL is the only missing marker)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None, clean_nan: bool = True) -> DataFrame:
    """Read one raw table under its declared schema.

    The file's own layout is compared with the declared one first and a
    mismatch raises :class:`SchemaMismatch` naming the columns, so a changed
    export is never silently coerced. CSV files are read with the declared
    schema and their header is checked by Spark (``enforceSchema=False``).
    """
    declared = schema or TABLES[name]
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        diff = diff_schema(df.schema, declared)
        if not diff.ok:
            raise SchemaMismatch(name, diff.missing, diff.unexpected, diff.retyped)
        df = df.select(*[F.col(f.name) for f in declared.fields])
    elif fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        diff = diff_schema(T.StructType([T.StructField(c, T.StringType()) for c in header]),
                           T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields]))
        if not diff.ok:
            raise SchemaMismatch(name, diff.missing, diff.unexpected, [])
        df = (spark.read.schema(declared).option("header", True)
              .option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
    else:
        raise ValueError(f"unsupported format {fmt}")
    return nan_to_null(df) if clean_nan else df


def read_tables(spark: SparkSession, folder: str, names: list[str] | None = None,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n, fmt) for n in (names or list(TABLES))}


def write_typed_copy(df: DataFrame, out_folder: str, name: str) -> str:
    """Write a typed Parquet copy of one table; later jobs read it by name."""
    return write_table(df, table_path(out_folder, name))


def table_stats(df: DataFrame, name: str) -> DataFrame:
    """Row count, distinct-row count and rows without an owner key, in one aggregation.

    Rows are first grouped on every column (the distinct step, partially
    aggregated on the map side), then the group sizes are summed, so repeats
    are counted once in ``distinct_row_count`` and fully in ``row_count``.
    """
    keys = KEY_COLUMNS.get(name, [])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_row_count"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n")).otherwise(0)), F.lit(0)).cast("long")
        .alias("null_key_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_row_count", "null_key_rows")


def raw_ingest(spark: SparkSession, raw_folder: str, out_folder: str,
               names: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Validate and copy every raw table, then report its row counts.

    Each table is read under its declared schema (a changed layout raises),
    NaN becomes NULL, and a typed Parquet copy is written to ``out_folder``.
    The report is computed from the written copies.
    """
    names = names or list(TABLES)
    frames = read_tables(spark, raw_folder, names, fmt)
    reports = []
    for name in names:
        path = write_typed_copy(frames[name], out_folder, name)
        reports.append(table_stats(spark.read.parquet(path), name))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
