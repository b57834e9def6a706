"""Row and column cleaning: sparse rows and columns, sentinels, non-finite values, narrowing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.arithmetic import finite_or_null, null_sentinel

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def null_count(cols: Sequence[str]) -> Column:
    """Number of NULL values among the given columns of a row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(quote(c)).isNull().cast("int")
    return total


def drop_sparse_rows(df: DataFrame, threshold: float = 0.3, label_in_table: bool = True,
                     keep_count: str | None = None) -> DataFrame:
    """Keep rows whose share of NULL columns is strictly below ``threshold``.

    The share is ``nulls / (columns - 1)`` when one column is taken to be the
    label (the default), else ``nulls / columns``; every column counts.
    """
    cols = df.columns
    divisor = len(cols) - 1 if label_in_table else len(cols)
    n = null_count(cols)
    kept = df.withColumn("__nulls", n).filter(F.col("__nulls") / F.lit(float(divisor)) < threshold)
    if keep_count:
        return kept.withColumnRenamed("__nulls", keep_count)
    return kept.drop("__nulls")


def missing_percentages(df: DataFrame) -> DataFrame:
    """One row per column: null count, and the null percentage rounded to one decimal (half-even)."""
    total = F.count(F.lit(1))
    aggs = [F.count_if(F.col(quote(c)).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(total.alias("__rows"), *aggs)
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{i}" for i, c in enumerate(df.columns))
    long = wide.selectExpr("__rows", f"stack({len(df.columns)}, {stack}) as (column_name, missing_count)")
    return long.select(
        "column_name",
        F.col("missing_count").cast("long").alias("missing_count"),
        F.col("__rows").cast("long").alias("row_count"),
        F.bround(F.try_divide(F.col("missing_count") * 100.0, F.col("__rows")), 1).alias("missing_pct"),
    )


def sparse_column_report(df: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Missing percentage of every column and whether it is above ``100 * threshold``."""
    rep = missing_percentages(df)
    return rep.select("column_name", F.coalesce("missing_pct", F.lit(0.0)).alias("missing_pct"),
                      (F.coalesce("missing_pct", F.lit(0.0)) > F.lit(100.0 * threshold)).alias("dropped"))


def drop_sparse_columns(df: DataFrame, threshold: float = 0.3) -> tuple[DataFrame, list[str]]:
    """Fit on the table (one aggregation) and drop the columns above the threshold."""
    dropped = [r["column_name"] for r in sparse_column_report(df, threshold)
               .filter("dropped").select("column_name").collect()]
    return df.drop(*dropped), dropped


def null_sentinels(df: DataFrame, columns: Sequence[str], sentinel: float = 365243.0,
                   flag_suffix: str | None = None) -> DataFrame:
    """Replace a sentinel by NULL in the given columns, optionally keeping a 0/1 flag."""
    out = []
    for c in df.columns:
        if c in columns:
            if flag_suffix:
                out.append(F.col(quote(c)).eqNullSafe(F.lit(sentinel)).cast("int").alias(c + flag_suffix))
            out.append(null_sentinel(F.col(quote(c)), sentinel).alias(c))
        else:
            out.append(F.col(quote(c)))
    return df.select(*out)


def null_non_finite(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """+-inf and NaN become NULL in the given (default: all floating-point) columns."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[finite_or_null(F.col(quote(c))).alias(c) if c in targets else F.col(quote(c))
                       for c in df.columns])


_INTEGER_LADDER = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                   ("int", -2147483648, 2147483647), ("bigint", None, None)]
_FLOAT_LIMIT = 3.4028235e38


def narrow_type_plan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Narrowest type whose range strictly contains each numeric column's values.

    One aggregation computes every min and max; the choice itself is a
    projection of that single row.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(quote(c)).cast("double").alias(f"mn{i}"), F.max(quote(c)).cast("double").alias(f"mx{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        t = types[c]
        mn, mx = F.col(f"mn{i}"), F.col(f"mx{i}")
        src = t.simpleString()
        if isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            choice = (F.when(mn.isNull(), F.lit(src))
                      .when((F.lit(-_FLOAT_LIMIT) < mn) & (mx < F.lit(_FLOAT_LIMIT)), F.lit("float"))
                      .otherwise(F.lit("double")))
        else:
            choice = F.when(mn.isNull(), F.lit(src))
            for name, lo, hi in _INTEGER_LADDER[:-1]:
                choice = choice.when((F.lit(float(lo)) < mn) & (mx < F.lit(float(hi))), F.lit(name))
            choice = choice.otherwise(F.lit("bigint"))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(src).alias("source_type"),
                             choice.alias("narrow_type")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def narrow_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast each numeric column to its narrowest type (opt-in, before a write)."""
    plan = {r["column_name"]: r["narrow_type"] for r in narrow_type_plan(df, columns).collect()}
    return df.select(*[F.col(quote(c)).cast(plan[c]).alias(c) if c in plan else F.col(quote(c))
                       for c in df.columns])


def align_columns(train: DataFrame, test: DataFrame, label: str = "TARGET"
                  ) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
    """Keep the columns both tables share (train keeps its label); list the differences."""
    shared = [c for c in train.columns if c in set(test.columns)]
    train_only = [c for c in train.columns if c not in set(test.columns)]
    test_only = [c for c in test.columns if c not in set(train.columns)]
    train_cols = shared + ([label] if label in train.columns and label not in shared else [])
    return (train.select(*[quote(c) for c in train_cols]), test.select(*[quote(c) for c in shared]),
            train_only, test_only)

