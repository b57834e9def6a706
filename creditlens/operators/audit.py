"""Checks of incoming tables before features are built: keys between tables and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.clean import quote
from creditlens.operators.profile import stack_wide


def key_audit(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: ``child_rows``, ``orphan_rows``, ``orphan_keys`` and ``childless_keys``.

    Child rows are counted per key before the join, so a key that holds much of
    the table is joined as one row. Rows without a key are orphans, but a null
    is not counted among the keys.
    """
    rows = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = parent.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    orphan = F.col("_known").isNull()
    return rows.join(known, key, "full").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan & F.col(key).isNotNull()).alias("orphan_keys"),
        F.count_if(F.col("_rows").isNull()).alias("childless_keys"))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key no parent row has."""
    return child.join(parent.select(key).distinct(), key, "left_anti").select(*child.columns)


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows that repeat an earlier one in every column, nulls being equal."""
    copies = df.groupBy(*[F.col(quote(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"))


def null_rate_shift(train: DataFrame, batch: DataFrame, columns: Sequence[str], threshold: float = 0.05
                    ) -> DataFrame:
    """Null rate of each column on both sides, their difference, and whether it exceeds ``threshold``.

    The rates of an empty side are null, and so are the difference and the flag.
    """
    def rates(df: DataFrame, name: str) -> DataFrame:
        nulls = [F.avg(F.col(quote(c)).isNull().cast("double")).alias(f"{name}{i}") for i, c in enumerate(columns)]
        return stack_wide(df.agg(*nulls), columns, [name])

    shift = F.col("batch_null_rate") - F.col("train_null_rate")
    return rates(train, "train_null_rate").join(rates(batch, "batch_null_rate"), "column_name").select(
        "column_name", "train_null_rate", "batch_null_rate", shift.alias("shift"),
        (F.abs(shift) > threshold).alias("drifted"))
