"""An idempotent keyed sink for streaming results.

Each micro-batch's changed rows are written to their own folder named by the
batch id, with overwrite, so a batch replayed after a restart replaces its
own earlier attempt instead of adding to it. Reading the table keeps, per
key, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id}"))
    return write


def read_latest(spark: SparkSession, output_dir: str, key: list[str], schema: str | None = None) -> DataFrame:
    """The current table: per key, the row written by the latest batch."""
    try:
        parts = spark.read.parquet(output_dir)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    batch_col = "batch" if "batch" in parts.columns else "_batch"
    w = Window.partitionBy(*key).orderBy(F.col(batch_col).desc())
    latest = parts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.drop("_r", "_batch", "batch")
