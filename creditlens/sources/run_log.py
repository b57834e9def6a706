"""A run log kept as a Parquet table: parameters and metrics of every training run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import durable_dir

LOG_SCHEMA = "run_id string, run_name string, kind string, split string, key string, value string"


def log_path(spark: SparkSession) -> str:
    return os.path.join(durable_dir(spark), "run_log")


def expand_params(params: dict[str, object]) -> dict[str, str]:
    """Parameters as text; a value written ``'a=x, b=y'`` becomes entries ``INI_a``, ``INI_b``."""
    out: dict[str, str] = {}
    for k, v in params.items():
        if isinstance(v, str) and "=" in v:
            for part in v.split(","):
                if "=" in part:
                    a, b = part.split("=", 1)
                    out[f"INI_{a.strip()}"] = b.strip()
        else:
            out[k] = str(v)
    return out


def log_run(spark: SparkSession, run_name: str, params: dict[str, object], metrics: DataFrame,
            split_col: str = "split") -> str:
    """Append a run's parameters and its per-split metric rows to the log; returns the run id."""
    run_id = uuid.uuid4().hex
    p = spark.createDataFrame([(run_id, run_name, "param", None, k, v) for k, v in expand_params(params).items()],
                              LOG_SCHEMA)
    metric_cols = [c for c in metrics.columns if c != split_col]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in metric_cols)
    m = metrics.selectExpr(f"`{split_col}` as split", f"stack({len(metric_cols)}, {stack}) as (key, value)") \
        .select(F.lit(run_id).alias("run_id"), F.lit(run_name).alias("run_name"), F.lit("metric").alias("kind"),
                "split", "key", "value")
    p.unionByName(m).write.mode("append").parquet(log_path(spark))
    return run_id


def read_log(spark: SparkSession, run_ids: list[str] | None = None) -> DataFrame:
    log = spark.read.parquet(log_path(spark))
    return log.filter(F.col("run_id").isin(run_ids)) if run_ids else log
