"""Loading the raw tables of a folder and storing derived tables in the shared folder."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from creditlens.session import folder_state, new_output_dir
from creditlens.sources.ingest import read_table
from creditlens.sources.sinks import write_table

HISTORY_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "installments_payments", "credit_card_balance"]


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def load_histories(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in HISTORY_TABLES}


_stored: dict[tuple, str] = {}
_lock = threading.Lock()


def stored_table(spark: SparkSession, key: tuple, build, name: str) -> DataFrame:
    """Write ``build()`` once per session and key under the shared folder, then read it back.

    Writing cuts the lineage of a derived table (for example the feature
    table that several training jobs read) and lets later jobs in the same
    session reuse it instead of recomputing the rollups.
    """
    full_key = (spark.sparkContext.applicationId, folder_state(spark, key[0]) if key else None) + tuple(key[1:])
    with _lock:
        path = _stored.get(full_key)
    if path is None:
        path = new_output_dir(spark, name)
        write_table(build(), path)
        with _lock:
            _stored[full_key] = path
    return spark.read.parquet(path)
