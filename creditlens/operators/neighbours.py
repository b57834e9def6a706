"""Exact nearest neighbours by balls of points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import new_output_dir, ship_library

MOST_BALLS = 4096
FOUND = "base long, neighbour long, dist double"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0.0))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _compare(asked: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each block of a ball for every base that asks for the ball.

    A group holds one block of bases and one block of points.
    """
    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        bases, others = pdf[pdf["asks"]], pdf[~pdf["asks"]]
        if bases.empty or others.empty:
            return pd.DataFrame({"base": [], "neighbour": [], "dist": []})
        dist = _distances(np.stack(bases["v"].to_numpy()), np.stack(others["v"].to_numpy()))
        ids, own = others["id"].to_numpy(), bases["id"].to_numpy()
        dist[own[:, None] == ids[None, :]] = np.inf
        order = np.lexsort((np.broadcast_to(ids, dist.shape), dist), axis=1)[:, :k]
        rows = np.repeat(np.arange(len(own)), order.shape[1])
        near = dist[rows, order.ravel()]
        found = pd.DataFrame({"base": own[rows], "neighbour": ids[order.ravel()], "dist": near})
        return found[np.isfinite(near)]

    wanted = asked.select("ball", "chunk").distinct()
    blocks = points.select("ball", "block").distinct()
    rows = asked.join(blocks, "ball").select("ball", "block", "chunk", "id", "v", F.lit(True).alias("asks")).unionByName(
        points.join(wanted, "ball").select("ball", "block", "chunk", "id", "v", F.lit(False).alias("asks")))
    return rows.groupBy("ball", "block", "chunk").applyInPandas(best, FOUND)


def reachable(vectors: np.ndarray, own: np.ndarray, bound: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Whether a ball other than the own one can hold a point within the bound of each base."""
    slack = 1e-6 * (1 + np.sqrt((vectors * vectors).sum(1)))[:, None]     # for rounding
    near = _distances(vectors, centres) - radii[None, :] <= bound[:, None] + slack
    near[np.arange(len(own)), own] = False
    return near


def nearest_neighbours(points: DataFrame, id_col: str, vec_col: str, k: int = 5, bases: DataFrame | None = None,
                       ball_rows: int = 2000) -> DataFrame:
    """The ``k`` points nearest to every base (``id_col`` in ``bases``; by default every point), itself excluded.

    Each point joins the ball of its nearest centre. A base first searches its own ball, which bounds the distance
    of its neighbours, and then only balls that reach into this bound; by the triangle inequality no
    other ball can hold a nearer point. Large balls are searched in blocks of ``ball_rows`` points.

    Returns ``base``, ``neighbour``, ``dist`` and ``neighbour_rank``; ties go to the smaller id. A base
    with fewer than ``k`` other points gets all of them. Ids must differ.
    """
    spark = points.sparkSession
    ship_library(spark)
    plain = points.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("v"))
    count = plain.count()
    balls = min(MOST_BALLS, -(-count // ball_rows))
    picked = plain.orderBy(F.xxhash64("id"), "id").limit(max(1, balls)).collect()
    centres = np.array([r["v"] for r in picked]) if picked else np.zeros((1, 0))

    def join_balls(batches):
        for pdf in batches:
            if len(pdf):
                dist = _distances(np.stack(pdf["v"].to_numpy()), centres)
                pdf["ball"] = dist.argmin(axis=1)
                pdf["away"] = dist.min(axis=1)
                yield pdf

    placed = plain.mapInPandas(join_balls, "id long, v array<double>, ball int, away double")
    placed = _stored(placed, "balls")
    sizes = placed.groupBy("ball").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("rows")).collect()
    radii = np.full(len(centres), -np.inf)
    radii[[r["ball"] for r in sizes]] = [r["radius"] for r in sizes]
    parts = spark.createDataFrame([(r["ball"], -(-r["rows"] // ball_rows)) for r in sizes], "ball int, parts int")
    placed = placed.join(F.broadcast(parts), "ball").withColumn("block", F.pmod(F.xxhash64("id"), "parts"))

    asking = placed if bases is None else placed.join(bases.select(F.col(id_col).cast("long").alias("id")), "id", "left_semi")
    asking = asking.select("id", "v", "ball", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(-(-count // ball_rows) or 1)).alias("chunk"))
    found = _stored(_compare(asking, placed, k), "neighbours")
    if len(centres) > 1:
        bounds = found.groupBy("base").agg(F.sort_array(F.collect_list("dist")).alias("near")).select(
            F.col("base").alias("id"), F.get("near", F.lit(k - 1)).alias("bound"))

        def ask(batches):
            for pdf in batches:
                if len(pdf):
                    near = reachable(np.stack(pdf["v"].to_numpy()), pdf["ball"].to_numpy(),
                                     pdf["bound"].fillna(np.inf).to_numpy(), centres, radii)
                    base, ball = np.nonzero(near)
                    yield pd.DataFrame({"id": pdf["id"].to_numpy()[base], "v": pdf["v"].to_numpy()[base], "ball": ball,
                                        "chunk": pdf["chunk"].to_numpy()[base]})

        further = asking.join(bounds, "id", "left").mapInPandas(ask, "id long, v array<double>, ball int, chunk long")
        found = found.unionByName(_compare(_stored(further, "reachable-balls"), placed, k))
    order = Window.partitionBy("base").orderBy("dist", "neighbour")
    return (found.withColumn("neighbour_rank", F.row_number().over(order).cast("int"))
            .filter(F.col("neighbour_rank") <= k))
