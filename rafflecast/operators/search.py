"""Model search: seeded holdout splits, grid scoring, early stopping and the refit.

For every request and seed the pooled points are ranked by a hash of (seed,
campaign, days_left); the test set of share s is the ``ceil(s * n)``
best-ranked points. Each point is sent once per block of seeds with its hashes,
and a task fits all seeds, shares and degrees of one pool and block.

Rounds try shares in order and stop after the first whole round in which
some candidate reaches the R^2 threshold. Blocks of seeds are scored side by side, each up to
its own stop; a filter then applies the earliest stop of all, which gives the same winner.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from rafflecast.operators.polyfit import MAX_DEGREE, Fits, Holdouts, r2_values
from rafflecast.session import ship_package


@dataclass(frozen=True)
class SearchGrid:
    """Search settings; the defaults are those of the forecasting jobs."""
    shares: tuple[float, ...] = (0.20, 0.19, 0.18, 0.17, 0.14, 0.21, 0.22)
    seeds: tuple[int, ...] = tuple(range(1, 50))
    degrees: tuple[int, ...] = tuple(range(1, MAX_DEGREE + 1))
    threshold: float = 0.99
    # R^2 is rounded to this many decimals so that summation order cannot break ties.
    r2_decimals: int = 9
    top_k: int = field(default=3)

    @property
    def max_degree(self) -> int:
        return max(self.degrees)


def ranked_pool(pool: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Every pooled point once per seed with its rank 1..n within (spec_id, seed).

    The rank depends only on the seed, the point's campaign and days_left, so
    reruns, row order and partitioning never change it.
    """
    per = Window.partitionBy("spec_id", "seed")
    order = per.orderBy(F.xxhash64("seed", "campaign", "days_left"), "campaign", "days_left")
    seeded = pool.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
    return seeded.select("*", F.row_number().over(order).alias("rank"),
                         F.count("*").over(per).alias("n"))


CANDIDATE_SCHEMA = StructType([
    StructField("spec_id", LongType()), StructField("round", IntegerType()),
    StructField("share", DoubleType()), StructField("seed", IntegerType()),
    StructField("degree", IntegerType()), StructField("test_rows", LongType()),
    StructField("r2", DoubleType()),
])


#: Seeds that one task scores for one pool.
SEED_BLOCK = 7


def score_candidates(pool: DataFrame, grid: SearchGrid, keep_top: int | None = None) -> DataFrame:
    """Holdout R^2 of every share, seed and degree for every request.

    R^2 is null when the degree reaches the number of distinct training x or
    when the test set has fewer than two points. With ``keep_top`` only the
    best ``keep_top`` scored degrees of each (request, seed, round) are kept:
    within one seed and round the search's tie-break reduces to the degree,
    so every candidate that can reach a request's overall top ``keep_top``
    is among them. A block of seeds then ends with the round in which one of them reaches the
    threshold: the search never runs later rounds.
    """
    seeds = [int(s) for s in grid.seeds]
    blocks = [seeds[i:i + SEED_BLOCK] for i in range(0, len(seeds), SEED_BLOCK)]
    hashed = [F.struct(F.lit(i).alias("block"), F.array(
        *[F.xxhash64(F.lit(s), "campaign", "days_left") for s in block]).alias("hashes"))
        for i, block in enumerate(blocks)]
    points = pool.select("spec_id", "x", "y", F.explode(F.array(*hashed)).alias("b")).select(
        "spec_id", "x", "y", "b.*")
    degrees, top = sorted(grid.degrees), grid.max_degree

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
        hashes = np.stack(pdf["hashes"].to_numpy())
        orders = [(seed, np.lexsort((y, x, hashes[:, k]))) for k, seed in enumerate(blocks[pdf["block"].iloc[0]])]
        holdouts, out = Holdouts(x, y, top), []
        for round_, share in enumerate(grid.shares, 1):
            reached = False
            n_test = math.ceil(float(share) * len(x))
            for seed, order in orders:
                test, train = order[:n_test], order[n_test:]
                if keep_top is None:
                    # Bad scores count here too: of fits that swing far, only a basis of their own keeps the digits.
                    errors = Fits(x[train], y[train], top).squared_errors(x[test], y[test])
                else:
                    errors = holdouts.squared_errors(train, test)
                scores = r2_values(errors, y[test]).tolist()
                scored = []
                for d in degrees:
                    r2 = scores[d] if d < len(scores) else None
                    r2 = round(r2, grid.r2_decimals) if r2 is not None and math.isfinite(r2) else None
                    scored.append((pdf["spec_id"].iloc[0], round_, float(share), seed, d, n_test, r2))
                if keep_top is not None:
                    scored = sorted((c for c in scored if c[6] is not None),
                                    key=lambda c: (-c[6], c[4]))[:keep_top]
                    reached |= bool(scored) and scored[0][6] >= grid.threshold
                out += scored
            if reached:
                break
        return pd.DataFrame(out, columns=CANDIDATE_SCHEMA.fieldNames())

    spark = pool.sparkSession
    ship_package(spark)
    # Fits take far longer than their few bytes suggest, so tasks must not be merged by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (points.repartition(tasks, "spec_id", "block").groupBy("spec_id", "block")
            .applyInPandas(run, CANDIDATE_SCHEMA))


def rounds_run(candidates: DataFrame, grid: SearchGrid) -> DataFrame:
    """Per request, the rounds the search runs: up to the first reaching the threshold."""
    stop = F.min(F.when(F.col("r2") >= F.lit(grid.threshold), F.col("round")))
    return candidates.groupBy("spec_id").agg(
        F.coalesce(stop, F.lit(len(grid.shares))).cast("int").alias("rounds_run"))


def ranked_candidates(candidates: DataFrame, grid: SearchGrid) -> DataFrame:
    """Eligible candidates (rounds run, non-null R^2) ranked best first with tie-breaks."""
    runs = rounds_run(candidates, grid)
    eligible = candidates.join(runs, "spec_id").where(
        (F.col("round") <= F.col("rounds_run")) & F.col("r2").isNotNull())
    order = Window.partitionBy("spec_id").orderBy(F.desc("r2"), "round", "seed", "degree")
    return eligible.withColumn("rank", F.row_number().over(order).cast("int"))


def top_candidates(candidates: DataFrame, grid: SearchGrid) -> DataFrame:
    return (ranked_candidates(candidates, grid).where(F.col("rank") <= grid.top_k)
            .select("spec_id", "rank", "round", "share", "seed", "degree", "r2"))


def early_stop_search(candidates: DataFrame, grid: SearchGrid) -> DataFrame:
    """The winning candidate of each request and how many rounds the search ran."""
    return (ranked_candidates(candidates, grid).where(F.col("rank") == 1)
            .select("spec_id", "rounds_run", "round", "share", "seed", "degree", "r2"))


def search_summary(candidates: DataFrame, grid: SearchGrid) -> DataFrame:
    """How each request's search went: candidates scored and skipped, and the winner's margin."""
    runs = rounds_run(candidates, grid)
    ran = candidates.join(runs, "spec_id").where(F.col("round") <= F.col("rounds_run"))
    counts = ran.groupBy("spec_id", "rounds_run").agg(
        F.count("r2").alias("scored"), F.count(F.when(F.col("r2").isNull(), F.lit(1)))
        .alias("skipped"))
    top = ranked_candidates(candidates, grid).where(F.col("rank") <= 2).groupBy("spec_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("r2"))).alias("best_r2"),
        F.max(F.when(F.col("rank") == 2, F.col("r2"))).alias("runner_up_r2"))
    return counts.join(top, "spec_id", "left").withColumn(
        "margin", F.col("best_r2") - F.col("runner_up_r2"))


REFIT_SCHEMA = StructType([
    StructField("spec_id", LongType()), StructField("seed", IntegerType()),
    StructField("degree", IntegerType()), StructField("n_fit", LongType()),
    StructField("left_campaign", StringType()), StructField("left_days_left", IntegerType()),
    StructField("cheb", ArrayType(DoubleType())),
])


def refit_best(pool: DataFrame, winners: DataFrame) -> DataFrame:
    """Refit the winning degree with the winning seed on all pooled points but the rank-1 one."""
    seeded = pool.join(winners.select("spec_id", "seed", "degree"), "spec_id").withColumn(
        "hash", F.xxhash64("seed", "campaign", "days_left"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["hash", "x", "y"])
        left, rest = pdf.iloc[0], pdf.iloc[1:]
        x, y = rest["x"].to_numpy(float), rest["y"].to_numpy(float)
        degree = int(left["degree"])
        fits = Fits(x, y, degree)
        beta = fits.coefficients(fits.top) if fits.top >= 0 else np.zeros(1)
        beta = np.append(beta, np.zeros(degree + 1 - len(beta)))
        return pd.DataFrame([(left["spec_id"], left["seed"], degree, len(rest), left["campaign"],
                              left["days_left"], beta.tolist())],
                            columns=REFIT_SCHEMA.fieldNames())

    ship_package(pool.sparkSession)
    return seeded.groupBy("spec_id").applyInPandas(run, REFIT_SCHEMA)
