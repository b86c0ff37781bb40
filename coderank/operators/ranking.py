"""Ranks, extremes and top-k inside each codebase without one task per codebase.

A window partitioned by codebase alone would put a whole codebase - one of them
holds about a tenth of all symbols - into one task. :func:`rank_within` instead
range-partitions the rows on (group, order) - the order is total, so a hot group
splits across partitions - numbers rows inside each sorted partition, and adds the
row counts of the earlier partitions of the same group. Only one row per
(partition, group) reaches the offset computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_order(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def rank_within(df: DataFrame, group_cols: list[str], order: list, name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in its group under ``order``.

    ``order`` must be a total order inside a group (end it with a unique key);
    ties would otherwise be numbered arbitrarily. The sorted, numbered rows are
    checkpointed to the session's checkpoint folder so that the per-partition
    counts and the rows they are joined back to come from one materialisation.
    """
    spark = df.sparkSession
    from coderank.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + [_as_order(o) for o in order]
    numbered = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    runs = numbered.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                       F.min("_row").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cond = [numbered["_part"] == runs["_part"]] + [numbered[g].eqNullSafe(runs[g]) for g in group_cols]
    joined = numbered.join(runs, on=cond, how="inner")
    out = joined.select(numbered["*"], (runs["_offset"] + (numbered["_row"] - runs["_first"]) + 1)
                        .cast("long").alias(name))
    return out.drop("_part", "_row")


def rank_by_importance(scores: DataFrame, score: str = "importance", name: str = "rank") -> DataFrame:
    """Position inside each dataset by ``score`` descending, then ``ord`` ascending."""
    return rank_within(scores, ["dataset"], [F.col(score).desc_nulls_last(), F.col("ord").asc()], name=name)


def top_within(df: DataFrame, k: int, score: str = "importance", descending: bool = True,
               tiebreak: list | None = None, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each dataset by ``score`` then ``tiebreak``, numbered 1..k.

    Only rows that can place are ranked: rows are counted per (dataset, score
    value), the leading values with fewer than ``k`` rows before them are kept,
    and only rows carrying those values are range-ranked. Meant for rounded
    scores, whose distinct values per dataset are few (at most 10,001 for four
    decimals), so the per-dataset window runs over a bounded table. ``tiebreak``
    defaults to ``ord`` ascending and must make the order total.
    """
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_first()
    tiebreak = tiebreak if tiebreak is not None else [F.col("ord").asc()]
    dist = df.groupBy("dataset", score).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("dataset").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    leading = (dist.withColumn("_before", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
               .where(F.col("_before") < k).select("dataset", score))
    candidates = df.join(leading, on=[df["dataset"] == leading["dataset"], df[score].eqNullSafe(leading[score])],
                         how="left_semi")
    ranked = rank_within(candidates, ["dataset"], [order] + list(tiebreak), name=name)
    return ranked.where(F.col(name) <= k)


def value_extremes(scored: DataFrame, k: int = 50, score: str = "importance") -> DataFrame:
    """The ``k`` highest (side ``high``) and ``k`` lowest (side ``low``) rows per dataset.

    High follows the ranking order (score descending, then ``ord``); low is that
    order reversed, so ``position`` counts from the bottom. A dataset with fewer
    than 2k rows appears on both sides. Nothing outside the two bands is sorted.
    """
    high = top_within(scored, k, score, True, [F.col("ord").asc()]).withColumn("side", F.lit("high"))
    low = top_within(scored, k, score, False, [F.col("ord").desc()]).withColumn("side", F.lit("low"))
    return high.unionByName(low)


def group_sizes(df: DataFrame, by: list[str] = ("dataset",), name: str = "n") -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def extremes(ranked: DataFrame, k: int = 50, rank_col: str = "rank") -> DataFrame:
    """Rows of the ``k`` highest (side ``high``) and ``k`` lowest (side ``low``) ranks per dataset.

    ``position`` counts from the top for ``high`` and from the bottom for ``low``.
    A dataset with fewer than 2k rows appears on both sides.
    """
    sized = ranked.join(group_sizes(ranked), on="dataset", how="inner")
    high = (sized.where(F.col(rank_col) <= k)
            .withColumn("side", F.lit("high")).withColumn("position", F.col(rank_col)))
    low = (sized.where(F.col(rank_col) > F.col("n") - k)
           .withColumn("side", F.lit("low")).withColumn("position", F.col("n") - F.col(rank_col) + 1))
    return high.unionByName(low).drop("n")


def score_distribution(scored: DataFrame, score: str = "importance") -> DataFrame:
    """Rows per (dataset, score value) with the count of rows ranked before the value.

    Rounded scores have at most 10,001 distinct values, so each dataset's
    distribution is small whatever the size of the dataset.
    """
    dist = scored.groupBy("dataset", score).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("dataset").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return dist.withColumn("before", F.coalesce(F.sum("rows").over(w), F.lit(0)))


def exact_median(dist: DataFrame, score: str = "importance") -> DataFrame:
    """The exact median of ``score`` per dataset (mean of the two middle values) from its distribution."""
    w = Window.partitionBy("dataset").orderBy(F.col(score).asc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = dist.withColumn("_cum", F.sum("rows").over(w))
    total = dist.groupBy("dataset").agg(F.sum("rows").alias("_total"))
    cum = cum.join(total, "dataset")
    # 1-based ascending positions of the two middle values
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1
    first = F.col("_cum") - F.col("rows") + 1
    cum = cum.withColumn("_has_lo", (first <= lo_pos) & (F.col("_cum") >= lo_pos))
    cum = cum.withColumn("_has_hi", (first <= hi_pos) & (F.col("_cum") >= hi_pos))
    med = cum.groupBy("dataset").agg(
        F.max(F.when(F.col("_has_lo"), F.col(score))).alias("_lo"),
        F.max(F.when(F.col("_has_hi"), F.col(score))).alias("_hi"))
    return med.select("dataset", ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median"))


def near_median(ranked: DataFrame, k: int = 50, score: str = "importance", rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows per dataset nearest the exact median, by distance then rank.

    Adds ``median``, ``dist_med`` and ``position`` (1..k). Works on the bounded
    score distribution: whole score values are kept while they fit, and the
    boundary value keeps its first rows in rank order (rows of one score value hold
    consecutive ranks).
    """
    dist = score_distribution(ranked, score)
    med = exact_median(dist, score)
    d = dist.join(med, "dataset").withColumn("dist_med", F.abs(F.col(score) - F.col("median")))
    w = (Window.partitionBy("dataset").orderBy(F.col("dist_med").asc(), F.col(score).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_taken", F.coalesce(F.sum("rows").over(w), F.lit(0))).where(F.col("_taken") < k)
    picked = ranked.join(d.select("dataset", score, "median", "dist_med", "_taken", "before"),
                         on=["dataset", score], how="inner")
    picked = picked.withColumn("position", (F.col("_taken") + F.col(rank_col) - F.col("before")).cast("long"))
    return picked.where(F.col("position") <= k).drop("_taken", "before")
