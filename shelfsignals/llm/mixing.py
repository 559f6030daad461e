"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget flows from the root to the leaves by weight. A node never gets more than its leaves
can supply within the allowed epochs; what it cannot use goes to its siblings first and, only when
they are full too, to its parent's siblings. Each leaf then reads its documents in a seeded order
per epoch, whole epochs first, and takes a prefix of the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.llm.common import saved

LEVELS = ("domain", "lang", "source")
#: Hash ranges per leaf whose totals are summed before any document is ranked.
RANGES = 4096


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    named = weights.get(level, {})
    out = F.lit(1.0)
    for value, weight in named.items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def leaf_budgets(supply: DataFrame, tokens: Column, weights: dict[str, dict[str, float]],
                 max_epochs: int, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Token budget of every leaf: the level columns, ``supply`` and ``budget``.

    ``supply`` has a row per leaf with its token count; ``tokens`` is the total asked for, an
    expression over ``total`` (all supplied tokens). ``weights`` maps level to value to weight;
    values without one weigh 1. Budgets are whole tokens, rounded down.
    """
    root = supply.agg(F.sum("supply").alias("total")).select(
        F.least(tokens, F.col("total") * max_epochs).cast("double").alias("budget"))
    nodes, above = root, []
    for depth, level in enumerate(levels):
        path = list(levels[:depth + 1])
        children = (supply.groupBy(*path).agg((F.sum("supply") * max_epochs).cast("double").alias("room"))
                    .withColumn("weight", _weight(level, weights)))
        if above:
            same = [F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}")) for c in above]
            joined = children.alias("c").join(nodes.alias("p"), same).select("c.*", "p.budget")
        else:
            joined = children.withColumn("budget", F.lit(nodes.scalar()))
        siblings = Window.partitionBy(*above)
        order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        fuller = order.rowsBetween(Window.unboundedPreceding, -1)
        others = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        # The common level per unit of weight, if all nodes with less room per weight are full.
        # It rises until the first node that is not full and falls afterwards.
        joined = joined.filter("weight > 0").withColumn(
            "height", (F.col("budget") - F.coalesce(F.sum("room").over(fuller), F.lit(0.0)))
            / F.sum("weight").over(others))
        nodes = joined.select(*path, F.least("room", F.max("height").over(siblings) * F.col("weight"))
                              .alias("budget"))
        above = path
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in levels]
    return (supply.alias("s").join(nodes.alias("n"), same, "left")
            .select("s.*", F.floor(F.coalesce("n.budget", F.lit(0.0)) + 1e-6).alias("budget")))


def mix(docs: DataFrame, share: float, weights: dict[str, dict[str, float]], max_epochs: int = 4,
        seed: int = 0, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``docs`` with ``n_epochs`` (times a document is read) and ``n_taken`` (tokens read in all).

    ``docs`` has the level columns, ``doc_id`` and ``n_tokens``; other columns pass through.
    ``share`` is the token total asked for, as a share of all tokens. A document cut by the end of
    its leaf's budget is read in part the last time. Documents left out have zeros. Null level
    values form leaves of their own; documents without tokens are never read.
    """
    supply = saved(docs.groupBy(*levels).agg(F.sum("n_tokens").alias("supply")).filter("supply > 0"),
                   "supply")
    plan = leaf_budgets(supply, F.col("total") * share, weights, max_epochs, levels)
    plan = saved(plan.select(*[F.col(c).alias(f"leaf_{c}") for c in levels],
                             F.floor(F.col("budget") / F.col("supply")).alias("leaf_epochs"),
                             (F.col("budget") % F.col("supply")).alias("leaf_rest")), "budgets")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    of_leaf = [F.col(c).eqNullSafe(F.col(f"leaf_{c}")) for c in levels]
    # Leaves are metadata: a row for each domain, language and source.
    placed = docs.join(plan, of_leaf, "left").select(
        row, F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in levels],
                        *[F.col(c).isNull() for c in levels]).alias("leaf"),
        F.coalesce("leaf_epochs", F.lit(0)).alias("leaf_epochs"),
        F.coalesce("leaf_rest", F.lit(0)).alias("leaf_rest"),
        F.xxhash64(F.lit(seed), F.coalesce("leaf_epochs", F.lit(0)), "doc_id").alias("turn"))
    placed = placed.withColumn("range", F.shiftrightunsigned("turn", 52))
    n = F.col("row.n_tokens")
    earlier = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(placed.groupBy("leaf", "range").agg(F.sum(n).alias("n"))
                   .select("leaf", "range",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")), "ranges")
    within = (Window.partitionBy("leaf", "range").orderBy("turn", n)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = placed.join(starts, ["leaf", "range"]).withColumn(
        "before", F.col("start") + F.coalesce(F.sum(n).over(within), F.lit(0)))
    last = F.greatest(F.lit(0), F.least(n, F.col("leaf_rest") - F.col("before")))
    full = F.when(n > 0, F.col("leaf_epochs")).otherwise(0)
    return ranked.select("row.*", (full + (last > 0).cast("long")).alias("n_epochs"),
                         (full * n + last).alias("n_taken"))
