"""Who beat whom: a title handed on by defeats, and circles without a best side."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.operators.ids import group_row_number, sequential_ids
from bandwise.operators.sizing import broadcast_vector
from bandwise.plans.football import MATCH_KEY, SCORED_RESULTS_SQL, appearances, current_scores
from bandwise.sources.tables import Tables

#: Successive matches of one side that a window reads at once.
BLOCK = 65_536
#: Circles are sought by pairs of blocks of sides. A task keeps a byte for each two sides of its
#: blocks and about so many leads; more sides or leads make more blocks.
SIDES_PER_BLOCK, LEADS_PER_TASK, LEAST_BLOCKS = 16_384, 8_000_000, 8
#: Ways over two leads that a task looks at in one step.
WAYS_AT_ONCE = 2_000_000


def next_defeats(played: DataFrame) -> DataFrame:
    """``played(team, n, pos, lost)`` with ``until``, the position of the side's next defeat.

    Windows run over blocks of a side's matches, and then over its blocks, so
    that a busy side spreads over many tasks.
    """
    blocks = played.withColumn("block", F.floor(F.col("n") / BLOCK))
    defeat = F.min(F.when(F.col("lost"), F.col("pos")))
    inside = Window.partitionBy("team", "block").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("team").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.groupBy("team", "block").agg(defeat.alias("first")) \
        .select("team", "block", F.min("first").over(across).alias("later"))
    return blocks.withColumn("until", defeat.over(inside)).join(later, ["team", "block"]) \
        .withColumn("until", F.coalesce("until", "later")).drop("block", "later")


def reachable(steps: DataFrame, start: DataFrame) -> DataFrame:
    """All ``pos`` on the way from ``start(pos)`` along ``steps(pos, until)``.

    Each pass doubles the length of the steps and what has been reached, so
    the number of joins grows with the logarithm of the way.
    """
    reached = start
    while True:
        further = reached.join(steps, "pos").select(F.col("until").alias("pos")).checkpoint()
        if further.isEmpty():
            return reached
        reached = reached.union(further).checkpoint()
        steps = steps.join(steps.select(F.col("pos").alias("until"), F.col("until").alias("then")), "until") \
            .select("pos", F.col("then").alias("until")).checkpoint()


def title_lineage(results: DataFrame) -> DataFrame:
    """Every reign of a title that passes to whoever beats its holder.

    From each won match one step leads to the winner's next defeat, where
    the following reign begins. The reigns are the matches on the way from
    the first won match.
    """
    matches = sequential_ids(current_scores(results).where("home_team <> away_team"), MATCH_KEY, "pos")
    keys = matches.select("pos", *MATCH_KEY)
    sides = appearances(matches).join(keys, MATCH_KEY).select(
        "team", "pos", "date", (F.col("goals_for") < F.col("goals_against")).alias("lost"),
        (F.col("goals_for") > F.col("goals_against")).alias("won"))
    played = next_defeats(group_row_number(sides, ["team"], ["pos"], "n")).checkpoint()
    won = played.where("won")
    steps = won.where("until is not null").select("pos", "until").checkpoint()
    path = reachable(steps, won.agg(F.min("pos").alias("pos")).where("pos is not null").checkpoint())
    ends = played.select("team", F.col("pos").alias("until"), F.col("n").alias("end"), F.col("date").alias("lost_on"))
    matches_of = played.groupBy("team").agg(F.max("n").alias("all"))
    reigns = won.join(path, "pos").join(ends, ["team", "until"], "left").join(matches_of, "team") \
        .withColumn("defences", F.coalesce(F.col("end") - 1, F.col("all")) - F.col("n")) \
        .select("pos", F.col("team").alias("holder"), F.col("defences").cast("bigint"), "lost_on").join(keys, "pos")
    return sequential_ids(reigns, ["pos"], "reign").select("reign", "holder", *MATCH_KEY, "defences", "lost_on")


def title_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_lineage(Tables(spark, data_dir).results)


def leads(matches: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of sides of which the first won more of their matches."""
    home = F.when(F.col("home_score") > F.col("away_score"), 1).when(F.col("home_score") < F.col("away_score"), -1) \
        .otherwise(0)
    first = F.col("home_team") < F.col("away_team")
    return matches.where("home_team <> away_team").groupBy(
        F.least("home_team", "away_team").alias("x"), F.greatest("home_team", "away_team").alias("y")) \
        .agg(F.sum(F.when(first, home).otherwise(-home)).alias("more")).where("more <> 0") \
        .select(F.when(F.col("more") > 0, F.col("x")).otherwise(F.col("y")).alias("a"),
                F.when(F.col("more") > 0, F.col("y")).otherwise(F.col("x")).alias("b"))


def circles_between(rows: pd.DataFrame, blocks: int, sides: int) -> pd.DataFrame:
    """Circles per side, of those whose two higher sides lie in one pair of blocks.

    ``rows(a, b, role)`` holds leads of ``a`` over ``b``: those of a circle's lowest
    side (role 0), those over it (1), and those between the other two (2).
    """
    a, b, role = (rows[c].to_numpy() for c in ("a", "b", "role"))
    width = sides // blocks + 1
    between = np.zeros(width * width, bool)
    between[a[role == 2] // blocks * np.int64(width) + b[role == 2] // blocks] = True
    lowest, second = a[role == 0], b[role == 0]
    order = np.argsort(b[role == 1], kind="stable")
    beaten, third = b[role == 1][order], a[role == 1][order]
    start = np.searchsorted(beaten, lowest)
    ways = np.searchsorted(beaten, lowest, "right") - start
    ends = np.cumsum(ways)
    row, column = second // blocks * np.int64(width), third // blocks
    found = np.zeros(sides, np.int64)
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, WAYS_AT_ONCE))
    for low, high in pairwise([*cuts, len(ends)]):
        n = ways[low:high]
        last = np.arange(n.sum()) + np.repeat(start[low:high] - np.cumsum(n) + n, n)
        closed = np.flatnonzero(between[np.repeat(row[low:high], n) + column[last]])
        first = low + np.searchsorted(np.cumsum(n), closed, "right")
        for members in (lowest[first], second[first], third[last[closed]]):
            found += np.bincount(members, minlength=sides)
    return pd.DataFrame({"side": np.flatnonzero(found), "circles": found[found > 0]})


def winning_circles(results: DataFrame) -> DataFrame:
    """Circles of three sides, each leading the next, that every side is in.

    A circle is found at the side with the fewest leads and arrears of the three,
    so a side with very many of them starts few searches. Sides are dealt into
    blocks, and each pair of blocks looks for the circles that it closes: leads
    are copied once per block, while the far more numerous ways from a side over two
    leads never leave their task.
    """
    matches = current_scores(results)
    pairs = leads(matches).checkpoint()
    degree = pairs.select(F.explode(F.array("a", "b")).alias("team")).groupBy("team").count()
    ranks = sequential_ids(degree, ["count", "team"], "side").select("team", (F.col("side") - 1).cast("int").alias("side")).checkpoint()
    sides = ranks.count()
    blocks = max(LEAST_BLOCKS, -(-sides // SIDES_PER_BLOCK), -(-pairs.count() // LEADS_PER_TASK))
    numbered = pairs.join(broadcast_vector(ranks.toDF("a", "side_a"), sides), "a") \
        .join(broadcast_vector(ranks.toDF("b", "side_b"), sides), "b").select(F.col("side_a").alias("a"), F.col("side_b").alias("b"))
    each = F.sequence(F.lit(0), F.lit(blocks - 1))

    def task(second: Column, third: Column, role: int) -> Column:
        return F.struct((second % blocks * blocks + third % blocks).alias("task"), F.lit(role).alias("role"))

    a, b = F.col("a"), F.col("b")
    dealt = numbered.select("a", "b", F.inline(F.concat(F.array(task(a, b, 2)), F.when(
        a < b, F.transform(each, lambda block: task(b, block, 0))).otherwise(F.transform(each, lambda block: task(block, a, 1))))))
    circles = dealt.repartition(blocks * blocks, "task").groupBy("task").applyInPandas(
        lambda rows: circles_between(rows, blocks, sides), "side int, circles long") \
        .groupBy("side").agg(F.sum("circles").alias("circles")).join(ranks, "side").drop("side")
    teams = appearances(matches).select("team").distinct()
    return teams.join(circles, "team", "left").select("team", F.coalesce("circles", F.lit(0)).alias("circles"))


def winning_circles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return winning_circles(Tables(spark, data_dir).results)


WINNING_CIRCLES_SQL = "WITH" + SCORED_RESULTS_SQL + """,
sides AS (
  SELECT home_team AS a, away_team AS b, sign(home_score - away_score) AS s FROM scored_results
  UNION ALL SELECT away_team, home_team, sign(away_score - home_score) FROM scored_results),
leads AS (SELECT a, b FROM sides WHERE a <> b GROUP BY a, b HAVING sum(s) > 0),
circles AS (
  SELECT l.a AS team, count(*) AS circles
  FROM leads l JOIN leads m ON m.a = l.b JOIN leads n ON n.a = m.b AND n.b = l.a GROUP BY l.a)
SELECT team, coalesce(circles, 0) AS circles FROM (SELECT DISTINCT a AS team FROM sides) LEFT JOIN circles USING (team)"""
