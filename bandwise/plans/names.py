"""Likely misspellings: names of scorers that share many of their letter triples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.operators.ids import sequential_ids
from bandwise.operators.sizing import broadcast_if_small
from bandwise.session import ensure_checkpoint_dir
from bandwise.sources.tables import Tables

PART = 3


def name_parts(goals: DataFrame) -> DataFrame:
    """Distinct names, trimmed and in lower case, with their goal rows and the set of their letter triples."""
    name = F.lower(F.regexp_replace("scorer", r"(?U)^\s+|\s+$", ""))
    last = F.greatest(F.length("name") - (PART - 1), F.lit(1))
    parts = F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.col("name").substr(i, F.lit(PART))))
    return goals.where("scorer is not null").groupBy(name.alias("name")).agg(F.count("*").alias("records")) \
        .withColumn("parts", parts)


def scorer_name_variants(goals: DataFrame, percent: int = 50) -> DataFrame:
    """Pairs of names that share ``percent`` of the letter triples found in either.

    Triples are numbered from the rarest on. The first two that such names have
    in common are among the first few of each, so names meet at pairs of triples,
    or at one triple if they may share no more. Two names are compared on all
    their triples where they meet: those that only meet are never stored, and
    none has to be removed as a repeat.
    """
    ensure_checkpoint_dir(goals.sparkSession)
    names = name_parts(goals).checkpoint()
    single = names.select("name", "records", F.explode("parts").alias("part"))
    rarity = sequential_ids(single.groupBy("part").agg(F.count("*").alias("names")), ["names", "part"], "number")
    numbers = rarity.select("part", F.col("number").cast("int").alias("number"))
    least = F.ceil(F.col("n") * percent / 100).cast("int")

    def meeting(first: Column, second: Column, place: Column) -> Column:
        return F.struct((F.shiftleft(first.cast("long"), 32) + second).alias("meeting"), place.alias("place"))

    few = F.slice("parts", F.lit(1), F.col("n") - least + 2)
    twos = F.flatten(F.transform(few, lambda x, i: F.transform(
        F.slice(few, i + 2, F.col("n")), lambda y, k: meeting(x, y, i + k + 2))))
    ones = F.when(least <= 1, F.transform("parts", lambda x: meeting(x, F.lit(0), F.lit(1)))).otherwise(F.array())
    first = single.join(broadcast_if_small(numbers), "part").groupBy("name", "records") \
        .agg(F.array_sort(F.collect_list("number")).alias("parts")).withColumn("n", F.size("parts")) \
        .select("name", "records", "n", "parts", F.inline(F.concat(twos, ones)))
    a, b = [first.select("meeting", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "records", "n", "parts", "place")])
            for side in ("a", "b")]

    def enough(shared: Column) -> Column:
        return 100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)

    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 2
    shared = F.array_intersect("parts_a", "parts_b")
    return a.join(b.hint("merge"), "meeting").where((F.col("name_a") < F.col("name_b")) & enough(most)) \
        .where(enough(F.size(shared)) & (F.col("meeting") == F.shiftleft(F.get(shared, F.lit(0)).cast("long"), 32)
                                         + F.coalesce(F.get(shared, F.lit(1)), F.lit(0)))) \
        .select("name_a", "name_b", (F.size(shared) / (F.col("n_a") + F.col("n_b") - F.size(shared))).alias("similarity"),
                "records_a", "records_b")


def scorer_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorer_name_variants(Tables(spark, data_dir).goals)


SCORER_NAME_VARIANTS_SQL = r"""
WITH names AS (SELECT lower(regexp_replace(scorer, '^\s+|\s+$', '', 'g')) AS name, count(*) AS records
               FROM goalscorers WHERE scorer IS NOT NULL GROUP BY 1),
parts AS (SELECT DISTINCT name, unnest([substr(name, i, 3) FOR i IN range(1, greatest(length(name) - 2, 1) + 1)]) AS part
          FROM names),
sizes AS (SELECT name, count(*) AS n FROM parts GROUP BY name),
pairs AS (SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared
          FROM parts a JOIN parts b ON a.part = b.part AND a.name < b.name GROUP BY ALL)
SELECT name_a, name_b, shared / (x.n + y.n - shared) AS similarity, r.records AS records_a, s.records AS records_b
FROM pairs JOIN sizes x ON x.name = name_a JOIN sizes y ON y.name = name_b
JOIN names r ON r.name = name_a JOIN names s ON s.name = name_b
WHERE 2 * shared >= x.n + y.n - shared"""
