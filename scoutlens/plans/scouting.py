"""Reports on players and scouts that combine scores and verdicts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.functions.columns import VERDICT_CLASSES
from scoutlens.operators.ranking import exact_rank
from scoutlens.plans.assessments import CLEAN_RATINGS_SQL, LATEST_VERDICTS_SQL, current_scores, current_verdicts
from scoutlens.session import scratch_path
from scoutlens.sources.tables import ASSESSMENT_KEY, Tables

RANK_BUCKETS = 4096


def player_scouting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing, strongest and weakest attribute and verdicts of each player and position.

    The current scores are found once and stored for all parts of the report. They
    lie together by analysis, so few rows per assessment are left to exchange.
    """
    t = Tables(spark, data_dir)
    place = ["player_id", "position_id"]
    rows = current_scores(t.ratings.repartition("analysis_id")).where(
        F.col("player_id").isNotNull()
        & F.col("position_id").isNotNull()
        & F.col("attribute_value").isNotNull()
        & t.catalog.expected_for()
    )
    path = scratch_path(spark, "scouting-report")
    rows.select(*ASSESSMENT_KEY, "position_id", "attribute_id", "attribute_value").write.parquet(path)
    rows = spark.read.parquet(path)
    assessed = rows.select(*ASSESSMENT_KEY, "position_id").distinct()
    seen = assessed.groupBy(*place).agg(
        F.count_distinct("evaluator_id").alias("n_evaluators"), F.count_distinct("match_id").alias("n_matches")
    )
    cells = rows.groupBy(*place, "attribute_id").agg(F.avg("attribute_value").alias("cell"))
    peers = cells.groupBy("position_id", "attribute_id").agg(
        F.avg("cell").alias("mean"),
        F.when(F.min("cell") < F.max("cell"), F.stddev_pop("cell")).alias("deviation"),
    )
    z = F.coalesce((F.col("cell") - F.col("mean")) / F.col("deviation"), F.lit(0.0))
    standing = cells.join(peers, ["position_id", "attribute_id"]).withColumn("z", z).groupBy(*place).agg(
        F.round(F.avg("z"), 6).alias("mean_z"),
        F.max_by("attribute_id", F.struct(F.round("z", 6), -F.col("attribute_id"))).alias("strongest_attribute_id"),
        F.min_by("attribute_id", F.struct(F.round("z", 6), "attribute_id")).alias("weakest_attribute_id"),
    )
    best_first = F.floor(F.atan(-F.col("mean_z")) * (RANK_BUCKETS / math.pi))
    ranked = exact_rank(standing, best_first, [F.desc("mean_z"), F.asc("player_id")], "place", ["position_id"])
    verdicts = current_verdicts(t.verdicts).join(assessed, ASSESSMENT_KEY)
    judged = verdicts.groupBy(*place).agg(
        F.count("*").alias("n_verdicts"), F.count_if(F.col("potential_label") == "highlighted").alias("n_highlighted")
    )
    return seen.join(ranked, place).join(judged, place, "left").select(
        *place,
        "n_evaluators",
        "n_matches",
        "mean_z",
        (F.col("place") + 1).alias("position_rank"),
        "strongest_attribute_id",
        "weakest_attribute_id",
        F.coalesce("n_verdicts", F.lit(0)).cast("bigint").alias("n_verdicts"),
        F.coalesce("n_highlighted", F.lit(0)).cast("bigint").alias("n_highlighted"),
    )


def scout_verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each scout's verdicts match other scouts' on the same player and match.

    Pairs are counted, not formed: a scout's verdicts per label, times what
    others gave the same player and match.
    """
    verdicts = current_verdicts(Tables(spark, data_dir).verdicts).where("player_id is not null")
    watched, labels = ["match_id", "player_id"], sorted(VERDICT_CLASSES)

    def per_label(prefix: str) -> list:
        return [F.count_if(F.col("potential_label") == label).alias(f"{prefix}_{label}") for label in labels]

    own = verdicts.groupBy(*watched, "evaluator_id").agg(F.count("*").alias("own"), *per_label("own"))
    together = verdicts.groupBy(*watched).agg(F.count("*").alias("every"), *per_label("every"))
    sums = (
        own.join(together, watched)
        .where("every > own")
        .groupBy("evaluator_id")
        .agg(
            F.expr("sum(own * (every - own))").alias("n_pairs"),
            F.expr("sum(" + " + ".join(f"own_{x} * (every_{x} - own_{x})" for x in labels) + ")").alias("n_agreeing"),
            *[F.expr(f"sum(own_{x} * (every - own))").alias(f"given_{x}") for x in labels],
            *[F.expr(f"sum(own * (every_{x} - own_{x}))").alias(f"met_{x}") for x in labels],
        )
    )
    by_chance = " + ".join(f"(given_{x} / n_pairs) * (met_{x} / n_pairs)" for x in labels)
    # All pairs carry one label on both sides exactly if chance alone makes them agree.
    certain = " or ".join(f"(given_{x} = n_pairs and met_{x} = n_pairs)" for x in labels)
    kappa = f"if({certain}, null, round((n_agreeing / n_pairs - ({by_chance})) / (1 - ({by_chance})), 6))"
    return sums.selectExpr(
        "evaluator_id", "n_pairs", "n_agreeing", "n_agreeing / n_pairs as agreement_share", f"{kappa} as kappa"
    )


# ---------------------------------------------------------------- reference SQL

PLAYER_SCOUTING_REPORT_SQL = f"""
WITH r AS (
  SELECT c.* FROM ({CLEAN_RATINGS_SQL}) c JOIN attributes a USING (attribute_id)
  WHERE player_id IS NOT NULL AND position_id IS NOT NULL AND attribute_value IS NOT NULL
    AND CASE WHEN position_id = 1 THEN rated_for_goalkeeper ELSE rated_for_outfield END),
c AS (SELECT player_id, position_id, attribute_id, avg(attribute_value) AS cell FROM r GROUP BY ALL),
p AS (SELECT position_id, attribute_id, avg(cell) AS m, stddev_pop(cell) AS s, min(cell) = max(cell) AS flat FROM c GROUP BY ALL),
z AS (SELECT player_id, position_id, attribute_id, CASE WHEN flat THEN 0 ELSE (cell - m) / s END AS z
      FROM c JOIN p USING (position_id, attribute_id)),
s AS (SELECT player_id, position_id, round(avg(z), 6) AS mean_z,
             first(attribute_id ORDER BY round(z, 6) DESC, attribute_id) AS strongest_attribute_id,
             first(attribute_id ORDER BY round(z, 6), attribute_id) AS weakest_attribute_id FROM z GROUP BY ALL),
n AS (SELECT player_id, position_id, count(DISTINCT evaluator_id) AS n_evaluators, count(DISTINCT match_id) AS n_matches
      FROM r GROUP BY ALL),
v AS (SELECT player_id, position_id, count(*) AS n_verdicts, count(*) FILTER (WHERE potential_label = 'highlighted') AS n_highlighted
      FROM ({LATEST_VERDICTS_SQL}) l
      JOIN (SELECT DISTINCT task_response_id, match_id, evaluator_id, player_id, position_id FROM r) k
        USING (task_response_id, match_id, evaluator_id, player_id) GROUP BY ALL)
SELECT player_id, position_id, n_evaluators, n_matches, mean_z,
       row_number() OVER (PARTITION BY position_id ORDER BY mean_z DESC, player_id) AS position_rank,
       strongest_attribute_id, weakest_attribute_id,
       coalesce(n_verdicts, 0) AS n_verdicts, coalesce(n_highlighted, 0) AS n_highlighted
FROM s JOIN n USING (player_id, position_id) LEFT JOIN v USING (player_id, position_id)
"""

SCOUT_VERDICT_AGREEMENT_SQL = f"""
WITH v AS (SELECT * FROM ({LATEST_VERDICTS_SQL}) l WHERE player_id IS NOT NULL),
p AS (SELECT a.evaluator_id, a.potential_label AS own, b.potential_label AS other
      FROM v a JOIN v b ON a.match_id = b.match_id AND a.player_id = b.player_id AND a.evaluator_id <> b.evaluator_id),
n AS (SELECT evaluator_id, count(*) AS n_pairs, count(*) FILTER (WHERE own = other) AS n_agreeing FROM p GROUP BY ALL),
e AS (SELECT evaluator_id, sum(share) AS e FROM (
        SELECT p.evaluator_id, label, (count(*) FILTER (WHERE own = label)) / count(*)
               * ((count(*) FILTER (WHERE other = label)) / count(*)) AS share
        FROM p, (VALUES ('average'), ('below_average'), ('highlighted')) x(label) GROUP BY ALL) GROUP BY ALL)
SELECT evaluator_id, n_pairs, n_agreeing, n_agreeing / n_pairs AS agreement_share,
       CASE WHEN e < 1 THEN round((n_agreeing / n_pairs - e) / (1 - e), 6) END AS kappa
FROM n JOIN e USING (evaluator_id)
"""
