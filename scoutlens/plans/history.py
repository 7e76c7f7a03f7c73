"""Scores and verdicts as they were known at any time.

``score_history`` keeps each version of a score with the time span in which it
was current. What was known at some moment is then a filter on two columns, and
training rows that must not see later knowledge are a join on that filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlens.functions.columns import nan_to_null, null_safe_on, usable_score
from scoutlens.plans.assessments import CLEAN_RATINGS_SQL, LATEST_VERDICTS_SQL, current_verdicts
from scoutlens.session import scratch_path
from scoutlens.sources.tables import ASSESSMENT_KEY, RATING_COLUMNS, Tables

SCORE_KEY = ["analysis_id", "attribute_id"]


def score_versions(ratings: DataFrame) -> DataFrame:
    """One row per score and submission time, with the span in which it was current.

    Among rows submitted at the same time the one stays that current scores would
    keep. One shuffle and one sort: latest first, a row opens a version if the row
    before it has another time, and that time is when the version ended.
    """
    latest_first = Window.partitionBy(*SCORE_KEY).orderBy(
        F.desc("submitted_at"),
        nan_to_null(F.col("attribute_value")).desc_nulls_last(),
        *(F.col(c).desc_nulls_last() for c in ("position_id", "player_id", "task_response_id", "match_id", "evaluator_id")),
    )
    later = ratings.withColumn("valid_to", F.lag("submitted_at").over(latest_first))
    columns = [usable_score(F.col(c)).alias(c) if c == "attribute_value" else F.col(c) for c in RATING_COLUMNS[:-1]]
    return later.where("valid_to is null or valid_to != submitted_at").select(
        *columns, F.col("submitted_at").alias("valid_from"), "valid_to"
    )


def current_at(history: DataFrame, time: Column | dt.datetime) -> DataFrame:
    """The versions that were current at ``time``."""
    time = time if isinstance(time, Column) else F.lit(time)
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def scores_as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """Clean scores as someone would have read them at ``time``."""
    return current_at(history, time).withColumnRenamed("valid_from", "submitted_at").select(*RATING_COLUMNS)


def score_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every score to ``out_dir`` (by default a new folder) and return the table."""
    out_dir = out_dir or scratch_path(spark, "score-history")
    score_versions(Tables(spark, data_dir).ratings).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def point_in_time_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A training row per verdict: the player's mean scores as they were known when it was given.

    The history is joined to verdicts of the same player and position, and only
    versions that were current at the verdict's time count. The table is written
    to ``out_dir`` (by default a new folder).
    """
    t = Tables(spark, data_dir)
    ids = t.catalog.outfield
    history = score_history(spark, data_dir)
    verdicts = current_verdicts(t.verdicts).where("potential_label != 'below_average' and player_id is not null")
    positions = history.where("valid_to is null").groupBy(*ASSESSMENT_KEY).agg(F.min("position_id").alias("position_id"))
    judged = verdicts.join(positions, ASSESSMENT_KEY).where("position_id != 1")
    usable = history.where(F.col("attribute_value").isNotNull() & F.col("attribute_id").isin(ids)).alias("s")
    v = judged.alias("v")
    known = current_at(
        v.join(usable, ["player_id", "position_id"]).select("v.*", "s.attribute_id", "s.attribute_value", "s.valid_from", "s.valid_to"),
        F.col("labeled_at"),
    )
    means = [F.avg(F.when(F.col("attribute_id") == i, F.col("attribute_value"))).alias(str(i)) for i in ids]
    found = known.groupBy(*ASSESSMENT_KEY).agg(F.count("*").alias("n_scores"), *means)
    label = (F.col("potential_label") == "highlighted").cast("long").alias("potential_label")
    rows = judged.join(found, ASSESSMENT_KEY, "left").select(
        *ASSESSMENT_KEY, "position_id", label, "labeled_at", F.coalesce("n_scores", F.lit(0)).alias("n_scores"), *(f"`{i}`" for i in ids)
    )
    out_dir = out_dir or scratch_path(spark, "point-in-time")
    rows.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- reference SQL

SCORE_HISTORY_SQL = """
SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id, attribute_id,
       CASE WHEN attribute_value IN (1, 12, 23, 34, 45, 56, 67, 78, 89, 100) THEN attribute_value END AS attribute_value,
       submitted_at AS valid_from,
       lead(submitted_at) OVER (PARTITION BY analysis_id, attribute_id ORDER BY submitted_at) AS valid_to
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY analysis_id, attribute_id, submitted_at
    ORDER BY CASE WHEN isnan(attribute_value) THEN NULL ELSE attribute_value END DESC NULLS LAST,
             position_id DESC NULLS LAST, player_id DESC NULLS LAST,
             task_response_id DESC, match_id DESC, evaluator_id DESC) AS rn
  FROM ratings) t
WHERE rn = 1
"""

POINT_IN_TIME_SQL_TEMPLATE = f"""
WITH history AS ({SCORE_HISTORY_SQL}), clean AS ({CLEAN_RATINGS_SQL}), latest AS ({LATEST_VERDICTS_SQL}),
judged AS (
  SELECT l.*, (SELECT min(position_id) FROM clean c WHERE c.task_response_id = l.task_response_id AND c.match_id = l.match_id
               AND c.evaluator_id = l.evaluator_id AND c.player_id = l.player_id) AS position_id
  FROM latest l WHERE potential_label <> 'below_average' AND player_id IS NOT NULL)
SELECT j.task_response_id, j.match_id, j.evaluator_id, j.player_id, j.position_id,
       CAST(j.potential_label = 'highlighted' AS BIGINT) AS potential_label, j.labeled_at, count(h.attribute_id) AS n_scores, {{means}}
FROM judged j LEFT JOIN history h
  ON h.player_id = j.player_id AND h.position_id = j.position_id AND h.valid_from <= j.labeled_at
 AND (h.valid_to IS NULL OR h.valid_to > j.labeled_at) AND h.attribute_value IS NOT NULL
 AND h.attribute_id IN (SELECT attribute_id FROM attributes WHERE rated_for_outfield)
WHERE j.position_id <> 1
GROUP BY ALL
"""


def point_in_time_sql(outfield_ids: list[int]) -> str:
    means = ", ".join(f'avg(h.attribute_value) FILTER (h.attribute_id = {i}) AS "{i}"' for i in outfield_ids)
    return POINT_IN_TIME_SQL_TEMPLATE.format(means=means)
