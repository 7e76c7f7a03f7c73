"""Current scores, current verdicts and the joins between them.

Scores arrive re-sent and corrected, and verdicts arrive late, re-given and in
inconsistent case. Every downstream job reads the *current* state:

* clean ratings: one row per (analysis, attribute), the latest submission,
  with unusable values (NULL, NaN, off the 1..100 grid) turned into NULL;
* latest verdicts: one row per assessment key, the latest valid label;
* attached scores: each clean score with the latest verdict of its key.

The raw join (stored scores left-joined to stored verdicts, duplicates and all)
is what the profiling jobs describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.functions.columns import (
    VERDICT_CLASSES,
    nan_to_null,
    not_equal_keep_null,
    null_safe_on,
    usable_score,
    valid_label,
)
from scoutlens.operators.dedupe import keep_best_per_key
from scoutlens.sources.tables import ASSESSMENT_KEY, RATING_COLUMNS, Tables

# ---------------------------------------------------------------- DataFrame level


def current_scores(ratings: DataFrame) -> DataFrame:
    """Latest submission per (analysis_id, attribute_id); unusable values -> NULL.

    Ties on submitted_at go to the larger value (NULL and NaN lowest), then the
    larger position, player, task response, match and scout (NULL lowest).
    """
    picked = keep_best_per_key(
        ratings,
        ["analysis_id", "attribute_id"],
        [
            F.col("submitted_at"),
            nan_to_null(F.col("attribute_value")),
            *(F.col(c) for c in ("position_id", "player_id", "task_response_id", "match_id", "evaluator_id")),
        ],
    )
    return picked.select(
        *[
            usable_score(F.col(c)).alias(c) if c == "attribute_value" else F.col(c)
            for c in RATING_COLUMNS
        ]
    )


def current_verdicts(verdicts: DataFrame) -> DataFrame:
    """Latest valid verdict per assessment key (NULL player_id is a key value)."""
    valid = verdicts.withColumn("_label", valid_label(F.col("potential_label"))).where(
        F.col("_label").isNotNull()
    )
    # Latest first; among equal times the alphabetically smallest label.
    label_order = F.array_position(F.array(*[F.lit(c) for c in sorted(VERDICT_CLASSES)]), F.col("_label"))
    picked = keep_best_per_key(valid, ASSESSMENT_KEY, [F.col("labeled_at"), -label_order])
    return picked.select(*ASSESSMENT_KEY, F.col("_label").alias("potential_label"), "labeled_at")


def attach_verdicts(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Left join scores to one-per-key verdicts on the assessment key, NULL = NULL.

    Both sides grow with the data, so the join is left to the planner (sort
    merge, or a broadcast that adaptive execution picks from measured sizes).
    """
    s, v = scores.alias("s"), verdicts.alias("v")
    return s.join(v, null_safe_on(s, v, ASSESSMENT_KEY), "left").select(
        *[F.col(f"s.{c}") for c in scores.columns], F.col("v.potential_label")
    )


def raw_join(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stored scores left-joined to stored verdicts (a score matching k verdicts repeats k times)."""
    r, v = ratings.alias("r"), verdicts.alias("v")
    return r.join(v, null_safe_on(r, v, ASSESSMENT_KEY), "left").select(
        *[F.col(f"r.{c}") for c in RATING_COLUMNS],
        F.col("v.potential_label"),
        F.col("v.labeled_at"),
    )


def drop_goalkeepers(df: DataFrame) -> DataFrame:
    return df.where(not_equal_keep_null("position_id", 1))


def drop_below_average(df: DataFrame) -> DataFrame:
    return df.where(not_equal_keep_null("potential_label", "below_average"))


def attached_scores(t: Tables) -> DataFrame:
    return attach_verdicts(current_scores(t.ratings), current_verdicts(t.verdicts))


# ---------------------------------------------------------------- jobs


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per analysis and attribute."""
    return current_scores(Tables(spark, data_dir).ratings)


def latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current verdict per assessment key."""
    return current_verdicts(Tables(spark, data_dir).verdicts)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current score with the current verdict of its assessment key."""
    return attached_scores(Tables(spark, data_dir))


def exclude_goalkeepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attached scores without goalkeeper rows; unknown positions stay."""
    return drop_goalkeepers(attached_scores(Tables(spark, data_dir)))


def exclude_below_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outfield attached scores without below_average verdicts; unlabelled rows stay."""
    return drop_below_average(drop_goalkeepers(attached_scores(Tables(spark, data_dir))))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their own names.

CLEAN_RATINGS_SQL = """
SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id, attribute_id,
       CASE WHEN attribute_value IN (1, 12, 23, 34, 45, 56, 67, 78, 89, 100) THEN attribute_value END
         AS attribute_value,
       submitted_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY analysis_id, attribute_id
    ORDER BY submitted_at DESC,
             CASE WHEN isnan(attribute_value) THEN NULL ELSE attribute_value END DESC NULLS LAST,
             position_id DESC NULLS LAST, player_id DESC NULLS LAST,
             task_response_id DESC, match_id DESC, evaluator_id DESC) AS rn
  FROM ratings) t
WHERE rn = 1
"""

LATEST_VERDICTS_SQL = """
SELECT task_response_id, match_id, evaluator_id, player_id, label AS potential_label, labeled_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY task_response_id, match_id, evaluator_id, player_id
    ORDER BY labeled_at DESC, label ASC) AS rn
  FROM (SELECT *, lower(trim(potential_label)) AS label FROM potential_labels) x
  WHERE label IN ('average', 'highlighted', 'below_average')) t
WHERE rn = 1
"""

ATTACH_LABELS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}), latest AS ({LATEST_VERDICTS_SQL})
SELECT c.*, l.potential_label
FROM clean c LEFT JOIN latest l
  ON c.task_response_id IS NOT DISTINCT FROM l.task_response_id
 AND c.match_id IS NOT DISTINCT FROM l.match_id
 AND c.evaluator_id IS NOT DISTINCT FROM l.evaluator_id
 AND c.player_id IS NOT DISTINCT FROM l.player_id
"""

EXCLUDE_GOALKEEPERS_SQL = f"""
SELECT * FROM ({ATTACH_LABELS_SQL}) a WHERE position_id IS DISTINCT FROM 1
"""

EXCLUDE_BELOW_AVERAGE_SQL = f"""
SELECT * FROM ({EXCLUDE_GOALKEEPERS_SQL}) g WHERE potential_label IS DISTINCT FROM 'below_average'
"""

RAW_JOIN_SQL = """
SELECT r.*, p.potential_label, p.labeled_at
FROM ratings r LEFT JOIN potential_labels p
  ON r.task_response_id IS NOT DISTINCT FROM p.task_response_id
 AND r.match_id IS NOT DISTINCT FROM p.match_id
 AND r.evaluator_id IS NOT DISTINCT FROM p.evaluator_id
 AND r.player_id IS NOT DISTINCT FROM p.player_id
"""
