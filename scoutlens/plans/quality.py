"""Data-quality jobs: rule checks, repeats, conflicts and gaps in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.functions.columns import SCORE_GRID, null_safe_on, valid_label
from scoutlens.plans.assessments import (
    CLEAN_RATINGS_SQL,
    LATEST_VERDICTS_SQL,
    current_scores,
    current_verdicts,
)
from scoutlens.sources.tables import ASSESSMENT_KEY, AttributeCatalog, Tables

# Rules in the order they are checked; a row is flagged with the first it breaks.
RULES = [
    "null_player",
    "null_position",
    "bad_position",
    "unknown_attribute",
    "attribute_not_for_position",
    "null_value",
    "nan_value",
    "off_grid_value",
]


def rating_violation(catalog: AttributeCatalog) -> Column:
    """The first rule a ratings row breaks, or NULL when it breaks none.

    The catalogs are a few dozen ids held on the driver, so every check is a
    plain expression in the scan's stage: no join and no shuffle.
    """
    v = F.col("attribute_value")
    pos = F.col("position_id")
    attr = F.col("attribute_id")
    return (
        F.when(F.col("player_id").isNull(), "null_player")
        .when(pos.isNull(), "null_position")
        .when(~pos.isin(catalog.positions), "bad_position")
        .when(~attr.isin(catalog.known), "unknown_attribute")
        .when(~catalog.expected_for("position_id"), "attribute_not_for_position")
        .when(v.isNull(), "null_value")
        .when(F.isnan(v), "nan_value")
        .when(~v.isin(SCORE_GRID), "off_grid_value")
    )


def flag_ratings(ratings: DataFrame, catalog: AttributeCatalog) -> DataFrame:
    return ratings.withColumn("reason", rating_violation(catalog))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored ratings row that breaks a rule, with the first rule it breaks."""
    t = Tables(spark, data_dir)
    return flag_ratings(t.ratings, t.catalog).where(F.col("reason").isNotNull())


def drop_duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings with exact repeats removed (NULL = NULL, NaN = NaN)."""
    return Tables(spark, data_dir).ratings.dropDuplicates()


def duplicate_verdict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment keys with two or more verdict rows, and their distinct valid labels."""
    verdicts = Tables(spark, data_dir).verdicts
    grouped = verdicts.groupBy(*ASSESSMENT_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_set(valid_label(F.col("potential_label")))).alias("labels"),
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        *ASSESSMENT_KEY, "n_rows", F.size("labels").cast("bigint").alias("n_labels"), "labels"
    )


def orphan_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest verdicts whose assessment key has no stored score at all."""
    t = Tables(spark, data_dir)
    latest = current_verdicts(t.verdicts).alias("v")
    keys = t.ratings.select(*ASSESSMENT_KEY).alias("r")
    return latest.join(keys, null_safe_on(latest, keys, ASSESSMENT_KEY), "left_anti")


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment keys with current scores but no current verdict."""
    t = Tables(spark, data_dir)
    per_key = (
        current_scores(t.ratings)
        .groupBy(*ASSESSMENT_KEY)
        .agg(
            F.count_distinct("analysis_id").cast("bigint").alias("n_analyses"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
        .alias("k")
    )
    latest = current_verdicts(t.verdicts).select(*ASSESSMENT_KEY).alias("v")
    return per_key.join(latest, null_safe_on(per_key, latest, ASSESSMENT_KEY), "left_anti")


def incomplete_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyses whose current scores miss expected attributes or carry unexpected ones."""
    t = Tables(spark, data_dir)
    cat = t.catalog
    sets = {"goalkeeper": cat.goalkeeper, "outfield": cat.outfield}
    known = {name: F.col("attribute_id").isin(ids) for name, ids in sets.items()}
    per = current_scores(t.ratings).groupBy("analysis_id").agg(
        F.min("position_id").alias("position_id"),
        *[F.count_if(is_in & F.col("attribute_value").isNotNull()).alias(f"present_{x}") for x, is_in in known.items()],
        *[F.count_if(~is_in).alias(f"unexpected_{x}") for x, is_in in known.items()],
    )

    def by_position(goalkeeper, outfield):
        return F.when(F.col("position_id") == 1, goalkeeper).otherwise(outfield).cast("bigint")

    out = per.where("position_id is not null").select(
        "analysis_id",
        "position_id",
        by_position(F.lit(len(cat.goalkeeper)), F.lit(len(cat.outfield))).alias("n_expected"),
        by_position(F.col("present_goalkeeper"), F.col("present_outfield")).alias("n_present"),
        by_position(F.col("unexpected_goalkeeper"), F.col("unexpected_outfield")).alias("n_unexpected"),
    )
    counted = out.withColumn("n_missing", F.col("n_expected") - F.col("n_present"))
    return counted.where("n_missing > 0 or n_unexpected > 0").select(
        "analysis_id", "position_id", "n_expected", "n_present", "n_missing", "n_unexpected"
    )


def one_row_per_match(matches: DataFrame) -> DataFrame:
    """Matches with repeated rows collapsed (repeats are identical copies)."""
    return matches.dropDuplicates(["match_id"])


def late_ratings(spark: SparkSession, data_dir: str, max_hours: float = 168.0) -> DataFrame:
    """Analyses whose scores were first entered more than ``max_hours`` after kickoff."""
    t = Tables(spark, data_dir)
    first = t.ratings.groupBy("analysis_id").agg(
        F.min("match_id").alias("match_id"),
        F.min("evaluator_id").alias("evaluator_id"),
        F.min("submitted_at").alias("first_submitted_at"),
    )
    kickoffs = one_row_per_match(t.matches).select("match_id", "kickoff_at").where(
        F.col("kickoff_at").isNotNull()
    )
    joined = first.join(kickoffs, "match_id")
    delay = (F.unix_micros("first_submitted_at") - F.unix_micros("kickoff_at")) / F.lit(3_600_000_000.0)
    return joined.select(
        "analysis_id", "match_id", "evaluator_id", "kickoff_at", "first_submitted_at",
        delay.alias("delay_hours"),
    ).where(F.col("delay_hours") > max_hours)


# ---------------------------------------------------------------- reference SQL

VALIDATE_RATINGS_SQL = """
SELECT * FROM (
SELECT r.*, CASE
  WHEN r.player_id IS NULL THEN 'null_player'
  WHEN r.position_id IS NULL THEN 'null_position'
  WHEN r.position_id NOT IN (SELECT position_id FROM positions) THEN 'bad_position'
  WHEN r.attribute_id NOT IN (SELECT attribute_id FROM attributes) THEN 'unknown_attribute'
  WHEN (r.position_id = 1 AND NOT (SELECT rated_for_goalkeeper FROM attributes a WHERE a.attribute_id = r.attribute_id))
    OR (r.position_id <> 1 AND NOT (SELECT rated_for_outfield FROM attributes a WHERE a.attribute_id = r.attribute_id))
    THEN 'attribute_not_for_position'
  WHEN r.attribute_value IS NULL THEN 'null_value'
  WHEN isnan(r.attribute_value) THEN 'nan_value'
  WHEN r.attribute_value NOT IN (1, 12, 23, 34, 45, 56, 67, 78, 89, 100) THEN 'off_grid_value'
END AS reason
FROM ratings r) f
WHERE reason IS NOT NULL
"""

DROP_DUPLICATE_RATINGS_SQL = "SELECT DISTINCT * FROM ratings"

DUPLICATE_VERDICT_KEYS_SQL = """
SELECT task_response_id, match_id, evaluator_id, player_id, count(*) AS n_rows,
       CAST(COALESCE(len(list_distinct(list(lbl) FILTER (WHERE lbl IS NOT NULL))), 0) AS BIGINT) AS n_labels,
       COALESCE(list_sort(list_distinct(list(lbl) FILTER (WHERE lbl IS NOT NULL))), []::VARCHAR[]) AS labels
FROM (SELECT *, CASE WHEN lower(trim(potential_label)) IN ('average', 'highlighted', 'below_average')
                     THEN lower(trim(potential_label)) END AS lbl FROM potential_labels) v
GROUP BY task_response_id, match_id, evaluator_id, player_id
HAVING count(*) >= 2
"""

ORPHAN_VERDICTS_SQL = f"""
WITH latest AS ({LATEST_VERDICTS_SQL})
SELECT * FROM latest l WHERE NOT EXISTS (
  SELECT 1 FROM ratings r
  WHERE r.task_response_id IS NOT DISTINCT FROM l.task_response_id
    AND r.match_id IS NOT DISTINCT FROM l.match_id
    AND r.evaluator_id IS NOT DISTINCT FROM l.evaluator_id
    AND r.player_id IS NOT DISTINCT FROM l.player_id)
"""

UNMATCHED_RATINGS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}), latest AS ({LATEST_VERDICTS_SQL})
SELECT task_response_id, match_id, evaluator_id, player_id,
       count(DISTINCT analysis_id) AS n_analyses, count(*) AS n_rows
FROM clean c
WHERE NOT EXISTS (
  SELECT 1 FROM latest l
  WHERE c.task_response_id IS NOT DISTINCT FROM l.task_response_id
    AND c.match_id IS NOT DISTINCT FROM l.match_id
    AND c.evaluator_id IS NOT DISTINCT FROM l.evaluator_id
    AND c.player_id IS NOT DISTINCT FROM l.player_id)
GROUP BY task_response_id, match_id, evaluator_id, player_id
"""

INCOMPLETE_ASSESSMENTS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
pos AS (SELECT analysis_id, min(position_id) AS p FROM clean GROUP BY analysis_id HAVING min(position_id) IS NOT NULL),
rows AS (
  SELECT c.analysis_id, pos.p, c.attribute_value,
         COALESCE(CASE WHEN pos.p = 1 THEN a.rated_for_goalkeeper ELSE a.rated_for_outfield END, false) AS expected
  FROM clean c JOIN pos USING (analysis_id) LEFT JOIN attributes a ON a.attribute_id = c.attribute_id),
per AS (
  SELECT analysis_id, p AS position_id,
         (SELECT count(*) FROM attributes WHERE CASE WHEN p = 1 THEN rated_for_goalkeeper ELSE rated_for_outfield END) AS n_expected,
         count(*) FILTER (WHERE expected AND attribute_value IS NOT NULL) AS n_present,
         count(*) FILTER (WHERE NOT expected) AS n_unexpected
  FROM rows GROUP BY analysis_id, p)
SELECT analysis_id, position_id, n_expected, n_present, n_expected - n_present AS n_missing, n_unexpected
FROM per WHERE n_expected - n_present > 0 OR n_unexpected > 0
"""

LATE_RATINGS_SQL = """
WITH first AS (
  SELECT analysis_id, min(match_id) AS match_id, min(evaluator_id) AS evaluator_id,
         min(submitted_at) AS first_submitted_at
  FROM ratings GROUP BY analysis_id),
m AS (SELECT DISTINCT match_id, kickoff_at FROM matches WHERE kickoff_at IS NOT NULL)
SELECT f.analysis_id, f.match_id, f.evaluator_id, m.kickoff_at, f.first_submitted_at,
       (epoch_us(f.first_submitted_at) - epoch_us(m.kickoff_at)) / 3600000000.0 AS delay_hours
FROM first f JOIN m USING (match_id)
WHERE (epoch_us(f.first_submitted_at) - epoch_us(m.kickoff_at)) / 3600000000.0 > 168
"""
