"""Scouting analytics over current scores and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlens.functions.columns import null_safe_on
from scoutlens.operators.stats import pairwise_correlations, pearson, rank_auc, unpivot_columns
from scoutlens.plans.assessments import CLEAN_RATINGS_SQL, LATEST_VERDICTS_SQL, current_scores, current_verdicts
from scoutlens.plans.features import attribute_columns, outfield_pivot
from scoutlens.plans.quality import one_row_per_match
from scoutlens.sources.tables import ASSESSMENT_KEY, Tables


def _scored(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("player_id").isNotNull() & F.col("attribute_value").isNotNull())


def _count(cond=None):
    return F.count(F.lit(1) if cond is None else F.when(cond, True)).cast("bigint")


def attribute_stats_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, range and players per position and attribute."""
    t = Tables(spark, data_dir)
    rows = current_scores(t.ratings).where(
        F.col("position_id").isNotNull()
        & F.col("attribute_value").isNotNull()
        & F.col("attribute_id").isin(t.catalog.known)
    )
    return rows.groupBy("position_id", "attribute_id").agg(
        _count().alias("n_scores"),
        F.avg("attribute_value").alias("mean_score"),
        F.stddev_pop("attribute_value").alias("std_pop"),
        F.min("attribute_value").alias("min_score"),
        F.max("attribute_value").alias("max_score"),
        F.count_distinct("player_id").cast("bigint").alias("n_players"),
    )


def evaluator_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, matches, analyses, players and scores per scout.

    Several exact distinct counts plan an Expand, then a map-side distinct per
    (scout, column, value) and a second partial aggregate per scout, so even a
    scout who files a large share of all rows ends as one partial row per task.
    """
    clean = current_scores(Tables(spark, data_dir).ratings)
    return clean.groupBy("evaluator_id").agg(
        F.count_distinct("task_response_id").cast("bigint").alias("n_task_responses"),
        F.count_distinct("match_id").cast("bigint").alias("n_matches"),
        F.count_distinct("analysis_id").cast("bigint").alias("n_analyses"),
        F.count_distinct("player_id").cast("bigint").alias("n_players"),
        F.count("attribute_value").cast("bigint").alias("n_scores"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def evaluator_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap between a scout's scores and other scouts' mean for the same player and attribute.

    Sums per (player, attribute, scout) and per (player, attribute) give each
    scout's peer mean without pairing rows.
    """
    rows = _scored(current_scores(Tables(spark, data_dir).ratings))
    per_e = rows.groupBy("player_id", "attribute_id", "evaluator_id").agg(
        F.sum("attribute_value").alias("s_e"), F.count(F.lit(1)).alias("n_e")
    )
    pa = Window.partitionBy("player_id", "attribute_id")
    with_totals = per_e.withColumn("s_all", F.sum("s_e").over(pa)).withColumn("n_all", F.sum("n_e").over(pa))
    peers = with_totals.where(F.col("n_all") > F.col("n_e")).withColumn(
        "peer_mean", (F.col("s_all") - F.col("s_e")) / (F.col("n_all") - F.col("n_e"))
    )
    return peers.groupBy("evaluator_id").agg(
        F.sum("n_e").cast("bigint").alias("n_compared"),
        (F.sum(F.col("s_e") - F.col("n_e") * F.col("peer_mean")) / F.sum("n_e")).alias("leniency"),
    )


def inter_rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of two scouts' analyses of the same player in the same match.

    Each analysis is packed into one row before the join, which then emits the
    pairs of analyses that the question asks about.
    """
    rows = _scored(current_scores(Tables(spark, data_dir).ratings))
    packed = rows.groupBy("match_id", "player_id", "evaluator_id", "analysis_id").agg(
        F.map_from_entries(F.collect_list(F.struct("attribute_id", "attribute_value"))).alias("scores")
    )
    a, b = packed.alias("a"), packed.alias("b")
    pairs = a.join(
        b,
        (F.col("a.match_id") == F.col("b.match_id"))
        & (F.col("a.player_id") == F.col("b.player_id"))
        & (F.col("a.evaluator_id") != F.col("b.evaluator_id"))
        & (F.col("a.analysis_id") < F.col("b.analysis_id")),
    )
    common = F.map_filter("a.scores", lambda attribute, _: F.map_contains_key("b.scores", attribute))
    gaps = F.transform(F.map_entries(common), lambda e: F.abs(e["value"] - F.col("b.scores")[e["key"]]))
    return (
        pairs.select(
            F.col("a.analysis_id").alias("analysis_a"),
            F.col("b.analysis_id").alias("analysis_b"),
            "a.match_id",
            "a.player_id",
            gaps.alias("gaps"),
        )
        .withColumn("n_common", F.size("gaps").cast("bigint"))
        .where("n_common > 0")
        .select(
            "analysis_a",
            "analysis_b",
            "match_id",
            "player_id",
            "n_common",
            F.expr("size(filter(gaps, gap -> gap = 0)) / n_common").alias("exact_share"),
            F.expr("aggregate(gaps, 0D, (sum, gap) -> sum + gap) / n_common").alias("mean_abs_diff"),
        )
    )


def player_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions each player was assessed in, and the most frequent one."""
    clean = current_scores(Tables(spark, data_dir).ratings).where(
        F.col("player_id").isNotNull() & F.col("position_id").isNotNull()
    )
    per_analysis = clean.groupBy("player_id", "analysis_id").agg(F.min("position_id").alias("pos"))
    per_pos = per_analysis.groupBy("player_id", "pos").agg(F.count(F.lit(1)).alias("c"))
    return per_pos.groupBy("player_id").agg(
        F.sum("c").cast("bigint").alias("n_analyses"),
        F.count(F.lit(1)).cast("bigint").alias("n_positions"),
        F.min_by("pos", F.struct(-F.col("c"), F.col("pos"))).alias("main_position"),
    )


def _verdict_counts(df: DataFrame) -> list:
    label = F.col("potential_label")
    return [
        _count().alias("n_verdicts"),
        _count(label == "average").alias("n_average"),
        _count(label == "highlighted").alias("n_highlighted"),
        _count(label == "below_average").alias("n_below_average"),
    ]


def _share(df: DataFrame) -> DataFrame:
    return df.withColumn("highlighted_share", F.col("n_highlighted") / F.col("n_verdicts"))


def label_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current verdicts that are highlighted, per position played."""
    t = Tables(spark, data_dir)
    positions = (
        current_scores(t.ratings)
        .where(F.col("position_id").isNotNull())
        .select(*ASSESSMENT_KEY, "position_id")
        .distinct()
        .alias("p")
    )
    latest = current_verdicts(t.verdicts).alias("v")
    joined = latest.join(positions, null_safe_on(latest, positions, ASSESSMENT_KEY)).select(
        "p.position_id", "v.potential_label"
    )
    out = joined.groupBy("position_id").agg(*_verdict_counts(joined))
    return _share(out).drop("n_average")


def label_rate_by_evaluator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict mix per scout."""
    latest = current_verdicts(Tables(spark, data_dir).verdicts)
    return _share(latest.groupBy("evaluator_id").agg(*_verdict_counts(latest)))


def verdict_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict mix per scout and calendar month of the verdict (UTC).

    Shows scouts whose standards drift over the season: a scout whose
    highlighted share climbs or falls month by month stands out against the
    others of the same months.
    """
    latest = current_verdicts(Tables(spark, data_dir).verdicts).withColumn(
        "month", F.date_trunc("month", "labeled_at")
    )
    return _share(latest.groupBy("evaluator_id", "month").agg(*_verdict_counts(latest)))


def _competition(matches: DataFrame) -> DataFrame:
    return one_row_per_match(matches).select(
        "match_id", "kickoff_at", F.lower(F.trim(F.col("competition"))).alias("competition")
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scouts, responses, players, analyses and scores per match."""
    t = Tables(spark, data_dir)
    per_match = current_scores(t.ratings).groupBy("match_id").agg(
        F.count_distinct("evaluator_id").cast("bigint").alias("n_evaluators"),
        F.count_distinct("task_response_id").cast("bigint").alias("n_task_responses"),
        F.count_distinct("player_id").cast("bigint").alias("n_players"),
        F.count_distinct("analysis_id").cast("bigint").alias("n_analyses"),
        F.count("attribute_value").cast("bigint").alias("n_scores"),
    )
    return per_match.join(_competition(t.matches), "match_id", "left").select(
        "match_id", "kickoff_at", "competition", "n_evaluators", "n_task_responses",
        "n_players", "n_analyses", "n_scores",
    )


def player_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's mean score per match in kickoff order, with the change from the previous match."""
    t = Tables(spark, data_dir)
    kickoffs = one_row_per_match(t.matches).select("match_id", "kickoff_at").where(F.col("kickoff_at").isNotNull())
    per = (
        _scored(current_scores(t.ratings))
        .join(kickoffs, "match_id")
        .groupBy("player_id", "match_id", "kickoff_at")
        .agg(_count().alias("n_scores"), F.avg("attribute_value").alias("mean_score"))
    )
    w = Window.partitionBy("player_id").orderBy("kickoff_at", "match_id")
    return per.select(
        "player_id", "match_id", "kickoff_at", "n_scores", "mean_score",
        F.row_number().over(w).cast("int").alias("match_seq"),
        (F.col("mean_score") - F.lag("mean_score").over(w)).alias("delta"),
    )


def competition_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of highlighted verdicts per competition (case and blanks ignored)."""
    t = Tables(spark, data_dir)
    joined = current_verdicts(t.verdicts).join(_competition(t.matches), "match_id")
    out = joined.groupBy("competition").agg(
        _count().alias("n_verdicts"), _count(F.col("potential_label") == "highlighted").alias("n_highlighted")
    )
    return _share(out)


def top_players_by_attribute(spark: SparkSession, data_dir: str, k: int = 10, min_scores: int = 3) -> DataFrame:
    """The ``k`` players with the highest mean current score per outfield attribute.

    The rank filter lets Spark keep a partial top-k per map task before the
    shuffle (window group limit), so a large player count never lands whole
    in the task of one attribute.
    """
    t = Tables(spark, data_dir)
    rows = _scored(current_scores(t.ratings)).where(
        F.col("position_id").isNotNull() & (F.col("position_id") != 1) & F.col("attribute_id").isin(t.catalog.outfield)
    )
    per = rows.groupBy("attribute_id", "player_id").agg(
        _count().alias("n_scores"), F.avg("attribute_value").alias("mean_score")
    ).where(F.col("n_scores") >= min_scores)
    w = Window.partitionBy("attribute_id").orderBy(F.col("mean_score").desc(), F.col("player_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("attribute_id", F.col("rank").cast("int"), "player_id", "n_scores", "mean_score")


def approx_attribute_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of current scores per catalog attribute (fixed-size sketches)."""
    t = Tables(spark, data_dir)
    rows = current_scores(t.ratings).where(
        F.col("attribute_value").isNotNull() & F.col("attribute_id").isin(t.catalog.known)
    )
    q = F.percentile_approx("attribute_value", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("attribute_id").agg(_count().alias("n_values"), q.alias("q"))
    return out.select(
        "attribute_id", "n_values",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def _labelled_cells(t: Tables) -> DataFrame:
    pivot = outfield_pivot(t)
    cols = attribute_columns(t.catalog.outfield)
    long = unpivot_columns(pivot, ["potential_label"], cols, "attribute_id", "value")
    return long.where(F.col("potential_label").isin("average", "highlighted")).withColumn(
        "label", F.when(F.col("potential_label") == "highlighted", 1).otherwise(0)
    )


def roc_auc_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outfield attributes by single-attribute ROC AUC for highlighted vs average."""
    t = Tables(spark, data_dir)
    cells = _labelled_cells(t).where(F.col("value").isNotNull())
    auc = rank_auc(cells, ["attribute_id"], "value", "label")
    # One row per catalog attribute (a few dozen), so a global ordering is bounded.
    ids = spark.createDataFrame([(i,) for i in t.catalog.outfield], "attribute_id bigint")
    full = ids.join(auc, "attribute_id", "left").select(
        "attribute_id",
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        "auc",
    )
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("attribute_id").asc())
    return full.withColumn("rank", F.row_number().over(w).cast("int"))


def attribute_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each outfield attribute with the highlighted verdict."""
    t = Tables(spark, data_dir)
    pivot = outfield_pivot(t).where(F.col("potential_label").isin("average", "highlighted"))
    label = F.when(F.col("potential_label") == "highlighted", 1.0).otherwise(0.0)
    cols = attribute_columns(t.catalog.outfield)
    aggs = []
    for c in cols:
        n, corr = pearson(F.col(f"`{c}`"), label)
        aggs += [n.alias(f"n{c}"), corr.alias(f"r{c}")]
    wide = pivot.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(int(c)).cast("bigint").alias("attribute_id"),
                        F.col(f"n{c}").cast("bigint").alias("n_rows"),
                        F.col(f"r{c}").alias("correlation"),
                    )
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.*")


def attribute_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the outfield attributes of the unscaled profile table."""
    t = Tables(spark, data_dir)
    return pairwise_correlations(
        outfield_pivot(t), attribute_columns(t.catalog.outfield), "attribute_a", "attribute_b"
    )


# ---------------------------------------------------------------- reference SQL

_CLEAN = f"WITH clean AS ({CLEAN_RATINGS_SQL}) "
_LATEST = f"latest AS ({LATEST_VERDICTS_SQL}) "

ATTRIBUTE_STATS_BY_POSITION_SQL = _CLEAN + """
SELECT position_id, attribute_id, count(*) AS n_scores, avg(attribute_value) AS mean_score,
       stddev_pop(attribute_value) AS std_pop, min(attribute_value) AS min_score,
       max(attribute_value) AS max_score, count(DISTINCT player_id) AS n_players
FROM clean
WHERE position_id IS NOT NULL AND attribute_value IS NOT NULL
  AND attribute_id IN (SELECT attribute_id FROM attributes)
GROUP BY position_id, attribute_id
"""

EVALUATOR_WORKLOAD_SQL = _CLEAN + """
SELECT evaluator_id, count(DISTINCT task_response_id) AS n_task_responses,
       count(DISTINCT match_id) AS n_matches, count(DISTINCT analysis_id) AS n_analyses,
       count(DISTINCT player_id) AS n_players, count(attribute_value) AS n_scores,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
FROM clean GROUP BY evaluator_id
"""

EVALUATOR_LENIENCY_SQL = _CLEAN + """,
r AS (SELECT * FROM clean WHERE player_id IS NOT NULL AND attribute_value IS NOT NULL),
pe AS (SELECT player_id, attribute_id, evaluator_id, sum(attribute_value) AS s, count(*) AS n
       FROM r GROUP BY ALL),
pa AS (SELECT player_id, attribute_id, sum(attribute_value) AS s, count(*) AS n FROM r GROUP BY ALL),
x AS (SELECT r.evaluator_id, r.attribute_value - (pa.s - pe.s) / (pa.n - pe.n) AS gap
      FROM r JOIN pe USING (player_id, attribute_id, evaluator_id) JOIN pa USING (player_id, attribute_id)
      WHERE pa.n > pe.n)
SELECT evaluator_id, count(*) AS n_compared, avg(gap) AS leniency FROM x GROUP BY evaluator_id
"""

INTER_RATER_AGREEMENT_SQL = _CLEAN + """,
r AS (SELECT * FROM clean WHERE player_id IS NOT NULL AND attribute_value IS NOT NULL)
SELECT a.analysis_id AS analysis_a, b.analysis_id AS analysis_b, a.match_id, a.player_id,
       count(*) AS n_common, avg(CASE WHEN a.attribute_value = b.attribute_value THEN 1.0 ELSE 0.0 END) AS exact_share,
       avg(abs(a.attribute_value - b.attribute_value)) AS mean_abs_diff
FROM r a JOIN r b ON a.match_id = b.match_id AND a.player_id = b.player_id AND a.attribute_id = b.attribute_id
 AND a.evaluator_id <> b.evaluator_id AND a.analysis_id < b.analysis_id
GROUP BY a.analysis_id, b.analysis_id, a.match_id, a.player_id
"""

PLAYER_POSITION_CHANGES_SQL = _CLEAN + """,
pa AS (SELECT player_id, analysis_id, min(position_id) AS pos FROM clean
       WHERE player_id IS NOT NULL AND position_id IS NOT NULL GROUP BY player_id, analysis_id),
pp AS (SELECT player_id, pos, count(*) AS c FROM pa GROUP BY player_id, pos)
SELECT player_id, sum(c)::BIGINT AS n_analyses, count(*) AS n_positions,
       arg_min(pos, (-c, pos)) AS main_position
FROM pp GROUP BY player_id
"""

LABEL_RATE_BY_POSITION_SQL = _CLEAN + ", " + _LATEST + """,
kp AS (SELECT DISTINCT task_response_id, match_id, evaluator_id, player_id, position_id
       FROM clean WHERE position_id IS NOT NULL)
SELECT kp.position_id, count(*) AS n_verdicts,
       count(*) FILTER (WHERE potential_label = 'highlighted') AS n_highlighted,
       count(*) FILTER (WHERE potential_label = 'below_average') AS n_below_average,
       count(*) FILTER (WHERE potential_label = 'highlighted') / count(*) AS highlighted_share
FROM latest l JOIN kp ON l.task_response_id IS NOT DISTINCT FROM kp.task_response_id
 AND l.match_id IS NOT DISTINCT FROM kp.match_id AND l.evaluator_id IS NOT DISTINCT FROM kp.evaluator_id
 AND l.player_id IS NOT DISTINCT FROM kp.player_id
GROUP BY kp.position_id
"""

LABEL_RATE_BY_EVALUATOR_SQL = "WITH " + _LATEST + """
SELECT evaluator_id, count(*) AS n_verdicts,
       count(*) FILTER (WHERE potential_label = 'average') AS n_average,
       count(*) FILTER (WHERE potential_label = 'highlighted') AS n_highlighted,
       count(*) FILTER (WHERE potential_label = 'below_average') AS n_below_average,
       count(*) FILTER (WHERE potential_label = 'highlighted') / count(*) AS highlighted_share
FROM latest GROUP BY evaluator_id
"""

MATCH_COVERAGE_SQL = _CLEAN + """,
m AS (SELECT DISTINCT match_id, kickoff_at, lower(trim(competition)) AS competition FROM matches)
SELECT c.match_id, m.kickoff_at, m.competition, count(DISTINCT evaluator_id) AS n_evaluators,
       count(DISTINCT task_response_id) AS n_task_responses, count(DISTINCT player_id) AS n_players,
       count(DISTINCT analysis_id) AS n_analyses, count(attribute_value) AS n_scores
FROM clean c LEFT JOIN m USING (match_id)
GROUP BY c.match_id, m.kickoff_at, m.competition
"""

PLAYER_RATING_TREND_SQL = _CLEAN + """,
m AS (SELECT DISTINCT match_id, kickoff_at FROM matches WHERE kickoff_at IS NOT NULL),
per AS (SELECT player_id, match_id, m.kickoff_at, count(*) AS n_scores, avg(attribute_value) AS mean_score
        FROM clean JOIN m USING (match_id)
        WHERE player_id IS NOT NULL AND attribute_value IS NOT NULL GROUP BY ALL)
SELECT player_id, match_id, kickoff_at, n_scores, mean_score,
       CAST(row_number() OVER w AS INTEGER) AS match_seq, mean_score - lag(mean_score) OVER w AS delta
FROM per WINDOW w AS (PARTITION BY player_id ORDER BY kickoff_at, match_id)
"""

COMPETITION_LABEL_SUMMARY_SQL = "WITH " + _LATEST + """,
m AS (SELECT DISTINCT match_id, lower(trim(competition)) AS competition FROM matches)
SELECT competition, count(*) AS n_verdicts,
       count(*) FILTER (WHERE potential_label = 'highlighted') AS n_highlighted,
       count(*) FILTER (WHERE potential_label = 'highlighted') / count(*) AS highlighted_share
FROM latest JOIN m USING (match_id) GROUP BY competition
"""

VERDICT_MIX_BY_MONTH_SQL = "WITH " + _LATEST + """
SELECT evaluator_id, CAST(date_trunc('month', labeled_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS month,
       count(*) AS n_verdicts,
       count(*) FILTER (WHERE potential_label = 'average') AS n_average,
       count(*) FILTER (WHERE potential_label = 'highlighted') AS n_highlighted,
       count(*) FILTER (WHERE potential_label = 'below_average') AS n_below_average,
       count(*) FILTER (WHERE potential_label = 'highlighted') / count(*) AS highlighted_share
FROM latest GROUP BY ALL
"""

TOP_PLAYERS_BY_ATTRIBUTE_SQL = _CLEAN + """,
per AS (SELECT attribute_id, player_id, count(*) AS n_scores, avg(attribute_value) AS mean_score
        FROM clean
        WHERE player_id IS NOT NULL AND attribute_value IS NOT NULL AND position_id IS NOT NULL
          AND position_id <> 1 AND attribute_id IN (SELECT attribute_id FROM attributes WHERE rated_for_outfield)
        GROUP BY attribute_id, player_id HAVING count(*) >= 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY attribute_id ORDER BY mean_score DESC, player_id) AS rank FROM per)
SELECT attribute_id, CAST(rank AS INTEGER) AS rank, player_id, n_scores, mean_score FROM ranked WHERE rank <= 10
"""
