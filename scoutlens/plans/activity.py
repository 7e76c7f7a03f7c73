"""Who was watched and when: scouts' working sessions, players seen over time, and players' teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlens.plans.quality import one_row_per_match
from scoutlens.session import scratch_path
from scoutlens.sources.tables import Tables

PAUSE_MINUTES = 30
SKETCH_SIZE = 14  # a standard error of 0.8%, at most 16 KB a month


def sessions(ratings: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Runs of each scout's scores without a longer pause than ``pause_minutes`` between two of them.

    Scores are first gathered per scout and slot of the clock as long as the
    pause. A slot can't hold a break, so sessions are runs of slots; a scout has
    no more of these than the calendar, however many scores.
    """
    pause = pause_minutes * 60_000_000
    slot = F.floor(F.unix_micros("submitted_at") / pause)
    gathered = ratings.distinct().groupBy("evaluator_id", slot.alias("slot"), "analysis_id").agg(
        F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"), F.count("*").alias("n")
    )
    slots = gathered.groupBy("evaluator_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("evaluator_id").orderBy("slot")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("opens", F.when(F.coalesce(since > pause, F.lit(True)), F.col("first")))
    slots = slots.select("evaluator_id", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    return (
        gathered.join(slots, ["evaluator_id", "slot"])
        .groupBy("evaluator_id", "session_start", "analysis_id")
        .agg(F.max("last").alias("last"), F.sum("n").alias("n"))
        .groupBy("evaluator_id", "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("n").alias("n_scores"), F.count("*").alias("n_analyses"))
        .withColumn("minutes", (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000.0))
    )


def scouting_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Working sessions of each scout, exact repeats left out."""
    return sessions(Tables(spark, data_dir).ratings, pause_minutes)


def month_summaries(ratings: DataFrame) -> DataFrame:
    """month and ``players``, a sketch of the players assessed in it."""
    seen = ratings.where("player_id is not null").select(F.trunc("submitted_at", "month").alias("month"), "player_id")
    return seen.groupBy("month").agg(F.hll_sketch_agg("player_id", F.lit(SKETCH_SIZE)).alias("players"))


def players_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated players between every two months, from the months' sketches alone."""
    months = summaries.select("month")
    periods = months.select(F.col("month").alias("from_month")).join(
        months.select(F.col("month").alias("to_month")), F.col("from_month") <= F.col("to_month")
    )
    within = periods.join(summaries, F.col("month").between(F.col("from_month"), F.col("to_month")))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players")
    return within.groupBy("from_month", "to_month").agg(estimate)


def distinct_players_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one summary per month to ``out_dir`` (by default a new folder); answer all periods from them."""
    out_dir = out_dir or scratch_path(spark, "players-by-month")
    month_summaries(Tables(spark, data_dir).ratings).write.parquet(out_dir)
    return players_by_period(spark.read.parquet(out_dir))


def player_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team each player most likely belongs to.

    A response covers players of one of a match's two teams. It is taken for the
    team that its players were seen with in more matches, and a player for the
    team of most of their responses.
    """
    t = Tables(spark, data_dir)
    teams = one_row_per_match(t.matches).select("match_id", "home_team", "away_team")
    seen = t.ratings.where("player_id is not null").select("task_response_id", "match_id", "player_id").distinct()
    seen = seen.join(teams, "match_id")
    sides = seen.select("player_id", "match_id", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    support = sides.distinct().groupBy("player_id", "team").agg(F.count("*").alias("matches"))
    home, away = (support.select("player_id", F.col("team").alias(f"{s}_team"), F.col("matches").alias(s)) for s in ("home", "away"))
    known = seen.join(home, ["player_id", "home_team"]).join(away, ["player_id", "away_team"])
    response = ["task_response_id", "match_id"]
    sums = known.groupBy(*response, "home_team", "away_team").agg(F.sum("home").alias("home"), F.sum("away").alias("away"))
    team = F.when(F.col("home") > F.col("away"), F.col("home_team")).when(F.col("away") > F.col("home"), F.col("away_team"))
    counts = seen.join(sums.select(*response, team.alias("team")), response).groupBy("player_id", "team").agg(F.count("*").alias("n"))
    # A player has few teams; the best one is the smallest struct of (fewest others first, name).
    best = F.min(F.when(F.col("team").isNotNull(), F.struct((-F.col("n")).alias("order"), "team")))
    return counts.groupBy("player_id").agg(best.alias("best"), F.sum("n").alias("n_responses")).select(
        "player_id", "best.team", "n_responses", F.coalesce(-F.col("best.order"), F.lit(0)).alias("n_team_responses")
    )


# ---------------------------------------------------------------- reference SQL

SCOUTING_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings),
b AS (SELECT *, CASE WHEN submitted_at - lag(submitted_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM d WINDOW w AS (PARTITION BY evaluator_id ORDER BY submitted_at)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY evaluator_id ORDER BY submitted_at RANGE UNBOUNDED PRECEDING) AS session FROM b)
SELECT evaluator_id, min(submitted_at) AS session_start, max(submitted_at) AS session_end, count(*) AS n_scores,
       count(DISTINCT analysis_id) AS n_analyses, epoch_us(max(submitted_at) - min(submitted_at)) / 60000000.0 AS minutes
FROM s GROUP BY evaluator_id, session
"""

PLAYER_TEAMS_SQL = """
WITH m AS (SELECT DISTINCT match_id, home_team, away_team FROM matches),
seen AS (SELECT DISTINCT task_response_id, match_id, player_id, home_team, away_team
         FROM ratings JOIN m USING (match_id) WHERE player_id IS NOT NULL),
support AS (SELECT player_id, team, count(DISTINCT match_id) AS n
            FROM (SELECT player_id, match_id, unnest([home_team, away_team]) AS team FROM seen) GROUP BY ALL),
response AS (SELECT task_response_id, match_id, home_team, away_team, sum(h.n) AS home, sum(a.n) AS away
             FROM seen s JOIN support h ON h.player_id = s.player_id AND h.team = home_team
             JOIN support a ON a.player_id = s.player_id AND a.team = away_team GROUP BY ALL),
own AS (SELECT player_id, CASE WHEN home > away THEN r.home_team WHEN away > home THEN r.away_team END AS team, count(*) AS n
        FROM seen JOIN response r USING (task_response_id, match_id) GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY player_id) AS total,
                  row_number() OVER (PARTITION BY player_id ORDER BY team IS NULL, n DESC, team) AS rank FROM own)
SELECT player_id, team, CAST(total AS BIGINT) AS n_responses, CASE WHEN team IS NULL THEN 0 ELSE n END AS n_team_responses
FROM ranked WHERE rank = 1
"""
