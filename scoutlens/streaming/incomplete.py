"""Alerts for analyses that still lack scores some days after their first one.

Each batch of scores is stored by day, with the time span of each analysis in a
small log beside it. From this log follows which analyses fell due since the last
batch, and which due ones got a score that had been submitted in time but arrived
late. Only these are judged, from the days that they span, so a batch's work
follows what is new and not what has landed before.

The alert log keeps one row per judged analysis and batch, also if nothing is
missing, so a late score can withdraw or change an alert. The current alerts are
those of the latest batch that judged an analysis. A batch that runs again after a
stop rewrites its own folders from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.plans.assessments import CLEAN_RATINGS_SQL, current_scores
from scoutlens.session import scratch_path
from scoutlens.sources.tables import RATING_COLUMNS, SCHEMAS, AttributeCatalog, Tables
from scoutlens.streaming.jobs import latest_rows, read_batches, run_available, table_stream, write_batch

DUE_HOURS = 168
SPANS = "analysis_id long, first_at timestamp, last_at timestamp"
ALERTS = "analysis_id long, position_id long, due_at timestamp, n_missing long, missing_attributes array<long>"


def missing_when_due(scores: DataFrame, due: DataFrame, catalog: AttributeCatalog) -> DataFrame:
    """For each analysis of ``due`` (analysis_id, due_at), the expected attributes without a usable score by then."""
    in_time = scores.join(due, "analysis_id").where("submitted_at <= due_at").select(RATING_COLUMNS)
    scored = F.collect_set(F.when(F.col("attribute_value").isNotNull(), F.col("attribute_id")))
    judged = current_scores(in_time).groupBy("analysis_id").agg(F.min("position_id").alias("position_id"), scored.alias("scored"))

    def ids(of: list[int]):
        return F.array(*[F.lit(i) for i in of]).cast("array<long>")

    expected = F.when(F.col("position_id") == 1, ids(catalog.goalkeeper)).when(
        F.col("position_id").isNotNull(), ids(catalog.outfield)
    )
    missing = F.array_sort(F.array_except(F.coalesce(expected, ids([])), "scored"))
    return judged.join(due, "analysis_id").withColumn("missing_attributes", missing).select(
        "analysis_id", "position_id", "due_at", F.size("missing_attributes").cast("long").alias("n_missing"), "missing_attributes"
    )


def run_incomplete_alerts(spark: SparkSession, data_dir: str, work: str, due_hours: int = DUE_HOURS) -> DataFrame:
    """Judge all scores available now; returns the current alerts."""
    catalog = Tables(spark, data_dir).catalog
    spans_schema, alerts_schema = (spark.createDataFrame([], s).schema for s in (SPANS, ALERTS))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.where("analysis_id is not null and submitted_at is not null")
        by_day = rows.withColumn("day", F.to_date("submitted_at")).write.mode("overwrite").partitionBy("day")
        by_day.parquet(f"{work}/scores/batch_id={batch_id}")
        at = F.col("submitted_at")
        write_batch(rows.groupBy("analysis_id").agg(F.min(at).alias("first_at"), F.max(at).alias("last_at")), f"{work}/spans", batch_id)

        spans = read_batches(spark, f"{work}/spans", spans_schema).where(F.col("batch_id") <= batch_id)
        new = F.col("batch_id") == batch_id
        last = F.unix_micros("last_at")
        clock = spans.agg(F.max(last).alias("now"), F.max(F.when(~new, last)).alias("before")).first()
        due_at = F.min("first_at") + F.make_dt_interval(hours=F.lit(due_hours))
        times = spans.groupBy("analysis_id").agg(
            F.min("first_at").alias("first_at"), due_at.alias("due_at"), F.min(F.when(new, F.col("first_at"))).alias("new_at")
        )
        falls_due = F.unix_micros("due_at") > F.lit(clock.before).cast("long")
        due = times.where(F.unix_micros("due_at") <= F.lit(clock.now).cast("long")).where(falls_due | F.expr("new_at <= due_at"))
        write_batch(due.select("analysis_id", "first_at", "due_at"), f"{work}/due", batch_id)

        due = spark.read.parquet(f"{work}/due/batch_id={batch_id}")
        days = due.agg(F.min(F.to_date("first_at")).alias("first"), F.max(F.to_date("due_at")).alias("last")).first()
        if days.first is None:
            return write_batch(spark.createDataFrame([], alerts_schema), f"{work}/alerts", batch_id)
        stored = read_batches(spark, f"{work}/scores", SCHEMAS["ratings"]).where(F.col("batch_id") <= batch_id)
        needed = stored.where(F.col("day").between(F.lit(days.first), F.lit(days.last)))
        write_batch(missing_when_due(needed, due.select("analysis_id", "due_at"), catalog), f"{work}/alerts", batch_id)

    run_available(table_stream(spark, data_dir, "ratings"), f"{work}/checkpoint", on_batch)
    return latest_rows(spark, f"{work}/alerts", alerts_schema, ["analysis_id"]).where("n_missing > 0")


def stream_incomplete_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyses that lacked expected scores seven days after their first one."""
    return run_incomplete_alerts(spark, data_dir, scratch_path(spark, "stream-incomplete"))


INCOMPLETE_ALERTS_SQL = f"""
WITH due AS (
  SELECT analysis_id, min(submitted_at) + INTERVAL 168 HOUR AS due_at FROM ratings GROUP BY analysis_id),
in_time AS (SELECT r.* FROM ratings r JOIN due d USING (analysis_id) WHERE r.submitted_at <= d.due_at),
clean AS ({CLEAN_RATINGS_SQL.replace("FROM ratings", "FROM in_time")}),
positioned AS (SELECT analysis_id, min(position_id) AS position_id FROM clean GROUP BY analysis_id),
missing AS (
  SELECT p.analysis_id, p.position_id, a.attribute_id
  FROM positioned p JOIN attributes a
    ON CASE WHEN p.position_id = 1 THEN a.rated_for_goalkeeper WHEN p.position_id IS NOT NULL THEN a.rated_for_outfield END
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.analysis_id = p.analysis_id
                    AND c.attribute_id = a.attribute_id AND c.attribute_value IS NOT NULL))
SELECT m.analysis_id, m.position_id, d.due_at, count(*) AS n_missing, list(m.attribute_id ORDER BY m.attribute_id) AS missing_attributes
FROM missing m JOIN due d USING (analysis_id)
WHERE d.due_at <= (SELECT max(submitted_at) FROM ratings)
GROUP BY m.analysis_id, m.position_id, d.due_at
"""
