"""Structured Streaming versions of the incremental jobs.

Every job reads its table as a file stream, keeps its progress (source offsets
and any aggregation state) in a checkpoint folder, and writes each micro-batch
under ``batch_id=N`` of its output table with overwrite semantics. A restart
from the same folders replays at most the unfinished batch and rewrites the
same files, so nothing is lost or counted twice.

What has landed is taken in a few batches, however many files it came in.
Counts, maxima and current rows per key are gathered per batch and merged when
the table is read, so no key is held in state; only the watermarked counts are a
stateful aggregation. The public functions run a job to the end of the available
input (``availableNow``) in a fresh work folder and return the resulting table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoutlens.functions.columns import VERDICT_CLASSES, valid_label
from scoutlens.operators.dedupe import keep_best_per_key
from scoutlens.plans.incremental import affected_players, profile_table, recompute_players
from scoutlens.plans.quality import flag_ratings, one_row_per_match
from scoutlens.session import scratch_path
from scoutlens.sources import exports as X
from scoutlens.sources.tables import ASSESSMENT_KEY, SCHEMAS, Tables

# ---------------------------------------------------------------- helpers


#: Batches that the files present at the start are dealt over, at most.
BATCHES = 4


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files ``<data_dir>/<name>*.parquet`` as a stream, with the table's schema."""
    path = f"{data_dir.rstrip('/')}/{name}*.parquet"
    if max_files_per_trigger is None:
        try:
            files = len(spark.read.schema(SCHEMAS[name]).option("basePath", data_dir).parquet(path).inputFiles())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            files = 0  # none has landed yet
        max_files_per_trigger = max(1, math.ceil(files / BATCHES))
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("basePath", data_dir)
        .parquet(path)
    )


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; rerunning the batch rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All written batches (with their batch_id), or an empty table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def latest_rows(spark: SparkSession, root: str, schema, keys: list[str]) -> DataFrame:
    """Current table of an upsert log: the row of the latest batch per key."""
    log = read_batches(spark, root, schema)
    cols = [f.name for f in schema.fields]
    return keep_best_per_key(log, keys, [F.col("batch_id")]).select(*cols)


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Run a foreachBatch query over everything available now, then stop."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---------------------------------------------------------------- jobs


HOURLY_SCHEMA = "evaluator_id long, window_start timestamp, analysis_id long, n_rows long"


def run_scout_hourly_counts(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Rows and distinct analyses per scout and submission hour; late rows still count.

    Each batch adds its rows per (scout, hour, analysis) to a log, and the counts
    are sums over the log. No hour is ever closed, yet nothing is held in state.
    """
    hour = F.date_trunc("hour", "submitted_at").alias("window_start")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("evaluator_id", hour, "analysis_id").agg(F.count("*").alias("n_rows"))
        write_batch(counts, f"{work}/counts", batch_id)

    run_available(table_stream(spark, data_dir, "ratings"), f"{work}/checkpoint", on_batch)
    per_analysis = read_batches(spark, f"{work}/counts", _schema(spark, HOURLY_SCHEMA)).groupBy(
        "evaluator_id", "window_start", "analysis_id"
    ).agg(F.sum("n_rows").alias("n_rows"))
    return per_analysis.groupBy("evaluator_id", "window_start").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_analyses")
    )


def run_watermarked_window_counts(
    spark: SparkSession, data_dir: str, work: str, watermark: str = "2 hours"
) -> DataFrame:
    """Hourly score counts per scout; rows later than the watermark are dropped.

    Append mode: each hour is written once, after the watermark passes it, and
    its state is then released, so state stays bounded by the watermark. Hours
    that the watermark hasn't passed when the input ends, the last two or three,
    are not in the result; a later run over new input writes them.
    """
    ratings = table_stream(spark, data_dir, "ratings").withWatermark("submitted_at", watermark)
    counts = ratings.groupBy("evaluator_id", F.window("submitted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    out = counts.select(
        "evaluator_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows"
    )
    run_available(out, f"{work}/checkpoint", lambda df, i: write_batch(df, f"{work}/counts", i))
    schema = _schema(spark, "evaluator_id long, window_start timestamp, window_end timestamp, n_rows long")
    return read_batches(spark, f"{work}/counts", schema).drop("batch_id")


def run_validate_ratings(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Flag each streamed score; flagged rows go to the quarantine, valid rows to the clean table."""
    catalog = Tables(spark, data_dir).catalog
    ratings = table_stream(spark, data_dir, "ratings")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        flagged = flag_ratings(df, catalog)  # cheaper to read and flag twice than to keep in between
        write_batch(flagged.where(F.col("reason").isNotNull()), f"{work}/quarantine", batch_id)
        write_batch(flagged.where(F.col("reason").isNull()).drop("reason"), f"{work}/clean", batch_id)

    run_available(ratings, f"{work}/checkpoint", on_batch)
    schema = StructType(SCHEMAS["ratings"].fields[:]).add("reason", "string")
    return read_batches(spark, f"{work}/quarantine", schema).drop("batch_id")


LATE_SCHEMA = "analysis_id long, match_id long, n_late_rows long, max_delay_hours double"


def run_late_rating_alerts(spark: SparkSession, data_dir: str, work: str, max_hours: float = 168.0) -> DataFrame:
    """One alert per analysis with a score entered more than ``max_hours`` after kickoff.

    A stream-static join with the match table (one row per match), then a count
    and maximum per analysis and batch, merged over all batches.
    """
    t = Tables(spark, data_dir)
    kickoffs = one_row_per_match(t.matches).select("match_id", "kickoff_at").where(F.col("kickoff_at").isNotNull())
    ratings = table_stream(spark, data_dir, "ratings")
    delay = (F.unix_micros("submitted_at") - F.unix_micros("kickoff_at")) / F.lit(3_600_000_000.0)
    late = ratings.join(kickoffs, "match_id").withColumn("delay_hours", delay).where(F.col("delay_hours") > max_hours)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        alerts = df.groupBy("analysis_id").agg(
            F.min("match_id").alias("match_id"),
            F.count(F.lit(1)).alias("n_late_rows"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
        write_batch(alerts, f"{work}/alerts", batch_id)

    run_available(late, f"{work}/checkpoint", on_batch)
    return read_batches(spark, f"{work}/alerts", _schema(spark, LATE_SCHEMA)).groupBy("analysis_id").agg(
        F.min("match_id").alias("match_id"),
        F.sum("n_late_rows").alias("n_late_rows"),
        F.max("max_delay_hours").alias("max_delay_hours"),
    )


VERDICT_SCHEMA = (
    "task_response_id long, match_id long, evaluator_id long, player_id long, potential_label string, labeled_at timestamp"
)


def run_latest_verdicts(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Merge streamed verdicts by assessment key: a later labeled_at replaces an earlier one.

    The running maximum per key is associative, so the final table does not
    depend on the order in which verdicts arrive.
    """

    def latest(verdicts: DataFrame) -> DataFrame:
        label = valid_label(F.col("potential_label"))
        order = F.array_position(F.array(*[F.lit(c) for c in sorted(VERDICT_CLASSES)]), label)
        return (
            verdicts.where(label.isNotNull())
            .groupBy(*ASSESSMENT_KEY)
            .agg(F.max(F.struct(F.col("labeled_at").alias("t"), (-order).alias("o"), label.alias("l"))).alias("b"))
            .select(*ASSESSMENT_KEY, F.col("b.l").alias("potential_label"), F.col("b.t").alias("labeled_at"))
        )

    verdicts = table_stream(spark, data_dir, "potential_labels")
    run_available(verdicts, f"{work}/checkpoint", lambda df, i: write_batch(latest(df), f"{work}/verdicts", i))
    return latest(read_batches(spark, f"{work}/verdicts", _schema(spark, VERDICT_SCHEMA)))


def run_ingest_exports(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Parse landed export lines batch by batch into typed scores and a quarantine.

    Headers are kept beside the tables, so lines may land in a later batch than
    their file's first one. The file source records which files were read, and a
    line that lands again in another file counts once.
    """
    lines = table_stream(spark, data_dir, "export_lines")
    header_schema = _schema(spark, "file_name string, header string")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(X.file_headers(df), f"{work}/headers", batch_id)
        headers = read_batches(spark, f"{work}/headers", header_schema).dropDuplicates(["file_name"]).drop("batch_id")
        scores = df.where(F.col("file_name").contains(f"{X.SCORE_KIND}_"))
        classified = X.classify(X.prepared_lines(scores, headers)).persist()
        write_batch(X.typed_ratings(classified), f"{work}/ratings", batch_id)
        write_batch(X.rejected_lines(classified), f"{work}/quarantine", batch_id)
        classified.unpersist()

    run_available(lines, f"{work}/checkpoint", on_batch)
    schema = _schema(
        spark,
        "file_name string, line_no long, task_response_id long, match_id long, evaluator_id long, "
        "player_id long, position_id long, analysis_id long, attribute_id long, attribute_value double",
    )
    return latest_rows(spark, f"{work}/ratings", schema, ["file_name", "line_no"])


def run_assessments_to_features(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Keep the unscaled profile table current while scores and verdicts stream in.

    Both streams land in append-only tables. After each batch, the groups of the
    players that the batch touches are recomputed from their landed rows and
    appended to an upsert log, with the list of those players. A player's current
    groups are those of the latest batch that touched them, so groups can also
    disappear, and late corrections and verdicts are folded in whenever they
    arrive. A batch that is run again after a stop rewrites its own folders only.
    """
    t = Tables(spark, data_dir)
    ids = t.catalog.outfield
    ratings_schema, verdicts_schema = SCHEMAS["ratings"], SCHEMAS["potential_labels"]
    cols = [f.name for f in ratings_schema.fields] + ["potential_label", "labeled_at"]

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        out = df.withColumn("kind", F.lit(kind))
        for c in cols:
            if c not in df.columns:
                dtype = (ratings_schema if c in ratings_schema.fieldNames() else verdicts_schema)[c].dataType
                out = out.withColumn(c, F.lit(None).cast(dtype))
        return out.select("kind", *cols)

    events = tagged(table_stream(spark, data_dir, "ratings"), "score").unionByName(
        tagged(table_stream(spark, data_dir, "potential_labels"), "verdict")
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        new_r = df.where(F.col("kind") == "score").select(*ratings_schema.fieldNames())
        new_v = df.where(F.col("kind") == "verdict").select(*verdicts_schema.fieldNames())
        write_batch(new_r, f"{work}/landed_ratings", batch_id)
        write_batch(new_v, f"{work}/landed_verdicts", batch_id)
        all_r = read_batches(spark, f"{work}/landed_ratings", ratings_schema).drop("batch_id")
        all_v = read_batches(spark, f"{work}/landed_verdicts", verdicts_schema).drop("batch_id")
        write_batch(affected_players(all_r, new_r, new_v), f"{work}/players", batch_id)
        players = spark.read.parquet(f"{work}/players/batch_id={batch_id}")
        write_batch(recompute_players(all_r, all_v, players, ids), f"{work}/groups", batch_id)

    run_available(events, f"{work}/checkpoint", on_batch)
    empty = spark.createDataFrame([], ratings_schema), spark.createDataFrame([], verdicts_schema)
    groups = read_batches(spark, f"{work}/groups", profile_table(*empty, ids).schema)
    touched = read_batches(spark, f"{work}/players", _schema(spark, "player_id long"))
    latest = touched.groupBy("player_id").agg(F.max("batch_id").alias("batch_id"))
    return groups.join(latest, ["player_id", "batch_id"], "left_semi").drop("batch_id")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# ---------------------------------------------------------------- entry points


def _fresh(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"stream-{name}")


def stream_scout_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per scout and submission hour, maintained from the ratings stream."""
    return run_scout_hourly_counts(spark, data_dir, _fresh(spark, "hourly"))


def stream_watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly scores per scout, dropping rows later than a two-hour watermark."""
    return run_watermarked_window_counts(spark, data_dir, _fresh(spark, "watermarked"))


def stream_validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of streamed scores that break a data rule."""
    return run_validate_ratings(spark, data_dir, _fresh(spark, "validate"))


def stream_late_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for analyses scored more than seven days after kickoff."""
    return run_late_rating_alerts(spark, data_dir, _fresh(spark, "late"))


def stream_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current verdicts maintained from the verdict stream."""
    return run_latest_verdicts(spark, data_dir, _fresh(spark, "verdicts"))


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scores ingested from the stream of landed export lines."""
    return run_ingest_exports(spark, data_dir, _fresh(spark, "ingest"))


def stream_assessments_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unscaled profile table maintained while scores and verdicts stream in."""
    return run_assessments_to_features(spark, data_dir, _fresh(spark, "features"))
