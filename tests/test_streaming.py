"""Streaming jobs over several landed files equal their batch counterparts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, collect_frame
from scoutlens.plans import assessments, features, quality
from scoutlens.streaming import incomplete, jobs


def _landing(spark, small_dir):
    """A landing folder where ratings and verdicts arrive in several files."""
    land = tempfile.mkdtemp(prefix="scoutlens-landing-")
    for name in ["attributes", "positions", "matches"]:
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.parquet(f"{land}/{name}.parquet")
    ratings = spark.read.parquet(f"{small_dir}/ratings.parquet")
    part = F.pmod(F.xxhash64("analysis_id", "attribute_id"), F.lit(3))
    for i in range(3):
        ratings.where(part == i).coalesce(1).write.parquet(f"{land}/ratings_{i}.parquet")
    verdicts = spark.read.parquet(f"{small_dir}/potential_labels.parquet")
    month = F.month("labeled_at") % 2
    for i in range(2):
        verdicts.where(month == i).coalesce(1).write.parquet(f"{land}/potential_labels_{i}.parquet")
    return land


def test_features_stream_equals_batch_pivot(spark, small_dir):
    land = _landing(spark, small_dir)
    work = tempfile.mkdtemp(prefix="scoutlens-stream-")
    streamed = jobs.run_assessments_to_features(spark, land, work)
    batches = [d for d in os.listdir(f"{work}/groups") if d.startswith("batch_id=")]
    assert len(batches) > 1
    assert_same_rows(collect_frame(streamed), collect_frame(features.pivot_mean(spark, small_dir)))


def _forget_commit(work, batch):
    """As if the job had stopped after it wrote a batch and before it noted that."""
    commits = f"{work}/checkpoint/commits"
    later = [b for b in os.listdir(commits) if b.strip(".").split(".")[0].isdigit() and int(b.strip(".").split(".")[0]) >= batch]
    for name in later:
        os.remove(f"{commits}/{name}")
    for name in os.listdir(f"{work}/checkpoint/offsets"):
        if name.strip(".").split(".")[0].isdigit() and int(name.strip(".").split(".")[0]) > batch:
            os.remove(f"{work}/checkpoint/offsets/{name}")


@pytest.mark.parametrize("batch", [0, 1])
def test_features_stream_restarts_inside_a_batch(spark, small_dir, batch):
    land, work = _landing(spark, small_dir), tempfile.mkdtemp(prefix="scoutlens-stream-")
    jobs.run_assessments_to_features(spark, land, work)
    _forget_commit(work, batch)
    again = jobs.run_assessments_to_features(spark, land, work)
    assert_same_rows(collect_frame(again), collect_frame(features.pivot_mean(spark, small_dir)))


def test_line_that_lands_twice_counts_once(spark):
    """Made-up export lines: the second file repeats two lines of the first and lacks its header."""
    land, work = tempfile.mkdtemp(prefix="scoutlens-landing-"), tempfile.mkdtemp(prefix="scoutlens-stream-")
    name, header = "drop/001/scout_attributes_1.csv", "a;b;c;d;e;f;g;h"
    first = [(name, 1, header), (name, 2, "1;2;3;4;5;6;7;8"), (name, 3, "1;2;3;4;5;6;7;x")]
    second = [(name, 2, "1;2;3;4;5;6;7;8"), (name, 4, header), (name, 5, "1;2;3;4;5;6;7;9")]
    for k, rows in enumerate((first, second)):
        table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        table.coalesce(1).write.parquet(f"{land}/export_lines_{k}.parquet")
    got = jobs.run_ingest_exports(spark, land, work)
    assert sorted((r.line_no, r.attribute_value) for r in got.collect()) == [(2, 8.0), (5, 9.0)]
    assert [r.line_no for r in spark.read.parquet(f"{work}/quarantine").collect()] == [3]


def test_hourly_counts_equal_a_plain_count(spark, small_dir):
    land, work = _landing(spark, small_dir), tempfile.mkdtemp(prefix="scoutlens-stream-")
    expected = spark.read.parquet(f"{small_dir}/ratings.parquet").groupBy(
        "evaluator_id", F.date_trunc("hour", "submitted_at").alias("window_start")
    ).agg(F.count("*").alias("n_rows"), F.count_distinct("analysis_id").alias("n_analyses"))
    for _ in range(2):
        assert_same_rows(collect_frame(jobs.run_scout_hourly_counts(spark, land, work)), collect_frame(expected))


def test_other_streams_equal_their_batch_jobs(spark, small_dir):
    late = jobs.stream_late_rating_alerts(spark, small_dir)
    assert {r.analysis_id for r in late.collect()} >= {r.analysis_id for r in quality.late_ratings(spark, small_dir).collect()}
    flagged = collect_frame(jobs.stream_validate_ratings(spark, small_dir))
    assert_same_rows(flagged, collect_frame(quality.validate_ratings(spark, small_dir)))
    windows = jobs.stream_watermarked_window_counts(spark, small_dir)
    assert windows.where("window_end != window_start + interval 1 hour or n_rows < 1").count() == 0


def test_validated_scores_are_written_without_a_copy_in_memory(spark, small_dir, monkeypatch):
    def refuse(self, *args):
        raise AssertionError("a batch was cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    work = tempfile.mkdtemp(prefix="scoutlens-stream-")
    flagged = jobs.run_validate_ratings(spark, small_dir, work)
    valid = spark.read.parquet(f"{work}/clean").drop("batch_id")
    both = valid.unionByName(flagged.drop("reason"))
    assert flagged.count() > 0
    assert_same_rows(collect_frame(both), collect_frame(spark.read.parquet(f"{small_dir}/ratings.parquet")))


def test_verdict_stream_restart_changes_nothing(spark, small_dir):
    land = _landing(spark, small_dir)
    work = tempfile.mkdtemp(prefix="scoutlens-stream-")
    first = collect_frame(jobs.run_latest_verdicts(spark, land, work))
    again = collect_frame(jobs.run_latest_verdicts(spark, land, work))
    expected = collect_frame(assessments.latest_verdicts(spark, small_dir))
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)


@pytest.mark.parametrize("batch", [None, 0, 1])
def test_incomplete_alerts_do_not_depend_on_arrival(spark, small_dir, batch):
    """Scores of one analysis land in several files; a stop in any batch loses and repeats nothing."""
    land, work = _landing(spark, small_dir), tempfile.mkdtemp(prefix="scoutlens-stream-")
    alerts = incomplete.run_incomplete_alerts(spark, land, work)
    if batch is not None:
        _forget_commit(work, batch)
        alerts = incomplete.run_incomplete_alerts(spark, land, work)
    expected = collect_frame(incomplete.stream_incomplete_alerts(spark, small_dir))
    assert len(expected) > 0
    assert_same_rows(collect_frame(alerts), expected)


def test_many_files_make_few_batches(spark, small_dir):
    land, work = tempfile.mkdtemp(prefix="scoutlens-landing-"), tempfile.mkdtemp(prefix="scoutlens-stream-")
    verdicts = spark.read.parquet(f"{small_dir}/potential_labels.parquet")
    verdicts.repartition(30).write.parquet(f"{land}/potential_labels.parquet")
    streamed = jobs.run_latest_verdicts(spark, land, work)
    assert len([d for d in os.listdir(f"{work}/verdicts") if d.startswith("batch_id=")]) == jobs.BATCHES
    assert_same_rows(collect_frame(streamed), collect_frame(assessments.latest_verdicts(spark, small_dir)))
