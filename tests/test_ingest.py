"""Parsing of landed export lines: acceptance, rejection reasons, and the line law."""

import tempfile

from pyspark.sql import functions as F

from frames import assert_same_rows, collect_frame
from scoutlens.plans import ingest
from scoutlens.sources import exports as X
from scoutlens.sources.tables import Tables

SCORE_HEADER = "task_response_id;match_id;evaluator_id;player_id;position_id;analysis_id;attribute_id;attribute_value"
LABEL_HEADER = "task_response_id;match_id;evaluator_id;player_id;potential_label"

# Made-up export files for the test: a byte-order mark, carriage returns,
# quotes, blanks, decimal commas, junk ids and a repeated header.
LINES = [
    ("drop/001/scout_attributes_00000001.csv", 1, "﻿" + SCORE_HEADER + "\r"),
    ("drop/001/scout_attributes_00000001.csv", 2, "1;2;3;4;5;6;7;45.0\r"),
    ("drop/001/scout_attributes_00000001.csv", 3, '"1";2;3;4; 5 ;6;7;n/a'),
    ("drop/001/scout_attributes_00000001.csv", 4, "1;2;3;4;5;6;7;45,0"),
    ("drop/001/scout_attributes_00000001.csv", 5, "1;2;3;pl-4;5;6;7;45.0"),
    ("drop/001/scout_attributes_00000001.csv", 6, "1;2;3;4;5;6"),
    ("drop/001/scout_attributes_00000001.csv", 7, ""),
    ("drop/001/scout_attributes_00000001.csv", 8, SCORE_HEADER),
    ("drop/001/scout_attributes_00000001.csv", 9, "1;2;3;4;5;6;7;"),
    ("drop/001/scout_attributes_00000001.csv", 10, "99999999999999999999;2;3;4;5;6;7;1.0"),
    ("drop/001/scout_attributes_00000001.csv", 10, "99999999999999999999;2;3;4;5;6;7;1.0"),
    ("drop/002/potential_labels_00000001.csv", 1, LABEL_HEADER),
    ("drop/002/potential_labels_00000001.csv", 2, "1;2;3;4; Average "),
    ("drop/002/potential_labels_00000001.csv", 3, "1;2;3;4;"),
    ("drop/002/potential_labels_00000001.csv", 4, "1;2;3;4;avg"),
    ("drop/002/potential_labels_00000001.csv", 5, "1;2;3;4;average;extra"),
]


def _classified(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    return X.classify(X.prepared_lines(df)).cache()


def test_score_lines(spark):
    c = _classified(spark)
    got = {r.line_no: r for r in X.typed_ratings(c).collect()}
    assert sorted(got) == [2, 3, 9]
    assert got[2].attribute_value == 45.0 and got[2].position_id == 5
    assert got[3].task_response_id == 1 and got[3].position_id == 5 and got[3].attribute_value is None
    assert got[9].attribute_value is None


def test_label_lines(spark):
    c = _classified(spark)
    got = {r.line_no: r.potential_label for r in X.typed_verdicts(c).collect()}
    assert got == {2: "average", 3: None}


def test_quarantine_reasons_and_line_law(spark):
    c = _classified(spark)
    reasons = {(r.file_name.split("/")[-1], r.line_no): r.reason for r in X.rejected_lines(c).collect()}
    assert reasons == {
        ("scout_attributes_00000001.csv", 4): "bad_field",
        ("scout_attributes_00000001.csv", 5): "bad_field",
        ("scout_attributes_00000001.csv", 6): "field_count",
        ("scout_attributes_00000001.csv", 10): "bad_field",
        ("potential_labels_00000001.csv", 4): "bad_field",
        ("potential_labels_00000001.csv", 5): "field_count",
    }
    statuses = c.groupBy("status").count().collect()
    total = sum(r["count"] for r in statuses)
    assert total == len({(f, n) for f, n, _ in LINES})
    skipped = c.where(F.col("status") == "skipped").select("line_no").collect()
    assert sorted(r.line_no for r in skipped if r.line_no in (1, 7, 8)) == [1, 1, 7, 8]


def test_inferred_types(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    got = {(r.file_kind, r.column_name): r.inferred_type for r in X.inferred_types(X.prepared_lines(df)).collect()}
    assert got[("scout_attributes", "player_id")] == "STRING"
    assert got[("scout_attributes", "match_id")] == "BIGINT"
    assert got[("scout_attributes", "attribute_value")] == "STRING"
    assert got[("potential_labels", "potential_label")] == "STRING"


def _stored(spark, folder):
    names = ("ratings", "potential_labels", "quarantine_ratings", "quarantine_potential_labels")
    return {name: collect_frame(spark.read.parquet(f"{folder}/{name}")) for name in names}


def test_ingest_resumes_between_two_writes(spark, small_dir):
    """A stop after the first table: the next run writes the rest, a further one nothing."""
    lines = Tables(spark, small_dir).export_lines
    whole, resumed = (tempfile.mkdtemp(prefix="scoutlens-ingest-") for _ in range(2))
    ingest.ingest_exports(spark, lines, whole)
    scores = X.classify(X.prepared_lines(lines.where(F.col("file_name").contains("scout_attributes_"))))
    ingest.append_new_keys(spark, X.typed_ratings(scores).where("line_no % 2 = 0"), f"{resumed}/ratings", ingest.LINE_KEY)
    expected = _stored(spark, whole)
    for _ in range(2):
        ingest.ingest_exports(spark, lines, resumed)
        for name, rows in _stored(spark, resumed).items():
            assert_same_rows(rows, expected[name])
    assert len(expected["ratings"]) == ingest.ingest_rating_exports(spark, small_dir).count()


def test_features_from_exports(spark):
    """Two players on one made-up attribute: each column is standardized over its cells."""
    folder = tempfile.mkdtemp(prefix="scoutlens-exports-")
    scores, verdicts = "drop/001/scout_attributes_1.csv", "drop/001/potential_labels_1.csv"
    lines = [
        (scores, 1, SCORE_HEADER),
        (scores, 2, "1;2;3;4;5;6;7101;40"),
        (scores, 3, "1;2;3;4;5;6;7101;50"),
        (scores, 4, "1;2;3;8;5;6;7101;65"),
        (scores, 5, "1;2;3;9;1;6;7101;65"),
        (verdicts, 1, LABEL_HEADER),
        (verdicts, 2, "1;2;3;4;average"),
        (verdicts, 3, "1;2;3;8;HIGHLIGHTED"),
        (verdicts, 4, "1;2;3;9;average"),
    ]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{folder}/export_lines.parquet")
    catalog = "attribute_id long, attribute_name string, attribute_group string, rated_for_outfield boolean, rated_for_goalkeeper boolean"
    spark.createDataFrame([(7101, "a", "g", True, False)], catalog).write.parquet(f"{folder}/attributes.parquet")
    positions = "position_id long, position_code string, position_name string, line string"
    spark.createDataFrame([(5, "X", "x", "attack")], positions).write.parquet(f"{folder}/positions.parquet")
    got = sorted(map(tuple, ingest.build_features_from_exports(spark, folder).collect()))
    assert got == [(4, 5, 0, -1.0), (8, 5, 1, 1.0)]
