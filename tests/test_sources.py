"""The delimited reader: declared schema, and inference with integers widened."""

import tempfile

from frames import assert_same_rows, collect_frame
from scoutlens.jobs import JOBS
from scoutlens.plans import features
from scoutlens.sources.delimited import read_delimited
from scoutlens.sources.tables import RATINGS_SCHEMA


def test_read_delimited_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="scoutlens-csv-")
    path = f"{folder}/scores.csv"
    # A made-up score file for the test.
    with open(path, "w") as fh:
        fh.write("task_response_id;match_id;evaluator_id;player_id;position_id;analysis_id;attribute_id;attribute_value\n")
        fh.write("31;702;9001;550011;6;88120045;7101;67.0\n")
        fh.write("31;702;9001;550011;6;88120045;7102;\n")
    inferred = read_delimited(spark, path)
    assert dict(inferred.dtypes)["player_id"] == "bigint"
    assert dict(inferred.dtypes)["attribute_value"] == "double"
    rows = inferred.orderBy("attribute_id").collect()
    assert rows[0].attribute_value == 67.0 and rows[1].attribute_value is None
    declared = read_delimited(spark, path, RATINGS_SCHEMA)
    assert declared.count() == 2 and declared.first().submitted_at is None


def test_jobs_read_delimited_tables(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="scoutlens-csv-")
    for name in ("ratings", "potential_labels", "attributes", "positions"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.write.option("sep", ";").option("header", True).csv(f"{folder}/{name}.csv")
    got = collect_frame(features.build_feature_table(spark, folder))
    assert_same_rows(got, collect_frame(features.build_feature_table(spark, small_dir)))


def test_jobs_are_functions_of_their_names():
    assert all(job.__name__ == name for name, job in JOBS.items())
