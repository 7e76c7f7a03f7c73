"""Declared schemas of the scouting tables and a loader that enforces them.

Every table is read with its declared schema, so a file whose columns drift
fails at the scan instead of deep inside a job, and the parquet reader can push
filters and column pruning down without an inference pass.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutlens.session import path_exists, use_utc
from scoutlens.sources.delimited import read_delimited

L, D, S, TS, B = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RATINGS_SCHEMA = _schema(
    ("task_response_id", L),
    ("match_id", L),
    ("evaluator_id", L),
    ("player_id", L),
    ("position_id", L),
    ("analysis_id", L),
    ("attribute_id", L),
    ("attribute_value", D),
    ("submitted_at", TS),
)

VERDICTS_SCHEMA = _schema(
    ("task_response_id", L),
    ("match_id", L),
    ("evaluator_id", L),
    ("player_id", L),
    ("potential_label", S),
    ("labeled_at", TS),
)

MATCHES_SCHEMA = _schema(
    ("match_id", L),
    ("kickoff_at", TS),
    ("competition", S),
    ("season", S),
    ("home_team", S),
    ("away_team", S),
    ("venue", S),
)

EXPORT_LINES_SCHEMA = _schema(("file_name", S), ("line_no", L), ("line", S))

POSITIONS_SCHEMA = _schema(
    ("position_id", L), ("position_code", S), ("position_name", S), ("line", S)
)

ATTRIBUTES_SCHEMA = _schema(
    ("attribute_id", L),
    ("attribute_name", S),
    ("attribute_group", S),
    ("rated_for_outfield", B),
    ("rated_for_goalkeeper", B),
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS_SCHEMA,
    "potential_labels": VERDICTS_SCHEMA,
    "matches": MATCHES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "attributes": ATTRIBUTES_SCHEMA,
}

# Columns of a score row, in stored order.
RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]
# The key that ties a score to the verdict of the same assessment.
ASSESSMENT_KEY = ["task_response_id", "match_id", "evaluator_id", "player_id"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, or the ';'-separated ``<name>.csv``."""
    use_utc(spark)
    path = f"{data_dir.rstrip('/')}/{name}"
    if path_exists(spark, f"{path}.csv") and not path_exists(spark, f"{path}.parquet"):
        return read_delimited(spark, f"{path}.csv", SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")


def stored_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """The schema that a table's own files state, or for delimited files the types of their content."""
    use_utc(spark)
    path = f"{data_dir.rstrip('/')}/{name}"
    if path_exists(spark, f"{path}.csv") and not path_exists(spark, f"{path}.parquet"):
        return read_delimited(spark, f"{path}.csv").schema
    return spark.read.parquet(f"{path}.parquet").schema


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def verdicts(self) -> DataFrame:
        return self.table("potential_labels")

    @property
    def matches(self) -> DataFrame:
        return self.table("matches")

    @property
    def export_lines(self) -> DataFrame:
        return self.table("export_lines")

    @property
    def positions(self) -> DataFrame:
        return self.table("positions")

    @property
    def attributes(self) -> DataFrame:
        return self.table("attributes")

    @cached_property
    def catalog(self) -> "AttributeCatalog":
        return AttributeCatalog.from_frames(self.attributes, self.positions)


class AttributeCatalog:
    """The fixed attribute and position catalogs, held on the driver.

    Both tables are fixed and do not grow with the data; they are read once, to
    name pivot columns and build lookup sets.
    """

    def __init__(self, outfield: list[int], goalkeeper: list[int], known: list[int], positions: list[int]):
        self.outfield = sorted(outfield)
        self.goalkeeper = sorted(goalkeeper)
        self.known = sorted(known)
        self.positions = sorted(positions)

    @classmethod
    def from_frames(cls, attributes: DataFrame, positions: DataFrame) -> "AttributeCatalog":
        attr_rows = attributes.select("attribute_id", "rated_for_outfield", "rated_for_goalkeeper").collect()
        pos_rows = positions.select("position_id").collect()
        return cls(
            outfield=[r.attribute_id for r in attr_rows if r.rated_for_outfield and r.attribute_id is not None],
            goalkeeper=[r.attribute_id for r in attr_rows if r.rated_for_goalkeeper and r.attribute_id is not None],
            known=[r.attribute_id for r in attr_rows if r.attribute_id is not None],
            positions=[r.position_id for r in pos_rows if r.position_id is not None],
        )

    def expected_for(self, position_col: str = "position_id"):
        """Column: is attribute_id expected for the row's position?"""
        pos = F.col(position_col)
        return F.when(pos == 1, F.col("attribute_id").isin(self.goalkeeper)).otherwise(
            F.col("attribute_id").isin(self.outfield)
        )
