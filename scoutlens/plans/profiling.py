"""Profiles of the joined scores and verdicts (the raw join), and of ratings.

The raw join keeps every stored row: a score matching k verdict rows appears k
times. These jobs describe the data as it lands, before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoutlens.functions.columns import not_equal_keep_null, null_safe_on
from scoutlens.operators import profile as P
from scoutlens.plans.assessments import RAW_JOIN_SQL, raw_join
from scoutlens.sources.tables import ASSESSMENT_KEY, Tables, stored_schema

VERDICT_COLUMNS = ["potential_label", "labeled_at"]  # what the join adds to the scores

# Sort order that defines "the first rows" of the raw join (NULL first).
PREVIEW_ORDER = ["analysis_id", "attribute_id", "submitted_at", "attribute_value", "labeled_at", "potential_label"]


def _preview_order(columns: list[str] = PREVIEW_ORDER):
    return [F.col(c).asc_nulls_first() for c in columns]


def first_joined(ratings: DataFrame, verdicts: DataFrame, n: int = 5) -> DataFrame:
    """The part of the raw join that holds its first ``n`` rows.

    Each score has at least one row in the join, so only scores that sort up to
    the n-th can be among them; all that sort like it are kept.
    """
    order = [c for c in PREVIEW_ORDER if c not in VERDICT_COLUMNS]
    last = ratings.orderBy(*_preview_order(order)).limit(n).agg(F.max(F.struct(*order)).alias("last"))
    first = ratings.join(F.broadcast(last), F.struct(*[ratings[c] for c in order]) <= last["last"]).drop("last")
    return raw_join(first, verdicts)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """column_name, n_missing and n_rows of the raw join, without joining its rows.

    Scores and verdicts are counted per assessment key first; a key with k
    verdicts repeats each of its scores k times, one without any keeps them once.
    """
    t = Tables(spark, data_dir)
    verdict_columns = t.verdicts.select(*VERDICT_COLUMNS)
    scores = t.ratings.groupBy(*ASSESSMENT_KEY).agg(F.count("*").alias("scores"), *P.missing_sums(t.ratings)).alias("s")
    verdicts = t.verdicts.groupBy(*ASSESSMENT_KEY).agg(
        F.count("*").alias("verdicts"), *P.missing_sums(verdict_columns)
    ).alias("v")
    joined = scores.join(verdicts, null_safe_on(scores, verdicts, ASSESSMENT_KEY), "left")
    repeats = F.coalesce("verdicts", F.lit(1))
    sums = [F.sum(F.col(f"missing_{c}") * repeats).alias(c) for c in t.ratings.columns]
    sums += [F.sum(F.col("scores") * F.coalesce(f"missing_{c}", F.lit(1))).alias(c) for c in VERDICT_COLUMNS]
    wide = joined.agg(F.coalesce(F.sum(F.col("scores") * repeats), F.lit(0)).alias("n_rows"), *sums)
    names = [*t.ratings.columns, *VERDICT_COLUMNS]
    per_column = [F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit(0)).alias("n_missing")) for c in names]
    return wide.select("n_rows", F.explode(F.array(*per_column)).alias("c")).select("c.*", "n_rows")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw join."""
    return _counts(spark, data_dir).agg(F.max("n_rows").alias("n_rows"), F.count("*").cast("int").alias("n_columns"))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and SQL type of each column of the raw join, as the stored files have them."""
    verdicts = stored_schema(spark, data_dir, "potential_labels")
    fields = [*stored_schema(spark, data_dir, "ratings").fields, *(verdicts[c] for c in VERDICT_COLUMNS)]
    return P.column_types(spark, StructType(fields))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (and NaN) values per column of the raw join."""
    return _counts(spark, data_dir).drop("n_rows")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per column of the raw join.

    A left join keeps every score, so the score columns need no join; of the
    verdicts only those with scores count.
    """
    t = Tables(spark, data_dir)
    keys = t.ratings.select(*ASSESSMENT_KEY).distinct().alias("s")
    verdicts = t.verdicts.alias("v")
    joined = verdicts.join(keys, null_safe_on(verdicts, keys, ASSESSMENT_KEY), "left_semi").select(*VERDICT_COLUMNS)
    return P.distinct_counts(t.ratings).unionByName(P.distinct_counts(joined))


def first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the raw join, one output row per column."""
    t = Tables(spark, data_dir)
    fv = P.first_values(first_joined(t.ratings, t.verdicts), _preview_order())
    return fv.drop("pos")


def profile_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing count, distinct count and first five values of every column.

    Only the first rows need the join itself, and only of the first scores; the
    per-column results have one row per column and are joined on its name.
    """
    types, missing, distinct = (f(spark, data_dir) for f in (column_types, _counts, distinct_counts))
    t = Tables(spark, data_dir)
    samples = P.first_values(first_joined(t.ratings, t.verdicts), _preview_order()).drop("pos")
    return (
        types.join(missing, "column_name")
        .join(distinct, "column_name")
        .join(samples, "column_name")
        .select(
            "position", "column_name", "spark_type", "n_rows", "n_missing", "n_distinct",
            "value_1", "value_2", "value_3", "value_4", "value_5",
        )
    )


def _joined_counts(scores: DataFrame, verdicts: DataFrame, column: str) -> DataFrame:
    """``column`` and ``repeats``: how many rows of the raw join carry its value, in parts.

    Both sides are counted per assessment key and value before they are joined.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*ASSESSMENT_KEY, *({column} & set(df.columns))).agg(F.count("*").alias(name))

    s, v = counted(scores, "scores").alias("s"), counted(verdicts, "verdicts").alias("v")
    repeats = F.col("scores") * F.coalesce("verdicts", F.lit(1))
    return s.join(v, null_safe_on(s, v, ASSESSMENT_KEY), "left").select(column, repeats.alias("repeats"))


def position_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw join per position, largest first."""
    t = Tables(spark, data_dir)
    return P.value_counts(_joined_counts(t.ratings, t.verdicts, "position_id"), "position_id", F.col("repeats"))


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the outfield raw join per verdict text as stored, largest first."""
    t = Tables(spark, data_dir)
    outfield = t.ratings.where(not_equal_keep_null("position_id", 1))
    return P.value_counts(_joined_counts(outfield, t.verdicts, "potential_label"), "potential_label", F.col("repeats"))


def approx_distinct_profile(spark: SparkSession, data_dir: str, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ distinct estimates for every ratings column, NaN excluded.

    One pass with fixed-size sketches per column; cheap at any table size.
    rsd 0.015 gives 8,192 registers per column (about 1.2% standard error,
    so 5% is beyond four standard errors) at a quarter of the cost of 0.01.
    """
    ratings = Tables(spark, data_dir).ratings
    aggs = []
    for f in ratings.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "double":
            c = F.when(~F.isnan(c), c)
        aggs.append(F.approx_count_distinct(c, rsd).alias(f.name))
    wide = ratings.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("bigint").alias("approx_distinct"))
                    for f in ratings.schema.fields
                ]
            )
        ).alias("s")
    ).select("s.*")


# ---------------------------------------------------------------- reference SQL

_COLUMNS = [
    ("task_response_id", False), ("match_id", False), ("evaluator_id", False), ("player_id", False),
    ("position_id", False), ("analysis_id", False), ("attribute_id", False), ("attribute_value", True),
    ("submitted_at", False), ("potential_label", False), ("labeled_at", False),
]

TABLE_SHAPE_SQL = f"SELECT count(*) AS n_rows, 11 AS n_columns FROM ({RAW_JOIN_SQL}) j"

MISSING_COUNTS_SQL = f"WITH j AS ({RAW_JOIN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if dbl else "")
    + ") AS n_missing FROM j"
    for c, dbl in _COLUMNS
)

DISTINCT_COUNTS_SQL = f"WITH j AS ({RAW_JOIN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT "
    + (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if dbl else c)
    + ") AS n_distinct FROM j"
    for c, dbl in _COLUMNS
)

POSITION_VALUE_COUNTS_SQL = f"""
SELECT position_id, count(*) AS n_rows FROM ({RAW_JOIN_SQL}) j
WHERE position_id IS NOT NULL GROUP BY position_id
"""

LABEL_VALUE_COUNTS_SQL = f"""
SELECT potential_label, count(*) AS n_rows FROM ({RAW_JOIN_SQL}) j
WHERE potential_label IS NOT NULL AND position_id IS DISTINCT FROM 1 GROUP BY potential_label
"""
