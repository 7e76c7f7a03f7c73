"""The player feature table: one standardized rating profile per player,
position and verdict, and the numbered model matrix built from it.

Path: attached scores -> drop goalkeepers -> drop below_average -> keep complete
rows of outfield attributes -> mean pivot -> encode verdict -> standardize.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutlens.operators.ranking import rank_by_key
from scoutlens.operators.reshape import pivot_mean as pivot_mean_op
from scoutlens.operators.scaling import ScalerModel, fit_scaler, scaler_from_rows, scaler_stats_frame
from scoutlens.session import checkpoint_dir
from scoutlens.plans.assessments import attached_scores, drop_below_average, drop_goalkeepers
from scoutlens.sources.tables import Tables

PROFILE_KEY = ["player_id", "position_id", "potential_label"]
FEATURE_KEY_COLUMNS = ["player_id", "potential_label"]


def attribute_columns(ids: list[int]) -> list[str]:
    return [str(i) for i in ids]


def complete_rows(df: DataFrame, attribute_ids: list[int]) -> DataFrame:
    """Rows with key, label and value present and an attribute from the list."""
    return df.where(
        F.col("player_id").isNotNull()
        & F.col("position_id").isNotNull()
        & F.col("potential_label").isNotNull()
        & F.col("attribute_value").isNotNull()
        & F.col("attribute_id").isin(attribute_ids)
    )


def outfield_pivot(t: Tables) -> DataFrame:
    """Unscaled outfield profile: mean score per attribute, one row per profile key."""
    ids = t.catalog.outfield
    rows = complete_rows(drop_below_average(drop_goalkeepers(attached_scores(t))), ids)
    return pivot_mean_op(rows, PROFILE_KEY, "attribute_id", "attribute_value", ids)


def goalkeeper_pivot(t: Tables) -> DataFrame:
    ids = t.catalog.goalkeeper
    rows = drop_below_average(attached_scores(t)).where(F.col("position_id") == 1)
    return pivot_mean_op(complete_rows(rows, ids), PROFILE_KEY, "attribute_id", "attribute_value", ids)


def encode_labels(pivot: DataFrame, codes: dict[str, int]) -> DataFrame:
    expr = F.lit(None).cast("bigint")
    for label, code in codes.items():
        expr = F.when(F.col("potential_label") == label, F.lit(code).cast("bigint")).otherwise(expr)
    return pivot.withColumn("potential_label", expr)


def fit_profile_encoders(pivot: DataFrame, attribute_ids: list[int]) -> tuple[dict[str, int], ScalerModel]:
    """Label codes and scaler from one aggregate over the profile table."""
    cols = attribute_columns(attribute_ids)
    stats = scaler_stats_frame(pivot, cols, extra={"labels": F.collect_set("potential_label")}).collect()
    labels = stats[0]["labels"] if stats else []
    codes = {label: i for i, label in enumerate(sorted(labels))}
    return codes, scaler_from_rows(stats, cols)


def standardized_profile(pivot: DataFrame, attribute_ids: list[int]) -> DataFrame:
    """Encode the verdict and z-score every attribute column.

    The pivot is materialized once in the checkpoint folder: the encoder fit
    and the final projection then read it instead of recomputing the clean
    scores, the verdict join and the pivot twice.
    """
    return encoded_profile(stored(pivot), attribute_ids)


def stored(pivot: DataFrame) -> DataFrame:
    """``pivot``, materialized once in the checkpoint folder for several readers."""
    checkpoint_dir(pivot.sparkSession)
    return pivot.checkpoint(eager=True)


def encoded_profile(pivot: DataFrame, attribute_ids: list[int]) -> DataFrame:
    """``standardized_profile`` of a pivot that is stored already."""
    codes, scaler = fit_profile_encoders(pivot, attribute_ids)
    return scaler.transform(encode_labels(pivot, codes))


def feature_table(t: Tables) -> DataFrame:
    return standardized_profile(outfield_pivot(t), t.catalog.outfield)


def feature_names(columns: list[str]) -> list[str]:
    """Model features: every column except player id and target, in table order."""
    return [c for c in columns if c not in FEATURE_KEY_COLUMNS]


def model_matrix(table: DataFrame) -> DataFrame:
    """Numbered matrix: row_id by profile key, features array, 0/1 label.

    Rows with a NULL cell are left out (nothing is imputed). The row number is
    an exact rank computed over key-range buckets, not a global window.
    """
    names = feature_names(table.columns)
    attrs = [c for c in names if c != "position_id"]
    complete = table.where(reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in attrs]))
    slim = complete.select(
        "player_id",
        "position_id",
        F.col("potential_label").cast("double").alias("label"),
        F.array(*[F.col(f"`{c}`").cast("double") for c in names]).alias("features"),
    )
    ranked = rank_by_key(slim, ["player_id", "position_id", "label"], "row_id")
    return ranked.select(
        "row_id", "player_id", "position_id", "label",
        F.col("features").cast(T.ArrayType(T.DoubleType())).alias("features"),
    )


# ---------------------------------------------------------------- jobs


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled outfield profile per player, position and verdict."""
    return outfield_pivot(Tables(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five profiles of the unscaled table by key."""
    return outfield_pivot(Tables(spark, data_dir)).orderBy(*PROFILE_KEY).limit(5)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict classes of the profile table with their integer codes."""
    classes = outfield_pivot(Tables(spark, data_dir)).select("potential_label").distinct()
    in_order = Window.orderBy("potential_label")  # over one row per verdict class
    return classes.select("potential_label", (F.row_number().over(in_order) - 1).cast("bigint").alias("code"))


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each attribute column of the profile table."""
    t = Tables(spark, data_dir)
    stats = scaler_stats_frame(outfield_pivot(t), attribute_columns(t.catalog.outfield))
    return stats.select(
        F.col("column").cast("bigint").alias("attribute_id"),
        F.col("n_cells").cast("bigint"),
        "mean",
        "std_pop",
        "scale",
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table with every attribute cell replaced by its z-score."""
    t = Tables(spark, data_dir)
    pivot = stored(outfield_pivot(t))
    return fit_scaler(pivot, attribute_columns(t.catalog.outfield)).transform(pivot)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized outfield profile and verdict code per player, position and verdict."""
    return feature_table(Tables(spark, data_dir))


def build_goalkeeper_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goalkeeper counterpart of the outfield feature table."""
    t = Tables(spark, data_dir)
    return standardized_profile(goalkeeper_pivot(t), t.catalog.goalkeeper)


def feature_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature columns in order, 1-based."""
    names = feature_names(outfield_pivot(Tables(spark, data_dir)).columns)
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, feature string"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered model matrix: row_id, player, position, label, feature array."""
    return model_matrix(feature_table(Tables(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL
# Templates: {avg_columns} is one "avg(CASE WHEN attribute_id = <id> THEN
# attribute_value END) AS "<id>"" per attribute and {ids} the id list; fill
# them with pivot_sql_parts().

OUTFIELD_PIVOT_SQL_TEMPLATE = """
WITH att AS ({attach_sql})
SELECT player_id, position_id, potential_label, {avg_columns}
FROM att
WHERE position_id IS DISTINCT FROM 1
  AND potential_label IS DISTINCT FROM 'below_average'
  AND player_id IS NOT NULL AND position_id IS NOT NULL AND potential_label IS NOT NULL
  AND attribute_value IS NOT NULL AND attribute_id IN ({ids})
GROUP BY player_id, position_id, potential_label
"""

SCALER_STATS_SQL_TEMPLATE = """
WITH p AS ({pivot_sql}), cells AS (
  SELECT CAST(k AS BIGINT) AS attribute_id, v FROM p UNPIVOT INCLUDE NULLS (v FOR k IN ({quoted_ids})))
SELECT attribute_id, count(v) AS n_cells, avg(v) AS mean, stddev_pop(v) AS std_pop,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM cells GROUP BY attribute_id
"""

FEATURE_TABLE_SQL_TEMPLATE = """
WITH p AS ({pivot_sql}), s AS ({stats_sql})
SELECT player_id, position_id,
       CAST(CASE potential_label WHEN 'average' THEN 0 WHEN 'highlighted' THEN 1 END AS BIGINT) AS potential_label,
       {scaled_columns}
FROM p
"""


def pivot_sql_parts(ids: list[int]) -> dict[str, str]:
    return {
        "avg_columns": ", ".join(
            f'avg(CASE WHEN attribute_id = {i} THEN attribute_value END) AS "{i}"' for i in ids
        ),
        "ids": ", ".join(str(i) for i in ids),
        "quoted_ids": ", ".join(f'"{i}"' for i in ids),
        "scaled_columns": ", ".join(
            f'(p."{i}" - (SELECT mean FROM s WHERE attribute_id = {i})) / '
            f'(SELECT scale FROM s WHERE attribute_id = {i}) AS "{i}"'
            for i in ids
        ),
    }
