"""Column profiles of a DataFrame: types, missing and distinct counts, samples.

Missing values are one aggregate over all columns at once (partial aggregation
on the map side), distinct values one per column. Each input column is one
output row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutlens.functions.columns import as_text, is_missing

SQL_TYPE_NAMES = {
    T.LongType: "BIGINT",
    T.IntegerType: "INT",
    T.DoubleType: "DOUBLE",
    T.StringType: "STRING",
    T.TimestampType: "TIMESTAMP",
    T.BooleanType: "BOOLEAN",
}


def sql_type_name(dtype: T.DataType) -> str:
    return SQL_TYPE_NAMES.get(type(dtype), dtype.simpleString().upper())


def _is_double(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _text_kind(dtype: T.DataType) -> str:
    return "timestamp" if isinstance(dtype, T.TimestampType) else "other"


def _stack(row_struct_cols: list[Column]) -> Column:
    return F.explode(F.array(*row_struct_cols))


def column_types(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """position (1-based), column_name, spark_type."""
    rows = [(i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, spark_type string")


def missing_sums(df: DataFrame) -> list[Column]:
    """For each column, the number of rows where it is NULL (or NaN), as ``missing_<column>``."""
    return [
        F.sum(is_missing(F.col(f.name), _is_double(f.dataType)).cast("long")).alias(f"missing_{f.name}")
        for f in df.schema.fields
    ]


def distinct_counts(df: DataFrame) -> DataFrame:
    """column_name, n_distinct: exact distinct values other than NULL and NaN.

    Each column is read and counted on its own, so a task holds values of one
    column only and no row is repeated per column.
    """
    fields = df.schema.fields

    def present(f: T.StructField) -> Column:
        c = F.col(f.name)
        return F.when(~F.isnan(c), c) if _is_double(f.dataType) else c

    counts = [
        df.select(present(f).alias("value")).distinct().agg(F.count("value").alias("n_distinct")).select(
            F.lit(f.name).alias("column_name"), "n_distinct"
        )
        for f in fields
    ]
    return reduce(DataFrame.unionByName, counts)


def first_values(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """column_name, value_1..value_n: the first n rows by ``order``, as text.

    The top rows come from a distributed top-n (each partition keeps its own
    first n, then they are merged), not a full sort.
    """
    fields = df.schema.fields
    top = df.orderBy(*order).limit(n)
    # The top has at most n rows, so numbering it in one window is bounded.
    ordered = top.select(
        F.row_number().over(Window.orderBy(*order)).alias("_row"),
        *[as_text(F.col(f.name), _text_kind(f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    stacked = ordered.select(
        "_row",
        _stack(
            [F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("value"))
             for i, f in enumerate(fields)]
        ).alias("s"),
    ).select("_row", "s.*")
    gathered = stacked.groupBy("pos", "column_name").agg(
        F.array_sort(F.collect_list(F.struct("_row", "value"))).alias("vals")
    )
    return gathered.select(
        "pos",
        "column_name",
        *[
            F.try_element_at(F.col("vals"), F.lit(k + 1)).getField("value").alias(f"value_{k + 1}")
            for k in range(n)
        ],
    )


def value_counts(df: DataFrame, column: str, repeats: Column | None = None) -> DataFrame:
    """Rows per non-NULL value of ``column``, largest first; a row stands for ``repeats`` rows, by default one."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(F.lit(1) if repeats is None else repeats).cast("bigint").alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col(column))
    )
