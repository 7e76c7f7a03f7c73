"""Column standardization: mean 0, population deviation 1.

The statistics ignore NULL cells, use the population deviation and fall back to
scale 1 for a constant column. MLlib's StandardScaler neither centers by
default nor uses the population deviation, so this is done with one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scaler_stats_frame(df: DataFrame, columns: list[str], extra: dict | None = None) -> DataFrame:
    """One row per column: name, n_cells, mean, std_pop, scale (lazy).

    ``extra`` ({name: aggregate}) rides along in the same pass and is
    repeated on every output row.
    """
    extra = extra or {}
    aggs = [agg.alias(name) for name, agg in extra.items()]
    for c in columns:
        aggs += [
            F.count(F.col(c)).alias(f"n|{c}"),
            F.avg(F.col(c)).alias(f"m|{c}"),
            F.stddev_pop(F.col(c)).alias(f"s|{c}"),
        ]
    wide = df.agg(*aggs)
    extra_names = list(extra)
    stacked = wide.select(
        *[F.col(n) for n in extra_names],
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"`n|{c}`").alias("n_cells"),
                        F.col(f"`m|{c}`").alias("mean"),
                        F.col(f"`s|{c}`").alias("std_pop"),
                    )
                    for c in columns
                ]
            )
        ).alias("s"),
    ).select(*extra_names, "s.*")
    return stacked.withColumn(
        "scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop"))
    )


@dataclass
class ScalerModel:
    """Fitted means and scales, one per column (a few numbers per column)."""

    columns: list[str]
    means: dict[str, float | None]
    scales: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each listed column by its z-score; NULL stays NULL."""
        out = []
        for f in df.schema.fields:
            name = f.name
            if name in self.means:
                m, s = self.means[name], self.scales[name]
                if m is None or s is None:
                    expr = F.lit(None).cast(T.DoubleType())
                else:
                    expr = (F.col(f"`{name}`") - F.lit(m)) / F.lit(s)
                out.append(expr.alias(name))
            else:
                out.append(F.col(f"`{name}`"))
        return df.select(*out)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.means[c], self.scales[c]) for c in self.columns]
        return spark.createDataFrame(rows, "column string, mean double, scale double")


def fit_scaler(df: DataFrame, columns: list[str]) -> ScalerModel:
    """Fit the scaler: one aggregate job, one small row back to the driver."""
    return scaler_from_rows(scaler_stats_frame(df, columns).collect(), columns)


def scaler_from_rows(stats: list, columns: list[str]) -> ScalerModel:
    means = {r["column"]: r["mean"] for r in stats}
    scales = {r["column"]: r["scale"] for r in stats}
    return ScalerModel(columns=list(columns), means=means, scales=scales)
