"""Reader for ';'-separated text files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ";") -> DataFrame:
    """Read delimited files with a header.

    With a schema (the normal case) nothing is inferred and malformed values
    become NULL. Without one, types are inferred from the data in an extra
    pass, and integer columns are widened to BIGINT so ids never overflow.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("bigint").alias(f.name)
            if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
