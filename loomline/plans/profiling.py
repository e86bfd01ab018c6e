"""Profiles of the current-state tables' columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.entities import ENTITIES
from loomline.plans.loads import load_entity

# The types that columns have; a profiled value stands under its own type.
KINDS = ("string", "bigint", "double", "timestamp")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: NULLs, distinct values, the most frequent one, blanks, length and range.

    All columns are counted in one pass, value by value, so that a frequent value is summed up
    before the shuffle.  The columns of an empty table are listed too.
    """
    names = df.sparkSession.createDataFrame([(name,) for name in df.columns], "column_name string")
    values = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                *[(F.col(f.name) if f.dataType.simpleString() == k else F.lit(None).cast(k)).alias(f"_{k}") for k in KINDS],
            )
            for f in df.schema
        ]
    )
    held = [f"_{kind}" for kind in KINDS]
    counts = df.select(F.inline(values)).groupBy("column_name", *held).agg(F.count(F.lit(1)).alias("_n"))
    known = reduce(Column.__or__, [F.col(c).isNotNull() for c in held])
    blank = F.trim("_string") == ""
    profile = counts.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(~known, F.col("_n"))).alias("n_null"),
        F.count_if(known).alias("n_distinct"),
        F.max(F.when(known, F.col("_n"))).alias("top_count"),
        F.sum(F.when(blank, F.col("_n"))).alias("n_blank"),
        F.max(F.length("_string")).cast("long").alias("max_length"),
        F.coalesce(*[F.min(c).cast("string") for c in held]).alias("least_value"),
        F.coalesce(*[F.max(c).cast("string") for c in held]).alias("greatest_value"),
    )
    counted = ["n_rows", "n_null", "n_distinct", "top_count", "n_blank"]
    return names.join(profile, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counted],
        "max_length", "least_value", "greatest_value",
    )


def column_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile every column of the six current-state tables."""
    profiles = [
        profile_columns(load_entity(spark, landing_dir, name)).select(F.lit(name).alias("entity"), "*") for name in ENTITIES
    ]
    return reduce(DataFrame.union, profiles)
