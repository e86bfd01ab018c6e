"""Worker identity resolution and grouping of workers by the work they do."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.functions.columns import code_part
from loomline.operators.graph import components
from loomline.plans.loads import load_entity
from loomline.plans.reports import eligible_logs


def identity_links(users: DataFrame) -> DataFrame:
    """``(node, group)``: each user record with its badge and its normalised e-mail as link groups."""
    keyed = users.where(F.col("pk").isNotNull())
    badge = keyed.where(F.col("user_id").isNotNull()).select(
        F.col("pk").alias("node"), F.concat(F.lit("badge:"), F.col("user_id").cast("string")).alias("group")
    )
    email = F.lower(F.trim(F.col("email_desc")))
    mail = keyed.where(F.col("email_desc").isNotNull()).select(
        F.col("pk").alias("node"), F.concat(F.lit("email:"), email).alias("group")
    )
    alone = keyed.select(F.col("pk").alias("node"), F.lit(None).cast("string").alias("group"))
    return badge.unionByName(mail).unionByName(alone)


def badge_identity_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group user records linked by a shared badge or e-mail (trimmed, lower-cased), transitively."""
    users = load_entity(spark, landing_dir, "users")
    labelled = components(identity_links(users), "node", "group")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "component").select(
        F.col("node").alias("pk"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def operation_mix(work_log: DataFrame, users: DataFrame) -> DataFrame:
    """Per badged worker and operation (first part of the operation code): share of the worker's logs."""
    logs = eligible_logs(work_log, users).select(
        "userpk_code", "user_id", code_part(F.col("codiceoperazione_code"), 0).alias("operation")
    )
    counts = logs.groupBy("userpk_code", "user_id", "operation").agg(F.count(F.lit(1)).alias("n"))
    per_worker = Window.partitionBy("userpk_code")
    return counts.withColumns(
        {"n_logs": F.sum("n").over(per_worker), "share": F.col("n") / F.sum("n").over(per_worker)}
    )


def worker_operation_clusters(
    spark: SparkSession, landing_dir: str, k: int = 4, seed: int = 17
) -> DataFrame:
    """Cluster badged workers by their mix of operations (k-means on operation shares).

    One row per worker: its cluster, its number of completed logs, and its
    most frequent operation.  The operation catalog, not the worker count,
    sets the feature width, so the pivot stays narrow as plants are added.
    """
    mix = operation_mix(load_entity(spark, landing_dir, "work_log"), load_entity(spark, landing_dir, "users"))
    named = mix.withColumn("_feature", F.concat(F.lit("op:"), F.col("operation")))
    wide = named.groupBy("userpk_code", "user_id").pivot("_feature").agg(F.first("share")).na.fill(0.0)
    features = [c for c in wide.columns if c not in ("userpk_code", "user_id")]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(wide)
    n_workers = vectors.count()
    clusters = min(k, max(n_workers, 1))
    if n_workers < 2:
        assigned = vectors.withColumn("cluster", F.lit(0))
    else:
        model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
        assigned = model.transform(vectors)
    top = Window.partitionBy("userpk_code").orderBy(F.col("n").desc(), F.col("operation"))
    leading = mix.withColumn("_rank", F.row_number().over(top)).where(F.col("_rank") == 1).select(
        "userpk_code", F.col("operation").alias("top_operation"), "n_logs"
    )
    return assigned.select("userpk_code", "user_id", F.col("cluster").cast("int").alias("cluster")).join(
        leading, "userpk_code"
    )
