"""Learning from production history: an operation-duration model and a pieces forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.plans.analytics import department_daily_summary
from loomline.plans.loads import load_entity
from loomline.plans.reports import production_detail_report
from loomline.session import new_work_dir

# ------------------------------------------------------------ duration model

MODEL_SPLIT = dt.datetime(2026, 12, 1)
NUMERIC_FEATURES = [
    "durata_totale_qty",
    "tempo_totale_qty",
    "tempo_unitario_qty",
    "capi_prodotti_qty",
    "prl_moltiplica_tempi_num",
]
CATEGORICAL_FEATURES = ["operazione_code", "reparto_code", "fase_code"]
LABEL = "durata_effettiva_qty"


def duration_examples(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Production lines with their log key, start and label (actual minutes); start and label present."""
    detail = production_detail_report(
        load_entity(spark, landing_dir, "work_log"),
        load_entity(spark, landing_dir, "work_log_row"),
        load_entity(spark, landing_dir, "users"),
        keep=("pk", "startdate_tstamp"),
    )
    return detail.where(F.col("startdate_tstamp").isNotNull() & F.col(LABEL).isNotNull())


def _prepared(df: DataFrame) -> DataFrame:
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    filled.update({c: F.coalesce(F.col(c), F.lit("")) for c in CATEGORICAL_FEATURES})
    return df.withColumns(filled)


def duration_pipeline(seed: int = 11) -> Pipeline:
    """Replace categories by their mean duration, assemble features, fit gradient-boosted trees.

    Means are numbers, so the trees take any number of distinct categories.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    means = TargetEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_mean" for c in CATEGORICAL_FEATURES],
        labelCol=LABEL, targetType="continuous", smoothing=5.0, handleInvalid="keep",
    )
    # the encoder leaves the categories' description on its output; a sum has none, so trees see plain numbers
    plain = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"{c}_mean + 0D AS {c}_minutes" for c in CATEGORICAL_FEATURES) + " FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_minutes" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    model = GBTRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction", maxIter=25, maxDepth=5,
        seed=seed,
    )
    return Pipeline(stages=[*indexers, means, plain, assembler, model])


def train_duration_model(examples: DataFrame, split: dt.datetime = MODEL_SPLIT) -> PipelineModel:
    return duration_pipeline().fit(_prepared(examples.where(F.col("startdate_tstamp") < F.lit(split))))


def median_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """The training median of the label per operation (overall median for unseen operations) on test rows."""
    per_op = train.groupBy("operazione_code").agg(F.median(LABEL).alias("_op_median"))
    overall = train.agg(F.median(LABEL)).first()[0]
    return (
        test.join(per_op, test["operazione_code"].eqNullSafe(per_op["operazione_code"]), "left")
        .drop(per_op["operazione_code"])
        .withColumn("baseline", F.coalesce(F.col("_op_median"), F.lit(overall)))
    )


def duration_model_errors(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """The model's mean absolute error on the test logs next to that of the median baseline."""
    train = examples.where(F.col("startdate_tstamp") < F.lit(MODEL_SPLIT))
    test = examples.where(F.col("startdate_tstamp") >= F.lit(MODEL_SPLIT))
    scored = model.transform(_prepared(median_baseline(train, test)))
    return scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col(LABEL))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - F.col(LABEL))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_test"),
    )


def duration_model_report(spark: SparkSession, landing_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save the model, and report its test error next to the baseline's."""
    examples = duration_examples(spark, landing_dir)
    model = train_duration_model(examples)
    path = model_dir or new_work_dir(spark, "duration-model")
    model.write().overwrite().save(path)
    return duration_model_errors(model, examples).withColumn("model_path", F.lit(path))


def operation_duration_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predicted actual minutes of every log started on or after the split, from a model trained before it.

    The model and its test error beside the baseline's are stored together below the work folder.
    """
    examples = duration_examples(spark, landing_dir)
    model = train_duration_model(examples)
    folder = new_work_dir(spark, "duration-model")
    model.write().save(f"{folder}/model")
    duration_model_errors(model, examples).write.json(f"{folder}/errors")
    test = examples.where(F.col("startdate_tstamp") >= F.lit(MODEL_SPLIT))
    return model.transform(_prepared(test)).select(
        "pk", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_minutes")
    )


# ---------------------------------------------------------------- forecast

FORECAST_FROM = dt.date(2026, 12, 18)
FORECAST_TO = dt.date(2026, 12, 31)


def daily_pieces_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pieces per department and day, days without production filled with 0, NULL department dropped.

    Every department's days run on to the eve of the forecast at least, so one that
    stopped producing counts as idle since.
    """
    daily = (
        department_daily_summary(spark, landing_dir)
        .where(F.col("reparto_code").isNotNull() & F.col("data_rilevazione_date").isNotNull())
        .select("reparto_code", F.col("data_rilevazione_date").alias("day"), "pieces")
    )
    span = daily.groupBy("reparto_code").agg(F.min("day").alias("_first"), F.greatest(F.max("day"), F.lit(FORECAST_FROM - dt.timedelta(days=1))).alias("_last"))
    calendar = span.select("reparto_code", F.explode(F.sequence("_first", "_last")).alias("day"))
    return calendar.join(daily, ["reparto_code", "day"], "left").select(
        "reparto_code", "day", F.coalesce(F.col("pieces"), F.lit(0)).cast("double").alias("pieces")
    )


def weekday_profile_forecast(
    series: DataFrame, start: dt.date = FORECAST_FROM, end: dt.date = FORECAST_TO
) -> DataFrame:
    """Forecast each department's day as the mean of the same weekday over all days before ``start``."""
    history = series.where(F.col("day") < F.lit(start))
    profile = history.groupBy("reparto_code", F.dayofweek("day").alias("_weekday")).agg(
        F.avg("pieces").alias("_mean")
    )
    horizon = (
        series.select("reparto_code")
        .distinct()
        .select("reparto_code", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    )
    return horizon.join(
        profile, (horizon["reparto_code"] == profile["reparto_code"]) & (F.dayofweek(horizon["day"]) == profile["_weekday"]), "left"
    ).select(
        horizon["reparto_code"],
        "day",
        F.greatest(F.coalesce(F.col("_mean"), F.lit(0.0)), F.lit(0.0)).alias("forecast_pieces"),
    )


def daily_pieces_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pieces per department for each day of the two forecast weeks, from the weekday profile before them."""
    return weekday_profile_forecast(daily_pieces_series(spark, landing_dir))
