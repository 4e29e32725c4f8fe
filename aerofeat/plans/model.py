"""A delay-risk classifier trained on the point-in-time training set.

Features are the 22 service features as known at each spine row's time, with
missing values set to 0 and one indicator per feature view telling whether
the view had a row.  Route features come from the yearly route profile, which
never counts a flight after its own time stamp.  Rows are assigned to training
or held-out by a hash of their airport, carrier and route, so that no such
combination is in both, a logistic
regression is fitted on the labelled training rows with Spark ML, and every
spine row is scored.  Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeat.functions.risk import blended_risk
from aerofeat.plans.scoring import RATE_FEATURES
from aerofeat.plans.store import CARRIER_VIEW, ORIGIN_VIEW, ROUTE_VIEW, WEATHER_VIEW, FeatureService, training_set
from aerofeat.plans.warehouse import Warehouse

ROUTE_YEAR_VIEW = replace(ROUTE_VIEW, name="route_year_stats", keys=("route_id", "flight_year"))
MODEL_SERVICE = FeatureService("delay_model", (ORIGIN_VIEW, CARRIER_VIEW, ROUTE_YEAR_VIEW, WEATHER_VIEW))
ENTITY = ("airport_id", "carrier_id", "route_id")
HELD_OUT_SHARE = 0.2
REGULARIZATION = 0.05
_HASH_SCALE = float(2 ** 31)


def model_inputs(training: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric features with nulls as 0, view-presence flags, the blended risk and the split."""
    cols = []
    out = training
    for view in MODEL_SERVICE.views:
        first = view.feature_names[0]
        flag = f"has_{view.name}"
        out = out.withColumn(flag, F.col(first).isNotNull().cast("double"))
        cols.append(flag)
        for name in view.feature_names:
            out = out.withColumn(f"x_{name}", F.coalesce(F.col(name).cast("double"), F.lit(0.0)))
            cols.append(f"x_{name}")
    risk = blended_risk(*[F.col(c) for c in RATE_FEATURES])
    out = out.withColumn("x_blended_risk", F.coalesce(risk, F.lit(0.0)))
    cols.append("x_blended_risk")
    bucket = (F.xxhash64(*ENTITY).bitwiseAND(F.lit(0x7FFFFFFF).cast("long"))
              .cast("double") / F.lit(_HASH_SCALE))
    out = out.withColumn("split", F.when(bucket < HELD_OUT_SHARE, "held_out").otherwise("train"))
    return out, cols


def fit_and_score(training: DataFrame) -> DataFrame:
    """Fit on labelled training rows and score every row."""
    prepared, cols = model_inputs(training)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=REGULARIZATION),
    ])
    fit_rows = prepared.where((F.col("split") == "train") & F.col("is_late").isNotNull()) \
        .withColumn("label", F.col("is_late").cast("double"))
    model = pipeline.fit(fit_rows)
    scored = model.transform(prepared)
    return scored.select(
        "spine_id", "airport_id", "carrier_id", "route_id", "flight_year", "event_timestamp",
        "is_late", "split",
        vector_to_array("probability")[1].alias("model_delay_risk"),
        blended_risk(*[F.col(c) for c in RATE_FEATURES]).alias("blended_delay_risk"))


def held_out_auc(scored: DataFrame, score_col: str = "model_delay_risk") -> float:
    """Area under the ROC curve on labelled held-out rows."""
    rows = (scored.where((F.col("split") == "held_out") & F.col("is_late").isNotNull()
                         & F.col(score_col).isNotNull())
            .select(F.col(score_col).alias("rawPrediction"),
                    F.col("is_late").cast("double").alias("label")))
    return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(rows)


def evaluation(scored: DataFrame) -> DataFrame:
    """Held-out area under the ROC curve of the model and of the blended risk."""
    spark = scored.sparkSession
    held_out = scored.where((F.col("split") == "held_out") & F.col("is_late").isNotNull())
    rows = [("model_delay_risk", held_out.count(), held_out_auc(scored)),
            ("blended_delay_risk", held_out.where(F.col("blended_delay_risk").isNotNull()).count(),
             held_out_auc(scored, "blended_delay_risk"))]
    return spark.createDataFrame(rows, "score string, held_out_rows long, auc double")


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the point-in-time training set and score every spine flight."""
    wh = Warehouse(spark, data_dir)
    tables = {view.name: wh.table(view.name) for view in MODEL_SERVICE.views}
    training = training_set(wh.input("training_spine"), tables, MODEL_SERVICE)
    return fit_and_score(training)


def delay_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the trained classifier against the blended risk."""
    scored = Warehouse(spark, data_dir).store.replace(delay_risk_model(spark, data_dir), "scored_spine")
    return evaluation(scored)
