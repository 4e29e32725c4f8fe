"""The delay-risk classifier: every spine row scored once, judged on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerofeat.plans import model
from aerofeat.plans.store import DELAY_SERVICE
from tests.conftest import data_dir


def test_model_scores_every_spine_row_and_beats_chance_on_held_out_rows(spark):
    d = data_dir("sf0.1")
    scored = model.delay_risk_model(spark, d)
    spine = spark.read.parquet(d + "/training_spine.parquet")
    assert scored.count() == spine.count() == scored.select("spine_id").distinct().count()
    assert scored.where(~F.col("model_delay_risk").between(0.0, 1.0)).count() == 0
    report = {r.score: r for r in model.evaluation(scored).collect()}
    assert report["model_delay_risk"].held_out_rows > 1000
    assert report["model_delay_risk"].auc > 0.55
    # the learned score is at least as good as the unweighted blend of rates
    assert report["model_delay_risk"].auc >= report["blended_delay_risk"].auc - 0.01


def test_split_is_deterministic(spark):
    d = data_dir("sf0.01")
    spine = spark.read.parquet(d + "/training_spine.parquet")
    training = spine.select("*", *[F.lit(None).cast(t).alias(n) for v in DELAY_SERVICE.views
                                   for n, t in v.features])
    a, _ = model.model_inputs(training)
    b, _ = model.model_inputs(training.repartition(7))
    assert a.select("spine_id", "split").exceptAll(b.select("spine_id", "split")).count() == 0
