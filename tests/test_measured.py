"""Tests for aggregate metrics observed during a write."""

from __future__ import annotations

from leadmill.frames import project
from leadmill.measured import ObservedDataFrame
from leadmill.operators.models import fit_probability, predict_probability


def test_observed_write_reports_metrics_without_breaking_model_prediction(
    spark, warehouse
):
    examples_df = project(
        spark.range(100), split="'train'", label="id % 2 = 0", kind="string(id % 2)"
    )
    observed = ObservedDataFrame(
        examples_df, {"examples": "count(*)", "positive": "count_if(label)"}
    )
    stored_df = warehouse.save("examples", observed.rows)
    assert observed.report(scope="'all'").collect() == [("all", 100, 50)]
    predictions_df = predict_probability(
        fit_probability(stored_df, ["kind"]), stored_df
    )
    assert predictions_df.filter("label = (probability > 0.5)").count() == 100
