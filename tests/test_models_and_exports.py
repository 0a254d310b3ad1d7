"""The dormancy model on held-out pairs, and the per-seller workbook export."""

import pytest
from pyspark.sql import functions as F

from fixtures import edge_inputs
from salesmetrics.operators import dormancy
from salesmetrics.operators.base import prepare_sales
from salesmetrics.sources.tables import read_inputs
from salesmetrics.sources.xlsx import read_workbook


def test_dormancy_beats_chance_on_held_out_pairs(spark, sf001):
    p = prepare_sales(read_inputs(spark, sf001))
    days = dormancy.pair_days(p)
    fitted = dormancy.fit_dormancy(days, p.keys)
    assert fitted.training_pairs > 500
    assert fitted.holdout_auc > 0.65
    scored = dormancy.score_pairs(days, p.keys, fitted)
    assert scored.count() == p.seller_customer().count()
    assert scored.where((F.col("dormancy_probability") < 0) | (F.col("dormancy_probability") > 1)).count() == 0


def test_no_model_without_both_outcomes(spark):
    p = prepare_sales(edge_inputs(spark))
    for days in (dormancy.pair_days(p).where("day < '2025-01-20'"), dormancy.pair_days(p).limit(0)):
        fitted = dormancy.fit_dormancy(days, p.keys)
        scored = dormancy.score_pairs(days, p.keys, fitted)
        assert fitted.model is None and scored.count() == days.select(*p.keys, "customer_no").distinct().count()
        assert scored.where("dormancy_probability IS NOT NULL").count() == 0
