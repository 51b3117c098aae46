"""Summaries: approximate sizes, model agreement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recline.plans import music


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_approximate_sizes_within_five_percent(spark, scale, request):
    folder = request.getfixturevalue(scale)
    exact = music.play_data_summary(spark, folder).first()
    approx = music.approx_play_summary(spark, folder).first()
    assert approx["rows"] == exact["rows"] and approx["total_plays"] == exact["total_plays"]
    for key in ("users", "artists", "pairs"):
        assert abs(approx[key] / exact[key] - 1) <= 0.05


def test_model_agrees_with_itself(spark, medium):
    same = music.model_agreement(spark, medium, "baseline", "baseline", 10)
    assert same.count() > 0
    assert same.filter((F.col("overlap") != 10) | (F.col("jaccard") != 1.0)).count() == 0


def test_model_agreement_bounds(spark, medium):
    rows = music.model_agreement(spark, medium, "baseline", "trial_rank5", 10).collect()
    assert rows and all(0 <= r["overlap"] <= 10 and 0.0 <= r["jaccard"] <= 1.0 for r in rows)
