"""Dashboard parameters, with expected values written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from verdant.operators import history
from verdant.plans import dashboard, store


def test_a_missing_plant_has_no_series(spark):
    root = scale_dir("sf0.001")
    assert dashboard.plant_series(spark, root, None).count() == 0
    assert dashboard.plant_series(spark, root, -5).count() == 0
    assert dashboard.plant_series(spark, root, 1, "soil_temperature").count() > 0


def test_a_botanist_filter_keeps_their_plants_only(spark):
    root = scale_dir("sf0.01")
    every = dashboard.dry_plants(spark, root)
    name = every.where("botanist_name IS NOT NULL").first()["botanist_name"]
    chosen = dashboard.dry_plants(spark, root, botanist=name)
    assert 0 < chosen.count() == every.where(F.col("botanist_name") == name).count()


def test_both_metrics_rank_countries(spark):
    means = spark.createDataFrame(
        [("A", 10.0, 30.0), ("B", 20.0, 20.0), ("C", None, 25.0)],
        "country_name string, mean_soil_moisture double, mean_soil_temperature double")
    for metric, order in (("mean_soil_moisture", "BAC"), ("mean_soil_temperature", "ACB")):
        ranked = history.metric_ranking(means, metric)
        assert "".join(r.country_name for r in ranked.orderBy("position").collect()) == order


def test_a_name_that_is_no_store_table_is_rejected(spark):
    with pytest.raises(ValueError):
        store.table_scan(spark, scale_dir("sf0.001"), "reading; DROP TABLE plant")
