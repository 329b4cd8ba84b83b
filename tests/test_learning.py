"""Evaluate the machine learning models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from pointframe.jobs.inputs import read_archive_points, read_valid_areas
from pointframe.jobs.learning.biomass import biomass_regression, predict_biomass
from pointframe.jobs.learning.classifier import (
    IS_HELD_OUT,
    classify_points,
    point_classifier,
)
from pointframe.jobs.learning.land_cover import land_cover_clusters
from tests.support.archives import Archive, assert_same_rows, read_parquet_rows
from tests.support.awkward_rows import point


def test_classifier_is_accurate_and_ignores_row_order_and_held_out_labels(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    result = point_classifier(spark, data_dir, tmp_path)
    held_out = result.where("is_held_out AND true_group IS NOT NULL").toPandas()
    is_correct = held_out.true_group == held_out.predicted_group
    assert is_correct.mean() > 0.9
    reported = {
        row["true_group"]: row["accuracy"]
        for row in read_parquet_rows(tmp_path / "accuracy")
    }
    assert reported == pytest.approx(
        is_correct.groupby(held_out.true_group).mean().to_dict()
    )
    relabelled = read_archive_points(spark, data_dir).withColumn(
        "classification", expr(f"IF({IS_HELD_OUT}, 6, classification)")
    )
    assert_same_rows(
        classify_points(relabelled.repartition(5)).drop("true_group"),
        result.drop("true_group").collect(),
    )


def test_land_cover_clusters_are_compact(spark, data_root):
    cells = land_cover_clusters(spark, str(data_root / "sf0.01")).toPandas()
    _, expected = Archive(data_root / "sf0.01").query(
        """SELECT survey_id, floor(x / 5)::BIGINT, floor(y / 5)::BIGINT,
                  max(z) - min(z), avg((number_of_returns > 1)::INTEGER), avg(intensity)
           FROM points WHERE classification NOT IN (7, 18) GROUP BY ALL HAVING count(*) >= 10"""
    )
    assert_same_rows(cells.drop(columns="cover_type").itertuples(index=False), expected)
    features = cells[["z_span", "multi_share", "mean_intensity"]]
    scaled = features / features.std(ddof=0)
    distances = (
        (
            scaled.to_numpy()[:, None]
            - scaled.groupby(cells.cover_type).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert set(cells.cover_type) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == cells.cover_type).mean() >= 0.98
    assert distances[np.arange(len(cells)), cells.cover_type].sum() <= 0.5 * scaled.size


def test_biomass_regression_beats_mean_baseline_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    result = biomass_regression(spark, data_dir, tmp_path)
    plots = result.toPandas().merge(pd.read_parquet(f"{data_dir}/areas.parquet"))
    train_mean = plots.biomass[plots.plot_role == "train"].mean()
    reported = {
        row["plot_role"]: row["mean_absolute_error"]
        for row in read_parquet_rows(tmp_path / "errors")
    }
    for split in ("train", "test"):
        split_plots = plots[plots.plot_role == split]
        assert reported[split] == pytest.approx(
            (split_plots.predicted_biomass - split_plots.biomass).abs().mean()
        )
        assert reported[split] < 0.6 * (train_mean - split_plots.biomass).abs().mean()
    relabelled = read_valid_areas(spark, data_dir, "plot").withColumn(
        "biomass", expr("biomass * IF(area_id % 4 = 0, 9, 1)")
    )
    assert_same_rows(
        predict_biomass(read_archive_points(spark, data_dir), relabelled).drop(
            "biomass"
        ),
        result.collect(),
    )


@pytest.mark.parametrize("label", [0, 2])
def test_models_handle_minimal_input(spark, archive, tmp_path, label):
    plot = {
        "area_id": 1,
        "survey_id": 1,
        "area_kind": "plot",
        "ring": [{"x": x, "y": y} for x, y in ((0, 0), (9, 0), (0, 9))],
    }
    minimal_archive = Archive.build(
        tmp_path,
        archive.sample,
        False,
        points=[point(1, n, 1, 1, 1, 1, label) for n in range(12)],
        areas=[plot],
    )
    assert {
        row.predicted_group
        for row in point_classifier(spark, minimal_archive.dir).collect()
    } == {"ground"}
    assert [
        row.cover_type
        for row in land_cover_clusters(spark, minimal_archive.dir).collect()
    ] == [0]
    assert_same_rows(
        biomass_regression(spark, minimal_archive.dir), [(1, "unmeasured", 0.0)]
    )
