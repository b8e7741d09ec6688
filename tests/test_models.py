"""Model tests: a planted signal is learned, settings are chosen, models survive save and load."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.models import gbt
from dugout.models.gbt import GBTParams, fit_gbt, feature_importance, load_model, save_model
from dugout.models.presets import (
    BF_COMPACT_SPACE,
    availability_compact_grid,
    availability_full_grid,
    pa_final_compact_grid,
    pa_final_full_grid,
    pa_first_compact_grid,
    product_grid,
)
from dugout.models.tuning import (
    SearchSpace,
    choose_round,
    cv_rounds,
    grid_search,
    mean_baseline_rmse,
    random_search,
    training_rows,
    with_folds,
)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.RandomState(4)
    rows = []
    for i in range(240):
        a, b = float(rng.uniform(0, 10)), float(rng.uniform(0, 1))
        miss = None if i % 17 == 0 else b
        rows.append((f"id{i}", a, miss, 3.0 * a + rng.normal(0, 1)))
    df = spark.createDataFrame(rows, "id string, a double, b double, y double")
    with training_rows(with_folds(df, ["id"], 4, 1), ["id"]) as rows:
        yield rows


def test_presets_sizes():
    assert len(availability_full_grid()) == 972
    assert len(pa_final_full_grid()) == 180


def test_choose_round_patience():
    curve = [5, 4, 3, 3.5, 3.6, 3.7, 2.9, 4, 4, 4]
    assert choose_round(curve, patience=3) == (3, 3)
    assert choose_round(curve, patience=10) == (7, 2.9)


def test_cv_rounds_and_signal(spark, planted):
    choice = cv_rounds(planted, ["a", "b"], "y", GBTParams(rounds=15, eta=0.3, depth=3), folds=4, flag_missing=True)
    assert 1 <= choice.best_round <= 15
    assert len(choice.curve) == 15
    assert choice.best_rmse < mean_baseline_rmse(planted, "y")
    assert choice.table(spark).where("chosen").count() == 1


def test_grid_search_picks_lowest(spark, planted):
    grid = product_grid(rounds=(3, 12), eta=(0.3,), depth=(2, 3))
    trials, best, rmse = grid_search(planted, ["a", "b"], "y", grid, folds=4, flag_missing=True)
    rows = trials.orderBy("trial").collect()
    assert len(rows) == 4
    assert sum(r["selected"] for r in rows) == 1
    low = min(r["mean_rmse"] for r in rows)
    assert rmse == pytest.approx(low)
    assert best.rounds == 12


def test_random_search_and_persistence(spark, planted, tmp_path):
    train = planted.where("fold != 0").withColumn("w", F.lit(1.0))
    test = planted.where("fold = 0")
    space = SearchSpace(depth=(2, 3), rounds=(5, 10), min_child=(1, 3), eta=(0.1, 0.3))

    def rmse(model, df):
        return model.transform(df).select(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]

    trials, best, model = random_search(train, test, ["a", "b"], "y", rmse, space, 2, 9, weight="w", flag_missing=True)
    assert trials.count() == 2 and trials.where("selected").count() == 1
    path = str(tmp_path / "m")
    save_model(model, path)
    again = load_model(path)
    a = {r["id"]: r["prediction"] for r in model.transform(test).collect()}
    b = {r["id"]: r["prediction"] for r in again.transform(test).collect()}
    assert a == b
    with pytest.raises(Exception):
        save_model(model, path)
    names = [f for f, _, _ in feature_importance(model)]
    assert names == ["a", "b", "a_missing", "b_missing"]


def test_missing_and_infinite_features_score(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 4.0), (float("inf"), 6.0), (float("nan"), 8.0)], "a double, y double")
    m = fit_gbt(df, ["a"], "y", GBTParams(rounds=2, depth=1))
    assert m.transform(df).where(F.col("prediction").isNull()).count() == 0


@pytest.mark.parametrize(
    "grid, dimensions",
    [
        (availability_compact_grid(), ("rounds", "eta", "depth", "min_child", "subsample")),
        (pa_first_compact_grid(), ("eta", "rounds")),
        (pa_final_compact_grid(), ("gamma", "depth", "min_child")),
        (BF_COMPACT_SPACE.draw(6, 1), ("rounds", "eta", "depth", "min_child", "subsample", "colsample")),
    ],
)
def test_default_searches_vary_every_dimension(grid, dimensions):
    assert all(len({getattr(p, d) for p in grid}) >= 2 for d in dimensions)


def test_fit_repeats_whatever_the_layout(spark, planted):
    """Row samples are drawn per partition, so the same rows in another layout must be dealt alike."""
    params = GBTParams(rounds=4, eta=0.3, depth=2, subsample=0.6, seed=5)

    def predictions(rows):
        with training_rows(rows, ["id"]) as data:
            model = fit_gbt(data, ["a", "b"], "y", params)
            assert data.storageLevel.useMemory
        assert not data.storageLevel.useMemory
        return {r["id"]: r["prediction"] for r in model.transform(planted).collect()}

    assert predictions(planted.repartition(7)) == predictions(planted.orderBy("a"))


def test_trees_are_fitted_on_rows_without_lineage(planted, monkeypatch):
    frames, build = [], gbt.regressor

    def noted(*args):
        trees = build(*args)
        fit = trees.fit
        trees.fit = lambda rows: frames.append(rows) or fit(rows)
        return trees

    monkeypatch.setattr(gbt, "regressor", noted)
    fit_gbt(planted, ["a", "b"], "y", GBTParams(rounds=2, depth=2), flag_missing=True)
    lineage = frames[0].rdd.toDebugString().decode()
    assert "InMemoryTableScan" not in lineage and "ReliableCheckpointRDD" in lineage
    assert frames[0].rdd.getNumPartitions() == planted.rdd.getNumPartitions()
