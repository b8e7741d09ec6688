"""Forecast queries and the reports on them, with small searches, checked against plain computations."""

import math

import numpy as np
import pytest

from dugout.models import plate_appearances as pam
from dugout.models import presets
from dugout.models.tuning import SearchSpace
from dugout.plans import availability, explanations, forecasts, tuning


@pytest.fixture(scope="module", autouse=True)
def small_searches():
    patch = pytest.MonkeyPatch()
    patch.setattr(presets, "availability_compact_grid", lambda seed=0: presets.product_grid(seed, rounds=(3, 6), depth=(2,)))
    patch.setattr(presets, "pa_final_compact_grid", lambda seed=0: presets.product_grid(seed, rounds=(5,), depth=(2, 3)))
    patch.setattr(presets, "pa_first_compact_grid", lambda seed=0: presets.product_grid(seed, eta=(0.1, 0.3), rounds=(4, 8), depth=(2,)))
    patch.setattr(presets, "BF_COMPACT_SPACE", SearchSpace(depth=(2, 3), rounds=(5, 9), min_child=(1, 3)))
    patch.setattr(presets, "BF_COMPACT_DRAWS", 3)
    patch.setattr(pam, "POOLED_PARAMS", pam.GBTParams(rounds=10, eta=0.3, depth=3))
    patch.setattr(pam, "STAGE_ROUNDS", 8)
    yield
    patch.undo()


def column(df, *names):
    return {r[names[0]]: r[names[1]] for r in df.select(*names).collect()}


def six(values):
    values = np.array([v for v in values if v is not None], dtype=float)
    numbers = [values.min(), *np.quantile(values, (0.25, 0.5)), values.mean(), np.quantile(values, 0.75), values.max()]
    return [pytest.approx(v, abs=0.0051) for v in numbers]


def test_model_frame_ages_and_games_missed(spark):
    lines = spark.createDataFrame([("b", y) for y in (2020, 2021, 2022, 2023)] + [("c", 2023)], "batter string, game_year int")
    missed = spark.createDataFrame(
        [("b", 30, 1, 5, 11, 12, 13, 14.5)],
        "batter string, age int, total_missed_streaks long, total_missed_days_in_streaks long, games_missed_2021 long, "
        "games_missed_2022 long, games_missed_2023 long, predicted_games_missed_2024 double",
    )
    rows = pam.pa_model_frame(lines, missed).orderBy("batter", "game_year").collect()
    assert [(r["age"], r["x_games_missed"]) for r in rows] == [(None, None), (28, 12.0), (29, 13.0), (30, 14.5), (None, None)]


def test_searches_log_every_trial(spark, sf0001):
    trials = forecasts.availability_grid_search(spark, sf0001).orderBy("trial").collect()
    assert [t["rounds"] for t in trials] == [3, 6]
    assert [t["selected"] for t in trials] == [t["mean_rmse"] == min(x["mean_rmse"] for x in trials) for t in trials]
    rounds = forecasts.pa_grid_search_rounds(spark, sf0001).orderBy("trial").collect()
    assert [(r["eta"], r["rounds"]) for r in rounds] == [(0.1, 4), (0.1, 8), (0.3, 4), (0.3, 8)]
    assert all(1 <= r["best_round"] <= r["rounds"] for r in rounds) and rounds[1]["best_rmse"] <= rounds[0]["best_rmse"]
    draws = forecasts.bf_random_search(spark, sf0001).collect()
    assert len(draws) == 3 and min(draws, key=lambda r: (r["rmse"], r["trial"]))["selected"]


def test_forecast_beside_observed(spark, sf0001):
    rows = forecasts.forecast_vs_observed_distribution(spark, sf0001).orderBy("position").collect()
    forecast = column(forecasts.forecast_plate_appearances(spark, sf0001), "batter", "Plate_Appearances")
    observed = column(availability.table(spark, sf0001, "observed_pa"), "batter", "PA")
    assert [r["forecast"] for r in rows] == six(forecast.values())
    assert [r["observed"] for r in rows] == six(observed.values())


def test_trees_and_explanations_of_the_saved_models(spark, sf0001):
    nodes = explanations.forecast_model_trees(spark, sf0001).collect()
    assert {r["model"] for r in nodes} == {"games_missed", "pa_stage_1", "pa_stage_2", "pa_stage_3", "batters_faced"}
    assert len({(r["model"], r["tree"], r["node"]) for r in nodes}) == len(nodes)
    rows = explanations.forecast_explanations(spark, sf0001).collect()
    total = {r["batter"]: r["baseline"] for r in rows}
    for r in rows:
        total[r["batter"]] += r["contribution"]
    forecast = column(forecasts.forecast_plate_appearances(spark, sf0001), "batter", "Plate_Appearances")
    assert total == {b: pytest.approx(math.log(pa), abs=1e-6) for b, pa in forecast.items()}
    assert len(rows) == 18 * len(forecast)


def test_one_search_over_all_models(spark, sf0001):
    points = {
        "games_missed": presets.product_grid(rounds=(3, 6), depth=(2,)),
        "plate_appearances": presets.product_grid(rounds=(5,), depth=(2, 3)),
        "batters_faced": presets.product_grid(rounds=(5, 9), depth=(2,)),
    }
    rows = tuning.tune_forecasts(spark, sf0001, points).collect()
    assert sorted((r["model"], r["trial"]) for r in rows) == sorted((m, i) for m in points for i in (1, 2))
    assert all(r["completions"] == 1 for r in rows)
    assert {(r["trial"], r["rounds"]) for r in rows if r["model"] == "batters_faced"} == {(1, 5), (2, 9)}
    for model in points:
        own = [r for r in rows if r["model"] == model]
        assert [r["trial"] for r in own if r["chosen"]] == [min(own, key=lambda r: (r["rmse"], r["trial"]))["trial"]]
    jobs = forecasts.availability_job(spark, sf0001, points["games_missed"]).trials.collect()
    missed = {r["trial"]: r["rmse"] for r in rows if r["model"] == "games_missed"}
    assert missed == {r["trial"]: pytest.approx(r["mean_rmse"]) for r in jobs}
