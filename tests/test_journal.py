"""Journalled searches, training that stops early, and saved trees as tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.models import batters_faced as bfm
from dugout.models import tuning
from dugout.models.gbt import GBTParams, feature_gains, fit_gbt, save_model
from dugout.models.journal import Trial, TrialJournal
from dugout.models.trees import explain_predictions, split_totals, tree_nodes


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.RandomState(3)
    rows = [(i, float(a), None if i % 9 == 0 else float(b), float(3 * a + b), 1.0 + i % 2) for i, (a, b) in enumerate(rng.rand(240, 2))]
    return tuning.with_folds(spark.createDataFrame(rows, "id int, a double, b double, y double, w double"), ["id"], 3).cache()


def test_search_goes_on_where_it_stopped(spark, tmp_path):
    fitted, stop_at = [], {3}

    def evaluate(params):
        if params.depth in stop_at:
            raise RuntimeError("executor lost")
        fitted.append(params.depth)
        return params.rounds, float("nan") if params.depth == 1 else abs(params.depth - 4.5)

    trials = [Trial("m", i, GBTParams(depth=i), evaluate, "v1") for i in range(1, 7)]
    folder = str(tmp_path / "journal")
    assert TrialJournal(spark, folder).run(trials, limit=2) == 2
    with pytest.raises(RuntimeError):
        TrialJournal(spark, folder).run(trials)
    stop_at.clear()
    journal = TrialJournal(spark, folder)
    journal.run(trials)
    assert sorted(fitted) == [1, 2, 3, 4, 5, 6] and journal.run(trials) == 0
    rows = journal.results(trials).orderBy("trial").collect()
    assert [r["completions"] for r in rows] == [1] * 6
    assert [r["trial"] for r in rows if r["chosen"]] == [4]
    other_data = [Trial("m", 1, GBTParams(depth=1), evaluate, "v2")]
    assert journal.results(other_data).count() == 0 and journal.run(other_data) == 1


def test_training_stops_and_finds_the_same_round(planted, monkeypatch):
    trained = []
    whole = tuning.fold_curves

    def counted(data, features, label, params, *rest, **more):
        trained.append(params.rounds)
        return whole(data, features, label, params, *rest, **more)

    monkeypatch.setattr(tuning, "fold_curves", counted)
    params = GBTParams(rounds=40, eta=1.0, depth=4)
    choice = tuning.cv_rounds(planted, ["a", "b"], "y", params, 3, patience=3)
    assert max(trained) < 40 and len(choice.curve) == max(trained)
    full, _ = tuning.mean_curve(whole(planted, ["a", "b"], "y", params, 3))
    assert (choice.best_round, choice.best_rmse) == tuning.choose_round(full, 3)
    assert choice.curve == pytest.approx(full[: len(choice.curve)])


@pytest.fixture(scope="module")
def saved(planted, tmp_path_factory):
    model = fit_gbt(planted, ["a", "b"], "y", GBTParams(rounds=5, depth=4, subsample=0.8), "w", flag_missing=True)
    path = str(tmp_path_factory.mktemp("models") / "m")
    save_model(model, path)
    return model, path


def test_tree_table_gives_the_predictions(spark, planted, saved):
    model, path = saved
    nodes = {(r["tree"], r["node"]): r for r in tree_nodes(spark, path).collect()}
    assert {t for t, _ in nodes} == {1, 2, 3, 4, 5}
    for (tree, node), r in nodes.items():
        children = [nodes.get((tree, 2 * node + k)) for k in (0, 1)]
        if r["feature"] is None:
            assert children == [None, None] and r["threshold"] is None and r["gain"] is None
        else:
            assert r["gain"] >= 0 and sum(c["training_rows"] for c in children) == r["training_rows"]

    def predict(row):
        total = 0.0
        for tree in range(1, 6):
            node = 1
            while (r := nodes[tree, node])["feature"] is not None:
                value = row[r["feature"]]
                x = float(value is None) if r["missing_flag"] else value or 0.0
                node = 2 * node + (x > r["threshold"])
            total += r["weight"] * r["value"]
        return total

    assert all(predict(r) == pytest.approx(r["prediction"]) for r in model.transform(planted).collect())


def test_importance_three_ways(spark, saved):
    model, path = saved
    nodes = tree_nodes(spark, path)
    totals = {r["feature"]: r for r in split_totals(nodes).collect()}
    assert {f: r["gain"] for f, r in totals.items()} == pytest.approx({f: g for f, g, _ in feature_gains(model)})
    splits = [r for r in nodes.collect() if r["feature"] is not None]
    for feature, r in totals.items():
        own = [s["training_rows"] for s in splits if s["feature"] == feature]
        assert (r["rows_covered"], r["splits"]) == (sum(own), len(own))


def test_contributions_add_up(spark, planted, saved):
    model, path = saved
    rows = explain_predictions(spark, path, planted, "id").collect()
    assert len(rows) == 2 * 240 and len({r["baseline"] for r in rows}) == 1
    sums = {}
    for r in rows:
        sums[r["id"]] = sums.get(r["id"], r["baseline"]) + r["contribution"]
    assert sums == pytest.approx({r["id"]: r["prediction"] for r in model.transform(planted).collect()})
    assert explain_predictions(spark, path, planted.where("false"), "id").count() == 0


def test_table_of_another_source(spark, tmp_path):
    rows = spark.range(60).select(
        F.col("id").cast("string").alias("pitcher"), F.log1p("id").alias("y"),
        *[((F.col("id") * (i + 2)) % 17).cast("double").alias(c) for i, c in enumerate(("HR", "walks", "whip"))],
    )
    path = str(tmp_path / "m")
    save_model(fit_gbt(rows, ["HR", "walks", "whip"], "y", GBTParams(rounds=4, depth=3), flag_missing=True), path)
    other = rows.select(F.lit("x").alias("note"), "whip", F.col("walks"), (F.col("HR") + 5).alias("hr"), "pitcher")
    found = bfm.score_table(path, other).collect()
    assert {(tuple(r["missing_columns"]), tuple(r["extra_columns"])) for r in found} == {(("HR",), ("hr", "note"))}
    complete = bfm.score_table(path, rows.drop("y").withColumn("HR", F.lit(0.0))).collect()
    assert {r["pitcher"]: r["predicted"] for r in found} == {r["pitcher"]: r["predicted"] for r in complete}
    assert all(r["missing_columns"] == r["extra_columns"] == [] for r in complete)
