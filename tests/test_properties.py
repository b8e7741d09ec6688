"""Properties: partition invariance, idempotent ingest, round trips, exact splits, quantiles, streaming restarts."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dugout.operators.ordered import running_total
from dugout.operators.quantiles import exact_quantiles
from dugout.operators.splits import hashed_split, stratified_split
from dugout.plans import batting
from dugout.sources import pitches as src
from dugout.sources.forecasts import read_forecast, write_forecast
from dugout.sources.tables import table_path
from dugout.streaming.feed import (
    compact_clean_table,
    read_clean_table,
    read_snapshot_with_tail,
    start_feed_stream,
    upsert_batch,
)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_survive_repartitioning(spark, sf0001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _sorted(batting.batter_season_lines(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = _sorted(batting.batter_season_lines(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b and len(a) > 0


def test_ingest_is_idempotent_under_repeats_and_reordering(spark, sf0001, tmp_path):
    raw = src.read_pitches(spark, table_path(sf0001, "pitches"))
    first = _sorted(src.ingest_pitches(spark, raw, str(tmp_path / "a")))
    noisy = raw.unionByName(raw.sample(fraction=0.3, seed=7)).orderBy(F.rand(3))
    second = _sorted(src.ingest_pitches(spark, noisy, str(tmp_path / "b")))
    again = _sorted(src.ingest_pitches(spark, noisy, str(tmp_path / "c")))
    assert first == second == again
    with pytest.raises(Exception):
        src.ingest_pitches(spark, noisy, str(tmp_path / "b"))
    assert _sorted(src.read_clean_pitches(spark, src.clean_path(str(tmp_path / "b")))) == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_quarantine_rules(spark, tmp_path):
    from tests.rows import pitch_rows

    rows = [
        {"pitch_id": 1},
        {"pitch_id": 2, "game_year": 2022},
        {"pitch_id": 3, "inning_topbot": "Mid"},
        {"pitch_id": 4, "away_team": "AAA"},
        {"pitch_id": 5, "events": "", "launch_speed": float("nan")},
    ]
    df = pitch_rows(spark, rows)
    clean = src.ingest_pitches(spark, df, str(tmp_path / "q"))
    assert sorted(r["pitch_id"] for r in clean.collect()) == [1, 5]
    r5 = clean.where("pitch_id = 5").first()
    assert r5["events"] is None and r5["launch_speed"] is None
    q = spark.read.parquet(src.quarantine_path(str(tmp_path / "q")))
    assert sorted(r["pitch_id"] for r in q.collect()) == [2, 3, 4]
    assert q.where("reason IS NULL").count() == 0


def test_forecast_round_trip_keeps_names(spark, tmp_path):
    df = spark.createDataFrame([("b1", 512.5), ("b2", 3.0)], "batter string, Plate_Appearances double")
    path = str(tmp_path / "f")
    write_forecast(df, path)
    back = read_forecast(spark, path)
    assert back.columns == ["batter", "Plate_Appearances"]
    assert _sorted(back) == _sorted(df)
    with pytest.raises(Exception):
        write_forecast(df.limit(1), path)
    assert _sorted(read_forecast(spark, path)) == _sorted(df)


def _training(spark, n=400):
    rng = np.random.RandomState(0)
    labels = rng.randint(1, 60, size=n)
    rows = [(f"p{i % 37}", 2021 + i % 3, i, bool(i % 5 == 0), int(v)) for i, v in enumerate(labels)]
    return spark.createDataFrame(rows, "pitcher string, game_year int, stretch_id int, is_season_level boolean, next_batters_faced bigint")


KEYS = ["pitcher", "game_year", "stretch_id", "is_season_level"]


def test_stratified_split_is_exact_and_repeatable(spark):
    df = _training(spark)
    out = stratified_split(df, KEYS, "next_batters_faced", 0.7, seed=11)
    assert out.count() == df.count()
    assert out.select(*KEYS).distinct().count() == df.count()
    vals = sorted(r[0] for r in df.select("next_batters_faced").collect())
    q = np.percentile(vals, [25, 50, 75])
    per = out.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.count_if("in_train").alias("t")).collect()
    for r in per:
        assert r["t"] == math.ceil(0.7 * r["n"] - 1e-9)
    lower = sum(1 for v in vals if v <= q[0])
    assert [r["n"] for r in sorted(per, key=lambda r: r["stratum"])][0] == lower
    again = stratified_split(df, KEYS, "next_batters_faced", 0.7, seed=11)
    assert _sorted(out.select(*KEYS, "in_train")) == _sorted(again.select(*KEYS, "in_train"))


def test_hashed_split_within_tolerance(spark):
    df = _training(spark, 2000)
    out = hashed_split(df, KEYS, 0.7, seed=5)
    n = out.count()
    t = out.where("in_train").count()
    assert abs(t - 0.7 * n) <= 3 * math.sqrt(0.21 * n) + 1
    assert _sorted(out) == _sorted(hashed_split(df, KEYS, 0.7, seed=5))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.RandomState(1)
    vals = np.concatenate([rng.randint(0, 50, 500), rng.normal(10, 3, 300)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double")
    got = exact_quantiles(df, "v", (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0))
    for p, v in got.items():
        assert v == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_bucketed_running_total_matches_plain_window(spark):
    rng = np.random.RandomState(2)
    rows = [("k%d" % (i % 3), int(o), int(rng.randint(0, 2))) for i, o in enumerate(rng.permutation(3000))]
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    plain = df.withColumn("out", F.sum("v").over(Window.partitionBy("k").orderBy("o")))
    bucketed = running_total(df, ["k"], ["o"], "v", "out", F.floor(F.col("o") / 97))
    assert _sorted(plain) == _sorted(bucketed.select("k", "o", "v", "out"))


def test_stream_restart_and_redelivery(spark, sf0001, tmp_path):
    raw = src.read_pitches(spark, table_path(sf0001, "pitches"))
    expected = _sorted(src.ingest_pitches(spark, raw, str(tmp_path / "batch")))
    landing = tmp_path / "landing"
    parts = raw.withColumn("_part", F.pmod(F.col("pitch_id"), F.lit(3))).cache()
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").write.parquet(str(landing / f"{i:02d}"))
        if i == 1:
            q = start_feed_stream(spark, str(landing / "*"), str(tmp_path / "clean"), str(tmp_path / "quar"),
                                  str(tmp_path / "ckpt"))
            q.awaitTermination()
    parts.where(F.col("_part") == 0).drop("_part").write.parquet(str(landing / "03"))
    q = start_feed_stream(spark, str(landing / "*"), str(tmp_path / "clean"), str(tmp_path / "quar"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = _sorted(read_clean_table(spark, str(tmp_path / "clean")))
    assert got == expected


def test_replayed_batch_does_not_double(spark, sf0001, tmp_path):
    raw = src.read_pitches(spark, table_path(sf0001, "pitches")).limit(200)
    table, quar = str(tmp_path / "t"), str(tmp_path / "q")
    upsert_batch(spark, raw.limit(40), 0, table, quar)
    upsert_batch(spark, raw, 0, table, quar)
    upsert_batch(spark, raw, 0, table, quar)
    upsert_batch(spark, raw, 1, table, quar)
    clean = read_clean_table(spark, table)
    assert clean.count() == clean.select("pitch_id").distinct().count() == raw.select("pitch_id").distinct().count()
    assert os.path.isdir(table)


def test_csv_feed_binds_columns_by_name(spark, sf0001, tmp_path):
    raw = src.read_pitches(spark, table_path(sf0001, "pitches")).limit(300)
    cols = list(reversed(raw.columns))
    path = str(tmp_path / "csv")
    raw.select(*cols).withColumn("events", F.coalesce("events", F.lit("NA"))).write.option("header", True).csv(path)
    back = src.read_pitches(spark, path, fmt="csv")
    assert back.columns == list(src.PITCH_COLUMNS)
    a = {r["pitch_id"]: (r["batter"], r["game_date"], r["launch_speed"]) for r in raw.collect()}
    b = {r["pitch_id"]: (r["batter"], r["game_date"], r["launch_speed"]) for r in back.collect()}
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert x[:2] == y[:2]
        assert (x[2] is None and y[2] is None) or (x[2] is not None and math.isclose(x[2], y[2]))
    assert back.where("events = 'NA'").count() == 0


def test_work_dir_is_stable_and_run_paths_are_fresh(spark):
    from dugout import config

    base = config.work_dir(spark)
    assert config.work_dir(spark) == base
    a, b = config.run_path(spark, "x"), config.run_path(spark, "x")
    assert a != b and a.startswith(base + "/x-") and b.startswith(base + "/x-")
    assert spark.sparkContext.getCheckpointDir()


def test_csv_register_and_actuals(spark, tmp_path):
    from dugout.sources.observed import read_actuals
    from dugout.sources.people import read_people

    # Made-up register rows for the test.
    people = spark.createDataFrame(
        [("2000-03-01", " Doe, Jane ", "p1"), (None, "Roe, Rick", "p2")],
        "birthDate string, name_display string, player_mlb_id string",
    )
    people.write.option("header", True).csv(str(tmp_path / "people"))
    back = read_people(spark, str(tmp_path / "people"), fmt="csv")
    assert back.columns == ["player_mlb_id", "birthDate", "name_display"]
    assert {r["player_mlb_id"]: r["birthDate"] for r in back.collect()}["p2"] is None
    pa = spark.createDataFrame([(512, "b1"), (3, "b2")], "PA int, batter string")
    pa.write.option("header", True).csv(str(tmp_path / "pa"))
    got = read_actuals(spark, str(tmp_path / "pa"), "pa", fmt="csv")
    assert sorted(tuple(r) for r in got.collect()) == [("b1", 512), ("b2", 3)]


def test_presets_and_timeline(spark):
    from dugout.models.presets import pa_first_full_grid
    from dugout.operators.frames import player_timeline

    assert len(pa_first_full_grid()) == 35
    df = spark.createDataFrame([("b", 2022), ("a", None), ("a", 2021)], "batter string, game_year int")
    assert [tuple(r) for r in player_timeline(df, ["batter", "game_year"]).collect()] == [
        ("a", 2021), ("a", None), ("b", 2022)
    ]


def test_scale_settings_grow_with_the_feed():
    from dugout.config import scale_settings

    mib = 1024 * 1024
    small = scale_settings(100 * mib, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 10**12, total_cores=8000)
    parts = int(big["spark.sql.shuffle.partitions"])
    assert parts == math.ceil(0.3 * 100 * 10**12 / (256 * mib))
    assert 16000 <= parts <= 200_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) == 128 * mib
    larger = scale_settings(10**18, total_cores=8)
    assert int(larger["spark.sql.shuffle.partitions"]) == math.ceil(0.3 * 10**18 / (256 * mib))


def test_compacted_snapshot_plus_tail_equals_the_table(spark, sf0001, tmp_path):
    raw = src.read_pitches(spark, table_path(sf0001, "pitches")).orderBy("pitch_id").limit(300).cache()
    table, quar = str(tmp_path / "t"), str(tmp_path / "q")
    upsert_batch(spark, raw.limit(100), 0, table, quar)
    upsert_batch(spark, raw.limit(200), 1, table, quar)
    snapshot = str(tmp_path / "snapshot")
    assert compact_clean_table(spark, table, snapshot) == 1
    with pytest.raises(Exception):
        compact_clean_table(spark, table, snapshot)
    upsert_batch(spark, raw, 2, table, quar)
    upsert_batch(spark, raw.limit(200), 1, table, quar)
    got = read_snapshot_with_tail(spark, snapshot, table)
    assert _sorted(got) == _sorted(read_clean_table(spark, table))
    assert got.count() == got.select("pitch_id").distinct().count()
    assert len([d for d in os.listdir(snapshot) if d.startswith("game_year=")]) >= 1
    raw.unpersist()
