"""Hand-worked cases pinning the odd semantics of the batting, pitching and availability tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dugout.functions import events as ev
from dugout.functions.columns import age_as_of
from dugout.operators import availability as av
from dugout.operators import batting as bat
from dugout.operators import evaluation, reports
from dugout.operators import pitching as pit
from dugout.operators import sequences as seq
from dugout.models.plate_appearances import with_residuals
from tests.rows import pitch_rows

ALL_CODES = sorted(set(ev.known_codes())) + ["wild_pitch"]


def test_event_sets_have_expected_sizes():
    assert len(ev.PLATE_APPEARANCE) == 18
    assert len(ev.AT_BAT) == 13
    assert len(ev.BATTED_BALL) == 12
    assert len(ev.ONE_OUT) == 11
    assert len(ev.TWO_OUTS) == 5
    assert len(ev.known_codes()) == 26


def test_batting_line_over_every_code(spark):
    rows = [{"events": c} for c in ALL_CODES] + [{"events": None}]
    assert len(rows) == 28
    line = bat.batter_season_lines(pitch_rows(spark, rows)).first()
    assert line["plate_appearances"] == 18
    assert line["at_bats"] == 13
    assert line["hits"] == 4
    assert line["tb"] == 10
    assert line["strike_outs"] == 2
    assert line["ba"] == pytest.approx(4 / 13)
    assert line["slg"] == pytest.approx(10 / 13)
    assert line["obp"] == pytest.approx(6 / 17)
    hh = bat.hard_hit_rates(pitch_rows(spark, rows)).first()
    assert hh["bbe"] == 12


def test_pitching_line_over_every_code(spark):
    rows = [{"events": c} for c in ALL_CODES] + [{"events": None}]
    line = pit.pitcher_season_lines(pitch_rows(spark, rows)).first()
    assert line["outs_recorded"] == 24
    assert line["innings_pitched"] == pytest.approx(8.0)
    assert line["batters_faced"] == 18
    assert line["strikeouts"] == 1
    assert line["whip"] == pytest.approx(0.625)
    assert line["k_per_9"] == pytest.approx(1.125)


def test_zero_denominators(spark):
    df = pitch_rows(spark, [{"events": "walk"}])
    line = bat.batter_season_lines(df).first()
    assert line["ba"] is None
    assert line["obp"] == pytest.approx(1.0)
    assert bat.hard_hit_rates(df).first()["hard_hit_rate"] == 0.0
    assert bat.risp_splits(df).first()["bb_perc_risp"] is None
    p = pit.pitcher_season_lines(df).first()
    assert p["whip"] == pytest.approx(1.0)
    assert p["bb_per_9"] == 0.0


def test_nan_exit_speed_is_not_hard_hit(spark):
    from dugout.sources.pitches import clean_values

    df = clean_values(pitch_rows(spark, [{"events": "single", "launch_speed": float("nan")},
                                         {"events": "single", "launch_speed": 100.0, "description": None}]))
    r = bat.hard_hit_rates(df).first()
    assert r["hard_hit_balls"] == 1
    assert bat.contact_quality(df).first()["avg_ev"] == pytest.approx(100.0)


def _grid(spark, played: str, team: str = "T", start: int = 1):
    rows = [("b1", team, 2023, start + i, int(c), None) for i, c in enumerate(played)]
    return spark.createDataFrame(rows, "batter string, team string, game_year int, game_pk bigint, played int, game_date date")


@pytest.mark.parametrize("width", [4096, 3])
def test_streaks(spark, width):
    grid = _grid(spark, "00000" + "1" + "0000" + "1" + "000000")
    assert av.games_missed(grid).first()["missed"] == 15
    s = av.absence_streaks(grid, bucket_width=width).first()
    assert (s["total_missed_streaks"], s["total_missed_days_in_streaks"]) == (2, 11)


def test_cap_binds(spark):
    grid = _grid(spark, "0" * 20)
    assert av.games_missed(grid, cap=7).first()["missed"] == 7


def test_traded_batter(spark):
    games = [(1, "A", "C"), (2, "A", "B"), (3, "B", "C"), (4, "A", "B"), (5, "B", "C"), (6, "A", "C")]
    rows = []
    for g, home, away in games:
        rows.append({"game_pk": g, "home_team": home, "away_team": away, "batter": "other", "inning_topbot": "Top"})
    rows.append({"game_pk": 1, "home_team": "A", "away_team": "C", "batter": "t", "inning_topbot": "Bot"})
    rows.append({"game_pk": 5, "home_team": "B", "away_team": "C", "batter": "t", "inning_topbot": "Bot"})
    pitches = pitch_rows(spark, rows)
    appearances = av.batter_appearances(pitches)
    schedule = av.team_schedule(av.games(pitches))
    grid = av.batter_game_grid(av.season_rosters(appearances), schedule, appearances).where("batter = 't'")
    assert grid.count() == 8
    assert av.games_missed(grid).first()["missed"] == 4
    s = av.absence_streaks(grid).first()
    assert (s["total_missed_streaks"], s["total_missed_days_in_streaks"]) == (1, 5)


def test_first_streak_season(spark):
    streaks = spark.createDataFrame(
        [("b", 2022, 1, 6), ("b", 2023, 3, 40)],
        "batter string, game_year int, total_missed_streaks bigint, total_missed_days_in_streaks bigint",
    )
    r = av.first_season_streaks(streaks).first()
    assert (r["total_missed_streaks"], r["total_missed_days_in_streaks"]) == (1, 6)


def test_switch_hitter(spark):
    rows = []
    for b, sides in (("x", ["L", "L"]), ("y", ["L", "R"]), ("z", ["L", None])):
        rows += [{"batter": b, "stand": s} for s in sides]
    got = {r["batter"]: r["side"] for r in seq.switch_hitter_sides(pitch_rows(spark, rows)).collect()}
    assert got == {"x": "L", "y": "S", "z": "S"}


def _season_games(n):
    return [{"game_pk": 100 + i, "game_date": dt.date(2023, 4, 1) + dt.timedelta(days=i)} for i in range(n)]


def test_intervals(spark):
    iv = seq.batter_intervals(pitch_rows(spark, _season_games(25))).groupBy("interval").count()
    assert sorted(r["count"] for r in iv.collect()) == [8, 8, 9]
    iv61 = seq.batter_intervals(pitch_rows(spark, _season_games(61)))
    assert iv61.where("game_order = 61").first()["interval"] == 8


def test_doubleheader_shares_rank(spark):
    rows = [{"game_pk": 1, "game_date": dt.date(2023, 4, 1)}, {"game_pk": 2, "game_date": dt.date(2023, 4, 1)},
            {"game_pk": 3, "game_date": dt.date(2023, 4, 2)}]
    order = {r["game_pk"]: r["game_order"] for r in seq.batter_game_order(pitch_rows(spark, rows)).collect()}
    assert order == {1: 1, 2: 1, 3: 2}


def test_lineup_fill_and_cap(spark):
    seeds = [(2, 11), (1, 3), (2, 12), (1, 14), (2, 23)]
    rows = [{"times_faced": t, "pitcher_at_bat_number": n, "pitch_number_appearance": i + 1} for i, (t, n) in enumerate(seeds)]
    df = pitch_rows(spark, rows)
    got = [r["lineup_pos"] for r in seq.lineup_positions(df).orderBy("pitch_id").collect()]
    assert got == [None, 3, 3, 10, 10]
    assert seq.avg_lineup_position(df).first()["avg_lineup_pos"] == pytest.approx(6.5)


def test_stretches_and_labels(spark):
    rows = [{"game_pk": 100 + i, "game_date": dt.date(2023, 4, 1) + dt.timedelta(days=i), "events": "single"} for i in range(20)]
    df = pitch_rows(spark, rows)
    stretches = pit.pitcher_stretch_lines(df).orderBy("stretch_id").collect()
    assert [r["batters_faced"] for r in stretches] == [9, 9, 2]
    labels = pit.next_period_labels(pit.pitcher_stretch_lines(df), pit.pitcher_season_lines(df))
    got = [r["next_batters_faced"] for r in labels.where("NOT is_season_level").orderBy("stretch_id").collect()]
    assert got == [9, 2]


def test_season_gap_label(spark):
    rows = [{"game_year": 2021, "game_date": dt.date(2021, 5, 1), "events": "single"}] * 100
    rows += [{"game_year": 2023, "game_date": dt.date(2023, 5, 1), "events": "single"}] * 300
    df = pitch_rows(spark, rows)
    labels = pit.next_period_labels(pit.pitcher_stretch_lines(df), pit.pitcher_season_lines(df))
    season = labels.where("is_season_level").collect()
    assert [(r["game_year"], r["next_batters_faced"]) for r in season] == [(2021, 300)]


def test_stretch_sums_equal_season(spark, sf0001):
    from dugout.plans.common import pitcher_pitches

    pitches = pitcher_pitches(spark, sf0001)
    cols = ["outs_recorded", "strikeouts", "walks", "hits_allowed", "HR", "hit_batters", "runs_allowed", "batters_faced", "games_played"]
    summed = pit.pitcher_stretch_lines(pitches).groupBy("pitcher", "game_year").agg(*[F.sum(c).alias(c) for c in cols])
    season = pit.pitcher_season_lines(pitches).select("pitcher", "game_year", *cols)
    a = {(r["pitcher"], r["game_year"]): tuple(r[c] for c in cols) for r in summed.collect()}
    b = {(r["pitcher"], r["game_year"]): tuple(r[c] for c in cols) for r in season.collect()}
    assert a == b and len(a) > 0


def test_age_as_of(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 1),), (dt.date(2000, 3, 2),), (None,)], "b date")
    assert [r[0] for r in df.select(age_as_of("b")).collect()] == [24, 23, None]


def test_residuals(spark):
    frame = spark.createDataFrame([("b", 2022, 500), ("b", 2023, 400)], "batter string, game_year int, plate_appearances bigint")
    p22 = spark.createDataFrame([("b", 450.0)], "batter string, predicted double")
    p23 = spark.createDataFrame([("b", 480.0)], "batter string, predicted double")
    r = with_residuals(frame, p22, p23).where("game_year = 2023").first()
    assert (r["pa_error_22"], r["pa_error_23"]) == (50.0, -80.0)


def test_error_metrics_and_calibration(spark):
    pairs = spark.createDataFrame([("a", 550.0, 500.0), ("b", 480.0, 600.0), ("c", 100.0, 200.0)], "k string, actual double, predicted double")
    m = evaluation.regression_metrics(pairs).first()
    assert m["mae"] == pytest.approx(90.0)
    assert m["rmse"] == pytest.approx(94.6925, abs=1e-4)
    pct = evaluation.tail_pct_value(pairs, 500.0)
    assert pct == pytest.approx(15.0)
    cal = {r["k"]: r["calibrated"] for r in evaluation.calibrate(pairs, pct).collect()}
    assert cal == pytest.approx({"a": 575.0, "b": 690.0, "c": 230.0})
    assert evaluation.calibration_factor(None) == 1.0


def test_best_trial_tie_goes_to_earliest(spark):
    trials = spark.createDataFrame([(3, 1.0), (2, 1.0), (1, None), (4, 2.0)], "trial int, rmse double")
    assert evaluation.best_trial(trials).first()["trial"] == 2


def test_six_numbers_and_density(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    s = reports.six_numbers(df, "v")
    assert [s[k] for k in ("min", "q1", "median", "mean", "q3", "max")] == pytest.approx([1, 1.75, 2.5, 4, 4.75, 10])
    vals = [1.0, 2.0, 3.0, 10.0]
    sd = (sum((v - 4) ** 2 for v in vals) / 3) ** 0.5
    h = reports.bandwidth(4, sd, 1.75, 4.75, 1.0)
    assert h == pytest.approx(1.527028, abs=1e-6)
    brute_at_2 = sum(math.exp(-0.5 * ((2 - v) / h) ** 2) / math.sqrt(2 * math.pi) for v in vals) / (4 * h)
    assert brute_at_2 == pytest.approx(0.170730, abs=1e-6)
    grid = reports.density(spark, df, "v", points=64).orderBy("point").collect()
    for r in grid:
        brute = sum(math.exp(-0.5 * ((r["x"] - v) / h) ** 2) / math.sqrt(2 * math.pi) for v in vals) / (4 * h)
        assert r["density"] == pytest.approx(brute, rel=1e-9, abs=1e-300)
    assert grid[0]["x"] == pytest.approx(1 - 3 * h)
    assert grid[-1]["x"] == pytest.approx(10 + 3 * h)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4, 10)], "v double")
    h = reports.histogram(df, "v", bins=5).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 2, 1, 0, 1]
    assert [r["lo"] for r in h] == [0.0, 2.0, 4.0, 6.0, 8.0]
    one = reports.histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", bins=30).collect()
    assert len(one) == 1 and one[0]["n"] == 2
    assert reports.sturges_bins(28) == 6


def test_frame_helpers(spark):
    from dugout.operators import frames

    df = spark.createDataFrame(
        [("a", 2021, 1.0, None), ("a", 2022, float("inf"), 2.0), ("b", 2023, None, 3.0)],
        "batter string, game_year int, x double, y double",
    )
    assert frames.select_features(df, between=("game_year", "x")).columns == ["game_year", "x"]
    assert frames.select_features(df, drop=["y"], rename={"x": "z"}).columns == ["batter", "game_year", "z"]
    assert frames.filter_seasons(df, [2021, 2023]).count() == 2
    assert frames.drop_missing(df, ["x"]).count() == 2
    assert sorted(r["x"] for r in frames.zero_fill(df, ["x"]).collect()) == [0.0, 0.0, 1.0]
    first = {r["batter"]: r["game_year"] for r in frames.keep_first(df, ["batter"], ["game_year"]).collect()}
    assert first == {"a": 2021, "b": 2023}
    aligned, missing, extra = frames.align_columns(["x", "w"], df)
    assert missing == ["w"] and "batter" in extra and "w" in aligned.columns


def test_one_pass_labels_equal_two_grain_union(spark, sf0001):
    from dugout.plans.common import pitcher_pitches

    pitches = pitcher_pitches(spark, sf0001)
    one = pit.labelled_periods(pitches)
    two = pit.pitcher_training_set(pit.next_period_labels(pit.pitcher_stretch_lines(pitches), pit.pitcher_season_lines(pitches)))
    key = ["pitcher", "game_year", "stretch_id", "is_season_level"]
    a = {tuple(r[k] for k in key): tuple(r) for r in one.collect()}
    b = {tuple(r[k] for k in key): tuple(r) for r in two.collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert x == y or (isinstance(x, float) and y is not None and math.isclose(x, y, rel_tol=1e-12))


def test_histogram_bins_agree_with_reported_edges(spark):
    vals = [0.1 * i for i in range(0, 101)] + [0.3, 0.7, 2.9999999999999996]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    h = reports.histogram(df, "v", bins=10).orderBy("bin").collect()
    assert sum(r["n"] for r in h) == len(vals)
    for v in vals:
        inside = [r["bin"] for r in h if (r["lo"] <= v < r["hi"]) or (r["bin"] == 10 and v == r["hi"])]
        assert len(inside) >= 1
    expected = {}
    for v in vals:
        for r in h:
            if r["lo"] <= v < r["hi"] or (r["bin"] == 10 and v >= r["lo"]):
                expected[r["bin"]] = expected.get(r["bin"], 0) + 1
                break
    assert {r["bin"]: r["n"] for r in h if r["n"]} == expected


def test_workload_trailing_days(spark):
    d = dt.date
    # Pitches per date: 3 on Apr 1 (a doubleheader), 2 on Apr 7, 1 on Apr 8, 4 on May 1; one 2022 date.
    # May 1 looks back to Apr 2, so its 30 days hold Apr 7, Apr 8 and itself; 2022 is another season.
    plan = [(1, d(2023, 4, 1), 2), (2, d(2023, 4, 1), 1), (3, d(2023, 4, 7), 2), (4, d(2023, 4, 8), 1),
            (5, d(2023, 5, 1), 4), (6, d(2022, 9, 30), 5)]
    rows = []
    for game, day, n in plan:
        for k in range(n):
            rows.append({"game_pk": game, "game_date": day, "game_year": day.year,
                         "events": "strikeout" if k == n - 1 else None})
    out = {r["game_date"]: r for r in pit.workload(pitch_rows(spark, rows)).collect()}
    got = {k: (r["pitches_thrown"], r["batters_faced"], r["pitches_last_7d"], r["pitches_last_30d"],
               r["days_pitched_last_30d"]) for k, r in out.items()}
    assert got == {
        d(2023, 4, 1): (3, 2, 3, 3, 1),
        d(2023, 4, 7): (2, 1, 5, 5, 2),
        d(2023, 4, 8): (1, 1, 3, 6, 3),
        d(2023, 5, 1): (4, 1, 4, 7, 3),
        d(2022, 9, 30): (5, 1, 5, 5, 1),
    }


def test_platoon_splits_by_side(spark):
    rows = [{"stand": "L", "events": "strikeout"}, {"stand": "L", "events": "single"},
            {"stand": "R", "events": "walk"}, {"stand": None, "events": "field_out"}, {"stand": "R", "events": None}]
    out = {r["stand"]: r for r in pit.platoon_splits(pitch_rows(spark, rows)).collect()}
    assert (out["L"]["batters_faced"], out["L"]["strikeouts"], out["L"]["hits_allowed"]) == (2, 1, 1)
    assert out["L"]["k_perc"] == pytest.approx(0.5)
    assert (out["R"]["batters_faced"], out["R"]["walks"], out["R"]["bb_perc"]) == (1, 1, 1.0)
    assert (out[None]["batters_faced"], out[None]["outs_recorded"]) == (1, 1)


def test_rolling_form_spans_ten_dates(spark):
    # Twelve dates with one PA each: a single on odd days, a strikeout on even days; a doubleheader on day 3.
    rows = []
    for day in range(1, 13):
        rows.append({"game_pk": day, "game_date": dt.date(2023, 4, day), "events": "single" if day % 2 else "strikeout"})
    rows.append({"game_pk": 100, "game_date": dt.date(2023, 4, 3), "events": "walk"})
    out = {r["game_date"].day: r for r in bat.rolling_form(pitch_rows(spark, rows)).collect()}
    assert len(out) == 12
    assert out[3]["plate_appearances"] == 2 and out[3]["plate_appearances_last_10"] == 4
    assert out[10]["hits_last_10"] == 5 and out[10]["at_bats_last_10"] == 10
    # Day 12 looks back over days 3-12: singles on 3, 5, 7, 9, 11, and the day-3 walk.
    assert (out[12]["plate_appearances_last_10"], out[12]["hits_last_10"], out[12]["walks_last_10"]) == (11, 5, 1)
    assert out[12]["ba_last_10"] == pytest.approx(0.5)
    assert out[12]["k_perc_last_10"] == pytest.approx(5 / 11)


def test_pitcher_season_over_season_skips_gaps(spark):
    # Season lines for one pitcher in 2021 and 2023 (no 2022), and one pitcher with a single season.
    lines = spark.createDataFrame(
        [("p1", 2021, 100, 20.0), ("p1", 2023, 130, 31.0), ("p2", 2022, 50, 10.0)],
        "pitcher string, game_year int, batters_faced long, innings_pitched double",
    )
    rows = pit.season_over_season(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["pitcher"], r["game_year"], r["prev_year"], r["bf_change"]) == ("p1", 2023, 2021, 30)
    assert r["ip_change"] == pytest.approx(11.0)
