"""Plan shape: one pitch-level shuffle per query, no sort-based aggregate, pruned scans."""

import re

import pytest

from dugout.plans import availability, batting, forecasts, pitching
from dugout.sources.pitches import PITCH_COLUMNS, clean_values, distinct_pitches, read_pitches
from dugout.sources.tables import table_path


def physical_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def pitch_level_exchanges(plan):
    return re.findall(r"Exchange hashpartitioning\((?:batter|pitcher|game_year)#\d+, game_pk#\d+L?, \d+\), REPARTITION_BY_COL", plan)


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: batting.batter_season_lines(s, d),
        lambda s, d: forecasts.season_feature_table(s, d),
        lambda s, d: pitching.training_table(s, d),
        lambda s, d: pitching.pitcher_game_logs(s, d),
        lambda s, d: pitching.pitcher_workload(s, d),
        lambda s, d: pitching.pitcher_platoon_splits(s, d),
        lambda s, d: batting.batter_rolling_form(s, d),
    ],
    ids=["season_lines", "feature_table", "training_table", "pitcher_game_logs", "workload", "platoon", "rolling_form"],
)
def test_single_pitch_level_shuffle(spark, sf0001, capsys, build):
    plan = physical_plan(build(spark, sf0001), capsys)
    assert len(pitch_level_exchanges(plan)) == 1, plan
    assert "SortAggregate" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001, capsys):
    plan = physical_plan(batting.batter_season_lines(spark, sf0001), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    cols = {c.split(":")[0] for c in schemas[0].split(",")}
    assert cols == {"pitch_id", "game_pk", "game_year", "batter", "events"}


def test_season_filter_reaches_the_scan(spark, sf0001, capsys):
    from pyspark.sql import functions as F

    df = batting.batter_season_lines(spark, sf0001).where(F.col("game_year") == 2023)
    plan = physical_plan(df, capsys)
    assert "PushedFilters: [IsNotNull(game_year), EqualTo(game_year,2023)]" in plan


def test_window_queries_read_only_their_columns(spark, sf0001, capsys):
    plan = physical_plan(pitching.pitcher_workload(spark, sf0001), capsys)
    cols = {c.split(":")[0] for c in re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0].split(",")}
    assert cols == {"pitch_id", "game_pk", "pitcher", "game_date", "game_year", "events"}
    plan = physical_plan(pitching.pitcher_platoon_splits(spark, sf0001), capsys)
    cols = {c.split(":")[0] for c in re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0].split(",")}
    assert cols == {"pitch_id", "game_pk", "pitcher", "game_year", "events", "stand"}


@pytest.mark.parametrize(
    "build, scans",
    [
        (batting.batter_game_order, 1),
        (batting.lineup_positions, 2),
        (forecasts.season_feature_table, 2),
        (availability.absence_streaks, 0),
        (batting.team_season_batting, 1),
    ],
    ids=["game_order", "lineup_positions", "season_features", "absence_streaks", "team_season"],
)
def test_feed_is_scanned_no_more_than_needed(spark, sf0001, capsys, build, scans):
    """Availability queries read the feed once beforehand, for the stored appearances."""
    plan = physical_plan(build(spark, sf0001), capsys)
    assert len(re.findall(r"FileScan parquet .*pitches.parquet", plan)) == scans, plan


def test_ingest_drops_copies_with_hash_aggregates(spark, sf0001, capsys):
    pitches = read_pitches(spark, table_path(sf0001, "pitches"))
    plan = physical_plan(distinct_pitches(clean_values(pitches), ("game_year", "game_pk"), PITCH_COLUMNS), capsys)
    assert "SortAggregate" not in plan and len(pitch_level_exchanges(plan)) == 1
