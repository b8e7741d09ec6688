"""Each table query matches its SQL statement run by DuckDB over the same parquet tables."""

import os

import pytest

from dugout.plans import availability, batting, feed, pitching, reports
from tests.oracle import assert_same

CASES = [
    (feed, "ingest_pitches"),
    (feed, "ingest_people"),
    (feed, "observed_next_season"),
    (feed, "event_vocabulary"),
    (feed, "feed_quality_report"),
    (availability, "player_age_next_season"),
    (availability, "age_at_appearance"),
    (availability, "batter_appearances"),
    (availability, "team_schedule"),
    (availability, "season_rosters"),
    (availability, "batter_game_grid"),
    (availability, "games_missed_by_season"),
    (availability, "absence_streaks"),
    (availability, "availability_features"),
    (reports, "observed_games_histogram"),
    (reports, "six_number_summary"),
    (reports, "density_estimate"),
    (batting, "batting_order_spot"),
    (batting, "batter_season_lines"),
    (batting, "contact_quality"),
    (batting, "hard_hit_rates"),
    (batting, "risp_splits"),
    (batting, "switch_hitter_sides"),
    (batting, "batter_game_order"),
    (batting, "batter_intervals"),
    (batting, "lineup_positions"),
    (batting, "avg_lineup_position"),
    (batting, "batter_season_features"),
    (batting, "batter_game_logs"),
    (batting, "batter_team_splits"),
    (batting, "team_season_batting"),
    (batting, "season_over_season_batting"),
    (batting, "top_hitters"),
    (batting, "late_row_corrections"),
    (batting, "lookup_player_seasons"),
    (batting, "batter_side_splits"),
    (pitching, "pitcher_times_through_order"),
    (pitching, "pitcher_season_lines"),
    (pitching, "pitcher_stretch_ids"),
    (pitching, "pitcher_stretch_lines"),
    (pitching, "next_period_labels"),
    (pitching, "pitcher_training_set"),
    (pitching, "pitcher_game_logs"),
    (pitching, "team_pitching_season"),
    (pitching, "pitcher_rest_days"),
    (pitching, "pitcher_platoon_splits"),
    (pitching, "pitcher_workload"),
    (pitching, "pitcher_roles"),
    (batting, "batter_rolling_form"),
    (batting, "starting_lineups"),
    (pitching, "pitcher_season_over_season"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    n = assert_same(df, sf001, getattr(module, name.upper() + "_SQL"), rel=1e-7)
    assert n > 0


ODD = [
    (batting, "batter_season_lines"),
    (batting, "avg_lineup_position"),
    (pitching, "pitcher_stretch_lines"),
    (availability, "availability_features"),
    (feed, "feed_quality_report"),
    (feed, "ingest_people"),
    (pitching, "pitcher_platoon_splits"),
    (pitching, "pitcher_workload"),
    (batting, "batter_rolling_form"),
]


@pytest.mark.parametrize("module,name", ODD, ids=[n for _, n in ODD])
def test_odd_tables(spark, data_root, module, name):
    """The small copy with nulls, repeated rows and repeated keys gives the same results as SQL."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the data folders")
    df = getattr(module, name)(spark, odd)
    assert_same(df, odd, getattr(module, name.upper() + "_SQL"), rel=1e-7)
