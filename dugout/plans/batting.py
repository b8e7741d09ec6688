"""Batting queries over a data folder, each a function of (spark, data_dir).

Every plan reads the raw feed, cleans it and keeps one row per pitch_id with a
single shuffle on (batter, game_pk), then runs the batting operators. SQL
statements beside the plans state the same results for DuckDB over the raw
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.functions import events as ev
from dugout.functions.columns import late_arrival
from dugout.operators import batting as bat
from dugout.operators import sequences as seq
from dugout.plans.common import CLEAN_PITCHES_SQL, batter_game_table, batter_pitches, clean_feed


def _in(codes) -> str:
    return "(" + ", ".join(f"'{c}'" for c in codes) + ")"


def batter_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season batting line per batter: counts and rate stats."""
    return bat.batter_season_lines(batter_pitches(spark, data_dir, bat.LINE_INPUTS))


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season means of contact and outcome measures per batter."""
    return bat.contact_quality(batter_pitches(spark, data_dir, bat.CONTACT_INPUTS))


def hard_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-hit balls, batted-ball events and their ratio per batter-season."""
    return bat.hard_hit_rates(batter_pitches(spark, data_dir, bat.HARD_HIT_INPUTS))


def risp_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting measures with runners in scoring position per batter-season."""
    return bat.risp_splits(batter_pitches(spark, data_dir, bat.RISP_INPUTS))


def batting_order_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average batting-order spot per batter-season, from at_bat_number."""
    return bat.batting_order_spot(batter_pitches(spark, data_dir, bat.ORDER_SPOT_INPUTS))


def batter_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter and game: plate appearances, at-bats, hits, total bases, walks, strikeouts."""
    return bat.batter_game_logs(batter_pitches(spark, data_dir, bat.GAME_LOG_INPUTS))


def batter_team_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting line per batter, season and batting team."""
    return bat.batter_team_splits(batter_pitches(spark, data_dir, bat.TEAM_INPUTS))


def team_season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season batting totals and rates per batting team."""
    return bat.team_season_batting(batter_pitches(spark, data_dir, bat.TEAM_INPUTS))


def season_over_season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in plate appearances and OPS from the previous season on record."""
    return bat.season_over_season(batter_season_lines(spark, data_dir))


def top_hitters(spark: SparkSession, data_dir: str, k: int = 10, min_pa: int = 100) -> DataFrame:
    """The k highest-OPS batters per season with at least min_pa plate appearances."""
    return bat.top_hitters(batter_season_lines(spark, data_dir), k, min_pa)


def late_row_corrections(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """Batter-seasons whose plate appearances or hits change once late rows count."""
    return bat.late_row_corrections(batter_pitches(spark, data_dir, bat.LATE_INPUTS), late_arrival(days))


def lookup_player_seasons(spark: SparkSession, data_dir: str, batters=None) -> DataFrame:
    """Season lines of the given batters, ids matched exactly.

    Without a list, the three batters with the most plate appearances in any
    one season are looked up; that short id list stays a Spark DataFrame and
    filters the lines through a semi-join.
    """
    lines = batter_season_lines(spark, data_dir)
    if batters is None:
        lines = stored(lines, "batter_season_lines")
        most = lines.groupBy("batter").agg(F.max("plate_appearances").alias("most"))
        return lines.join(most.orderBy(F.desc("most"), "batter").limit(3), "batter", "left_semi")
    return bat.lookup_player_seasons(lines, batters)


def switch_hitter_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batter-season's batting side, S for more than one."""
    return seq.switch_hitter_sides(batter_pitches(spark, data_dir, seq.STAND_INPUTS))


def batter_game_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each batter's game dates within the season."""
    return seq.batter_game_order(None, batter_game_table(spark, data_dir)).drop("n_games")


def batter_intervals(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Roughly ten-game intervals per batter-season by date rank."""
    return seq.batter_intervals(None, size, batter_game_table(spark, data_dir)).drop("game_date")


def lineup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pitch, the batter's inferred lineup position."""
    return seq.lineup_positions(batter_pitches(spark, data_dir, seq.LINEUP_INPUTS), games=batter_game_table(spark, data_dir))


def avg_lineup_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average inferred lineup position per batter-season."""
    return seq.avg_lineup_position(batter_pitches(spark, data_dir, seq.LINEUP_INPUTS), games=batter_game_table(spark, data_dir))


def starting_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting batting order of each team in each game."""
    return bat.starting_lineups(clean_feed(spark, data_dir))


# The first nine batters of each team and game by their first pitch.
STARTING_LINEUPS_SQL = """
WITH h AS (
  SELECT *, CASE inning_topbot WHEN 'Top' THEN away_team ELSE home_team END AS team
  FROM pitches WHERE inning_topbot IN ('Top', 'Bot')),
f AS (
  SELECT game_pk, team, batter, row_number() OVER (
    PARTITION BY game_pk, team, batter ORDER BY at_bat_number, pitch_number, pitch_id) AS nth,
    at_bat_number, pitch_number, pitch_id FROM h),
o AS (
  SELECT game_pk, team, batter, row_number() OVER (
    PARTITION BY game_pk, team ORDER BY at_bat_number, pitch_number, pitch_id) AS slot FROM f WHERE nth = 1)
SELECT game_pk, team, CAST(slot AS INTEGER) AS slot, batter, d.game_date
FROM o JOIN (SELECT game_pk, min(game_date) AS game_date FROM pitches GROUP BY game_pk) d USING (game_pk)
WHERE slot <= 9
"""


_PA = _in(ev.PLATE_APPEARANCE)
_AB = _in(ev.AT_BAT)
_HIT = _in(ev.HIT)
_BBE = _in(ev.BATTED_BALL)
_K = _in(ev.STRIKEOUT)

_COUNTS_SQL = f"""
    count(DISTINCT game_pk) AS games_played,
    count(*) FILTER (WHERE events IN {_PA}) AS plate_appearances,
    count(*) FILTER (WHERE events IN {_AB}) AS at_bats,
    count(*) FILTER (WHERE events = 'single') AS singles,
    count(*) FILTER (WHERE events = 'double') AS doubles,
    count(*) FILTER (WHERE events = 'triple') AS triples,
    count(*) FILTER (WHERE events = 'home_run') AS home_runs,
    count(*) FILTER (WHERE events IN {_HIT}) AS hits,
    count(*) FILTER (WHERE events = 'walk') AS walks,
    count(*) FILTER (WHERE events IN {_K}) AS strike_outs,
    count(*) FILTER (WHERE events = 'hit_by_pitch') AS hit_by_pitch,
    count(*) FILTER (WHERE events = 'sac_bunt') AS sacrifice_hits,
    count(*) FILTER (WHERE events = 'sac_fly') AS sacrifice_flies"""

_RATES_SQL = """
    singles + 2 * doubles + 3 * triples + 4 * home_runs AS tb,
    hits / NULLIF(at_bats, 0) AS ba,
    (singles + 2 * doubles + 3 * triples + 4 * home_runs) / NULLIF(at_bats, 0) AS slg,
    (hits + walks + hit_by_pitch) / NULLIF(plate_appearances - sacrifice_hits, 0) AS obp,
    (singles + 2 * doubles + 3 * triples + 4 * home_runs) / NULLIF(at_bats, 0)
      + (hits + walks + hit_by_pitch) / NULLIF(plate_appearances - sacrifice_hits, 0) AS ops,
    walks / NULLIF(plate_appearances, 0) AS bb_perc,
    strike_outs / NULLIF(plate_appearances, 0) AS k_perc"""

# Season batting line per batter.
BATTER_SEASON_LINES_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (SELECT batter, game_year, {_COUNTS_SQL} FROM p GROUP BY batter, game_year)
SELECT batter, game_year, games_played, plate_appearances, at_bats, singles, doubles, triples,
  home_runs, hits, walks, strike_outs, hit_by_pitch, sacrifice_hits, sacrifice_flies, {_RATES_SQL}
FROM c
"""

# Season means of contact measures per batter.
CONTACT_QUALITY_SQL = f"""
WITH {CLEAN_PITCHES_SQL}
SELECT batter, game_year, avg(launch_speed) AS avg_ev, avg(launch_angle) AS avg_la,
  avg(estimated_ba_using_speedangle) AS xba, avg(woba_value) AS woba,
  avg(estimated_woba_using_speedangle) AS xwobacon, avg(delta_run_exp) AS run_exp
FROM p GROUP BY batter, game_year
"""

# Hard-hit balls, batted-ball events and their ratio per batter-season.
HARD_HIT_RATES_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (
  SELECT batter, game_year,
    count(*) FILTER (WHERE launch_speed >= 95 AND (description IS NULL OR description <> 'foul')) AS hard_hit_balls,
    count(*) FILTER (WHERE events IN {_BBE}) AS bbe
  FROM p GROUP BY batter, game_year)
SELECT batter, game_year, hard_hit_balls, bbe,
  CASE WHEN bbe = 0 THEN 0.0 ELSE hard_hit_balls / bbe END AS hard_hit_rate
FROM c
"""

# Scoring-position splits per batter-season.
RISP_SPLITS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (
  SELECT batter, game_year,
    count(*) FILTER (WHERE (on_2b IS NOT NULL OR on_3b IS NOT NULL) AND events IN {_PA}) AS plate_appearances_risp,
    count(*) FILTER (WHERE (on_2b IS NOT NULL OR on_3b IS NOT NULL) AND events = 'walk') AS walks_risp,
    count(*) FILTER (WHERE (on_2b IS NOT NULL OR on_3b IS NOT NULL) AND events IN {_K}) AS strike_outs_risp,
    avg(estimated_woba_using_speedangle) FILTER (WHERE on_2b IS NOT NULL OR on_3b IS NOT NULL) AS xwobacon_risp
  FROM p GROUP BY batter, game_year)
SELECT batter, game_year, plate_appearances_risp, walks_risp, strike_outs_risp, xwobacon_risp,
  walks_risp / NULLIF(plate_appearances_risp, 0) AS bb_perc_risp,
  strike_outs_risp / NULLIF(plate_appearances_risp, 0) AS k_perc_risp
FROM c
"""

# Mean batting-order spot per batter-season.
BATTING_ORDER_SPOT_SQL = f"""
WITH {CLEAN_PITCHES_SQL}
SELECT batter, game_year, avg(((at_bat_number - 1) % 9 + 9) % 9 + 1) AS avg_order_spot
FROM p GROUP BY batter, game_year
"""

# Per batter and game batting counts.
BATTER_GAME_LOGS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (SELECT batter, game_pk, min(game_date) AS game_date, min(game_year) AS game_year, {_COUNTS_SQL}
      FROM p GROUP BY batter, game_pk)
SELECT batter, game_pk, game_date, game_year, plate_appearances, at_bats, hits,
  singles + 2 * doubles + 3 * triples + 4 * home_runs AS tb, walks, strike_outs
FROM c
"""

# Batting line per batter, season and batting team.
BATTER_TEAM_SPLITS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (
  SELECT batter, game_year,
    CASE WHEN inning_topbot = 'Top' THEN away_team WHEN inning_topbot = 'Bot' THEN home_team END AS batting_team,
    {_COUNTS_SQL}
  FROM p GROUP BY ALL),
r AS (SELECT *, {_RATES_SQL} FROM c)
SELECT batter, game_year, batting_team, games_played, plate_appearances, at_bats, hits, tb, ba, obp, slg, ops FROM r
"""

# Season batting totals per batting team.
TEAM_SEASON_BATTING_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (
  SELECT CASE WHEN inning_topbot = 'Top' THEN away_team WHEN inning_topbot = 'Bot' THEN home_team END AS team,
    game_year, count(DISTINCT game_pk) AS games, count(DISTINCT batter) AS batters_used, {_COUNTS_SQL}
  FROM p GROUP BY ALL),
r AS (SELECT *, {_RATES_SQL} FROM c)
SELECT team, game_year, games, batters_used, plate_appearances, at_bats, hits, home_runs, walks,
  strike_outs, ba, obp, slg FROM r
"""

# Change from the previous season on record per batter.
SEASON_OVER_SEASON_BATTING_SQL = f"""
WITH l AS ({BATTER_SEASON_LINES_SQL}),
w AS (
  SELECT batter, game_year, plate_appearances, ops,
    lag(game_year) OVER (PARTITION BY batter ORDER BY game_year) AS prev_year,
    lag(plate_appearances) OVER (PARTITION BY batter ORDER BY game_year) AS prev_pa,
    lag(ops) OVER (PARTITION BY batter ORDER BY game_year) AS prev_ops
  FROM l)
SELECT batter, game_year, prev_year, plate_appearances - prev_pa AS pa_change, ops - prev_ops AS ops_change
FROM w WHERE prev_year IS NOT NULL
"""

# Top ten OPS per season among batters with at least 100 plate appearances.
TOP_HITTERS_SQL = f"""
WITH l AS ({BATTER_SEASON_LINES_SQL}),
r AS (
  SELECT game_year, batter, plate_appearances, ops,
    row_number() OVER (PARTITION BY game_year ORDER BY ops DESC, plate_appearances DESC, batter ASC) AS rank
  FROM l WHERE plate_appearances >= 100 AND ops IS NOT NULL)
SELECT game_year, rank, batter, plate_appearances, ops FROM r WHERE rank <= 10
"""

# Batter-seasons whose plate appearances or hits change once late rows are included.
LATE_ROW_CORRECTIONS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
t AS (SELECT *, epoch_us(loaded_at) <= (date_diff('day', DATE '1970-01-01', game_date) + 2) * 86400000000 AS on_time FROM p),
c AS (
  SELECT batter, game_year,
    count(*) FILTER (WHERE on_time AND events IN {_PA}) AS pa_on_time,
    count(*) FILTER (WHERE events IN {_PA}) AS pa_all,
    count(*) FILTER (WHERE on_time AND events IN {_HIT}) AS hits_on_time,
    count(*) FILTER (WHERE events IN {_HIT}) AS hits_all
  FROM t GROUP BY batter, game_year)
SELECT * FROM c WHERE pa_on_time <> pa_all OR hits_on_time <> hits_all
"""

# Batting side per batter-season, S for more than one side (NULL counted as a side).
SWITCH_HITTER_SIDES_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (
  SELECT batter, game_year, count(DISTINCT stand) + max(CASE WHEN stand IS NULL THEN 1 ELSE 0 END) AS n_sides,
    min(stand) AS only_side, count(*) AS n_pitches
  FROM p GROUP BY batter, game_year)
SELECT batter, game_year, CASE WHEN n_sides > 1 THEN 'S' ELSE only_side END AS side, n_pitches FROM c
"""

_GAME_ORDER_SQL = f"""
{CLEAN_PITCHES_SQL},
g AS (SELECT batter, game_year, game_pk, min(game_date) AS game_date FROM p GROUP BY ALL),
o AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY batter, game_year ORDER BY game_date) AS INTEGER) AS game_order,
    count(*) OVER (PARTITION BY batter, game_year) AS n_games
  FROM g)"""

# Dense rank of each batter's game dates within the season.
BATTER_GAME_ORDER_SQL = f"""
WITH {_GAME_ORDER_SQL}
SELECT batter, game_year, game_pk, game_date, game_order FROM o
"""

_INTERVALS_SQL = f"""{_GAME_ORDER_SQL},
i AS (
  SELECT *, CAST(ceil(game_order / (n_games::DOUBLE / ceil(n_games / 10.0))) AS INTEGER) AS interval FROM o)"""

# About ten-game intervals per batter-season.
BATTER_INTERVALS_SQL = f"""
WITH {_INTERVALS_SQL}
SELECT batter, game_year, game_pk, game_order, interval FROM i
"""

_LINEUP_SQL = f"""{_INTERVALS_SQL},
s AS (
  SELECT p.pitch_id, p.batter, p.game_year, p.game_pk, p.inning_topbot, p.pitch_number_appearance, i.interval,
    CASE WHEN p.times_faced = 1 THEN p.pitcher_at_bat_number END AS seed
  FROM p LEFT JOIN i ON p.batter = i.batter AND p.game_pk = i.game_pk),
f AS (
  SELECT *, last_value(seed IGNORE NULLS) OVER (
    PARTITION BY game_pk, inning_topbot, batter, interval
    ORDER BY pitch_number_appearance ASC NULLS LAST, pitch_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM s),
lp AS (SELECT *, CAST(CASE WHEN filled > 10 THEN 10 ELSE filled END AS INTEGER) AS lineup_pos FROM f)"""

# Per pitch inferred lineup position.
LINEUP_POSITIONS_SQL = f"""
WITH {_LINEUP_SQL}
SELECT pitch_id, batter, game_year, lineup_pos FROM lp
"""

# Average inferred lineup position per batter-season.
AVG_LINEUP_POSITION_SQL = f"""
WITH {_LINEUP_SQL}
SELECT batter, game_year, round_even(100.0 * sum(lineup_pos) / count(lineup_pos), 0) / 100.0 AS avg_lineup_pos
FROM lp GROUP BY batter, game_year
"""


def batter_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full batter-season feature table, written and read back."""
    pitches = batter_pitches(spark, data_dir, seq.BATTER_SEASON_INPUTS)
    return stored(seq.batter_season(pitches, games=batter_game_table(spark, data_dir)), "batter_season_features")


# Every batter-season feature, from the statements above joined on their keys.
BATTER_SEASON_FEATURES_SQL = f"""
WITH l AS ({BATTER_SEASON_LINES_SQL}), c AS ({CONTACT_QUALITY_SQL}), h AS ({HARD_HIT_RATES_SQL}),
a AS ({AVG_LINEUP_POSITION_SQL}), r AS ({RISP_SPLITS_SQL})
SELECT *
FROM l JOIN c USING (batter, game_year) JOIN h USING (batter, game_year)
  JOIN a USING (batter, game_year) JOIN r USING (batter, game_year)
"""


def batter_side_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting line per batter, season and batting side."""
    return bat.batter_side_splits(batter_pitches(spark, data_dir, bat.SIDE_INPUTS))


# Batting line per batter, season and side.
BATTER_SIDE_SPLITS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (SELECT batter, game_year, stand, {_COUNTS_SQL} FROM p GROUP BY ALL),
r AS (SELECT *, {_RATES_SQL} FROM c)
SELECT batter, game_year, stand, games_played, plate_appearances, at_bats, hits, tb, ba, obp, slg, ops FROM r
"""

# Season lines of the three batters with the most plate appearances in any one season.
LOOKUP_PLAYER_SEASONS_SQL = f"""
WITH l AS ({BATTER_SEASON_LINES_SQL}),
ids AS (SELECT batter FROM l GROUP BY batter ORDER BY max(plate_appearances) DESC, batter LIMIT 3)
SELECT * FROM l WHERE batter IN (SELECT batter FROM ids)
"""


def batter_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter and date: the line that date and over the batter's last ten dates played."""
    return bat.rolling_form(batter_pitches(spark, data_dir, bat.GAME_LOG_INPUTS))


# Per batter and date, with sums and rates over the last ten dates played in the season.
BATTER_ROLLING_FORM_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (SELECT batter, game_year, game_date, {_COUNTS_SQL} FROM p GROUP BY batter, game_year, game_date),
d AS (SELECT batter, game_year, game_date, plate_appearances, at_bats, hits,
        singles + 2 * doubles + 3 * triples + 4 * home_runs AS tb, walks, strike_outs FROM c),
r AS (
  SELECT *,
    sum(plate_appearances) OVER w AS plate_appearances_last_10, sum(at_bats) OVER w AS at_bats_last_10,
    sum(hits) OVER w AS hits_last_10, sum(tb) OVER w AS tb_last_10, sum(walks) OVER w AS walks_last_10,
    sum(strike_outs) OVER w AS strike_outs_last_10
  FROM d
  WINDOW w AS (PARTITION BY batter, game_year ORDER BY game_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT *, hits_last_10 / NULLIF(at_bats_last_10, 0) AS ba_last_10, tb_last_10 / NULLIF(at_bats_last_10, 0) AS slg_last_10,
  strike_outs_last_10 / NULLIF(plate_appearances_last_10, 0) AS k_perc_last_10
FROM r
"""
