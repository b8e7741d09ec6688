"""The bucketed feed and what reads it: results as from the raw feed, and no pitch moved again."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from dugout.operators import careers as op
from dugout.plans import careers
from dugout.sources.bucketed import open_bucketed_feed, valid_pitches
from tests.oracle import assert_same


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables next to the data folders")
    assert assert_same(careers.plate_appearance_log(spark, data_dir), data_dir, careers.PLATE_APPEARANCE_LOG_SQL)
    assert assert_same(careers.player_timeline(spark, data_dir), data_dir, careers.PLAYER_TIMELINE_SQL)


def test_pitches_are_not_shuffled_again(spark, sf0001):
    feed = careers.bucketed_feed(spark, sf0001)
    assert exchanges(op.plate_appearance_log(valid_pitches(feed))) == 0
    assert exchanges(op.batter_game_logs(feed)) == exchanges(op.pitcher_game_logs(feed)) == 0
    path = os.path.dirname(feed.inputFiles()[0].removeprefix("file:"))
    again = open_bucketed_feed(spark, f"pitches_{uuid.uuid4().hex}", path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert exchanges(op.plate_appearance_log(valid_pitches(again))) == 0 and again.count() == feed.count()


def test_timeline_files_follow_one_another(spark, sf0001):
    files = sorted(f.removeprefix("file:") for f in careers.player_timeline(spark, sf0001).inputFiles())
    keys = [(r["player_id"].encode(), r["position"]) for f in files for r in pq.read_table(f, columns=["player_id", "position"]).to_pylist()]
    assert keys and keys == sorted(keys)
