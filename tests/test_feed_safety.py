"""Readers and the stream under faults: empty cells, failed reads, data that changes under one path."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dugout.plans import forecasts
from dugout.sources.observed import read_actuals
from dugout.sources.people import read_people
from dugout.sources.pitches import clustered, read_pitches
from dugout.sources.tables import load_pitches, table_path
from dugout.streaming import feed
from tests.rows import pitch_rows


@pytest.mark.parametrize("empty", ["", '""', "NA"])
def test_empty_csv_cells_are_missing(spark, tmp_path, empty):
    def written(name, header, cells):
        path = tmp_path / f"{name}.csv"
        path.write_text(f"{header}\n{cells}\n")
        return str(path)

    path = written("pitches", "game_pk,pitch_id,events,game_date,launch_speed", f"{empty},7,{empty},{empty},{empty}")
    pitch = read_pitches(spark, path, "csv").first()
    assert pitch["pitch_id"] == 7
    assert [pitch[c] for c in ("game_pk", "events", "game_date", "launch_speed", "des")] == [None] * 5
    person = read_people(spark, written("people", "player_mlb_id,birthDate,name_display", f"p1,{empty},{empty}"), "csv").first()
    assert tuple(person) == ("p1", None, None)
    for kind, header in (("games", "player_mlb_id,G"), ("pa", "batter,PA"), ("missed", "batter,games_missed")):
        assert tuple(read_actuals(spark, written(kind, header, f"p1,{empty}"), kind, "csv").first()) == ("p1", None)


def one_game(spark, folder):
    pitches = load_pitches(spark, folder, cluster_by=None)
    game = pitches.agg({"game_pk": "min"}).first()[0]
    return pitches.where(pitches["game_pk"] == game)


def test_batch_fails_when_stored_pitches_cannot_be_read(spark, sf0001, tmp_path, monkeypatch):
    table, rejected = str(tmp_path / "clean"), str(tmp_path / "rejected")
    batch = one_game(spark, sf0001)
    feed.upsert_batch(spark, batch, 0, table, rejected)
    before = feed.read_clean_table(spark, table).count()
    for name in os.listdir(table):
        if name.startswith("game_year="):
            part = next(p for p in (tmp_path / "clean" / name).rglob("*.parquet"))
            part.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        feed.upsert_batch(spark, batch, 1, table, rejected)
    assert before > 0 and not list((tmp_path / "clean").rglob("ingest_batch=1"))


def test_repeated_batch_adds_nothing_and_reads_a_range_of_games(spark, sf0001, tmp_path, capsys):
    table, rejected = str(tmp_path / "clean"), str(tmp_path / "rejected")
    batch = one_game(spark, sf0001)
    for number in (0, 1, 1):
        feed.upsert_batch(spark, batch, number, table, rejected)
    stored = feed.read_clean_table(spark, table)
    assert stored.count() == stored.select("pitch_id").distinct().count() == batch.count()
    feed._stored_ids(spark, table, 2, [2021], (5, 9)).explain()
    assert "GreaterThanOrEqual(game_pk,5), LessThanOrEqual(game_pk,9)" in capsys.readouterr().out
    assert feed._stored_ids(spark, str(tmp_path / "none"), 2, [2021], (5, 9)) is None


def test_other_read_errors_are_raised(spark, monkeypatch):
    def fail(*_):
        raise AnalysisException("made up for this test", errorClass=None)

    monkeypatch.setattr(type(spark.read), "parquet", fail)
    with pytest.raises(AnalysisException):
        feed._stored_ids(spark, "anywhere", 1, [2021], (1, 2))


def test_new_data_under_one_path_is_not_mistaken_for_the_old(spark, sf0001, tmp_path):
    folder = str(tmp_path / "data")
    for name in ("pitches", "people"):
        spark.read.parquet(table_path(sf0001, name)).limit(50).write.parquet(table_path(folder, name))
    built = []

    def build():
        built.append(len(built))
        return built[-1]

    assert [forecasts.once_per_input(spark, "made-up", folder, build) for _ in range(2)] == [0, 0]
    spark.read.parquet(table_path(sf0001, "people")).limit(5).write.mode("append").parquet(table_path(folder, "people"))
    assert forecasts.once_per_input(spark, "made-up", folder, build) == 1
    assert forecasts.once_per_input(spark, "made-up", folder, build, "another grid") == 2


def test_large_feeds_keep_tasks_small(spark):
    """Spark would merge the partitions of so little data into one."""
    feed = pitch_rows(spark, [{"game_pk": i} for i in range(400)])
    parts = clustered(feed, ("batter", "game_pk"), per_task=20).distinct().groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) >= int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert max(r["count"] for r in parts) < 60


def test_only_ids_move_to_find_pitches_of_earlier_batches(spark):
    keys = ["game_year", "game_pk"]
    rows = [{"game_year": 2021, "game_pk": i // 2, "pitch_id": i} for i in range(8)]
    batch = pitch_rows(spark, rows).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).persist()
    assert batch.count() == 8
    known = batch.where("pitch_id < 3").groupBy(*keys).agg(F.collect_set("pitch_id").alias("stored_ids"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        fresh = feed._not_stored(batch, known)
        assert sorted(r["pitch_id"] for r in fresh.collect()) == [3, 4, 5, 6, 7]
        assert "Exchange hashpartitioning(pitch_id" not in fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        batch.unpersist()
