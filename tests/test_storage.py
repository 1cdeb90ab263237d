"""Model directories, published tables, the ratings CSV scan and message sinks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.recommendation import ALSModel

from table_folders import data_root
from reelrank.plans.common import saved_model
from reelrank.schemas import FLAT_RECS_SCHEMA
from reelrank.sources.messages import read_keyed_messages, write_keyed_messages
from reelrank.sources.model_store import FactorModel, load_model, save_model
from reelrank.sources.ratings_csv import scan_ratings_csv, write_ratings_csv
from reelrank.sources.rec_table import publish_table, read_published_table


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def test_model_round_trip_overwrite_and_missing_path(spark):
    model = saved_model(spark, os.path.join(data_root(), "sf0.01"))
    path = _scratch("model")
    small = FactorModel(model.user_factors.limit(3), model.item_factors.limit(2), 16)
    save_model(small, path)
    save_model(model, path)
    loaded = load_model(spark, path)
    assert loaded.rank == 16
    assert sorted(loaded.sides().collect()) == sorted(model.sides().collect())
    assert ALSModel.load(path).userFactors.count() == model.user_factors.count()
    with pytest.raises(Exception):
        load_model(spark, _scratch("absent"))


def test_published_table_replaces_the_previous_version(spark):
    root = _scratch("table")
    first = spark.createDataFrame([(1, 1, 10, 1.0), (2, 1, 11, 2.0)], FLAT_RECS_SCHEMA)
    second = spark.createDataFrame([(3, 1, 12, 3.0)], FLAT_RECS_SCHEMA)
    publish_table(first, root)
    assert sorted(r.userId for r in read_published_table(spark, root, FLAT_RECS_SCHEMA).collect()) == [1, 2]
    publish_table(second, root)
    assert [r.userId for r in read_published_table(spark, root, FLAT_RECS_SCHEMA).collect()] == [3]


def test_dirty_csv_lines_parse_field_by_field(spark):
    path = _scratch("ratings.csv")
    os.makedirs(path)
    # Made-up export lines: clean, bad id, missing rating, short, long, out of range, repeat.
    lines = [
        "userId,movieId,rating,timestamp",
        "1,10,4.0,964982703",
        "1,x,3.5,964982704",
        "2,10,,964982705",
        "3,10",
        "4,10,4.5,964982706,extra",
        "5,10,7.0,964982707",
        "1,10,2.0,964982999",
        "6,11,NaN,964982708",
    ]
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(scan_ratings_csv(spark, path).collect(), key=lambda r: (r.userId, r.timestamp or 0))
    as_tuples = [(r.userId, r.movieId, r.rating, r.timestamp) for r in got]
    assert as_tuples[:6] == [
        (1, 10, 4.0, 964982703),
        (1, None, 3.5, 964982704),
        (1, 10, 2.0, 964982999),
        (2, 10, None, 964982705),
        (3, 10, None, None),
        (4, 10, 4.5, 964982706),
    ]
    assert as_tuples[6] == (5, 10, 7.0, 964982707)
    assert as_tuples[7][0] == 6 and as_tuples[7][2] != as_tuples[7][2]


def test_message_sink_appends_and_keeps_nulls_apart(spark):
    sink = _scratch("messages")
    rows = [("1", '{"userId":1}'), (None, ""), ("", None), ("7", "x" * 100_000)]
    df = spark.createDataFrame(rows, "key string, value string")
    write_keyed_messages(df, sink)
    assert sorted(read_keyed_messages(spark, sink).collect(), key=str) == sorted(df.collect(), key=str)
    write_keyed_messages(df, sink)
    assert read_keyed_messages(spark, sink).count() == 2 * len(rows)


def test_nulls_written_as_text_read_back_as_nulls(spark, tmp_path):
    rows = [(1, None, 4.0, 5), (None, 2, None, None), (3, 4, float("nan"), 6)]
    table = spark.createDataFrame(rows, "userId int, movieId int, rating float, timestamp long")
    write_ratings_csv(table, str(tmp_path / "csv"), null_text="N/A")
    assert sorted(map(str, scan_ratings_csv(spark, str(tmp_path / "csv")).collect())) == sorted(map(str, table.collect()))
