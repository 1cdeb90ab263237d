"""Request decoding and response encoding on payloads the tests make up."""

from __future__ import annotations

import json

import pytest

from reelrank.functions.requests import decoded_user_id
from reelrank.operators.topk import TopKScorer
from reelrank.plans import request_jobs
from reelrank.schemas import REQUEST_RECORD_SCHEMA

# Made-up payloads covering valid, malformed and borderline requests.
PAYLOADS = [
    (b'{"userId":123}', 123),
    (b'{"userId": 123}', 123),
    (b'{"userId":7,"k":3}', 7),
    (b'{ "client" : "tv" , "userId" : 7 }\n', 7),
    (b'{"userId":-1}', -1),
    (b"{'userId':9}", 9),
    (b'{"userId":0}', 0),
    (b'{"userId":-2147483648}', -2147483648),
    (b'{"userId":2147483647}', 2147483647),
    (b'{"userId":5,"x":"\xff"}', 5),
    (b'{"userId":"123"}', None),
    (b'{"userId":1.0}', None),
    (b'{"userId":1e3}', None),
    (b'{"userId":3000000000}', None),
    (b'{"userId":2147483648}', None),
    (b'{"userId":007}', None),
    (b'{"userid":1}', None),
    (b"{}", None),
    (b'{"userId":null}', None),
    (b"not json", None),
    (b"123", None),
    (b'[{"userId":5}]', None),
    (b'{"user":{"id":5}}', None),
    (b'{"userId":5', None),
    (b'{"userId":5} trailing', None),
    (b'{"userId":5}}', None),
    (b'{"userId":5} {"userId":6}', None),
    (b'{"userId":5},{}', None),
    (b'{"userId":5}],[{}', None),
    (b'{"userId":5,"x":NaN}', None),
    (b'{"x":NaN,"userId":5}', None),
    (b'{"userId":5,"x":[NaN]}', None),
    (b"""{"a":true,"userId":3,"b":-1.5e3,"c":null,'d':'say "x"'}""", 3),
    (b'{"userId":5,"a":01}', None),
    (b'{"userId":5,}', None),
    (b'{"a":"\\"","userId":4}', 4),
    (b'{"a":{"userId":1},"userId":4}', 4),
    (b'{"userId":4,"a":"' + b"x{},:" * 50_000 + b'"}', 4),
    (b"{" + b"".join(b'"f%d":%d,' % (i, i) for i in range(3000)) + b'"userId":4}', 4),
    (b"\xff\xfe\x00{\x00u", None),
    (b"", None),
    (None, None),
]


def test_decoded_user_id(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "i int, value binary")
    got = {r.i: r.userId for r in df.select("i", decoded_user_id("value").alias("userId")).collect()}
    expected = {i: want for i, (_, want) in enumerate(PAYLOADS)}
    assert got == expected


@pytest.fixture
def small_tables(spark, tmp_path):
    """A model of users 1 and 2, two movies, three ratings, and requests made up for the tests."""
    values = [b'{"userId":1}', b'{"userId":9}', b"not json", None, b'{"userId":1}', b'{"userId":2}']
    records = [{"partition": 0, "offset": i, "value": value} for i, value in enumerate(values)]
    tables = {
        "user_requests": spark.createDataFrame(records, REQUEST_RECORD_SCHEMA),
        "saved_user_factors": spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id bigint, features array<float>"),
        "saved_item_factors": spark.createDataFrame([(10, [4.0, 1.0]), (20, [2.0, 3.0])], "id bigint, features array<float>"),
        "movie_ratings": spark.createDataFrame(
            [(1, 30, 4.0, 0), (2, 30, 4.0, 0), (1, 10, 5.0, 0)], "userId bigint, movieId bigint, rating float, timestamp bigint"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_fallback_decodes_and_joins_each_record_once(spark, small_tables, capsys):
    answers = request_jobs.serve_with_fallback(spark, small_tables)
    answers.explain()
    plan = capsys.readouterr().out
    assert "regexp_extract" not in plan and plan.count("decoded-requests") == 2  # to see who asks, and to answer
    got = {(r.offset, r.rank): (r.userId, r.movieId, r.rating, r.source) for r in answers.collect()}
    first = {1: (1, 10, 4.0, "model"), 2: (1, 20, 2.0, "model")}
    assert got == {
        **{(offset, rank): entry for offset in (0, 4) for rank, entry in first.items()},
        **{(1, 1): (9, 30, None, "popular"), (1, 2): (9, 10, None, "popular")},
        **{(5, 1): (2, 20, 3.0, "model"), (5, 2): (2, 10, 1.0, "model")},
    }


@pytest.mark.parametrize("job", [request_jobs.encode_responses, request_jobs.answer_requests])
def test_answers_decode_each_record_once(spark, small_tables, capsys, job):
    answers = job(spark, small_tables)
    answers.explain()
    assert "regexp_extract" not in capsys.readouterr().out
    assert {r.offset for r in answers.collect()} == {0, 4, 5}
