"""Revisits over made-up captures: the latest earlier response, validators, headers, a busy URL."""

import datetime as dt
import random

from scoutlens.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"


def at(minute):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)


def resolved(spark, rows):
    return {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_validators_and_headers(spark):
    page = "http://a.example/x?b=2&a=1"
    rows = [
        (1, page, at(1), 200, {"ETag": '"one"', "Content-Length": "5", "Age": "1", "X": "old"}, "first"),
        (2, "HTTP://A.example:80/x?a=1&b=2#part", at(2), 304, {"etag": 'W/"one"', "Content-Length": "0", "AGE": "7"}, None),
        (3, page, at(3), 304, {"ETag": '"two"'}, None),
        (4, page, at(4), 200, {"Last-Modified": "Mon"}, "second"),
        (5, page, at(5), 304, {"last-modified": "Mon"}, None),
        (6, page, at(0), 304, None, None),
        (7, None, at(9), 304, {"ETag": "x"}, None),
        (8, page, at(6), 304, None, None),
        (8, page, at(6), 304, None, None),
        (9, page, at(7), 404, None, "missing"),
    ]
    got = resolved(spark, rows)
    assert {i: (r.outcome, r.source_id, r.body) for i, r in got.items()} == {
        2: ("resolved", 1, "first"),
        3: ("changed", 1, None),
        5: ("resolved", 4, "second"),
        6: ("no_response", None, None),
        7: ("no_response", None, None),
        8: ("resolved", 4, "second"),
    }
    assert got[2].headers == {"etag": 'W/"one"', "content-length": "5", "age": "7", "x": "old"}


def test_busy_url_matches_a_plain_scan(spark):
    rng = random.Random(3)
    rows, expected, last = [], {}, {}
    for i in range(1500):
        url = "http://busy.example/" if rng.random() < 0.7 else f"http://other.example/{rng.randrange(20)}"
        if rng.random() < 0.05:
            last[url] = i
            rows.append((i, url, at(i // 3), 200, None, str(i)))
        else:
            expected[i] = last.get(url)
            rows.append((i, url, at(i // 3), 304, None, None))
    rng.shuffle(rows)
    assert {i: r.source_id for i, r in resolved(spark, rows).items()} == expected


def test_empty_table(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
