"""REST fetching on executors with injected transports; no network is used."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.sources import  rest


class EchoTransport:
    """Answers with the request's method, URL and Authorization header."""

    def __call__(self, method, url, headers):
        if "missing" in url:
            return 404, "json", "not found"
        return 200, "json", f"{method} {url} {headers.get('Authorization', '')}"


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, url string, method string")


def test_fetch_with_basic_auth(spark):
    df = _requests(spark, [(1, "http://api.example/orders?page=1", "GET"), (2, "http://api.example/missing", "GET")])
    # Made-up credentials for the test.
    got = {r.request_id: r for r in rest.fetch_responses(df, EchoTransport(), auth=("user", "secret")).collect()}
    token = base64.b64encode(b"user:secret").decode()
    assert got[1].http_status == 200 and got[1].body.endswith(f"Basic {token}")
    assert got[2].http_status == 404
    assert isinstance(got[1].requested_at, dt.datetime)


def test_unknown_auth_rejected_up_front():
    with pytest.raises(ValueError):
        rest.basic_auth_header({"type": "bearer", "token": "x"})


def test_non_idempotent_methods_are_opt_in(spark):
    df = _requests(spark, [(1, "http://api.example/orders", "POST")])
    with pytest.raises(Exception):
        rest.fetch_responses(df, EchoTransport()).collect()
    assert rest.fetch_responses(df, EchoTransport(), allow_unsafe_methods=True).count() == 1


def test_query_parameters_and_formats(spark):
    df = _requests(spark, [(1, "http://api.example/orders", "GET")]).withColumn("query", F.lit("page=2"))
    [row] = rest.fetch_responses(df, EchoTransport(), params={"since": "a b"}, response_format="xml").collect()
    assert (row.url, row.response_format) == ("http://api.example/orders?page=2&since=a+b", "xml")
    kinds = ["application/xml", "application/x-ndjson", "application/json; charset=utf-8", ""]
    assert [rest.format_of(k) for k in kinds] == ["xml", "stream", "json", "json"]
