"""Fetch pages from a REST endpoint on the executors and land the responses.

A table of requests (request_id, url, method, and optionally an encoded query
string) is dealt over ``concurrency`` tasks; each task sends its requests one
by one through a transport and returns one row per response, with the format
that the decoders of :mod:`orderlens.sources.payloads` look at. Task
retries repeat requests, so only idempotent methods run unless
``allow_unsafe_methods`` is set. Credentials stay in the task closure and
never appear in columns or plans. Land the responses (write them) before
decoding, so later steps never repeat the requests.
"""

from __future__ import annotations

import base64
import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.runtime import work_path
from orderlens.sources.tables import api_responses

RESPONSE_SCHEMA = (
    "request_id long, url string, method string, response_format string, requested_at timestamp, http_status int, body string"
)
SAFE_METHODS = {"GET", "HEAD"}

# Ship this module's code with the tasks, so executors need only the standard
# library, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Takes method, url and headers; returns status, response format (json, xml or stream) and body.
Transport = Callable[[str, str, dict], tuple[int, str, str]]


def format_of(content_type: str) -> str:
    """The response format that a Content-Type header stands for."""
    kind = content_type.lower()
    if "xml" in kind:
        return "xml"
    return "stream" if any(name in kind for name in ("ndjson", "jsonl", "json-seq", "stream")) else "json"


class HttpTransport:
    """Plain HTTP(S) with a timeout; answers every status with the format of its Content-Type."""

    def __init__(self, timeout: float = 30.0) -> None:
        self.timeout = timeout

    def __call__(self, method: str, url: str, headers: dict) -> tuple[int, str, str]:
        req = urllib.request.Request(url, method=method, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return self._answer(resp.status, resp)
        except urllib.error.HTTPError as err:
            return self._answer(err.code, err)

    def _answer(self, status: int, response) -> tuple[int, str, str]:
        kind = format_of(response.headers.get("Content-Type", ""))
        return status, kind, response.read().decode("utf-8", errors="replace")


def basic_auth_header(auth: tuple[str, str] | dict | None) -> dict:
    """Authorization header for basic auth; other schemes are rejected up front."""
    if auth is None:
        return {}
    if isinstance(auth, dict):
        if auth.get("type", "basic").lower() != "basic":
            raise ValueError(f"unsupported auth type: {auth.get('type')}")
        auth = (auth["username"], auth["password"])
    user, password = auth
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    return {"Authorization": f"Basic {token}"}


def fetch_responses(
    requests: DataFrame,
    transport: Transport | None = None,
    auth: tuple[str, str] | dict | None = None,
    headers: dict | None = None,
    params: dict | None = None,
    response_format: str | None = None,
    concurrency: int = 8,
    allow_unsafe_methods: bool = False,
) -> DataFrame:
    """One response row per request row, fetched on the executors.

    A request may carry its own encoded ``query`` string; ``params`` are added
    to every request. ``response_format`` overrides the format that the server
    states. At most ``concurrency`` requests run at the same time.
    """
    send = transport or HttpTransport()
    base_headers = {**(headers or {}), **basic_auth_header(auth)}
    common = urllib.parse.urlencode(params or {})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rid, address, method, query in zip(*(batch[c] for c in ("request_id", "url", "method", "query"))):
                method = method or "GET"
                if method.upper() not in SAFE_METHODS and not allow_unsafe_methods:
                    raise ValueError(f"request {rid}: method {method} is not idempotent; pass allow_unsafe_methods")
                parts = [p for p in (query, common or None) if p is not None]
                url = address + ("&" if "?" in address else "?") + "&".join(parts) if parts else address
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, kind, body = send(method, url, dict(base_headers))
                rows.append((rid, url, method, response_format or kind, at, status, body))
            yield pd.DataFrame(rows, columns=["request_id", "url", "method", "response_format", "requested_at", "http_status", "body"])

    query = F.col("query") if "query" in requests.columns else F.lit(None).cast("string").alias("query")
    return requests.select("request_id", "url", "method", query).repartition(concurrency).mapInPandas(fetch, RESPONSE_SCHEMA)


def stored_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer requests from landed responses instead of the endpoint, as for a repeated run.

    Each request gets the newest response of its method and whole url, joined
    by Spark; one without any gets status 404. Takes and returns the same
    columns as :func:`fetch_responses`.
    """
    names = ["response_format", "requested_at", "http_status", "body"]
    newest = responses.groupBy("method", "url").agg(F.max_by(F.struct(*names), F.struct("requested_at", "request_id")).alias("answer"))
    query = F.col("query") if "query" in requests.columns else F.lit(None).cast("string")
    asked = requests.select("request_id", F.concat_ws("?", "url", query).alias("url"), "method")
    found = asked.join(newest, ["method", "url"], "left")
    status = F.coalesce("answer.http_status", F.lit(404)).alias("http_status")
    return found.select("request_id", "url", "method", "answer.response_format", "answer.requested_at", status, "answer.body")


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and continue from the stored copy."""
    responses.write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(path)


def split_query(url_col: str = "url") -> dict[str, Column]:
    """``url`` up to its first question mark, and ``query`` after it (null without one)."""
    at = F.instr(url_col, "?")
    return {
        "query": F.when(at > 0, F.substring(url_col, at + 1, F.length(url_col))),
        "url": F.when(at > 0, F.substring(url_col, F.lit(1), at - 1)).otherwise(F.col(url_col)),
    }


def run_rest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every landed request again from the stored responses, and land the answers."""
    landed = api_responses(spark, tables_dir)
    return land_responses(stored_answers(landed.select("request_id", "url", "method"), landed), work_path(spark, "fetched_responses"))
