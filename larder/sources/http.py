"""Loading frontier URLs over HTTP, one request per URL, failures kept as rows.

Each host's URLs are dealt to a set number of buckets that are fetched side by
side, which is how many requests a site gets at once. Bodies are returned
whatever the status; a failed request becomes a row with ``error`` set. The
transport is a plain callable, so tests and offline runs can inject their own.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import urls

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (url, timeout seconds) -> (status, body); raises on a failed request.
Transport = Callable[[str, float], tuple[int, str]]

# Requests that one host gets at the same time.
HOST_BUCKETS = 4
# Pages handed on at once, so that a task holds few bodies in memory.
PAGES_AT_ONCE = 64

FETCHED = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """One GET with the standard library; non-2xx answers still return their body."""
    request = urllib.request.Request(url, headers={"User-Agent": "larder-crawler"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def fetch_bucket(host_buckets: int) -> Column:
    """Bucket of a request among its host's, from its crawl and URL alone, so that retries agree."""
    return F.pmod(F.xxhash64("crawl_id", "url"), F.lit(host_buckets)).cast("int")


def load_plan(frontier: DataFrame, host_buckets: int = HOST_BUCKETS) -> DataFrame:
    """``host, bucket, urls, host_urls``: how the requests of ``frontier`` fall into the buckets of each host.

    Every bucket has a row, also an empty one. URLs without a host are left out.
    """
    hosts = urls.with_absolute_url(frontier.select("crawl_id", "url"), "url", "_parsed").select(
        F.lower(urls.url_host(F.col("_parsed"))).alias("host"), fetch_bucket(host_buckets).alias("bucket")
    )
    counts = [F.count(F.when(F.col("bucket") == b, 1)) for b in range(host_buckets)]
    return (
        hosts.where("host <> ''").groupBy("host")
        .agg(F.count("*").alias("host_urls"), F.array(*counts).alias("_counts"))
        .select("host", F.posexplode("_counts").alias("bucket", "urls"), "host_urls")
    )


def fetch_pages(frontier: DataFrame, transport: Transport | None = None, timeout: float = 10.0,
                host_buckets: int = HOST_BUCKETS, partitions: int | None = None) -> DataFrame:
    """Load ``frontier`` (crawl_id, task_id, url, depth) and return one row per URL.

    Apply filters and the page limit before this step: the optimizer cannot
    push them through the Python call. ``host_buckets`` bounds the requests a host
    gets at the same time.
    """
    call = transport or urllib_transport
    n = partitions or int(frontier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = frontier.select("crawl_id", "task_id", "url", "depth").repartition(
        n, urls.url_host(F.col("url")), fetch_bucket(host_buckets)
    )

    def load(batches):
        for part in (b.slice(i, PAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAGES_AT_ONCE)):
            rows = part.to_pylist()
            out = {name: [] for name in FETCHED.fieldNames()}
            for row in rows:
                status, body, error = None, None, None
                try:
                    status, body = call(row["url"], timeout)
                except Exception as exc:  # any failed request becomes a row
                    error = f"{type(exc).__name__}: {exc}"
                out["crawl_id"].append(row["crawl_id"])
                out["task_id"].append(row["task_id"])
                out["url"].append(row["url"])
                out["depth"].append(row["depth"])
                out["status"].append(status)
                out["html"].append(body)
                out["error"].append(error)
                out["fetched_at"].append(int(time.time() * 1_000_000))
            yield pa.RecordBatch.from_pydict({
                "crawl_id": pa.array(out["crawl_id"], pa.int64()),
                "task_id": pa.array(out["task_id"], pa.int64()),
                "url": pa.array(out["url"], pa.string()),
                "depth": pa.array(out["depth"], pa.int32()),
                "status": pa.array(out["status"], pa.int32()),
                "html": pa.array(out["html"], pa.string()),
                "error": pa.array(out["error"], pa.string()),
                "fetched_at": pa.array(out["fetched_at"], pa.timestamp("us", tz="UTC")),
            })

    return spread.mapInArrow(load, FETCHED)


def http_loader(transport: Transport | None = None, timeout: float = 10.0) -> Callable[[DataFrame], DataFrame]:
    """A page loader for crawls that asks the live sites."""
    return lambda frontier: fetch_pages(frontier, transport, timeout).withColumnsRenamed(
        {"status": "http_status", "error": "fetch_error"}
    )
