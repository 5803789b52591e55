"""Crawling a paged JSON API from the cluster.

Listing pages are read by a Python data source: partition ``i`` of ``n``
reads pages ``i+1, i+1+n, ...`` until it meets an empty page, so ``n`` tasks
page the listing in parallel (every page after the first empty one is
assumed empty).  The same source can be read as a stream that keeps its
page between runs.  Details are fetched by ``mapInPandas``;
the number of partitions bounds the request concurrency.  Attempts are
bounded, with exponential back-off on 404, 429, 5xx and connection errors,
and a request that never succeeds is returned with its last status so the
crawl can fail naming every such URL after the good records are landed.

``transport`` is any picklable callable ``(url, params) -> (status, body)``;
it may add the seconds to wait that the server asks for.  The default keeps one
TLS connection open in each task.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.parse
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader

Transport = Callable[[str, dict], tuple]
RETRIED = {404, 429, 500, 502, 503, 504}


class KeptConnections:
    """GET over one connection for each host, kept open between requests; every task has its own.

    A call gives ``(status, body, seconds)``: status None on a connection error, and
    the seconds that the server asks to wait before the next request, or None.
    """

    def __init__(self, timeout: float = 30.0, connect: Callable = http.client.HTTPSConnection):
        self.timeout, self.connect, self.open = timeout, connect, {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "open": {}}

    def __call__(self, url: str, params: dict) -> tuple:
        host, target = urllib.parse.urlsplit(url)[1:3]
        query = urllib.parse.urlencode(params)
        for fresh in (host not in self.open, True):
            connection = self.open.pop(host, None) or self.connect(host, timeout=self.timeout)
            try:
                connection.request("GET", f"{target}?{query}" if query else target)
                answer = connection.getresponse()
                body = answer.read().decode("utf-8", "replace")
            except (http.client.HTTPException, OSError):
                connection.close()
                if fresh:
                    return None, None, None
                continue  # The server had closed the kept connection.
            self.open[host] = connection
            wait = answer.headers.get("Retry-After") or ""
            return answer.status, body, float(wait) if wait.isdigit() else None


http_transport = KeptConnections()


@dataclass(frozen=True)
class RetryPolicy:
    """Attempts for each request, and the waits between requests.

    A wait doubles with each attempt from ``base_delay`` seconds, and is never
    shorter than the server asks.  ``interval`` is the least time between two requests
    of a task.
    """

    max_attempts: int = 3
    base_delay: float = 2.0
    interval: float = 0.0
    sleep: Callable[[float], None] = time.sleep

    def call(self, transport: Transport, url: str, params: dict) -> tuple[int, object, object]:
        """(attempts made, last status, body of the first 200 or None)."""
        for attempt in range(1, self.max_attempts + 1):
            if self.interval:
                self.sleep(self.interval)
            status, body, *asked = transport(url, params)
            if status == 200:
                return attempt, status, body
            if status is not None and status not in RETRIED:
                return attempt, status, None
            if attempt < self.max_attempts:
                self.sleep(max(self.base_delay * 2 ** (attempt - 1), *(wait or 0 for wait in asked), 0))
        return self.max_attempts, status, None


class _Stride(InputPartition):
    def __init__(self, index: int, count: int):
        super().__init__(index)
        self.index, self.count = index, count


class ListingReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport, policy: RetryPolicy):
        self.url = options["url"]
        self.per_page = int(options.get("per_page", 100))
        self.stride = int(options.get("partitions", 4))
        self.params = json.loads(options.get("params", "{}"))
        self.transport, self.policy = transport, policy

    def partitions(self):
        return [_Stride(i, self.stride) for i in range(self.stride)]

    def page(self, number: int) -> list[tuple]:
        """The entries of one page; none behind the end of the listing."""
        params = {**self.params, "page": str(number), "per_page": str(self.per_page)}
        _, status, body = self.policy.call(self.transport, self.url, params)
        if status != 200:
            raise RuntimeError(f"listing page {number} of {self.url} failed with status {status}")
        return [(number, position, item.get("id")) for position, item in enumerate(json.loads(body).get("bikes", []))]

    def read(self, partition: _Stride) -> Iterator[tuple]:
        number = partition.index + 1
        while entries := self.page(number):
            yield from entries
            number += partition.count


class ListingStream(SimpleDataSourceStreamReader):
    """A listing as a stream whose offset is the next page, so that a stopped crawl goes on there.

    One batch holds ``pages_per_batch`` pages of ids at most.
    """

    def __init__(self, listing: ListingReader, pages_per_batch: int):
        self.listing, self.pages_per_batch = listing, pages_per_batch

    def initialOffset(self) -> dict:
        return {"page": 1}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        found, number = [], start["page"]
        while number < start["page"] + self.pages_per_batch and (entries := self.listing.page(number)):
            found += entries
            number += 1
        return iter(found), {"page": number}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        for number in range(start["page"], end["page"]):
            yield from self.listing.page(number)


def listing_source(transport: Transport = http_transport, policy: RetryPolicy = RetryPolicy()) -> type:
    """A data source class named ``rest_listing`` reading with ``transport``."""

    class RestListing(DataSource):
        @classmethod
        def name(cls):
            return "rest_listing"

        def schema(self):
            return "page int, position int, bike_id bigint"

        def reader(self, schema):
            return ListingReader(self.options, transport, policy)

        def simpleStreamReader(self, schema):
            return ListingStream(self.reader(schema), int(self.options.get("pages_per_batch", 100)))

    return RestListing


def read_listing(spark: SparkSession, url: str, partitions: int = 4, per_page: int = 100,
                 params: dict | None = None, transport: Transport = http_transport,
                 policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Every listed id of a paged listing: (page, position, bike_id)."""
    spark.dataSource.register(listing_source(transport, policy))
    return (spark.read.format("rest_listing").option("url", url).option("partitions", str(partitions))
            .option("per_page", str(per_page)).option("params", json.dumps(params or {"stolenness": "all"}))
            .load())


def stream_listing(spark: SparkSession, url: str, pages_per_batch: int = 100, per_page: int = 100,
                   params: dict | None = None, transport: Transport = http_transport,
                   policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """The same ids as a stream, page after page; :func:`fetch_details` may follow in the same query.

    The query's checkpoint remembers the page.  A new crawl needs a new checkpoint.
    """
    spark.dataSource.register(listing_source(transport, policy))
    return (spark.readStream.format("rest_listing").option("url", url).option("pages_per_batch", str(pages_per_batch))
            .option("per_page", str(per_page)).option("params", json.dumps(params or {"stolenness": "all"}))
            .load())


def fetch_details(entries: DataFrame, url_template: str, partitions: int = 16,
                  transport: Transport = http_transport, policy: RetryPolicy = RetryPolicy(),
                  requests_per_second: float | None = None) -> DataFrame:
    """Fetch the detail of every listed id: request_url, attempts, status_code, body.

    ``url_template`` holds ``{}`` where the id goes.  ``partitions`` tasks
    run at once and share ``requests_per_second``, if it is given.
    """
    if requests_per_second:
        policy = replace(policy, interval=partitions / requests_per_second)
    prefix, suffix = url_template.split("{}")
    with_url = entries.withColumn("request_url", F.concat(F.lit(prefix), F.col("bike_id").cast("string"),
                                                          F.lit(suffix)))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [policy.call(transport, u, {}) for u in batch["request_url"]]
            batch = batch.copy()
            batch["attempts"] = [r[0] for r in results]
            batch["status_code"] = pd.array([r[1] for r in results], dtype="Int32")
            batch["body"] = [r[2] for r in results]
            yield batch

    schema = with_url.schema.simpleString()[len("struct<"):-1]
    return with_url.repartition(partitions).mapInPandas(
        fetch, f"{schema},attempts int,status_code int,body string")
