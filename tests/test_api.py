"""The API crawler against an in-process fake API (made-up records, no network)."""

from __future__ import annotations

import json
import pickle
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from revlake.sources.api import KeptConnections, RetryPolicy, fetch_details, read_listing, stream_listing

NO_WAIT = RetryPolicy(max_attempts=3, base_delay=0.0)


class FakeApi:
    """Lists ``n`` ids, 100 per page; id 7 fails twice before answering, id ``lost`` never answers.

    Detail requests are noted in the folder ``log``, one file for each id.
    """

    def __init__(self, n: int, log: Path | None = None, lost: int = 9):
        self.n, self.log, self.lost = n, log, lost

    def requests(self, bike: int) -> int:
        noted = self.log / str(bike)
        return len(noted.read_text()) if noted.exists() else 0

    def __call__(self, url, params):
        if url.endswith("/search"):
            page, per = int(params["page"]), int(params["per_page"])
            ids = list(range((page - 1) * per, min(page * per, self.n)))
            return 200, json.dumps({"bikes": [{"id": i} for i in ids]})
        bike = int(url.rsplit("/", 1)[1])
        if self.log:
            with open(self.log / str(bike), "a") as noted:
                noted.write(".")
        if bike == self.lost or (bike == 7 and self.log and self.requests(7) < 3):
            return 404, '{"error": "Not found"}'
        return 200, json.dumps({"bike": {"id": bike, "title": f"bike {bike}"}})


@pytest.mark.parametrize("n,partitions", [(0, 1), (100, 4), (250, 1), (250, 4)])
def test_listing_reads_every_record_once(spark, n, partitions):
    rows = read_listing(spark, "https://api.invalid/search", partitions=partitions,
                        transport=FakeApi(n), policy=NO_WAIT).collect()
    assert sorted(r["bike_id"] for r in rows) == list(range(n))


def test_details_retry_and_report_failures(spark, tmp_path):
    entries = spark.range(12).select(F.col("id").alias("bike_id"))
    details = fetch_details(entries, "https://api.invalid/bikes/{}", partitions=3,
                            transport=FakeApi(12, tmp_path), policy=NO_WAIT).collect()
    by_id = {r["bike_id"]: r for r in details}
    assert by_id[9]["body"] is None and by_id[9]["attempts"] == 3 and by_id[9]["status_code"] == 404
    assert json.loads(by_id[7]["body"])["bike"]["id"] == 7 and by_id[7]["attempts"] == 3


class CutOffApi(FakeApi):
    """Notes the listing pages asked for in ``log``; from page ``down`` on it does not answer."""

    def __init__(self, n: int, log: Path, down: int):
        super().__init__(n, log)
        self.down = down

    def __call__(self, url, params):
        if "page" in params:
            if int(params["page"]) >= self.down:
                return 503, ""
            with open(self.log / f"page-{params['page']}", "a") as noted:
                noted.write(".")
        return super().__call__(url, params)


def test_a_stopped_crawl_goes_on_at_its_page(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()

    def crawl(down):
        listed = stream_listing(spark, "https://api.invalid/search", pages_per_batch=1, per_page=10,
                                transport=CutOffApi(45, log, down), policy=NO_WAIT)
        return (fetch_details(listed, "https://api.invalid/bikes/{}", partitions=2, transport=FakeApi(45), policy=NO_WAIT)
                .writeStream.format("parquet").option("path", f"{tmp_path}/details")
                .option("checkpointLocation", f"{tmp_path}/checkpoint").start())

    with pytest.raises(StreamingQueryException, match="page 4 of .* failed with status 503"):
        crawl(down=4).awaitTermination(60)
    before = {noted.name: noted.read_text() for noted in log.iterdir()}
    assert set(before) == {"page-1", "page-2", "page-3"}
    query = crawl(down=100)
    query.processAllAvailable()
    query.stop()
    assert all((log / name).read_text() == before[name] for name in ("page-1", "page-2"))
    assert sorted(row["bike_id"] for row in spark.read.parquet(f"{tmp_path}/details").collect()) == [*range(45)]


class FakeServer:
    """Stands in for connections to one host: answers from a list, and notes what is asked of it."""

    def __init__(self, *answers):
        self.answers, self.opened, self.asked = [*answers], 0, []

    def __call__(self, host, timeout):
        self.opened += 1
        return self

    def request(self, method, target):
        self.asked.append(target)

    def getresponse(self):
        answer = self.answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        status, text, self.headers = answer
        self.status, self.read = status, lambda: text.encode()
        return self

    def close(self):
        pass


def test_a_task_keeps_its_connection_and_waits_as_long_as_the_server_asks():
    server, waits = FakeServer((429, "", {"Retry-After": "7"}), (503, "", {}), (200, "ü", {}), (200, "b", {})), []
    transport, policy = KeptConnections(connect=server), RetryPolicy(base_delay=1.0, sleep=waits.append)
    assert policy.call(transport, "https://api.invalid/bikes/1", {"page": "2"}) == (3, 200, "ü")
    assert RetryPolicy(interval=0.5, sleep=waits.append).call(transport, "https://api.invalid/bikes/2", {}) == (1, 200, "b")
    assert server.opened == 1 and waits == [7, 2, 0.5]
    assert server.asked == ["/bikes/1?page=2"] * 3 + ["/bikes/2"]


def test_a_connection_that_the_server_closed_is_opened_again_once():
    server = FakeServer((200, "a", {}), ConnectionResetError(), (200, "b", {}), TimeoutError(), TimeoutError())
    transport = KeptConnections(connect=server)
    assert [transport("https://api.invalid/x", {})[:2] for _ in range(3)] == [(200, "a"), (200, "b"), (None, None)]
    assert server.opened == 3
    assert pickle.loads(pickle.dumps(KeptConnections())).open == {}
