"""REST sources: fetch many addresses in parallel on executors.

``fetch_responses`` takes a DataFrame of addresses and fetches them inside
``mapInPandas`` tasks, so the list of addresses is never gathered on the
driver and the work spreads over the cluster.  ``RestPagesDataSource`` is a
Python data source (``spark.read.format("rest_pages")``) for the common case
of one endpoint with numbered pages; each input partition fetches a range of
pages.

Both return one row per address with the status and the body decoded as
UTF-8, byte for byte.  In strict mode (the default) the first status other
than 200 fails the task and the job, naming the address and status; a
network error fails it with its cause.  A DataFrame built on a source fetches
again on every action, so loads land the responses once and read them back.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from sparkingest.functions.json_elements import data_elements

RESPONSE_SCHEMA = "url string, status int, content_type string, body string, n_bytes bigint"


class FetchFailed(RuntimeError):
    """A fetch returned a status other than 200 in strict mode."""


# A response is a (status, content type, body bytes or None) tuple.  Transports
# and the fetch loop use only the standard library, so the functions shipped to
# executors need nothing from this package there.
Transport = Callable[[str], tuple]


# Statuses worth asking again for: rate limiting and temporary server trouble.
RETRY_STATUSES = (429, 500, 502, 503, 504)


def http_transport(
    headers: dict[str, str] | None = None,
    timeout: float = 30.0,
    retries: int = 0,
    backoff: float = 0.5,
) -> Transport:
    """GET with ``urllib``; ``file://`` addresses return their bytes with status 200.

    With ``retries`` > 0, a network error or a status in ``RETRY_STATUSES`` is
    tried again up to that many times, waiting ``backoff * 2**attempt``
    seconds; the last answer (or error) stands.
    """
    hdrs = {"accept": "application/json", **(headers or {})}

    def once(url: str) -> tuple:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(url, headers=hdrs)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as r:
                status = getattr(r, "status", None) or 200
                return int(status), r.headers.get("content-type"), r.read()
        except urllib.error.HTTPError as e:
            return int(e.code), e.headers.get("content-type") if e.headers else None, e.read() or None

    def get(url: str) -> tuple:
        import time

        for attempt in range(retries + 1):
            last = attempt == retries
            try:
                answer = once(url)
            except OSError:
                if last:
                    raise
                time.sleep(backoff * 2**attempt)
                continue
            if answer[0] not in RETRY_STATUSES or last:
                return answer
            time.sleep(backoff * 2**attempt)
        raise RuntimeError("unreachable")

    return get


def recorded_transport() -> Transport:
    """Replay recorded responses: ``<address>.meta`` holds status and content type, ``<address>.body`` the body.

    Used to replay fetched responses (and to test) without a network.
    """

    def get(url: str) -> tuple:
        import json

        path = url[len("file://") :] if url.startswith("file://") else url
        with open(path + ".meta", encoding="utf-8") as f:
            meta = json.load(f)
        try:
            with open(path + ".body", "rb") as f:
                body = f.read()
        except FileNotFoundError:
            body = None
        return int(meta["status"]), meta.get("content_type"), body


    return get


def fetch_responses(
    addresses: DataFrame,
    url_col: str = "url",
    strict: bool = True,
    transport: Transport | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Fetch every address in ``addresses[url_col]`` on executors.

    Addresses are dealt out evenly over all cores, however few partitions they come in, and
    responses are handed on every few megabytes.  Output: the ``keep`` columns, ``url``, ``status``, ``content_type``,
    ``body`` and ``n_bytes`` (UTF-8 length of the body).
    """
    keep = keep or []
    get = transport or http_transport()
    in_schema = addresses.select(*keep, url_col).schema
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields if f.name in keep)
    out_schema = (out_schema + ", " if out_schema else "") + RESPONSE_SCHEMA

    def fetch(batches):
        import pandas as pd

        names = ["url", "status", "content_type", "body", "n_bytes"]
        for pdf in batches:
            first, size, answers = 0, 0, []
            for i, url in enumerate(pdf[url_col].tolist(), 1):
                status, content_type, body = get(url)
                if strict and status != 200:
                    raise RuntimeError(f"fetch of {url} returned status {status}")
                text, n_bytes = (None, None) if body is None else (body.decode("utf-8"), len(body))
                answers.append((url, status, content_type, text, n_bytes))
                size += n_bytes or 0
                if size >= 4 << 20 or i == len(pdf):
                    kept = pdf[keep].iloc[first:i].reset_index(drop=True)
                    yield pd.concat([kept, pd.DataFrame(answers, columns=names, dtype=object)], axis=1)
                    first, size, answers = i, 0, []

    tasks = max(addresses.sparkSession.sparkContext.defaultParallelism, addresses.rdd.getNumPartitions())
    return addresses.select(*keep, url_col).repartition(tasks).mapInPandas(fetch, out_schema)


def page_address(url: str, page: int, param: str = "page") -> str:
    """The address of a page: ``{page}`` in ``url`` is replaced by its number, or else ``param`` is appended."""
    if "{page}" in url:
        return url.replace("{page}", str(page))
    return f"{url}{'&' if '?' in url else '?'}{param}={page}"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.first = int(options.get("first_page", 1))
        self.last = int(options["last_page"])
        self.per_partition = int(options.get("pages_per_partition", 8))
        self.param = options.get("page_param", "page")
        self.strict = options.get("strict", "true").lower() == "true"
        self.retries = int(options.get("retries", 0))

    def partitions(self):
        return [
            PageRange(p, min(p + self.per_partition - 1, self.last))
            for p in range(self.first, self.last + 1, self.per_partition)
        ]

    def page_url(self, page: int) -> str:
        return page_address(self.url, page, self.param)

    def read(self, partition: PageRange):
        get = http_transport(retries=self.retries)
        for page in range(partition.first, partition.last + 1):
            url = self.page_url(page)
            status, content_type, body = get(url)
            if self.strict and status != 200:
                raise FetchFailed(f"fetch of {url} returned status {status}")
            yield (url, status, content_type, None if body is None else body.decode("utf-8"), None if body is None else len(body))


class RestPagesDataSource(DataSource):
    """``spark.read.format("rest_pages").option("url", u).option("last_page", n).load()``.

    Pages ``first_page`` (default 1) to ``last_page`` are fetched,
    ``pages_per_partition`` (default 8) per input partition.  A ``{page}``
    placeholder in the address is replaced by the page number; otherwise
    ``page_param=N`` is appended.  ``strict`` (default true) fails on a status
    other than 200; ``retries`` retries network errors and 429/5xx answers.
    """

    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestPagesReader(self.options)


def followed_pages(transport: Transport | None = None) -> type[DataSource]:
    """The streaming data source ``followed_pages``: a listing's pages, each once, as they come to hold records.

    Options: ``url`` and ``after_page``, the last page known to be loaded (0 at first).  A page that answers with a status other
    than 200, or without records, ends what there is for now and is asked for again later, so no page is skipped.
    """
    get = transport or http_transport(retries=3)

    class Reader(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.url, self.latest = options["url"], int(options.get("after_page", 0))

        def _has_records(self, page: int) -> bool:
            status, _, body = get(page_address(self.url, page))
            return status == 200 and bool(data_elements((body or b"").decode("utf-8")))

        def initialOffset(self) -> dict:
            return {"page": 0}

        def latestOffset(self) -> dict:
            """The last page in a row that has records, found by steps that double and then halve."""
            step = 1
            while self._has_records(self.latest + step):
                self.latest, step = self.latest + step, 2 * step
            while step > 1:
                step //= 2
                if self._has_records(self.latest + step):
                    self.latest += step
            return {"page": self.latest}

        def partitions(self, start: dict, end: dict) -> list[PageRange]:
            """Ranges of 8 pages; of up to 256 where there are many, as starting a task takes longer than fetching a few pages."""
            size = min(256, max(8, (end["page"] - start["page"]) // 64))
            return [PageRange(p, min(p + size - 1, end["page"])) for p in range(start["page"] + 1, end["page"] + 1, size)]

        def read(self, partition: PageRange):
            for page in range(partition.first, partition.last + 1):
                url = page_address(self.url, page)
                for wait in (0.1, 1, 5, None):  # later pages were there, so this one will be, too
                    status, _, body = get(url)
                    if status == 200:
                        break
                    if wait is None:
                        raise RuntimeError(f"fetch of {url} returned status {status}")
                    time.sleep(wait)
                yield page, url, status, (body or b"").decode("utf-8")

    class FollowedPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "followed_pages"

        def schema(self) -> str:
            return "page long, url string, status int, body string"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Reader(self.options)

    return FollowedPages


def register(spark) -> None:
    """Make ``format("rest_pages")`` available in this session."""
    spark.dataSource.register(RestPagesDataSource)
