"""Read records from a service that serves them page by page, in parallel.

The caller supplies the client: a function from a page number, from 0, to that
page's records as dictionaries.  The service tells no total; pages past its end
are empty.  So the end is searched first, with few requests, and the pages are
then dealt out to tasks.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from regsync.session import materialise
from regsync.sources.schemas import REGISTRY_COMMENT, REGISTRY_RECORD

#: Records of one page, by its number.
Client = Callable[[int], Sequence[dict]]


@dataclass
class PageRange(InputPartition):
    first: int
    end: int


def fetch_page(client: Client, page: int, attempts: int, pause: float) -> Sequence[dict]:
    """One page, asked for again after a failure; the last failure is raised.

    The pause doubles each time, so a service under load can recover.
    """
    for attempt in range(attempts - 1):
        try:
            return client(page)
        except Exception:
            time.sleep(pause * 2**attempt)
    return client(page)


def count_pages(fetch: Callable[[int], Sequence[dict]]) -> int:
    """The number of the first empty page, by doubling and then halving the range it is in."""
    end = 1
    while fetch(end - 1):
        end *= 2
    low, high = end // 2, end - 1
    while low < high:
        middle = (low + high) // 2
        if fetch(middle):
            low = middle + 1
        else:
            high = middle
    return low


class PageReader(DataSourceReader):
    def __init__(self, client: Client, tasks: int, attempts: int, pause: float) -> None:
        self.client, self.tasks, self.attempts, self.pause = client, tasks, attempts, pause

    def fetch(self, page: int) -> Sequence[dict]:
        return fetch_page(self.client, page, self.attempts, self.pause)

    def partitions(self) -> list[PageRange]:
        pages = count_pages(self.fetch)
        edges = [pages * i // self.tasks for i in range(self.tasks + 1)]
        return [PageRange(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b] or [PageRange(0, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple[int, str]]:
        for page in range(partition.first, partition.end):
            for record in self.fetch(page):
                yield page, json.dumps(record)


def read_pages(
    spark: SparkSession, client: Client, tasks: int | None = None, attempts: int = 5, pause: float = 1.0
) -> DataFrame:
    """All records of all pages as ``page`` and ``record`` (JSON text), those on two pages twice.

    ``tasks`` bounds how many requests run at once.  A page that fails
    ``attempts`` times fails its task, and with it the job, so a result is
    never a part of the records.  Each action on the result asks for all pages
    again: write it once and use the copy.
    """
    count = tasks or spark.sparkContext.defaultParallelism

    class Pages(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "page int, record string"

        def reader(self, schema: object) -> PageReader:
            return PageReader(client, count, attempts, pause)

    name = f"pages_{uuid.uuid4().hex}"
    spark.dataSource.register(Pages)
    return spark.read.format(name).load()


def _records(pages: DataFrame, ddl: str, *keys: str) -> DataFrame:
    """Parsed records, one for each key; a record that doesn't fit the schema fails the job."""
    parsed = pages.select(F.from_json("record", ddl, {"mode": "FAILFAST"}).alias("r")).select("r.*")
    return materialise(parsed.dropDuplicates(list(keys)))


def read_registry_pages(spark: SparkSession, client: Client, **options: float) -> DataFrame:
    """All registry records that the client's pages hold, each once; ``options`` as for ``read_pages``."""
    return _records(read_pages(spark, client, **options), REGISTRY_RECORD, "registry_id")


def read_comment_pages(spark: SparkSession, client: Client, **options: float) -> DataFrame:
    """All registry comments that the client's pages hold, each once; ``options`` as for ``read_pages``."""
    return _records(read_pages(spark, client, **options), REGISTRY_COMMENT, "registry_id", "seq")
