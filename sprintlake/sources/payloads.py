"""Tracker REST payloads: distributed fetching, JSON parsing and landing per snapshot.

Fetching is a Spark job, not a driver loop: a request frame (one row per
entity kind and project) is spread over executors, which fetch the first page
of each request through a *transport*, a picklable callable the caller
provides (an HTTP client holding a token, or a recording for tests). The first
page tells how many pages there are; the remaining pages become requests of
their own and are spread over tasks again, so a project with far more items
than others is fetched by many tasks, not one. Failed
requests raise, so Spark retries the task elsewhere and a lost executor only
repeats its own requests. Bodies are parsed with the declared schemas, and the
rows land in ``<landing>/<table>.parquet`` partitioned by ``snapshot_id`` with
dynamic overwrite, so fetching a snapshot again replaces only that snapshot.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.schemas import TABLE_SCHEMAS

# Entity kind -> (landed table, endpoint path, query parameter naming the project).
ENDPOINTS = {
    "projects": ("tracker_projects", "/api/v1/projects/{project}", None),
    "tasks": ("tracker_tasks", "/api/v1/tasks", "project"),
    "userstories": ("tracker_stories", "/api/v1/userstories", "project"),
    "epics": ("tracker_epics", "/api/v1/epics", "project"),
    "issues": ("tracker_issues", "/api/v1/issues", "project"),
    "issue-types": ("issue_attributes", "/api/v1/issue-types", "project"),
    "severities": ("issue_attributes", "/api/v1/severities", "project"),
    "priorities": ("issue_attributes", "/api/v1/priorities", "project"),
}

# Attribute kind recorded for rows of each issue-attribute endpoint.
ATTRIBUTE_KIND = {"issue-types": "type", "severities": "severity", "priorities": "priority"}

PAGE_SCHEMA = "entity STRING, project BIGINT, page INT, body STRING"


class HttpTransport:
    """Fetch one page of an endpoint over HTTP(S) with a bearer token.

    ``__call__(entity, project, page)`` (pages count from 0) returns
    ``(body, pages)``, the page count taken from the ``x-pagination-count``
    (items) and ``x-paginated-by`` (page size) headers; an unpaginated
    endpoint has one page. A status other than 200 raises.
    """

    def __init__(self, base_url: str, token: str, page_size: int = 100, timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.page_size = page_size
        self.timeout = timeout

    def url(self, entity: str, project: int, page: int) -> str:
        _, path, param = ENDPOINTS[entity]
        query = {"page": page + 1, "page_size": self.page_size}
        if param:
            query[param] = project
        return f"{self.base_url}{path.format(project=project)}?{urllib.parse.urlencode(query)}"

    def __call__(self, entity: str, project: int, page: int) -> tuple[str, int]:
        req = urllib.request.Request(self.url(entity, project, page),
                                     headers={"Authorization": f"Bearer {self.token}",
                                              "Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            if resp.status != 200:
                raise RuntimeError(f"{entity} of project {project}: HTTP {resp.status}")
            body = resp.read().decode("utf-8")
            items = int(resp.headers.get("x-pagination-count") or 0)
            size = int(resp.headers.get("x-paginated-by") or self.page_size)
            return body, max(1, -(-items // size))


def endpoint_requests(spark: SparkSession, projects: DataFrame, entities=tuple(ENDPOINTS)) -> DataFrame:
    """``(entity, project)``: one request per entity kind and project id in ``projects.id``.

    The entity list is a fixed literal, so this is an explode per project row.
    """
    kinds = F.array(*[F.lit(e) for e in entities])
    return projects.select(F.col("id").alias("project")).distinct().select(
        F.explode(kinds).alias("entity"), "project")


# Page bodies that a fetching task holds at a time.
BODIES_HELD = 50


def _fetcher(transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Bodies leave the worker in small groups, however many requests a batch has.
            for at in range(0, len(batch), BODIES_HELD):
                part = batch.iloc[at : at + BODIES_HELD]
                rows = []
                for entity, project, page in zip(part["entity"], part["project"], part["page"]):
                    body, pages = transport(entity, int(project), int(page))
                    rows.append((entity, int(project), int(page), body, int(pages)))
                yield pd.DataFrame(rows, columns=["entity", "project", "page", "body", "pages"])
    return fetch


def fetch_pages(requests: DataFrame, transport, stage_dir: str, partitions: int | None = None) -> DataFrame:
    """Fetch every page of every request on the executors: ``(entity, project, page, body)``.

    Two rounds: the first pages (which give the page counts), then all other
    pages as separate requests, repartitioned so they spread over tasks. Each
    round is written under ``stage_dir`` and read back, so no page is fetched
    twice and a retried task only repeats its own requests. By default the
    requests are spread over the session's shuffle partitions.
    """
    schema = PAGE_SCHEMA + ", pages INT"
    spark = requests.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = requests.select("entity", "project", F.lit(0).alias("page")).repartition(partitions)
    first.mapInPandas(_fetcher(transport), schema).write.mode("overwrite").parquet(f"{stage_dir}/round=0")
    first_pages = spark.read.schema(schema).parquet(f"{stage_dir}/round=0")
    rest = (first_pages.where(F.col("pages") > 1)
            .select("entity", "project", F.explode(F.sequence(F.lit(1), F.col("pages") - 1)).alias("page")))
    rest.repartition(partitions).mapInPandas(_fetcher(transport), schema).write.mode("overwrite").parquet(f"{stage_dir}/round=1")
    rest_pages = spark.read.schema(schema).parquet(f"{stage_dir}/round=1")
    return first_pages.unionByName(rest_pages).drop("pages")


def _payload_schema(table: str) -> T.StructType:
    spark = SparkSession.getActiveSession()
    fields = [f for f in spark.createDataFrame([], TABLE_SCHEMAS[table]).schema.fields
              if f.name not in ("snapshot_id", "fetched_at", "kind")]
    return T.StructType(fields)


def parse_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Rows of one entity kind's pages: one per array element (or one for an object).

    Lists come as arrays; only a project comes as a single object. Any other
    body (an error page, an error object, a truncated answer) and any row
    without an id fails the job.
    """
    table = ENDPOINTS[entity][0]
    schema = _payload_schema(table)
    mine = pages.where(F.col("entity") == entity)
    as_array = F.from_json("body", T.ArrayType(schema))
    as_object = F.from_json("body", schema)
    body = F.trim("body")
    items = F.when(body.startswith("[") & body.endswith("]"), as_array)
    if table == "tracker_projects":
        items = items.when(body.startswith("{") & body.endswith("}"), F.array(as_object))
    checked = F.when(items.isNull() | F.exists(items, lambda x: x.isNull() | x["id"].isNull()),
                     F.raise_error(F.concat(F.lit(f"unreadable {entity} payload of project "),
                                            F.col("project").cast("string"))).cast(T.ArrayType(schema))).otherwise(items)
    rows = mine.select(F.inline(checked))
    if entity in ATTRIBUTE_KIND:
        rows = rows.withColumn("kind", F.lit(ATTRIBUTE_KIND[entity]))
    return rows


def land_snapshot(pages: DataFrame, landing_dir: str, snapshot_id: int, fetched_at=None) -> list[str]:
    """Parse fetched pages and land them as snapshot ``snapshot_id``; returns the tables written."""
    stamp = F.lit(fetched_at).cast("timestamp") if fetched_at is not None else F.current_timestamp()
    written = []
    by_table: dict[str, DataFrame] = {}
    for entity, (table, _, _) in ENDPOINTS.items():
        rows = parse_pages(pages, entity)
        by_table[table] = rows if table not in by_table else by_table[table].unionByName(rows)
    for table, rows in by_table.items():
        spark = rows.sparkSession
        columns = spark.createDataFrame([], TABLE_SCHEMAS[table]).columns
        out = rows.withColumn("snapshot_id", F.lit(snapshot_id).cast("long")).withColumn("fetched_at", stamp)
        (out.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_id").parquet(f"{landing_dir.rstrip('/')}/{table}.parquet"))
        written.append(table)
    return written


def decode_body(body: str):
    """Python view of one page body (for transports and tests)."""
    return json.loads(body)
