"""Declared-schema readers of the landed tracker and application tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintlake.schemas import TABLE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    The scan is lazy; Catalyst prunes it to the columns a job uses and pushes
    the job's filters into the Parquet reader.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


class TrackerTables:
    """The landed tables of one source folder, each read on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def projects(self) -> DataFrame:
        return self.table("tracker_projects")

    @property
    def tasks(self) -> DataFrame:
        return self.table("tracker_tasks")

    @property
    def stories(self) -> DataFrame:
        return self.table("tracker_stories")

    @property
    def epics(self) -> DataFrame:
        return self.table("tracker_epics")

    @property
    def issues(self) -> DataFrame:
        return self.table("tracker_issues")

    @property
    def issue_attributes(self) -> DataFrame:
        return self.table("issue_attributes")

    @property
    def task_changes(self) -> DataFrame:
        return self.table("tracker_task_changes")

    @property
    def users(self) -> DataFrame:
        return self.table("tracker_users")

    @property
    def app_users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def app_accounts(self) -> DataFrame:
        return self.table("app_accounts")

    @property
    def app_user_roles(self) -> DataFrame:
        return self.table("app_user_roles")

    @property
    def app_roles(self) -> DataFrame:
        return self.table("app_roles")

    @property
    def app_permissions(self) -> DataFrame:
        return self.table("app_permissions")

    @property
    def app_role_permissions(self) -> DataFrame:
        return self.table("app_role_permissions")
