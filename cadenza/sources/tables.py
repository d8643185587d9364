"""Read staged tables with their declared schemas; nothing is inferred."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadenza.specs import STAGED_SCHEMAS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one staged table under ``root``: ``<name>.parquet`` (a file or a
    folder), or ``<name>.csv`` / ``<name>.json`` with ``fmt``.

    The declared schema is applied up front, so nothing is inferred, a file
    with a drifted schema fails loudly instead of being silently re-typed, and
    only selected columns are read from Parquet.
    """
    reader = spark.read.schema(STAGED_SCHEMAS[name])
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported format: {fmt}")


#: Text files: a heading, every value in double quotes (doubled inside a value),
#: and ``\\N`` for null, so that null is no empty text.
TEXT_FORMAT = {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_text_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table from text files in ``TEXT_FORMAT``, every value as it stands
    there.  ``parse_text`` gives it its declared type, and the ``bad_type`` rule
    reports what has none."""
    return spark.read.options(**TEXT_FORMAT).schema(spec.all_text().staged_schema()).csv(path)


class AcademyTables:
    """Lazy accessors for every staged table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    @cached_property
    def roles(self) -> DataFrame:
        return self.table("roles")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def child(self) -> DataFrame:
        return self.table("child")

    @cached_property
    def address(self) -> DataFrame:
        return self.table("address")

    @cached_property
    def child_address(self) -> DataFrame:
        return self.table("child_address")

    @cached_property
    def student(self) -> DataFrame:
        return self.table("student")

    @cached_property
    def course(self) -> DataFrame:
        return self.table("course")

    @cached_property
    def course_meeting(self) -> DataFrame:
        return self.table("course_meeting")

    @cached_property
    def teacher_course(self) -> DataFrame:
        return self.table("teacher_course")

    @cached_property
    def student_course(self) -> DataFrame:
        return self.table("student_course")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @cached_property
    def route_policy(self) -> DataFrame:
        return self.table("route_policy")
