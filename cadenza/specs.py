"""Declared shape of the academy tables: columns, types, limits, keys, references.

Each ``TableSpec`` states what the academy's schema declares for one table.
Loading and integrity checks are driven by these specs, so the same operators
work for any set of related tables described this way.

Staged tables arrive raw: every column already has its declared Spark type
except ``child.birth_date``, which arrives as text and is declared a date.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` names an ``id`` of table ``parent``."""
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    #: (column, declared type) in declared order.
    columns: tuple[tuple[str, T.DataType], ...]
    #: Columns that may not be NULL (an empty string is not NULL).
    required: tuple[str, ...] = ()
    #: Character limits of varchar columns.
    limits: dict[str, int] = field(default_factory=dict)
    #: Primary key column, or None.
    key: str | None = "id"
    #: Columns declared unique (NULLs never collide).
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    #: Columns staged as text but declared with another type.
    staged_text: tuple[str, ...] = ()
    #: Columns with a declared default when omitted ("load_date").
    defaults: dict[str, str] = field(default_factory=dict)
    #: Columns whose values may only go to the table itself, never to a
    #: report, violation record or quarantine.
    secret: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def all_text(self) -> TableSpec:
        """The same table, with every column staged as text."""
        return replace(self, staged_text=tuple(self.column_names))

    def declared_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def staged_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c, T.StringType() if c in self.staged_text else t, True)
            for c, t in self.columns])


L, S, I, D, B, F = (T.LongType(), T.StringType(), T.IntegerType(), T.DateType(),
                    T.BooleanType(), T.DoubleType())

ROLES = TableSpec(
    "roles", (("id", L), ("role", S)),
    required=("id", "role"), limits={"role": 20}, unique=("role",))

USERS = TableSpec(
    "users",
    (("id", L), ("name", S), ("last_name", S), ("phone", S), ("email", S),
     ("password", S), ("role_id", L)),
    required=("id", "name", "last_name", "phone", "email", "password"),
    limits={"name": 255, "last_name": 255, "phone": 14, "email": 255, "password": 255},
    unique=("email",),
    references=(Reference("role_id", "roles"),),
    secret=("password",))

CHILD = TableSpec(
    "child", (("id", L), ("name", S), ("birth_date", D)),
    required=("id", "name", "birth_date"), limits={"name": 255},
    staged_text=("birth_date",))

ADDRESS = TableSpec(
    "address",
    (("id", L), ("name", S), ("unit_number", S), ("street_number", S), ("address", S),
     ("city", S), ("region", S), ("zone", S), ("aditional_info", S)),
    required=("id", "name", "unit_number", "street_number", "address", "city",
              "region", "zone", "aditional_info"),
    limits={"name": 255, "unit_number": 10, "street_number": 10, "address": 255,
            "city": 10, "region": 10, "zone": 10, "aditional_info": 255})

CHILD_ADDRESS = TableSpec(
    "child_address", (("address_id", L), ("child_id", L)),
    key=None,
    references=(Reference("address_id", "address"), Reference("child_id", "child")))

STUDENT = TableSpec(
    "student",
    (("id", L), ("child_id", L), ("parent_id", L), ("register_date", D), ("state", B)),
    required=("id", "register_date"),
    references=(Reference("child_id", "child"), Reference("parent_id", "users")))

COURSE = TableSpec(
    "course", (("id", L), ("name", S), ("capacity", I), ("cost", F)),
    required=("id", "name", "capacity", "cost"), limits={"name": 255}, unique=("name",))

TEACHER_COURSE = TableSpec(
    "teacher_course", (("id", L), ("teacher_id", L), ("course_id", L)),
    required=("id",),
    references=(Reference("teacher_id", "users"), Reference("course_id", "course")))

STUDENT_COURSE = TableSpec(
    "student_course",
    (("id", L), ("student_id", L), ("course_id", L), ("modality", S), ("language", S),
     ("registered_at", D)),
    required=("id", "modality", "language"),
    limits={"modality": 20, "language": 20},
    references=(Reference("student_id", "student"), Reference("course_id", "course")),
    defaults={"registered_at": "load_date"})

#: The nine academy tables, parents before children.
ACADEMY = {s.name: s for s in (ROLES, COURSE, CHILD, ADDRESS, USERS, CHILD_ADDRESS,
                               STUDENT, TEACHER_COURSE, STUDENT_COURSE)}
LOAD_ORDER = list(ACADEMY)

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", L), T.StructField("ts", T.TimestampType()),
    T.StructField("method", S), T.StructField("path", S),
    T.StructField("authorization", S), T.StructField("content_type", S),
    T.StructField("body", S)])

ROUTE_POLICY_SCHEMA = T.StructType([
    T.StructField("method", S), T.StructField("path", S),
    T.StructField("required_role", S)])

COURSE_MEETING_SCHEMA = T.StructType([
    T.StructField("id", L), T.StructField("course_id", L), T.StructField("weekday", I),
    T.StructField("starts_at", I), T.StructField("ends_at", I)])

#: Schemas of every table the jobs read, as stored.
STAGED_SCHEMAS = {name: spec.staged_schema() for name, spec in ACADEMY.items()}
STAGED_SCHEMAS["requests"] = REQUESTS_SCHEMA
STAGED_SCHEMAS["route_policy"] = ROUTE_POLICY_SCHEMA
STAGED_SCHEMAS["course_meeting"] = COURSE_MEETING_SCHEMA


def row_key(spec: TableSpec):
    """Column identifying a source row in violation reports (never a value)."""
    from pyspark.sql import functions as F
    if spec.key:
        return F.col(spec.key).cast("string")
    # A link table: both sides as decimal text joined by ':', empty for NULL.
    cols = [c for c, _ in spec.columns]
    return F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
