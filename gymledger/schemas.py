"""Fixed schemas of the nine snapshot tables and of the histories beside them,
with the snapshot's keys, references and value ranges kept as data so the audit
and the quarantine read them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "member_types": _schema(
        ("member_type", T.StringType()), ("base_fee", MONEY), ("is_gold", T.BooleanType())),
    "members": _schema(
        ("member_id", T.LongType()), ("member_name", T.StringType()),
        ("member_type", T.StringType()), ("email", T.StringType()),
        ("joined_on", T.DateType())),
    "activities": _schema(
        ("activity_id", T.LongType()), ("activity_name", T.StringType()),
        ("extra_fee", MONEY), ("gold_discount", RATE), ("description", T.StringType())),
    "rooms": _schema(
        ("room_id", T.LongType()), ("room_name", T.StringType()), ("capacity", T.IntegerType())),
    "timetable": _schema(
        ("slot_id", T.LongType()), ("activity_id", T.LongType()), ("room_id", T.LongType()),
        ("day_of_week", T.IntegerType()), ("start_minute", T.IntegerType()),
        ("end_minute", T.IntegerType())),
    "professors": _schema(
        ("professor_id", T.LongType()), ("professor_name", T.StringType())),
    "teaching": _schema(
        ("professor_id", T.LongType()), ("activity_id", T.LongType())),
    "enrollments": _schema(
        ("member_id", T.LongType()), ("activity_id", T.LongType()),
        ("enrolled_at", T.TimestampType())),
    "enrollment_changes": _schema(
        ("change_id", T.LongType()), ("member_id", T.LongType()),
        ("activity_id", T.LongType()), ("action", T.StringType()),
        ("changed_at", T.TimestampType()), ("received_at", T.TimestampType()),
        ("channel", T.StringType())),
    "base_fee_history": _schema(
        ("version_id", T.LongType()), ("member_type", T.StringType()),
        ("valid_from", T.DateType()), ("base_fee", MONEY), ("is_gold", T.BooleanType())),
    "member_type_history": _schema(
        ("version_id", T.LongType()), ("member_id", T.LongType()),
        ("valid_from", T.DateType()), ("member_type", T.StringType())),
    "activity_price_history": _schema(
        ("version_id", T.LongType()), ("activity_id", T.LongType()),
        ("valid_from", T.DateType()), ("extra_fee", MONEY), ("gold_discount", RATE)),
    "past_enrollments": _schema(
        ("member_id", T.LongType()), ("activity_id", T.LongType()),
        ("billing_date", T.DateType())),
}

# The eight tables of one billing snapshot; the change feed is the ninth.
SNAPSHOT_TABLES = ["member_types", "members", "activities", "rooms", "timetable",
                   "professors", "teaching", "enrollments"]
ALL_TABLES = SNAPSHOT_TABLES + ["enrollment_changes"]


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    # column -> SQL predicate that holds when a non-NULL value is in range
    ranges: dict[str, str] = field(default_factory=dict)


RULES: dict[str, TableRules] = {
    "member_types": TableRules(
        key=("member_type",), ranges={"base_fee": "base_fee >= 0"}),
    "members": TableRules(
        key=("member_id",), optional=("email", "joined_on"),
        references=(Reference("member_type", "member_types", "member_type"),)),
    "activities": TableRules(
        key=("activity_id",), optional=("gold_discount", "description"),
        ranges={"extra_fee": "extra_fee >= 0",
                "gold_discount": "gold_discount BETWEEN 0 AND 1"}),
    "rooms": TableRules(
        key=("room_id",), optional=("capacity",), ranges={"capacity": "capacity >= 1"}),
    "timetable": TableRules(
        key=("slot_id",),
        references=(Reference("activity_id", "activities", "activity_id"),
                    Reference("room_id", "rooms", "room_id")),
        ranges={"day_of_week": "day_of_week BETWEEN 1 AND 7",
                "start_minute": "start_minute BETWEEN 0 AND 1439",
                # a NULL start leaves the end unjudged
                "end_minute": "start_minute IS NULL OR "
                              "end_minute BETWEEN start_minute + 1 AND 1440"}),
    "professors": TableRules(key=("professor_id",)),
    "teaching": TableRules(
        key=("professor_id", "activity_id"),
        references=(Reference("professor_id", "professors", "professor_id"),
                    Reference("activity_id", "activities", "activity_id"))),
    "enrollments": TableRules(
        key=("member_id", "activity_id"), optional=("enrolled_at",),
        references=(Reference("member_id", "members", "member_id"),
                    Reference("activity_id", "activities", "activity_id"))),
}
