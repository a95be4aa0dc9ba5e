"""Tables stored by day whose days are replaced together or not at all.

New content of a day is written once, to a folder of its own. Which folder holds each day of each table
stands in one small state file; a commit adds the next state under the next number. So readers
and restarted jobs see all tables before the commit or all tables after it, however a run ends. Folders
that no commit names are never read. Replaced folders stay, so that running readers can finish
(``unused`` lists them for housekeeping).

A commit may carry a note, such as the days that a run finished. One writer changes a lake at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.sinks import tables

HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommit(RuntimeError):
    """Another writer committed in the meantime; this one changed nothing."""


def _text(value) -> str:
    if value is None:
        return HIVE_NULL
    return value.isoformat()[:10] if isinstance(value, dt.date) else str(value)


def _newest(spark: SparkSession, log: str) -> tuple[int, dict]:
    numbers = [int(n) for n in tables.list_names(spark, log) if n.isdigit()]
    if not numbers:
        return 0, {"tables": {}, "values": {}, "notes": []}
    return max(numbers), json.loads(tables.read_text(spark, f"{log}/{max(numbers):012d}"))


def write_days(df: DataFrame, table: str, part_col: str, days=None) -> dict:
    """Writes ``df``, the complete new content of ``days`` of the table (None: of the whole table). It
    may read the table. Returns what ``commit`` needs to put it in place."""
    version = f"version=v{uuid.uuid4().hex[:12]}"
    tables.balanced(df, part_col).write.partitionBy(part_col).parquet(f"{table}/{version}")
    written = [n.split("=", 1)[1] for n in tables.list_names(df.sparkSession, f"{table}/{version}") if n.startswith(part_col + "=")]
    return {"table": table, "version": version, "part_col": part_col, "written": written, "days": None if days is None else [_text(d) for d in days]}


def commit(spark: SparkSession, log: str, written: list[dict] = (), note: dict | None = None, values: dict | None = None) -> None:
    """Puts written days of one or more tables in place, as one step. Days without rows end empty.
    ``values`` are kept by name until a later commit changes them."""
    number, state = _newest(spark, log)
    for w in written:
        held = {} if w["days"] is None else state["tables"].get(w["table"], {})
        held = {day: version for day, version in held.items() if day not in w["days"]}
        state["tables"][w["table"]] = held | {day: w["version"] for day in w["written"]}
    state["values"] |= values or {}
    state["notes"] += [note] if note else []
    if not tables.write_new(spark, f"{log}/{number + 1:012d}", json.dumps(state)):
        raise ConcurrentCommit(f"{log} has changed")


def replace_days(spark: SparkSession, log: str, df: DataFrame, table: str, part_col: str, days=None,
                 note: dict | None = None) -> None:
    """Replaces exactly the partitions ``days`` of the table (None: the whole table) with the rows of
    ``df``, which holds rows of those days only and may read the table."""
    commit(spark, log, [write_days(df, table, part_col, days)], note)


def read_days(spark: SparkSession, log: str, table: str, schema: T.StructType, part_col: str, days=None,
              part_type: T.DataType = T.DateType()) -> DataFrame:
    """The committed rows of ``days`` (None: all) with the declared schema, the partition column last."""
    full = T.StructType(list(schema.fields) + [T.StructField(part_col, part_type)])
    held = _newest(spark, log)[1]["tables"].get(table, {})
    wanted = held if days is None else {_text(d) for d in days} & set(held)
    if not wanted:
        return spark.createDataFrame([], full)
    paths = [f"{table}/{held[day]}/{part_col}={day}" for day in sorted(wanted)]
    return spark.read.schema(full).option("basePath", table).parquet(*paths).select(*full.fieldNames())


def read_written(spark: SparkSession, written: dict, schema: T.StructType) -> DataFrame:
    """The rows that ``write_days`` wrote, before they are committed."""
    return tables.read_table(spark, f"{written['table']}/{written['version']}", schema, written["part_col"]).drop(written["part_col"])


def notes(spark: SparkSession, log: str) -> list[dict]:
    """The notes of all commits, oldest first."""
    return _newest(spark, log)[1]["notes"]


def value(spark: SparkSession, log: str, name: str):
    """What the last commit that set the value set it to, or None."""
    return _newest(spark, log)[1]["values"].get(name)


def unused(spark: SparkSession, log: str, table: str) -> list[str]:
    """Day folders of the table that the newest state does not name: replaced, or left by a stopped run.
    They can be deleted once no reader of an earlier state runs any more."""
    held = {(version, day) for day, version in _newest(spark, log)[1]["tables"].get(table, {}).items()}
    return [f"{table}/{version}/{day}" for version in tables.list_names(spark, table) if version.startswith("version=")
            for day in tables.list_names(spark, f"{table}/{version}")
            if "=" in day and (version, day.split("=", 1)[1]) not in held]
