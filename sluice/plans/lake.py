"""The lake: where each layer's table lives and how it is partitioned.

| table      | partitioned by        | written by                         |
|------------|-----------------------|------------------------------------|
| raw        | load_day              | raw landing, one day replaced      |
| bronze     | created_day           | append only                        |
| quarantine | load_day              | append only                        |
| silver     | created_day           | merge, touched days replaced       |
| gold       | dt_reference          | whole days replaced                |
| commits    | (small files)         | one state of all tables per commit |

Partitioning every table by a day lets each daily step read and rewrite only its days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas as S
from sluice.functions.timeutil import as_date, ntz
from sluice.sinks import commits, tables

CREATED_DAY = "created_day"
QUARANTINE_EXTRA = [
    T.StructField("failed_columns", T.ArrayType(T.StringType())),
    T.StructField("failures", T.ArrayType(T.StructType([
        T.StructField("column", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
]


@dataclass
class Lake:
    """Tables of one flow under ``root``. ``bronze_base`` optionally names an existing bronze table
    (Parquet, bronze columns) that the lake reads but never writes: earlier loads stay where they
    are and new loads are appended under the lake."""

    spark: SparkSession
    root: str
    bronze_base: str | None = None

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def bronze_path(self) -> str:
        return self._bronze_version()[0]

    def _bronze_version(self) -> tuple[str, int]:
        """The folder bronze lives in, and the last streamed batch already contained in it (-1: none)."""
        folder, streamed = commits.value(self.spark, self.commit_log, "bronze") or (f"{self.root}/bronze", -1)
        return folder, streamed

    def last_streamed(self) -> int:
        """The number of the last batch streamed into bronze (-1: none)."""
        return max((int(n.split("=")[1]) for n in tables.list_names(self.spark, self.stream_bronze_path)
                    if n.startswith("epoch=")), default=-1)

    def rewrite_bronze(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Writes ``change`` of all bronze rows to a new folder, then switches the table to it in one step."""
        commits.commit(self.spark, self.commit_log, values=self.write_bronze(change))

    def write_bronze(self, change: Callable[[DataFrame], DataFrame]) -> dict:
        """Writes ``change`` of all bronze rows to a new folder; returns the values that put it in place when
        they are committed.

        The base, the batches streamed so far and rows added by commits are folded into the new folder and no
        longer read; batches that arrive meanwhile are still added to it."""
        through = self.last_streamed()
        target = f"{self.root}/bronze-{uuid.uuid4().hex[:12]}"
        rows = change(self._bronze_rows(None, through)).select(*S.BRONZE_COLUMNS)
        tables.write_table(with_created_day(rows, "created_date"), target, CREATED_DAY)
        return {"bronze": [target, through], "bronze_added": []}

    def _added_bronze(self) -> list[str]:
        """Folders of bronze rows that were added by a commit, together with changes to other tables."""
        return commits.value(self.spark, self.commit_log, "bronze_added") or []

    def add_bronze(self, rows: DataFrame) -> dict:
        """Writes more bronze rows; returns the values that add them when they are committed."""
        target = f"{self.root}/bronze-added-{uuid.uuid4().hex[:12]}"
        tables.write_table(with_created_day(rows.select(*S.BRONZE_COLUMNS), "created_date"), target, CREATED_DAY)
        return {"bronze_added": [*self._added_bronze(), target]}

    @property
    def quarantine_path(self) -> str:
        return commits.value(self.spark, self.commit_log, "quarantine") or f"{self.root}/quarantine"

    @property
    def stream_bronze_path(self) -> str:
        """Bronze rows appended by the streaming load, one folder per batch."""
        return f"{self.root}/bronze_stream"

    @property
    def stream_quarantine_path(self) -> str:
        return f"{self.root}/quarantine_stream"

    def streamed_bronze(self, days=None, after: int = -1, through: int | None = None) -> DataFrame:
        """Streamed bronze rows, of the given creation days and of the batches after one and up to
        another (both read by partition pruning)."""
        schema = T.StructType(list(S.BRONZE_SCHEMA.fields) + [T.StructField("epoch", T.LongType()),
                                                              T.StructField(CREATED_DAY, T.DateType())])
        if not tables.exists(self.spark, self.stream_bronze_path):
            return self.spark.createDataFrame([], S.BRONZE_SCHEMA)
        rows = self.spark.read.schema(schema).parquet(self.stream_bronze_path).where(F.col("epoch") > after)
        if through is not None:
            rows = rows.where(F.col("epoch") <= through)
        return only_days(rows, CREATED_DAY, days).select(*S.BRONZE_COLUMNS)

    def streamed_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.stream_quarantine_path)

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold_path(self) -> str:
        return f"{self.root}/gold"

    @property
    def commit_log(self) -> str:
        """Where the state of the silver, gold and raw tables is recorded."""
        return f"{self.root}/commits"

    def _read(self, path: str, schema: T.StructType, part_col: str, days=None) -> DataFrame:
        return commits.read_days(self.spark, self.commit_log, path, schema, part_col, days)

    # Readers ---------------------------------------------------------------------------
    def raw(self, days=None) -> DataFrame:
        """Landed records; with ``days``, only those load days."""
        data = T.StructType([f for f in S.LANDED_SCHEMA.fields if f.name != "load_day"])
        return self._read(self.raw_path, data, "load_day", days).select(*S.LANDED_SCHEMA.fieldNames())

    def bronze(self, days=None) -> DataFrame:
        """Bronze rows; with ``days``, only those creation days (partition pruning on the lake's
        own rows, a pushed range filter on the base)."""
        return self._bronze_rows(days, None)

    def _bronze_rows(self, days, through: int | None) -> DataFrame:
        folder, contained = self._bronze_version()
        own = only_days(tables.read_table(self.spark, folder, S.BRONZE_SCHEMA, CREATED_DAY), CREATED_DAY, days)
        rows = own.drop(CREATED_DAY).unionByName(self.streamed_bronze(days, contained, through))
        for added in self._added_bronze():
            more = tables.read_table(self.spark, added, S.BRONZE_SCHEMA, CREATED_DAY)
            rows = rows.unionByName(only_days(more, CREATED_DAY, days).drop(CREATED_DAY))
        if self.bronze_base and folder == f"{self.root}/bronze":
            base = self.spark.read.schema(S.BRONZE_SCHEMA).parquet(self.bronze_base).select(*S.BRONZE_COLUMNS)
            base = only_days(with_created_day(base, "created_date"), CREATED_DAY, days, "created_date")
            rows = base.drop(CREATED_DAY).unionByName(rows)
        return rows

    def silver_stored(self) -> DataFrame:
        """Silver with its partition column."""
        return self._read(self.silver_path, S.SILVER_SCHEMA, CREATED_DAY)

    def silver(self, days=None) -> DataFrame:
        """Silver rows; with ``days``, only those creation days (no other day is read)."""
        return self._read(self.silver_path, S.SILVER_SCHEMA, CREATED_DAY, days).drop(CREATED_DAY)

    def gold(self, days=None) -> DataFrame:
        data = T.StructType([f for f in S.GOLD_SCHEMA.fields if f.name != "dt_reference"])
        return self._read(self.gold_path, data, "dt_reference", days).select(*S.GOLD_COLUMNS)

    def quarantine(self) -> DataFrame:
        data = T.StructType([f for f in S.RAW_SCHEMA.fields if f.name != "load_day"] + QUARANTINE_EXTRA)
        return tables.read_table(self.spark, self.quarantine_path, data, "load_day")

    # Writers ---------------------------------------------------------------------------
    def create_tables(self) -> None:
        """Creates the bronze table with its declared schema if it is missing; the other tables begin with
        their first commit and read as empty until then."""
        tables.ensure_table(self.spark, self.bronze_path, S.BRONZE_SCHEMA, CREATED_DAY)

    def seed_bronze(self, bronze: DataFrame) -> None:
        tables.write_table(with_created_day(bronze.select(*S.BRONZE_COLUMNS), "created_date"),
                           self.bronze_path, CREATED_DAY)

    def seed_silver(self, silver: DataFrame) -> None:
        """Replaces the whole silver table."""
        commits.commit(self.spark, self.commit_log, [self.write_silver(silver)])

    def seed_gold(self, gold: DataFrame) -> None:
        """Replaces the whole gold table."""
        commits.commit(self.spark, self.commit_log, [self.write_gold(gold)])

    def write_silver(self, silver: DataFrame, days=None) -> dict:
        """Writes the new content of creation days (None: all) for a commit to put in place."""
        rows = with_created_day(silver.select(*S.SILVER_COLUMNS), "dt_created")
        return commits.write_days(rows, self.silver_path, CREATED_DAY, days)

    def write_gold(self, gold: DataFrame, days=None) -> dict:
        """Writes the new content of gold days (None: all) for a commit to put in place."""
        return commits.write_days(gold.select(*S.GOLD_COLUMNS), self.gold_path, "dt_reference", days)

    def append_bronze(self, bronze: DataFrame) -> None:
        tables.append(with_created_day(bronze.select(*S.BRONZE_COLUMNS), "created_date"),
                      self.bronze_path, CREATED_DAY)


def only_days(df: DataFrame, part_col: str, days, ts_col: str | None = None) -> DataFrame:
    """Rows of the given days (None among them: rows without a day; None instead of them: all rows).
    This is a partition filter, plus a timestamp range the scan can push when the day is derived
    from the timestamp column ``ts_col``."""
    if days is None:
        return df
    known = sorted({as_date(d) for d in days if d is not None})
    wanted = F.col(part_col).isin(known)
    if ts_col and known:
        wanted &= (F.col(ts_col) >= ntz(known[0])) & (F.col(ts_col) < ntz(known[-1] + dt.timedelta(days=1)))
    if None in days:
        wanted |= F.col(part_col).isNull()
    return df.where(wanted)


def with_created_day(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn(CREATED_DAY, F.to_date(F.col(ts_col)))
