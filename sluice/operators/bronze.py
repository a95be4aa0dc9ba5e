"""Raw records to typed bronze rows.

One projection flattens ``location``, types all 44 bronze columns and collects every failing
value as (column, rule, value). It is a single narrow stage: no shuffle, fused with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas as S
from sluice.functions.jsonpaths import json_object_text, single_json_object
from sluice.functions.typing import typed_column

FAILURES = "failures"
FAILURE_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("column", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("value", T.StringType()),
    ])
)
_ADDRESS_SCHEMA = "struct<address:string,city:string,state:string,zip:string>"


def with_address_fields(raw: DataFrame) -> DataFrame:
    """Adds the flattened address members as text columns ``_ha_<member>``."""
    address = F.from_json(json_object_text(F.col("location.human_address")), _ADDRESS_SCHEMA)
    return raw.withColumn("_ha", address)


def raw_source(src: str) -> Column:
    if src.startswith("human_address."):
        return F.col("_ha").getField(src.split(".", 1)[1])
    return F.col(src)


def type_records(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Types raw records (38 text fields plus ``location``) into the 44 bronze columns.

    Returns ``keep`` columns, the bronze columns and ``failures``, an array of
    (column, rule, value) for every value that does not type; empty for a valid row.
    """
    keep = keep or []
    flat = with_address_fields(raw)
    values, failures = [], []
    for col, src, kind, limit in S.BRONZE_SPEC:
        source = raw_source(src)
        value, rule = typed_column(source, kind, limit)
        values.append(value.alias(col))
        failures.append(
            F.when(
                rule.isNotNull(),
                F.struct(F.lit(col).alias("column"), rule.alias("rule"), source.alias("value")),
            )
        )
    fail = F.filter(F.array(*failures), lambda x: x.isNotNull()).alias(FAILURES)
    return flat.select(*[F.col(k) for k in keep], *values, fail)


def valid_rows(typed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows whose values all type correctly, as bronze columns (after ``keep``)."""
    keep = keep or []
    return typed.where(F.size(FAILURES) == 0).select(*keep, *S.BRONZE_COLUMNS)


def to_bronze(raw: DataFrame) -> DataFrame:
    """Valid raw records typed as bronze (44 columns)."""
    return valid_rows(type_records(raw))


LANDING_COLUMNS = ["source_feed", "load_day", "page_offset", "row_in_page", "fetched_at"]


def parse_records(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Parses JSON record text with the declared record schema (fields matched by exact name,
    unknown fields ignored, numbers where text is declared read as their literal text).

    Adds ``_corrupt`` (the body when it is not one JSON object) next to the 38 fields and
    ``location``; other columns are kept."""
    schema = T.StructType(list(S.RECORD_SCHEMA.fields) + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(F.col(body_col), schema,
                         {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    keep = [c for c in bodies.columns if c != body_col]
    not_object = ~single_json_object(F.col(body_col))
    out = bodies.select(*keep, F.col(body_col), parsed.alias("_rec"))
    return out.select(*keep, F.col(body_col), "_rec.*").withColumn(
        "_corrupt", F.when(not_object | F.col("_corrupt").isNotNull(), F.col(body_col)))


def typed_json_records(bodies: DataFrame) -> DataFrame:
    """Landing columns, the 44 bronze columns, ``failures`` (typing failures) and ``reason``
    (NULL for a valid row, 'invalid_json', or 'invalid_values')."""
    parsed = parse_records(bodies)
    typed = type_records(parsed, LANDING_COLUMNS + ["body", "_corrupt"])
    reason = (F.when(F.col("_corrupt").isNotNull(), F.lit("invalid_json"))
              .when(F.size(FAILURES) > 0, F.lit("invalid_values")))
    return typed.withColumn("reason", reason)


def valid_json_records(bodies: DataFrame) -> DataFrame:
    t = typed_json_records(bodies)
    return t.where(F.col("reason").isNull()).select(*LANDING_COLUMNS, *S.BRONZE_COLUMNS)


def rejected_json_records(bodies: DataFrame) -> DataFrame:
    """Quarantine rows: landing columns, the body, the reason and the failing columns."""
    t = typed_json_records(bodies)
    return t.where(F.col("reason").isNotNull()).select(
        *LANDING_COLUMNS, "body", "reason",
        F.when(F.col("reason") == "invalid_values",
               F.transform(F.col(FAILURES), lambda f: f["column"])).alias("failed_columns"))
