"""Data-quality reports over raw records, bronze and silver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas as S
from sluice.functions.jsonpaths import single_json_object
from sluice.functions.timeutil import elapsed_hours, ntz
from sluice.functions.typing import TIME_PATTERN
from sluice.operators import bronze as B

DECLARED_FIELDS = S.RAW_FIELDS + ["location"]


def readable_time(text) -> F.Column:
    """The time a raw text holds, or NULL when it is not readable as a time."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def invalid_value_report(raw: DataFrame) -> DataFrame:
    """Per load day, bronze column and rule: failing values, distinct keys among them, and the
    smallest failing value. Only failing values are exploded, so the work is one narrow pass
    plus an aggregation of the (rare) failures."""
    typed = B.type_records(raw.withColumn("_key_text", F.col("unique_key")), ["load_day", "_key_text"])
    fails = typed.where(F.size(B.FAILURES) > 0).select(
        "load_day", "_key_text", F.explode(B.FAILURES).alias("f"))
    return fails.groupBy("load_day", F.col("f.column").alias("column"), F.col("f.rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.countDistinct("_key_text").alias("n_keys"),
        F.min("f.value").alias("example"),
    )


def schema_drift_report(raw_json: DataFrame) -> DataFrame:
    """Per load day: unknown top-level fields with how many bodies carry them, declared fields
    no valid body carries, and the number of bodies that are not a JSON object."""
    declared = F.array(*[F.lit(f) for f in DECLARED_FIELDS])
    keys = F.when(single_json_object(F.col("body")), F.json_object_keys("body"))
    keyed = raw_json.select("load_day", keys.alias("keys"))
    names = keyed.where(F.col("keys").isNotNull()).select(
        "load_day", F.explode(F.array_distinct("keys")).alias("field"))
    unknown = (names.where(~F.array_contains(declared, F.col("field")))
               .groupBy("load_day", "field").agg(F.count(F.lit(1)).alias("n_records"))
               .select("load_day", "field", F.lit("unknown").alias("kind"), "n_records"))
    # Declared fields seen per day (at most 39 names per day), then the ones never seen.
    seen = (keyed.select("load_day", F.coalesce("keys", F.array().cast("array<string>")).alias("keys"))
            .select("load_day", F.explode_outer(F.array_intersect("keys", declared)).alias("field"))
            .groupBy("load_day").agg(F.collect_set("field").alias("seen")))
    absent = seen.select("load_day", F.explode(F.array_except(declared, "seen")).alias("field")).select(
        "load_day", "field", F.lit("absent").alias("kind"), F.lit(0).cast("bigint").alias("n_records"))
    invalid = (keyed.where(F.col("keys").isNull()).groupBy("load_day")
               .agg(F.count(F.lit(1)).alias("n_records"))
               .select("load_day", F.lit(None).cast("string").alias("field"),
                       F.lit("invalid_json").alias("kind"), "n_records"))
    return unknown.unionByName(absent).unionByName(invalid)


def repeated_load_report(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows occurring more than once (all 44 columns, NULL equal to NULL)."""
    return (bronze.groupBy(*S.BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per feed and load day: keys missing from the first fetch, keys refetched, keys filed under
    another day than their creation day, and the number of fetches."""
    rows = raw.select(
        "source_feed", "load_day", F.to_date("fetched_at").alias("fetch_date"),
        F.col("unique_key").alias("key"),
        (F.to_date(readable_time("created_date")) != F.col("load_day")).alias("misfiled"),
    )
    fetches = rows.groupBy("source_feed", "load_day").agg(
        F.min("fetch_date").alias("first_fetch"), F.countDistinct("fetch_date").alias("n_fetches"))
    per_key = (rows.where(F.col("key").isNotNull())
               .join(fetches.select("source_feed", "load_day", "first_fetch"), ["source_feed", "load_day"])
               .groupBy("source_feed", "load_day", "key").agg(
                   F.max((F.col("fetch_date") == F.col("first_fetch")).cast("int")).alias("in_first"),
                   F.max((F.col("fetch_date") > F.col("first_fetch")).cast("int")).alias("in_later"),
                   F.max(F.coalesce(F.col("misfiled").cast("int"), F.lit(0))).alias("misfiled")))
    counts = per_key.groupBy("source_feed", "load_day").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(1 - F.col("in_first")).alias("n_late"),
        F.sum(F.col("in_first") * F.col("in_later")).alias("n_refetched"),
        F.sum("misfiled").alias("n_misfiled"),
    )
    out = fetches.join(counts, ["source_feed", "load_day"], "left")
    return out.select(
        "source_feed", "load_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_keys", "n_late", "n_refetched", "n_misfiled"]],
        F.col("n_fetches").cast("bigint"))


PAGE_SIZE = 1000


def page_completeness(raw: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per fetch (feed, load day, UTC fetch date): pages, positions, repeated rows, and whether
    the pages are contiguous from offset 0 with full pages before the last."""
    fetch = ["source_feed", "load_day", "fetch_date"]
    pages = (raw.withColumn("fetch_date", F.to_date("fetched_at"))
             .groupBy(*fetch, "page_offset").agg(
                 F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("row_in_page").alias("n_pos"),
                 F.min("row_in_page").alias("lo"), F.max("row_in_page").alias("hi")))
    pages = pages.withColumns({
        "full": (F.col("n_pos") == page_size) & (F.col("lo") == 0) & (F.col("hi") == page_size - 1),
        "prefix": (F.col("lo") == 0) & (F.col("hi") == F.col("n_pos") - 1),
    })
    per = pages.groupBy(*fetch).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("n_pos").alias("n_positions"),
        (F.sum("n_rows") - F.sum("n_pos")).alias("n_extra_rows"),
        F.min("page_offset").alias("min_off"), F.max("page_offset").alias("max_off"),
        F.min((F.col("page_offset") % page_size == 0).cast("int")).alias("aligned"),
        F.sum((~F.col("full")).cast("int")).alias("not_full"),
        F.max_by((~F.col("full")).cast("int"), "page_offset").alias("last_not_full"),
        F.max_by(F.col("prefix"), "page_offset").alias("last_prefix"),
    )
    complete = ((F.col("min_off") == 0) & (F.col("max_off") == (F.col("n_pages") - 1) * page_size)
                & (F.col("aligned") == 1) & (F.col("not_full") - F.col("last_not_full") == 0)
                & F.col("last_prefix"))
    return per.select(*fetch, F.col("n_pages").cast("bigint"), F.col("n_positions").cast("bigint"),
                      F.col("n_extra_rows").cast("bigint"), complete.alias("complete"))


def day_boundary_gaps(bronze: DataFrame) -> DataFrame:
    """Per creation date: rows, rows at exactly midnight (left out by the API's filter) and rows
    after 23:59:59 (left out by silver's filter)."""
    day = F.to_date("created_date")
    midnight = F.col("created_date") == day.cast("timestamp_ntz")
    last = F.col("created_date") > F.timestamp_add("SECOND", F.lit(86399), day.cast("timestamp_ntz"))
    return (bronze.where(F.col("created_date").isNotNull())
            .groupBy(day.alias("day")).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.sum(midnight.cast("long")).alias("n_midnight"),
                F.sum(last.cast("long")).alias("n_last_second")))


def cross_feed_key_collisions(raw: DataFrame) -> DataFrame:
    """Key texts found under two or more feeds."""
    return (raw.where(F.col("unique_key").isNotNull()).groupBy("unique_key").agg(
        F.countDistinct("source_feed").alias("n_feeds"), F.count(F.lit(1)).alias("n_rows"),
        F.min("source_feed").alias("first_feed"), F.max("source_feed").alias("last_feed"))
        .where(F.col("n_feeds") >= 2))


def bronze_silver_reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per creation date: keys in bronze, in silver, in both, and only on one side. A row without a
    creation time belongs to no date, but its key is not absent from its side."""
    b = bronze.where(F.col("unique_key").isNotNull()).select(
        F.col("unique_key").alias("key"), F.to_date("created_date").alias("day"),
        F.lit(1).alias("b"), F.lit(0).alias("s"))
    s = silver.where(F.col("id_service_request").isNotNull()).select(
        F.col("id_service_request").alias("key"), F.to_date("dt_created").alias("day"),
        F.lit(0).alias("b"), F.lit(1).alias("s"))
    per_day = b.unionByName(s).groupBy("key", "day").agg(F.max("b").alias("b"), F.max("s").alias("s"))
    w = Window.partitionBy("key")
    per_day = per_day.withColumns({"any_b": F.max("b").over(w), "any_s": F.max("s").over(w)})
    return per_day.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("b").cast("bigint").alias("n_bronze"),
        F.sum("s").cast("bigint").alias("n_silver"),
        F.sum(F.col("b") * F.col("s")).cast("bigint").alias("n_both"),
        F.sum(F.col("b") * (1 - F.col("any_s"))).cast("bigint").alias("n_bronze_only"),
        F.sum(F.col("s") * (1 - F.col("any_b"))).cast("bigint").alias("n_silver_only"))


def moved_keys(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Ids whose creation date differs between versions (bronze rows and the silver row)."""
    b = bronze.where(F.col("unique_key").isNotNull()).select(
        F.col("unique_key").alias("id_service_request"), F.to_date("created_date").alias("day"),
        F.lit(False).alias("is_silver"))
    s = silver.where(F.col("id_service_request").isNotNull()).select(
        "id_service_request", F.to_date("dt_created").alias("day"), F.lit(True).alias("is_silver"))
    return (b.unionByName(s).groupBy("id_service_request").agg(
        F.countDistinct("day").alias("n_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.max("is_silver").alias("in_silver"),
        F.max(F.when(F.col("is_silver"), F.col("day"))).alias("silver_day"))
        .where(F.col("n_days") > 1))


def column_null_profile(silver: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, shortest and longest text.

    Columns are unpivoted into (column, value) pairs and reduced by value first, so distinct
    counting is one partial-aggregated shuffle rather than one distinct aggregate per column."""
    text = {f.name for f in silver.schema.fields if f.dataType.simpleString() == "string"}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"),
                 (F.length(c) if c in text else F.lit(None).cast("int")).alias("len"))
        for c in silver.columns])
    by_value = (silver.select(F.inline(cells)).groupBy("column_name", "v")
                .agg(F.count(F.lit(1)).alias("n"), F.min("len").alias("lo"), F.max("len").alias("hi")))
    return by_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.count("v").cast("bigint").alias("n_distinct"),
        F.min("lo").cast("int").alias("min_length"), F.max("hi").cast("int").alias("max_length"))


@F.pandas_udf(T.StringType())
def casefold(values: pd.Series) -> pd.Series:
    """Unicode case folding (full folding, e.g. the sharp s becomes 'ss'), vectorised."""
    return values.str.casefold()


def near_duplicate_labels(silver: DataFrame) -> DataFrame:
    """Raw values of the gold dimensions that share a normal form (trimmed of spaces, Unicode case
    folded) with another raw value of the same column. Folding runs on the distinct values only,
    after the rows are counted."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                      for c in S.GOLD_DIMS])
    counts = (silver.select(F.inline(cells)).where(F.col("raw_value").isNotNull())
              .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("normal_form", casefold(F.trim(F.col("raw_value")))))
    w = Window.partitionBy("column_name", "normal_form")
    return (counts.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
            .select("column_name", "normal_form", "raw_value", "n_rows"))


def agency_name_variants(silver: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per (agency code, agency name) in silver: requests, the lookup's name, and whether they match."""
    pairs = silver.groupBy("cd_agency", "nm_agency").agg(F.count(F.lit(1)).alias("n_requests"))
    lookup = agencies.select(F.col("agency_code").alias("cd_agency"), F.col("agency_name").alias("lookup_name"))
    out = pairs.join(lookup, "cd_agency", "left")
    matches = F.when(F.col("nm_agency").isNull() | F.col("lookup_name").isNull(), F.lit(None).cast("boolean")
                     ).otherwise(F.col("nm_agency") == F.col("lookup_name"))
    return out.select("cd_agency", "nm_agency", "n_requests", "lookup_name", matches.alias("matches"))


def unknown_agency_codes(silver: DataFrame, agencies: DataFrame) -> DataFrame:
    """Agency codes of silver missing from the lookup ('unknown') or retired there ('retired')."""
    codes = silver.where(F.col("cd_agency").isNotNull()).groupBy("cd_agency").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("dt_created").alias("first_created"),
        F.max("dt_created").alias("last_created"))
    lookup = agencies.select(F.col("agency_code").alias("cd_agency"), F.lit(True).alias("_known"), "valid_from")
    j = codes.join(lookup, "cd_agency", "left")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown"))
              .when(F.col("valid_from").isNull(), F.lit("retired")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("cd_agency", "status", "n_requests", "first_created", "last_created"))


def negative_duration_report(silver: DataFrame) -> DataFrame:
    """Silver rows closed before they were created, including the 1900 placeholder."""
    rows = silver.where(F.col("dt_closed") < F.col("dt_created"))
    kind = F.when(F.col("dt_closed") == ntz(S.PLACEHOLDER_CLOSE), F.lit("placeholder")).otherwise("negative")
    return rows.select("id_service_request", "dt_created", "dt_closed", "cd_agency", kind.alias("kind"),
                       elapsed_hours("dt_created", "dt_closed").alias("hours"))
