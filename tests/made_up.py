"""Small made-up tables for tests: only the named columns are set, all others are NULL."""

import datetime as dt

from sluice import schemas as S


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def raw(spark, *rows):
    """Landed records from (key, creation time, status, fetch day), one page per record."""
    return table(spark, S.LANDED_SCHEMA, [
        {"source_feed": "feed-a", "load_day": dt.date.fromisoformat(created[:10]) if created else dt.date(2025, 4, 1), "page_offset": i,
         "row_in_page": 0, "fetched_at": dt.datetime(2025, 5, fetched, tzinfo=dt.timezone.utc), "unique_key": key,
         "created_date": created, "status": status, "agency_name": "Parks"}
        for i, (key, created, status, fetched) in enumerate(rows)])


def silver(spark, *rows):
    return table(spark, S.SILVER_SCHEMA, rows)
