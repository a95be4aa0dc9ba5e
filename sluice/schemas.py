"""Declared schemas of every layer, the bronze length limits and the silver rename map.

All layers are declared here once so that every reader applies a fixed schema (no inference)
and every writer produces the same column order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 top-level API fields kept by the bronze projection, in API order.
RAW_FIELDS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
    "descriptor", "location_type", "incident_zip", "incident_address", "street_name",
    "cross_street_1", "cross_street_2", "intersection_street_1", "intersection_street_2",
    "address_type", "city", "landmark", "status", "resolution_description",
    "resolution_action_updated_date", "community_board", "bbl", "borough",
    "x_coordinate_state_plane", "y_coordinate_state_plane", "open_data_channel_type",
    "park_facility_name", "park_borough", "bridge_highway_name", "bridge_highway_direction",
    "bridge_highway_segment", "facility_type", "vehicle_type", "due_date",
    "taxi_pick_up_location", "road_ramp", "taxi_company_borough",
]

LOCATION_TYPE = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("human_address", T.StringType()),
])

# One API record: every leaf read as nullable text; human_address is JSON text (object or encoded).
RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RAW_FIELDS] + [T.StructField("location", LOCATION_TYPE)]
)

LANDING_KEY = ["source_feed", "load_day", "page_offset", "row_in_page"]

# Landed raw rows: where the record came from, then the record itself.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_feed", T.StringType()),
        T.StructField("load_day", T.DateType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("row_in_page", T.IntegerType()),
    ]
    + list(RECORD_SCHEMA.fields)
)

# Landed raw rows as stored: the landing key, the fetch time, then the record.
LANDED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields[:4]) + [T.StructField("fetched_at", T.TimestampType())] + list(RECORD_SCHEMA.fields)
)

# Bronze column kinds: how a raw text value is typed.
INT32, INT32_AS_LONG, INT64, TIME, COORD, TEXT = "int32", "int32_long", "int64", "time", "coord", "text"

# (bronze column, raw source, kind, length limit). Text limits are the bronze VARCHAR sizes;
# resolution_description is unbounded TEXT.
BRONZE_SPEC = [
    ("unique_key", "unique_key", INT32_AS_LONG, None),
    ("created_date", "created_date", TIME, None),
    ("closed_date", "closed_date", TIME, None),
    ("agency", "agency", TEXT, 50),
    ("agency_name", "agency_name", TEXT, 255),
    ("complaint_type", "complaint_type", TEXT, 255),
    ("descriptor", "descriptor", TEXT, 255),
    ("location_type", "location_type", TEXT, 255),
    ("incident_zip", "incident_zip", INT32, None),
    ("incident_address", "incident_address", TEXT, 255),
    ("street_name", "street_name", TEXT, 255),
    ("cross_street_1", "cross_street_1", TEXT, 255),
    ("cross_street_2", "cross_street_2", TEXT, 255),
    ("intersection_street_1", "intersection_street_1", TEXT, 255),
    ("intersection_street_2", "intersection_street_2", TEXT, 255),
    ("address_type", "address_type", TEXT, 50),
    ("city", "city", TEXT, 100),
    ("landmark", "landmark", TEXT, 255),
    ("status", "status", TEXT, 100),
    ("resolution_description", "resolution_description", TEXT, None),
    ("resolution_action_updated_date", "resolution_action_updated_date", TIME, None),
    ("community_board", "community_board", TEXT, 100),
    ("bbl", "bbl", INT64, None),
    ("borough", "borough", TEXT, 50),
    ("x_coordinate_state_plane", "x_coordinate_state_plane", INT32, None),
    ("y_coordinate_state_plane", "y_coordinate_state_plane", INT32, None),
    ("open_data_channel_type", "open_data_channel_type", TEXT, 100),
    ("park_facility_name", "park_facility_name", TEXT, 255),
    ("park_borough", "park_borough", TEXT, 50),
    ("latitude", "location.latitude", COORD, None),
    ("longitude", "location.longitude", COORD, None),
    ("address", "human_address.address", TEXT, 255),
    ("addr_city", "human_address.city", TEXT, 100),
    ("addr_state", "human_address.state", TEXT, 20),
    ("addr_zip", "human_address.zip", TEXT, 20),
    ("bridge_highway_name", "bridge_highway_name", TEXT, 255),
    ("bridge_highway_direction", "bridge_highway_direction", TEXT, 50),
    ("bridge_highway_segment", "bridge_highway_segment", TEXT, 100),
    ("facility_type", "facility_type", TEXT, 100),
    ("vehicle_type", "vehicle_type", TEXT, 100),
    ("due_date", "due_date", TIME, None),
    ("taxi_pick_up_location", "taxi_pick_up_location", TEXT, 255),
    ("road_ramp", "road_ramp", TEXT, 100),
    ("taxi_company_borough", "taxi_company_borough", TEXT, 100),
]

_KIND_TYPES = {
    INT32: T.IntegerType(),
    INT32_AS_LONG: T.LongType(),
    INT64: T.LongType(),
    TIME: T.TimestampNTZType(),
    COORD: T.DecimalType(10, 7),
    TEXT: T.StringType(),
}

BRONZE_COLUMNS = [c for c, _, _, _ in BRONZE_SPEC]
BRONZE_SCHEMA = T.StructType([T.StructField(c, _KIND_TYPES[k]) for c, _, k, _ in BRONZE_SPEC])

# Bronze name -> silver name, in bronze column order (the silver naming convention: id_, dt_,
# nm_, cd_ and vl_ prefixes by role).
SILVER_RENAMES = {
    "unique_key": "id_service_request",
    "created_date": "dt_created",
    "closed_date": "dt_closed",
    "agency": "cd_agency",
    "agency_name": "nm_agency",
    "complaint_type": "nm_complaint_type",
    "descriptor": "nm_descriptor",
    "location_type": "nm_location_type",
    "incident_zip": "cd_incident_zip",
    "incident_address": "nm_incident_address",
    "street_name": "nm_street",
    "cross_street_1": "nm_cross_street_1",
    "cross_street_2": "nm_cross_street_2",
    "intersection_street_1": "nm_intersection_street_1",
    "intersection_street_2": "nm_intersection_street_2",
    "address_type": "nm_address_type",
    "city": "nm_city",
    "landmark": "nm_landmark",
    "status": "nm_status",
    "resolution_description": "nm_resolution_description",
    "resolution_action_updated_date": "dt_resolution_action_updated",
    "community_board": "cd_community_board",
    "bbl": "cd_bbl",
    "borough": "cd_borough",
    "x_coordinate_state_plane": "vl_x_coordinate_state_plane",
    "y_coordinate_state_plane": "vl_y_coordinate_state_plane",
    "open_data_channel_type": "nm_open_data_channel_type",
    "park_facility_name": "nm_park_facility",
    "park_borough": "nm_park_borough",
    "latitude": "vl_latitude",
    "longitude": "vl_longitude",
    "address": "nm_address",
    "addr_city": "nm_addr_city",
    "addr_state": "nm_addr_state",
    "addr_zip": "cd_addr_zip",
    "bridge_highway_name": "nm_bridge_highway",
    "bridge_highway_direction": "nm_bridge_highway_direction",
    "bridge_highway_segment": "nm_bridge_highway_segment",
    "facility_type": "nm_facility_type",
    "vehicle_type": "nm_vehicle_type",
    "due_date": "dt_due",
    "taxi_pick_up_location": "nm_taxi_pick_up_location",
    "road_ramp": "nm_road_ramp",
    "taxi_company_borough": "nm_taxi_company_borough",
}

SILVER_COLUMNS = [SILVER_RENAMES[c] for c in BRONZE_COLUMNS] + ["dt_process"]
SILVER_SCHEMA = T.StructType(
    [T.StructField(SILVER_RENAMES[f.name], f.dataType) for f in BRONZE_SCHEMA.fields]
    + [T.StructField("dt_process", T.TimestampType())]
)
SILVER_KEY = "id_service_request"

# Gold: the six descriptive dimensions of the daily grain.
GOLD_DIMS = [
    "nm_agency", "nm_complaint_type", "nm_city", "cd_borough", "nm_open_data_channel_type", "nm_status",
]
GOLD_SCHEMA = T.StructType(
    [T.StructField("dt_reference", T.DateType())]
    + [T.StructField(d, T.StringType()) for d in GOLD_DIMS]
    + [
        T.StructField("vl_hours_difference_create_close_mean", T.DoubleType()),
        T.StructField("qt_service_requests", T.LongType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# The only null sentinel the silver layer clears: exactly this text, in facility_type only.
FACILITY_NULL_SENTINEL = "N/A"

# Placeholder close time some records carry instead of a real close.
PLACEHOLDER_CLOSE = "1900-01-01 00:00:00"
