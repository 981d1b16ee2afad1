"""Column vocabularies of the impression log.

The log exists under three naming schemes:

* ``raw``: the names of the landed CSV files (``prop_id``, ``click_bool``);
* ``feature``: the narrow-typed feature vocabulary (``hotel_id``, ``was_clicked``);
* ``standard``: the vocabulary of standardized files (``hotel_id``, ``is_clicked``,
  categorical ids as text and flags as booleans).

The ``column_map`` table is the crosswalk between them.  Operators never hard-code one
scheme: they take a :class:`Roles` value that names the columns playing each role.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 54 columns of the raw log, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "srch_id", "date_time", "site_id", "visitor_location_country_id",
    "visitor_hist_starrating", "visitor_hist_adr_usd", "prop_country_id", "prop_id",
    "prop_starrating", "prop_review_score", "prop_brand_bool", "prop_location_score1",
    "prop_location_score2", "prop_log_historical_price", "position", "price_usd",
    "promotion_flag", "srch_destination_id", "srch_length_of_stay", "srch_booking_window",
    "srch_adults_count", "srch_children_count", "srch_room_count", "srch_saturday_night_bool",
    "srch_query_affinity_score", "orig_destination_distance", "random_bool",
    *(f"comp{i}_{kind}" for i in range(1, 9) for kind in ("rate", "inv", "rate_percent_diff")),
    "click_bool", "gross_bookings_usd", "booking_bool",
)

# Label columns, absent from unlabelled (test) files.
RAW_LABEL_COLUMNS: tuple[str, ...] = ("position", "click_bool", "booking_bool", "gross_bookings_usd")

# Spark types of the typed raw log.
RAW_TYPES: dict[str, T.DataType] = {
    "srch_id": T.LongType(), "date_time": T.TimestampNTZType(), "site_id": T.ShortType(),
    "visitor_location_country_id": T.ShortType(), "visitor_hist_starrating": T.FloatType(),
    "visitor_hist_adr_usd": T.FloatType(), "prop_country_id": T.ShortType(),
    "prop_id": T.IntegerType(), "prop_starrating": T.FloatType(),
    "prop_review_score": T.FloatType(), "prop_brand_bool": T.ByteType(),
    "prop_location_score1": T.FloatType(), "prop_location_score2": T.FloatType(),
    "prop_log_historical_price": T.FloatType(), "position": T.ShortType(),
    "price_usd": T.FloatType(), "promotion_flag": T.ByteType(),
    "srch_destination_id": T.IntegerType(), "srch_length_of_stay": T.ShortType(),
    "srch_booking_window": T.ShortType(), "srch_adults_count": T.ByteType(),
    "srch_children_count": T.ByteType(), "srch_room_count": T.ByteType(),
    "srch_saturday_night_bool": T.ByteType(), "srch_query_affinity_score": T.FloatType(),
    "orig_destination_distance": T.FloatType(), "random_bool": T.ByteType(),
    **{f"comp{i}_rate": T.ByteType() for i in range(1, 9)},
    **{f"comp{i}_inv": T.ByteType() for i in range(1, 9)},
    **{f"comp{i}_rate_percent_diff": T.FloatType() for i in range(1, 9)},
    "click_bool": T.ByteType(), "gross_bookings_usd": T.FloatType(), "booking_bool": T.ByteType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c], True) for c in RAW_COLUMNS])

# Landed CSV lines: file name, line number, arrival time, then every raw cell as text.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)

# Landed lines that name the dates of the stay in place of booking window and length of stay.
STAY_DATES = {"srch_booking_window": "srch_ci", "srch_length_of_stay": "srch_co"}
LANDED_STAYS_SCHEMA = T.StructType([
    T.StructField(STAY_DATES.get(f.name, f.name), f.dataType, True) for f in LANDED_SCHEMA.fields
])

# Type names used by the column map, as Spark SQL types.  ``Categorical`` ids are kept as
# the integer's text, ``Boolean`` flags come from 0/1.
TYPE_NAMES: dict[str, str] = {
    "Int8": "tinyint", "UInt8": "tinyint", "Int16": "smallint", "Int32": "int",
    "Int64": "bigint", "Float32": "float", "Float64": "double", "Datetime": "timestamp_ntz",
    "Date": "date", "Boolean": "boolean", "Categorical": "string", "String": "string",
}

INTEGRAL_TYPE_NAMES = {"Int8", "UInt8", "Int16", "Int32", "Int64"}
FLOAT_TYPE_NAMES = {"Float32", "Float64"}


def spark_type_name(type_name: str) -> str:
    """Spark SQL type for a column-map type name; a trailing ``# comment`` is ignored."""
    return TYPE_NAMES[type_name.split("#", 1)[0].strip()]


@dataclass(frozen=True)
class Roles:
    """Names of the columns that play each role in the feature families."""

    search: str
    time: str
    hotel: str
    price: str
    position: str
    click: str
    booking: str
    booking_cost: str
    user_price: str
    user_stars: str
    stars: str
    review_score: str
    location1: str
    location2: str
    log_hist_price: str
    stay: str
    booking_window: str
    adults: str
    children: str
    rooms: str
    distance: str
    randomized: str

    @property
    def comp_rates(self) -> list[str]:
        return [f"comp{i}_rate" for i in range(1, 9)]

    @property
    def comp_invs(self) -> list[str]:
        return [f"comp{i}_inv" for i in range(1, 9)]

    @property
    def comp_diffs(self) -> list[str]:
        return [f"comp{i}_rate_percent_diff" for i in range(1, 9)]


RAW = Roles(
    search="srch_id", time="date_time", hotel="prop_id", price="price_usd", position="position",
    click="click_bool", booking="booking_bool", booking_cost="gross_bookings_usd",
    user_price="visitor_hist_adr_usd", user_stars="visitor_hist_starrating",
    stars="prop_starrating", review_score="prop_review_score", location1="prop_location_score1",
    location2="prop_location_score2", log_hist_price="prop_log_historical_price",
    stay="srch_length_of_stay", booking_window="srch_booking_window", adults="srch_adults_count",
    children="srch_children_count", rooms="srch_room_count", distance="orig_destination_distance",
    randomized="random_bool",
)

FEATURE = Roles(
    search="search_id", time="search_timestamp", hotel="hotel_id", price="display_price",
    position="display_position", click="was_clicked", booking="was_booked",
    booking_cost="booking_cost", user_price="user_hist_avg_price", user_stars="user_hist_avg_stars",
    stars="hotel_star_rating", review_score="hotel_review_score", location1="location_score_primary",
    location2="location_score_secondary", log_hist_price="log_historical_price",
    stay="stay_duration", booking_window="days_until_checkin", adults="num_adults",
    children="num_children", rooms="num_rooms", distance="orig_destination_distance",
    randomized="query_was_randomized",
)


@dataclass(frozen=True)
class ColumnMapEntry:
    raw_name: str
    name_a: str
    type_a: str
    name_b: str
    type_b: str


def load_column_map(column_map: DataFrame) -> list[ColumnMapEntry]:
    """Read the crosswalk table (one row per raw column; a fixed, small metadata table)."""
    rows = column_map.select("raw_name", "name_a", "type_a", "name_b", "type_b").collect()
    return [ColumnMapEntry(*r) for r in rows]
