"""Declared schemas, column orders, rename maps and fill profiles."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of one weekly feed record, in feed order.
FEED_FIELDS = [
    ("country", T.StringType()),
    ("country_code", T.StringType()),
    ("continent", T.StringType()),
    ("population", T.LongType()),
    ("indicator", T.StringType()),
    ("year_week", T.StringType()),
    ("source", T.StringType()),
    ("note", T.StringType()),
    ("weekly_count", T.DoubleType()),
    ("cumulative_count", T.DoubleType()),
    ("rate_14_day", T.DoubleType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

FEED_RECORD_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("record_pos", T.LongType())]
    + [T.StructField(n, t) for n, t in FEED_FIELDS]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampNTZType(), False),
        T.StructField("declared_records", T.LongType(), False),
    ]
)

# The stored rates table: feed fields with counts truncated to long, then the
# week's date and the load time.
RATES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("year_week", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("weekly_count", T.LongType()),
        T.StructField("cumulative_count", T.LongType()),
        T.StructField("rate_14_day", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
RATES_COLUMNS = RATES_SCHEMA.fieldNames()
RATES_KEY = ["country_code", "date", "indicator"]

# Country attribute file: header names in file order.
PROFILE_COLUMNS = [
    "country", "region", "population", "area_sq_mi", "density_per_sq_mi",
    "coastline_ratio", "net_migration", "infant_mortality_per_1000",
    "gdp_per_capita", "literacy_pct", "phones_per_1000", "arable_pct",
    "crops_pct", "other_pct", "climate", "birthrate", "deathrate",
    "agriculture", "industry", "service",
]

PROFILE_TYPES = {c: "string" for c in PROFILE_COLUMNS} | {"population": "long", "area_sq_mi": "long", "gdp_per_capita": "double"}

# Attribute file header -> global table column (the global table keeps the
# spelling ``gpd_per_capita``).
PROFILE_RENAMES = {
    "region": "region",
    "area_sq_mi": "area_in_sqr_mi",
    "density_per_sq_mi": "populational_density_sqr_mi",
    "coastline_ratio": "coastline",
    "net_migration": "net_migration",
    "infant_mortality_per_1000": "infant_mortality_per_1000_births",
    "gdp_per_capita": "gpd_per_capita",
    "literacy_pct": "literacy_percentage",
    "phones_per_1000": "phones_per_1000",
    "arable_pct": "arable_percentage",
    "crops_pct": "crops_percentage",
    "other_pct": "other_percentage",
    "climate": "climate_classification",
    "birthrate": "birth_rate",
    "deathrate": "death_rate",
    "agriculture": "agriculture_rate",
    "industry": "industry_rate",
    "service": "service_rate",
}
COUNTRY_COLUMNS = list(PROFILE_RENAMES.values())

# The fifteen decimal-comma text measures of the attribute file.
PROFILE_TEXT_MEASURES = [
    "density_per_sq_mi", "coastline_ratio", "net_migration",
    "infant_mortality_per_1000", "literacy_pct", "phones_per_1000",
    "arable_pct", "crops_pct", "other_pct", "climate", "birthrate",
    "deathrate", "agriculture", "industry", "service",
]

VACCINATION_MEASURES = [
    "new_persons_vaccinated",
    "cumulative_persons_vaccinated",
    "new_persons_fully_vaccinated",
    "cumulative_persons_fully_vaccinated",
    "new_vaccine_doses_administered",
    "cumulative_vaccine_doses_administered",
]
VACCINATION_COLUMNS = ["date", "location_key"] + VACCINATION_MEASURES

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))
SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("iso_a3", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

GLOBAL_COLUMNS = RATES_COLUMNS + COUNTRY_COLUMNS + VACCINATION_MEASURES + ["country_long", "country_lat"]


def _country_type(name: str) -> T.DataType:
    if name == "area_in_sqr_mi":
        return T.LongType()
    if name == "gpd_per_capita":
        return T.DoubleType()
    return T.StringType()


GLOBAL_SCHEMA = T.StructType(
    list(RATES_SCHEMA.fields)
    + [T.StructField(c, _country_type(c)) for c in COUNTRY_COLUMNS]
    + [T.StructField(m, T.LongType()) for m in VACCINATION_MEASURES]
    + [T.StructField("country_long", T.DoubleType()), T.StructField("country_lat", T.DoubleType())]
)
GLOBAL_KEY = RATES_KEY

# Daily fill: NULL -> 0 for numeric columns, NULL -> '' for text.
GLOBAL_NUMERIC_FILL = [
    "population", "weekly_count", "cumulative_count", "rate_14_day",
    "area_in_sqr_mi", "gpd_per_capita",
] + VACCINATION_MEASURES + ["country_long", "country_lat"]
GLOBAL_TEXT_FILL = [
    c for c in GLOBAL_COLUMNS
    if c not in GLOBAL_NUMERIC_FILL and c not in ("date", "updated_at")
]

# The feed's pan-European roll-up row, which has no country code.
ROLLUP_COUNTRY = "EU/EEA (total)"
