"""Declared schemas of every table and the generation series vocabulary.

Raw inputs are never read with schema inference: a postcode would become a
number and lose its leading zero, and a series column that is integral in one
file and fractional in another would fail the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Hourly forecast variables, in the order the forecast provider returns them.
WIND_SPEEDS = ["wind_speed_10m", "wind_speed_80m", "wind_speed_120m", "wind_speed_180m"]
RADIATIONS = ["shortwave_radiation", "direct_radiation", "diffuse_radiation"]
WEATHER_VARIABLES = WIND_SPEEDS + RADIATIONS

# Which capacity weight each variable is averaged with.
VARIABLE_WEIGHT = {**{v: "wind_mw" for v in WIND_SPEEDS}, **{v: "solar_mw" for v in RADIATIONS}}

WEATHER_KEY = ["zone", "valid_time", "ingest_ts", "lat", "lon"]
NATIONAL_KEY = ["zone", "valid_time", "ingest_ts"]

WEATHER_LANDED = _struct(
    ("zone", S), ("valid_time", TS), ("ingest_ts", TS), ("ingest_date", T.DateType()),
    ("lat", D), ("lon", D), ("wind_mw", D), ("solar_mw", D),
    *[(v, D) for v in WEATHER_VARIABLES],
)

CAPACITY_CELLS = _struct(
    ("zone", S), ("pos", T.IntegerType()), ("lat", D), ("lon", D), ("wind_mw", D), ("solar_mw", D)
)

FORECAST_RESPONSES = _struct(("zone", S), ("ingest_ts", TS), ("body", S))

# One element of a stored forecast response body; other fields are ignored.
FORECAST_LOCATION = _struct(
    ("latitude", D),
    ("longitude", D),
    ("hourly", _struct(("time", T.ArrayType(S)), *[(v, T.ArrayType(D)) for v in WEATHER_VARIABLES])),
)
FORECAST_BODY = T.ArrayType(FORECAST_LOCATION)

GENERATION_RESPONSES = _struct(
    ("zone", S), ("ingest_ts", TS), ("local_time", S), ("production_type", S), ("measure", S), ("mw", D)
)

# Production types and measures exactly as the generation provider spells them.
PRODUCTION_TYPES = [
    "Biomass",
    "Fossil Brown coal/Lignite",
    "Fossil Coal-derived gas",
    "Fossil Gas",
    "Fossil Hard coal",
    "Fossil Oil",
    "Geothermal",
    "Hydro Pumped Storage",
    "Hydro Run-of-river and poundage",
    "Hydro Water Reservoir",
    "Other",
    "Other renewable",
    "Solar",
    "Waste",
    "Wind Offshore",
    "Wind Onshore",
    "Energy storage",
    "Nuclear",
    "Marine",
]
AGGREGATED = "Actual Aggregated"
CONSUMPTION = "Actual Consumption"


def series_column(production_type: str, measure: str = "") -> str:
    """Flat column name of a series label: lower case, non-alphanumeric runs as one '_'."""
    label = f"{production_type} {measure}".strip()
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")


def _series_labels() -> list[tuple[str, str]]:
    labels: list[tuple[str, str]] = []
    for pt in PRODUCTION_TYPES:
        labels.append((pt, AGGREGATED))
        if pt == "Hydro Pumped Storage":
            labels.append((pt, CONSUMPTION))
    # A response with a one-level header has no measure; its columns keep the bare type.
    labels += [(pt, "") for pt in PRODUCTION_TYPES]
    return labels


# Every (production type, measure) pair that maps to a landed column, in column order.
SERIES_LABELS = _series_labels()
SERIES_COLUMNS = [series_column(pt, m) for pt, m in SERIES_LABELS]
# The two-level series the landing store keeps (the bare names are one-level responses).
LANDED_SERIES = [c for (pt, m), c in zip(SERIES_LABELS, SERIES_COLUMNS) if m]

GENERATION_LANDED = _struct(
    ("zone", S), ("valid_time", TS), ("ingest_ts", TS), ("ingest_date", T.DateType()),
    *[(c, D) for c in LANDED_SERIES],
)

# Rows a generation pull lands: both header forms, every provider series.
GENERATION_INGESTED = _struct(
    ("zone", S), ("valid_time", TS), ("ingest_ts", TS), ("ingest_date", T.DateType()),
    *[(c, D) for c in SERIES_COLUMNS],
)

# Staged generation: landed series column -> staged name. The staging layer keeps
# these 17 series and drops energy storage, nuclear and marine.
STAGED_SERIES = {
    "biomass_actual_aggregated": "biomass_mw",
    "fossil_brown_coal_lignite_actual_aggregated": "fossil_brown_coal_lignite_mw",
    "fossil_coal_derived_gas_actual_aggregated": "fossil_coal_derived_gas_mw",
    "fossil_gas_actual_aggregated": "fossil_gas_mw",
    "fossil_hard_coal_actual_aggregated": "fossil_hard_coal_mw",
    "fossil_oil_actual_aggregated": "fossil_oil_mw",
    "geothermal_actual_aggregated": "geothermal_mw",
    "hydro_pumped_storage_actual_aggregated": "hydro_pumped_storage_mw",
    "hydro_pumped_storage_actual_consumption": "hydro_pumped_storage_consumption_mw",
    "hydro_run_of_river_and_poundage_actual_aggregated": "hydro_run_of_river_mw",
    "hydro_water_reservoir_actual_aggregated": "hydro_water_reservoir_mw",
    "other_actual_aggregated": "other_mw",
    "other_renewable_actual_aggregated": "other_renewable_mw",
    "solar_actual_aggregated": "solar_mw",
    "waste_actual_aggregated": "waste_mw",
    "wind_offshore_actual_aggregated": "wind_offshore_mw",
    "wind_onshore_actual_aggregated": "wind_onshore_mw",
}
STAGED_COLUMNS = list(STAGED_SERIES.values())
GENERATION_ID = ["zone", "valid_time", "ingest_ts", "ingest_date"]

# Output series (all staged series except pumped-storage consumption) and the
# renewable ones among them.
OUTPUT_SERIES = [c for c in STAGED_COLUMNS if c != "hydro_pumped_storage_consumption_mw"]
RENEWABLE_SERIES = [
    "wind_onshore_mw",
    "wind_offshore_mw",
    "solar_mw",
    "biomass_mw",
    "geothermal_mw",
    "hydro_run_of_river_mw",
    "hydro_water_reservoir_mw",
    "other_renewable_mw",
]

# Tie-break among pulls with equal ingest_ts: these series first, then the rest in order.
LATEST_TIE_BREAK = ["wind_onshore_mw", "wind_offshore_mw", "solar_mw"] + [
    c for c in STAGED_COLUMNS if c not in ("wind_onshore_mw", "wind_offshore_mw", "solar_mw")
]

REGISTRY_ELEMENTS = _struct(("source_file", S), ("unit_xml", S))
POSTCODE_CENTROIDS = _struct(("line_no", T.LongType()), ("plz", S), ("lat", D), ("lng", D))

# Registry child elements read as raw text, and the column each becomes.
REGISTRY_FIELDS = {
    "EinheitMastrNummer": "unit_id",
    "EinheitBetriebsstatus": "status",
    "Breitengrad": "lat_text",
    "Laengengrad": "lon_text",
    "Nettonennleistung": "capacity_kw_text",
    "Postleitzahl": "plz_text",
}
REGISTRY_ELEMENT_SCHEMA = _struct(*[(name, S) for name in REGISTRY_FIELDS])
# Root element tag -> technology.
UNIT_TAGS = {"EinheitWind": "wind", "EinheitSolar": "solar"}
OPERATING_STATUS = "35"

UNITS = _struct(
    ("technology", S), ("latitude", D), ("longitude", D), ("capacity_mw", D), ("location_source", S)
)

NATIONAL_COLUMNS = (
    NATIONAL_KEY + [f"{v}_weighted" for v in WEATHER_VARIABLES] + ["total_wind_mw", "total_solar_mw"]
)
FVA_COLUMNS = (
    NATIONAL_KEY
    + ["lead_time"]
    + [f"{v}_weighted" for v in WEATHER_VARIABLES]
    + ["total_wind_mw", "total_solar_mw", "actual_wind_mw", "actual_solar_mw"]
)

# The two stored models.
NATIONAL_WEATHER = _struct(
    ("zone", S), ("valid_time", TS), ("ingest_ts", TS), *[(c, D) for c in NATIONAL_COLUMNS if c not in NATIONAL_KEY]
)
FORECAST_VS_ACTUAL = _struct(
    ("zone", S), ("valid_time", TS), ("ingest_ts", TS), ("lead_time", T.DayTimeIntervalType(0, 3)), *[(c, D) for c in FVA_COLUMNS[4:]]
)

# Stored comparison rows of a past period; the lead time follows from the two instants.
COMPARISON_HISTORY = _struct(
    ("zone", S), ("valid_time", TS), ("ingest_ts", TS), *[(c, D) for c in FVA_COLUMNS if c not in NATIONAL_KEY + ["lead_time"]]
)
ZONE_AREAS = _struct(("zone", S), ("area_code", S))

# Default bidding-zone to market-area code used by the generation provider.
DEFAULT_ZONE_AREAS = {"DE": "DE_LU"}
# Zones the staging tests accept.
ACCEPTED_ZONES = ["DE"]
LOCAL_ZONE = "Europe/Brussels"
