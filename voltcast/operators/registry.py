"""Registry operators: unit elements to located units, audit counts and the capacity grid.

Each registry element is parsed independently with ``from_xml``, so the work
spreads over all tasks however the export is split into files. Units meet the
postcode centroids in one left join that Spark broadcasts or shuffles by its
own size estimate; units are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import pad_postcode, shard_number, snap, unit_postcode
from voltcast.functions.text import root_tag
from voltcast.operators.common import computed_once

# Keep text exactly as written: a status of '35 ' is not operating.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}

PARSED_COLUMNS = [
    "source_file", "technology", "unit_id", "status", "lat_text", "lon_text", "capacity_kw_text", "plz_text",
]


def technology_of(tag: Column) -> Column:
    """wind or solar for a unit element's root tag, NULL for any other tag."""
    mapping = F.create_map(*[x for k, v in schemas.UNIT_TAGS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, tag)


def parse_registry_elements(elements: DataFrame) -> DataFrame:
    """One row per element with the fields the extraction needs, as raw text.

    An empty child element gives '' and an absent one NULL; surrounding spaces
    are kept. Each element is parsed once (``computed_once``), however many
    filters test its fields afterwards.
    """
    parsed = elements.select(
        "source_file",
        technology_of(root_tag("unit_xml")).alias("technology"),
        computed_once(F.from_xml("unit_xml", schemas.REGISTRY_ELEMENT_SCHEMA, XML_OPTIONS), "_e"),
    )
    return parsed.select(
        "source_file",
        "technology",
        *[F.col(f"_e.{tag}").alias(name) for tag, name in schemas.REGISTRY_FIELDS.items()],
    ).select(*PARSED_COLUMNS)


def units_union(parsed: DataFrame) -> DataFrame:
    """The bag of unit elements of the wind file and every solar shard; identical ones stay apart."""
    return parsed.select("source_file", "technology", "unit_id")


def _operating() -> Column:
    return F.col("status").eqNullSafe(F.lit(schemas.OPERATING_STATUS))


def _has_capacity() -> Column:
    return F.coalesce(F.length("capacity_kw_text") > 0, F.lit(False))


def usable_unit_filter(parsed: DataFrame) -> DataFrame:
    """Units that are operating (status exactly '35') and state a net capacity ('0' counts)."""
    return parsed.where(_operating() & _has_capacity())


#: Decimal numbers with an optional exponent. A cast alone would also read type suffixes such as ``12d``.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(text: Column, what: str) -> Column:
    """Text as a double: NULL or empty is missing, anything else that is not a number fails the query."""
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(
        (F.length(text) > 0) & value.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)),
    ).otherwise(value)


def unit_normalize(usable: DataFrame) -> DataFrame:
    """Coordinates as degrees, capacity from kW to MW, technology and postcode text kept."""
    return usable.select(
        "technology",
        parse_number(F.col("lat_text"), "latitude").alias("latitude"),
        parse_number(F.col("lon_text"), "longitude").alias("longitude"),
        (parse_number(F.col("capacity_kw_text"), "capacity") / 1000).alias("capacity_mw"),
        "plz_text",
    )


def postcode_lookup(centroids: DataFrame) -> DataFrame:
    """Centroid per five-digit postcode; the line with the greatest number wins, NULLs and all."""
    padded = centroids.select(
        pad_postcode("plz").alias("plz"), "line_no", F.struct("lat", "lng").alias("_c")
    )
    return padded.groupBy("plz").agg(F.max_by("_c", "line_no").alias("_c")).select(
        "plz", F.col("_c.lat").alias("lat"), F.col("_c.lng").alias("lng")
    )


def _lookup_key(needed: Column, *spread: str) -> Column:
    """The postcode to look up, or for units without one a key that matches no postcode.

    Those keys differ by ``spread``, so that in a shuffled join the many units
    with coordinates of their own do not meet in one task.
    """
    nowhere = F.concat(F.lit("-"), F.pmod(F.xxhash64(*spread), F.lit(100_000)))
    return F.coalesce(F.when(needed, unit_postcode("plz_text")), nowhere)


def postcode_fallback(units: DataFrame, lookup: DataFrame) -> DataFrame:
    """Locate units lacking a coordinate at their postcode's centroid; drop those still unlocated.

    Units with both coordinates keep them (``exact``); the others take both
    coordinates from the centroid of their stripped, padded postcode
    (``plz_centroid``).
    """
    found = lookup.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    needs = F.col("latitude").isNull() | F.col("longitude").isNull()
    probe = units.withColumn("_plz", _lookup_key(needs, "latitude", "longitude", "capacity_mw"))
    joined = probe.join(found, F.col("_plz") == F.col("plz"), "left")
    return joined.where(~needs | F.col("plz").isNotNull()).select(
        "technology",
        F.when(needs, F.col("lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(needs, F.col("lng")).otherwise(F.col("longitude")).alias("longitude"),
        "capacity_mw",
        F.when(needs, F.lit("plz_centroid")).otherwise(F.lit("exact")).alias("location_source"),
    )


def located_units(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Registry elements to located, operating units."""
    return postcode_fallback(unit_normalize(usable_unit_filter(parsed)), lookup)


def shard_order(elements: DataFrame) -> DataFrame:
    """Each registry file with its place in the audit: wind first (0), then solar shards by number."""
    return elements.select("source_file").distinct().withColumn("shard_no", shard_number("source_file"))


def extraction_audit(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per file: elements read, rejected for each reason in order, recovered by postcode, kept.

    One pass over the parsed elements: each gets a reason flag, elements that
    lack a coordinate probe the centroid lookup, and one grouped
    aggregation counts the flags per file.
    """
    ok_status = _operating()
    ok_capacity = ok_status & _has_capacity()
    no_coords = ok_capacity & (_missing_text("lat_text") | _missing_text("lon_text"))
    flagged = parsed.select(
        "source_file",
        (~ok_status).alias("wrong_status"),
        (ok_status & ~_has_capacity()).alias("missing_capacity"),
        no_coords.alias("missing_coords"),
        (ok_capacity & ~no_coords).alias("exact"),
        _lookup_key(no_coords, "unit_id", "lat_text", "lon_text").alias("_plz"),
    )
    found = lookup.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        F.col("plz").alias("_plz"), F.lit(True).alias("_found")
    )
    joined = flagged.join(found, "_plz", "left")
    recovered = F.col("missing_coords") & F.coalesce(F.col("_found"), F.lit(False))
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("wrong_status").alias("wrong_status"),
        F.count_if("missing_capacity").alias("missing_capacity"),
        F.count_if("missing_coords").alias("missing_coords"),
        F.count_if(recovered).alias("recovered"),
        F.count_if(F.col("exact") | recovered).alias("kept"),
    )


def _missing_text(c: str) -> Column:
    return F.coalesce(F.length(F.col(c)) == 0, F.lit(True))


def capacity_by_source(units: DataFrame) -> DataFrame:
    """Installed MW and unit count per technology and location source."""
    return units.groupBy("technology", "location_source").agg(
        F.sum("capacity_mw").alias("capacity_mw"), F.count(F.lit(1)).alias("units")
    )


def capacity_grid_build(units: DataFrame, step: float = 0.5) -> DataFrame:
    """Unit capacity summed per grid cell into a wind and a solar column; occupied cells only."""
    cells = units.select(
        snap("latitude", step).alias("lat"),
        snap("longitude", step).alias("lon"),
        "technology",
        "capacity_mw",
    )
    return cells.groupBy("lat", "lon").agg(
        F.sum(F.when(F.col("technology") == "wind", F.col("capacity_mw")).otherwise(F.lit(0.0))).alias("wind_mw"),
        F.sum(F.when(F.col("technology") == "solar", F.col("capacity_mw")).otherwise(F.lit(0.0))).alias("solar_mw"),
    )


def grid_cells(grid: DataFrame, zone: str) -> DataFrame:
    """A built grid as the capacity cells of ``zone``, numbered from 0 by latitude, then longitude.

    Forecast requests list the cells in this order. A grid has at most one row
    per cell of the globe, so it is numbered in one ordered window.
    """
    position = F.row_number().over(Window.partitionBy("zone").orderBy("lat", "lon")) - 1
    return grid.withColumn("zone", F.lit(zone)).select(
        "zone", position.alias("pos"), "lat", "lon", "wind_mw", "solar_mw"
    )


def grid_location_quality(units: DataFrame, step: float = 0.5) -> DataFrame:
    """Per built cell: units, capacity, and the part placed at a postcode centroid."""
    cells = units.select(
        snap("latitude", step).alias("lat"),
        snap("longitude", step).alias("lon"),
        "capacity_mw",
        "location_source",
    )
    centroid = F.when(F.col("location_source") == "plz_centroid", F.col("capacity_mw")).otherwise(F.lit(0.0))
    return (
        cells.groupBy("lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("capacity_mw").alias("total_mw"),
            F.sum(centroid).alias("centroid_mw"),
        )
        .withColumn("centroid_share", F.try_divide(F.col("centroid_mw"), F.col("total_mw")))
    )


def grid_drift(built: DataFrame, cells: DataFrame, zone: str = "DE") -> DataFrame:
    """Built grid against the shipped grid of a zone, cell by cell, absent cells as 0."""
    shipped = cells.where(F.col("zone") == zone).select(
        "lat", "lon", F.col("wind_mw").alias("shipped_wind_mw"), F.col("solar_mw").alias("shipped_solar_mw")
    )
    b = built.select("lat", "lon", F.col("wind_mw").alias("built_wind_mw"), F.col("solar_mw").alias("built_solar_mw"))
    j = b.join(shipped, ["lat", "lon"], "full_outer")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return j.select(
        "lat",
        "lon",
        z("built_wind_mw").alias("built_wind_mw"),
        z("built_solar_mw").alias("built_solar_mw"),
        z("shipped_wind_mw").alias("shipped_wind_mw"),
        z("shipped_solar_mw").alias("shipped_solar_mw"),
        (z("built_wind_mw") - z("shipped_wind_mw")).alias("wind_diff_mw"),
        (z("built_solar_mw") - z("shipped_solar_mw")).alias("solar_diff_mw"),
    )


def approx_distinct_unit_ids(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Elements per file and an estimate of their distinct non-NULL unit ids (HyperLogLog++)."""
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("elements"),
        F.approx_count_distinct("unit_id", rsd).alias("approx_distinct_units"),
    )


# --- SQL statements of the same results, with regular expressions instead of an XML parser ----

def _field(tag: str) -> str:
    return (
        f"CASE WHEN regexp_matches(unit_xml, '<{tag}>') "
        f"THEN regexp_extract(unit_xml, '<{tag}>([^<]*)</{tag}>', 1) "
        f"WHEN regexp_matches(unit_xml, '<{tag}\\s*/>') THEN '' END"
    )


REGISTRY_SCAN_SQL = f"""
SELECT source_file,
  CASE WHEN regexp_matches(unit_xml, '^\\s*<EinheitWind[\\s>/]') THEN 'wind'
       WHEN regexp_matches(unit_xml, '^\\s*<EinheitSolar[\\s>/]') THEN 'solar' END AS technology,
  {_field('EinheitMastrNummer')} AS unit_id,
  {_field('EinheitBetriebsstatus')} AS status,
  {_field('Breitengrad')} AS lat_text,
  {_field('Laengengrad')} AS lon_text,
  {_field('Nettonennleistung')} AS capacity_kw_text,
  {_field('Postleitzahl')} AS plz_text
FROM registry_elements
"""

USABLE_UNITS_SQL = f"""
SELECT * FROM ({REGISTRY_SCAN_SQL})
WHERE status IS NOT DISTINCT FROM '35' AND COALESCE(length(capacity_kw_text) > 0, false)
"""

NORMALIZED_UNITS_SQL = f"""
SELECT technology, CAST(NULLIF(lat_text, '') AS DOUBLE) AS latitude,
  CAST(NULLIF(lon_text, '') AS DOUBLE) AS longitude,
  CAST(capacity_kw_text AS DOUBLE) / 1000 AS capacity_mw, plz_text
FROM ({USABLE_UNITS_SQL})
"""

POSTCODE_LOOKUP_SQL = """
SELECT plz, lat, lng FROM (
  SELECT CASE WHEN length(plz) >= 5 THEN plz ELSE lpad(plz, 5, '0') END AS plz, lat, lng,
    row_number() OVER (PARTITION BY CASE WHEN length(plz) >= 5 THEN plz ELSE lpad(plz, 5, '0') END
                       ORDER BY line_no DESC) AS rn
  FROM postcode_centroids
) WHERE rn = 1
"""

LOCATED_UNITS_SQL = f"""
WITH u AS ({NORMALIZED_UNITS_SQL}), c AS ({POSTCODE_LOOKUP_SQL}),
k AS (
  SELECT u.*, CASE WHEN length(trim(plz_text, ' \t\n\r')) >= 5 THEN trim(plz_text, ' \t\n\r')
                   ELSE lpad(trim(plz_text, ' \t\n\r'), 5, '0') END AS pk
  FROM u
)
SELECT technology, latitude, longitude, capacity_mw, 'exact' AS location_source FROM k
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT technology, c.lat, c.lng, capacity_mw, 'plz_centroid' FROM k JOIN c ON k.pk = c.plz
WHERE (latitude IS NULL OR longitude IS NULL) AND c.lat IS NOT NULL AND c.lng IS NOT NULL
"""

CAPACITY_BY_SOURCE_SQL = f"""
SELECT technology, location_source, SUM(capacity_mw) AS capacity_mw, COUNT(*) AS units
FROM ({LOCATED_UNITS_SQL}) GROUP BY ALL
"""

CAPACITY_GRID_SQL = f"""
SELECT round_even(latitude / 0.5, 0) * 0.5 AS lat, round_even(longitude / 0.5, 0) * 0.5 AS lon,
  SUM(CASE WHEN technology = 'wind' THEN capacity_mw ELSE 0.0 END) AS wind_mw,
  SUM(CASE WHEN technology = 'solar' THEN capacity_mw ELSE 0.0 END) AS solar_mw
FROM ({LOCATED_UNITS_SQL}) GROUP BY ALL
"""

GRID_LOCATION_QUALITY_SQL = f"""
WITH g AS (
  SELECT round_even(latitude / 0.5, 0) * 0.5 AS lat, round_even(longitude / 0.5, 0) * 0.5 AS lon,
    capacity_mw, location_source FROM ({LOCATED_UNITS_SQL})
)
SELECT lat, lon, COUNT(*) AS units, SUM(capacity_mw) AS total_mw,
  SUM(CASE WHEN location_source = 'plz_centroid' THEN capacity_mw ELSE 0.0 END) AS centroid_mw,
  SUM(CASE WHEN location_source = 'plz_centroid' THEN capacity_mw ELSE 0.0 END) / NULLIF(SUM(capacity_mw), 0)
    AS centroid_share
FROM g GROUP BY lat, lon
"""

GRID_DRIFT_SQL = f"""
WITH b AS ({CAPACITY_GRID_SQL}), s AS (SELECT lat, lon, wind_mw, solar_mw FROM capacity_cells WHERE zone = 'DE')
SELECT COALESCE(b.lat, s.lat) AS lat, COALESCE(b.lon, s.lon) AS lon,
  COALESCE(b.wind_mw, 0.0) AS built_wind_mw, COALESCE(b.solar_mw, 0.0) AS built_solar_mw,
  COALESCE(s.wind_mw, 0.0) AS shipped_wind_mw, COALESCE(s.solar_mw, 0.0) AS shipped_solar_mw,
  COALESCE(b.wind_mw, 0.0) - COALESCE(s.wind_mw, 0.0) AS wind_diff_mw,
  COALESCE(b.solar_mw, 0.0) - COALESCE(s.solar_mw, 0.0) AS solar_diff_mw
FROM b FULL OUTER JOIN s ON b.lat = s.lat AND b.lon = s.lon
"""

EXTRACTION_AUDIT_SQL = f"""
WITH p AS ({REGISTRY_SCAN_SQL}), c AS ({POSTCODE_LOOKUP_SQL}),
f AS (
  SELECT source_file,
    status IS DISTINCT FROM '35' AS wrong_status,
    status IS NOT DISTINCT FROM '35' AND NOT COALESCE(length(capacity_kw_text) > 0, false) AS missing_capacity,
    status IS NOT DISTINCT FROM '35' AND COALESCE(length(capacity_kw_text) > 0, false)
      AND (COALESCE(lat_text, '') = '' OR COALESCE(lon_text, '') = '') AS missing_coords,
    CASE WHEN length(trim(plz_text, ' \t\n\r')) >= 5 THEN trim(plz_text, ' \t\n\r')
         ELSE lpad(trim(plz_text, ' \t\n\r'), 5, '0') END AS pk
  FROM p
)
SELECT source_file, COUNT(*) AS total, COUNT(*) FILTER (WHERE wrong_status) AS wrong_status,
  COUNT(*) FILTER (WHERE missing_capacity) AS missing_capacity,
  COUNT(*) FILTER (WHERE missing_coords) AS missing_coords,
  COUNT(*) FILTER (WHERE missing_coords AND c.plz IS NOT NULL) AS recovered,
  COUNT(*) FILTER (WHERE (NOT wrong_status AND NOT missing_capacity AND NOT missing_coords)
                   OR (missing_coords AND c.plz IS NOT NULL)) AS kept
FROM f LEFT JOIN (SELECT plz FROM c WHERE lat IS NOT NULL AND lng IS NOT NULL) c ON f.pk = c.plz
GROUP BY source_file
"""

SHARD_ORDER_SQL = """
SELECT DISTINCT source_file,
  CASE WHEN source_file = 'EinheitenWind.xml' THEN 0
       WHEN regexp_matches(source_file, '^EinheitenSolar_[0-9]+\\.xml$')
       THEN TRY_CAST(regexp_extract(source_file, '^EinheitenSolar_([0-9]+)\\.xml$', 1) AS INTEGER) END AS shard_no
FROM registry_elements
"""

UNITS_UNION_SQL = f"SELECT source_file, technology, unit_id FROM ({REGISTRY_SCAN_SQL})"

INGESTION_GRID_SQL = f"""
SELECT zone, pos, lat, lon, wind_mw, solar_mw FROM capacity_cells WHERE zone IS DISTINCT FROM 'DE'
UNION ALL
SELECT 'DE', row_number() OVER (ORDER BY lat, lon) - 1, lat, lon, wind_mw, solar_mw FROM ({CAPACITY_GRID_SQL})
"""
