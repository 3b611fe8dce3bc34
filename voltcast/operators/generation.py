"""Generation operators: raw responses to landed rows, staging, newest actuals, reports.

Raw responses arrive long (one row per pull, interval and series). They are
cut to the Brussels day each pull asked for, converted to UTC instants and
widened to one column per series. Revised pulls are appended, and readers take
the newest pull per zone and interval.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import (
    elapsed,
    local_date,
    local_midnight,
    parse_offset_minutes,
    series_column_of,
    utc_date,
)
from voltcast.functions.time import MICROS_PER_HOUR
from voltcast.operators.sequence import with_previous

# --- raw responses -------------------------------------------------------------------------


def generation_time_utc(responses: DataFrame) -> DataFrame:
    """The UTC instant of each zone-local interval start, one row per pull and interval."""
    return (
        responses.select("zone", "ingest_ts", "local_time")
        .distinct()
        .withColumn("valid_time", parse_offset_minutes("local_time"))
    )


def requested_day_bounds(ingest_ts: Column, zone: str = schemas.LOCAL_ZONE) -> tuple[Column, Column]:
    """Half-open UTC bounds of the local calendar day before the pull's local date.

    The day is counted in ``zone``, so it lasts 23, 24 or 25 hours.
    """
    day = F.date_sub(local_date(ingest_ts, zone), 1)
    return local_midnight(day, zone), local_midnight(F.date_add(day, 1), zone)


def local_day_slice(responses: DataFrame, zone: str = schemas.LOCAL_ZONE) -> DataFrame:
    """Keep the rows of each pull that fall in the local calendar day it asked for."""
    start, end = requested_day_bounds(F.col("ingest_ts"), zone)
    with_time = responses.withColumn("valid_time", parse_offset_minutes("local_time"))
    return with_time.where((F.col("valid_time") >= start) & (F.col("valid_time") < end))


def generation_widen(responses: DataFrame, time_col: str = "local_time") -> DataFrame:
    """One row per pull and interval, one column per provider series label.

    The label is the production type, then the measure when it is non-empty;
    only the provider's exact spellings have a column. A pivot with its values
    listed runs as a single hash aggregation with map-side combine.
    """
    labelled = responses.withColumn(
        "_series", series_column_of(F.col("production_type"), F.col("measure"))
    )
    return (
        labelled.groupBy("zone", "ingest_ts", time_col)
        .pivot("_series", schemas.SERIES_COLUMNS)
        .agg(F.first("mw"))
    )


def require_known_labels(responses: DataFrame) -> DataFrame:
    """Fail the query on any series label without a column."""
    col = series_column_of(F.col("production_type"), F.col("measure"))
    return responses.withColumn(
        "production_type",
        F.when(
            col.isNull(),
            F.raise_error(F.concat(F.lit("unknown generation series: "), F.col("production_type"),
                                   F.lit(" / "), F.col("measure"))),
        ).otherwise(F.col("production_type")),
    )


def generation_response_quarantine(responses: DataFrame, areas: Mapping[str, str]) -> DataFrame:
    """Pulls that cannot be landed: their zone has no area code, or a row has a series label without a column."""
    known = series_column_of(F.col("production_type"), F.col("measure")).isNotNull()
    label = F.struct("production_type", "measure")
    pulls = responses.groupBy("zone", "ingest_ts").agg(F.count_distinct(F.when(~known, label)).alias("unknown_labels"))
    has_area = F.coalesce(F.col("zone").isin(list(areas)), F.lit(False))
    reason = F.when(~has_area, "no_area_code").when(F.col("unknown_labels") > 0, "unknown_series")
    return pulls.select("zone", "ingest_ts", reason.alias("reason"), "unknown_labels").where("reason IS NOT NULL")


def require_landable(responses: DataFrame, areas: Mapping[str, str]) -> None:
    """Fail if some pull's zone has no area code or a series label has no column.

    Looks at all rows of the pulls, because the cut to the day asked for would
    also hide such zones and labels from later checks.
    """
    rejected = generation_response_quarantine(responses, areas).orderBy("zone", "ingest_ts").first()
    if rejected is not None and rejected.reason == "no_area_code":
        raise ValueError(f"no market-area code for zone {rejected.zone}")
    if rejected is not None:
        raise ValueError(f"unknown generation series in the pull of zone {rejected.zone} at {rejected.ingest_ts}")


def zone_area_lookup(responses: DataFrame, areas: Mapping[str, str] | None = None) -> DataFrame:
    """Market-area code of each zone; a zone without a code fails the query."""
    areas = dict(schemas.DEFAULT_ZONE_AREAS if areas is None else areas)
    return responses.select("zone").distinct().withColumn("area_code", area_code(F.col("zone"), areas))


def area_code(zone: Column, areas: Mapping[str, str]) -> Column:
    """The market-area code of ``zone`` in ``areas``; a zone without one fails the query."""
    mapping = F.create_map(*[x for k, v in areas.items() for x in (F.lit(k), F.lit(v))]) if areas else None
    code = F.try_element_at(mapping, zone) if mapping is not None else F.lit(None).cast("string")
    return F.when(
        code.isNull(), F.raise_error(F.concat(F.lit("no market-area code for zone "), F.coalesce(zone, F.lit("NULL"))))
    ).otherwise(code)


def generation_landing_rows(responses: DataFrame, areas: Mapping[str, str] | None = None) -> DataFrame:
    """Raw long responses to the rows a generation pull lands (before stamping).

    Checks every zone has an area code and every label a column, keeps the
    requested local day, converts to UTC and widens.
    """
    areas = dict(schemas.DEFAULT_ZONE_AREAS if areas is None else areas)
    checked = require_known_labels(responses).withColumn("zone", _checked_zone(areas))
    sliced = local_day_slice(checked)
    wide = generation_widen(sliced, time_col="valid_time")
    return wide.select(
        "zone",
        "valid_time",
        "ingest_ts",
        utc_date("ingest_ts").alias("ingest_date"),
        *schemas.SERIES_COLUMNS,
    )


def _checked_zone(areas: Mapping[str, str]) -> Column:
    code = area_code(F.col("zone"), areas)
    return F.when(code.isNotNull(), F.col("zone"))


# --- staging -------------------------------------------------------------------------------


def stage_generation(landed: DataFrame) -> DataFrame:
    """Four identifying columns and the seventeen staged series, renamed; other series dropped.

    A staged series absent from the input reads as NULL.
    """
    present = set(landed.columns)
    series = [
        (F.col(src) if src in present else F.lit(None).cast("double")).alias(dst)
        for src, dst in schemas.STAGED_SERIES.items()
    ]
    return landed.select(*schemas.GENERATION_ID, *series)


def actual_wind(staged_or_row_prefix: str = "") -> Column:
    """Onshore plus offshore wind, a missing offshore value counting as 0."""
    p = staged_or_row_prefix
    return F.col(f"{p}wind_onshore_mw") + F.coalesce(F.col(f"{p}wind_offshore_mw"), F.lit(0.0))


def actual_output(staged: DataFrame) -> DataFrame:
    """Actual wind (onshore plus offshore, missing offshore as 0) and solar output."""
    return staged.select(
        "zone",
        "valid_time",
        "ingest_ts",
        actual_wind().alias("actual_wind_mw"),
        F.col("solar_mw").alias("actual_solar_mw"),
    )


def latest_order() -> list[Column]:
    """Newest pull first; ties by the series values, greatest first, NULL lowest."""
    return [F.col("ingest_ts").desc()] + [F.col(c).desc_nulls_last() for c in schemas.LATEST_TIE_BREAK]


def latest_actuals(staged: DataFrame) -> DataFrame:
    """The whole newest row per zone and interval, NULLs kept.

    ``row_number() == 1`` is planned with a partial window group limit before
    the shuffle, so only each task's best row per key crosses the network.
    """
    w = Window.partitionBy("zone", "valid_time").orderBy(*latest_order())
    return (
        staged.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


# --- reports over the newest actuals --------------------------------------------------------


def renewable_share(latest: DataFrame) -> DataFrame:
    """Share of output from renewable series per zone and interval; NULL series add 0."""
    def total(cols: list[str]) -> Column:
        return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols[1:]), F.coalesce(F.col(cols[0]), F.lit(0.0)))

    return latest.select(
        "zone",
        "valid_time",
        total(schemas.RENEWABLE_SERIES).alias("renewable_mw"),
        total(schemas.OUTPUT_SERIES).alias("total_mw"),
    ).withColumn("share", F.try_divide(F.col("renewable_mw"), F.col("total_mw")))


def zone_resolution(latest: DataFrame, default_minutes: int | None = None) -> DataFrame:
    """Smallest step between a zone's consecutive distinct interval starts, in microseconds.

    Each instant's predecessor comes from a two-level ordered scan (day
    buckets), and the steps reduce to a per-zone minimum with map-side
    partial aggregation.
    """
    times = latest.select("zone", "valid_time").distinct()
    steps = with_previous(times, "zone", "valid_time").withColumn(
        "_step", F.unix_micros("valid_time") - F.unix_micros("prev")
    )
    res = steps.groupBy("zone").agg(F.min("_step").alias("resolution_us"))
    if default_minutes is not None:
        res = res.withColumn(
            "resolution_us", F.coalesce("resolution_us", F.lit(default_minutes * 60_000_000).cast("bigint"))
        )
    return res


def check_generation_gaps(latest: DataFrame) -> DataFrame:
    """Runs of missing intervals between reported ones in each zone's newest actuals."""
    times = latest.select("zone", "valid_time").distinct()
    pairs = (
        with_previous(times, "zone", "valid_time")
        .where(F.col("prev").isNotNull())
        .select(
            "zone",
            F.col("prev").alias("gap_after"),
            F.col("valid_time").alias("gap_before"),
            (F.unix_micros("valid_time") - F.unix_micros("prev")).alias("_diff"),
        )
    )
    res = pairs.groupBy("zone").agg(F.min("_diff").alias("_res"))
    return (
        pairs.join(res, "zone")
        .where(F.col("_diff") > F.col("_res"))
        .select(
            "zone",
            "gap_after",
            "gap_before",
            (F.col("_res") / 60_000_000).cast("bigint").alias("resolution_minutes"),
            (F.floor(F.col("_diff") / F.col("_res")) - 1).cast("bigint").alias("missing_intervals"),
        )
    )


def generation_mix_daily(latest: DataFrame, zone: str = schemas.LOCAL_ZONE) -> DataFrame:
    """Daily energy per zone, local calendar day and staged series.

    Energy is the sum of the interval values times the zone's resolution in
    hours (60 minutes when a zone has a single interval).
    """
    res = zone_resolution(latest, default_minutes=60)
    long = latest.select(
        "zone",
        local_date("valid_time", zone).alias("day"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("mw")) for c in schemas.STAGED_COLUMNS])),
    ).where(F.col("mw").isNotNull())
    daily = long.groupBy("zone", "day", "series").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("mw").alias("mw_sum")
    )
    return daily.join(res, "zone").select(
        "zone", "day", "series", "intervals",
        (F.col("mw_sum") * F.col("resolution_us") / F.lit(MICROS_PER_HOUR)).alias("energy_mwh"),
    )


def generation_revision_audit(staged: DataFrame) -> DataFrame:
    """Pulls per interval, delay to the last revision, and the change in actual wind output.

    The first and last rows come from two struct ``min``/``max`` aggregates,
    whose ordering matches ``latest_actuals`` (newest pull, then greatest
    series values, NULL lowest); both combine map-side.
    """
    tie = [F.col(c) for c in schemas.LATEST_TIE_BREAK]
    wind = actual_wind()
    newest = F.max(F.struct(F.col("ingest_ts"), *tie, wind.alias("w")))
    # Oldest row: smallest ingest_ts; among ties the one latest_actuals ranks first.
    oldest = F.min(F.struct(F.col("ingest_ts"), *[_desc_nulls_last_key(c) for c in tie], wind.alias("w")))
    per_key = staged.groupBy("zone", "valid_time").agg(
        F.countDistinct("ingest_ts").alias("pulls"),
        oldest.alias("_first"),
        newest.alias("_last"),
    )
    return per_key.select(
        "zone",
        "valid_time",
        "pulls",
        F.col("_first.ingest_ts").alias("first_ingest_ts"),
        F.col("_last.ingest_ts").alias("last_ingest_ts"),
        elapsed(F.col("_last.ingest_ts"), F.col("_first.ingest_ts")).alias("revision_delay"),
        F.col("_first.w").alias("first_wind_mw"),
        F.col("_last.w").alias("last_wind_mw"),
        (~F.col("_first.w").eqNullSafe(F.col("_last.w"))).alias("changed"),
    )


def _desc_nulls_last_key(c: Column) -> Column:
    """A key whose ascending order is ``c`` descending with NULL last."""
    return F.struct(c.isNull().alias("n"), (-c).alias("v"))


def approx_actual_quantiles(latest_output: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile of actual wind output per zone, from one sketch per zone."""
    v = F.col("actual_wind_mw")
    q = F.percentile_approx(v, [0.5, 0.95], accuracy)
    return latest_output.groupBy("zone").agg(F.count(v).alias("n"), q.alias("_q")).select(
        "zone", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


# --- SQL statements of the same results, over the landed table -----------------------------

STAGED_GENERATION_SQL = """
SELECT zone, valid_time, ingest_ts, ingest_date,
  biomass_actual_aggregated AS biomass_mw,
  fossil_brown_coal_lignite_actual_aggregated AS fossil_brown_coal_lignite_mw,
  fossil_coal_derived_gas_actual_aggregated AS fossil_coal_derived_gas_mw,
  fossil_gas_actual_aggregated AS fossil_gas_mw,
  fossil_hard_coal_actual_aggregated AS fossil_hard_coal_mw,
  fossil_oil_actual_aggregated AS fossil_oil_mw,
  geothermal_actual_aggregated AS geothermal_mw,
  hydro_pumped_storage_actual_aggregated AS hydro_pumped_storage_mw,
  hydro_pumped_storage_actual_consumption AS hydro_pumped_storage_consumption_mw,
  hydro_run_of_river_and_poundage_actual_aggregated AS hydro_run_of_river_mw,
  hydro_water_reservoir_actual_aggregated AS hydro_water_reservoir_mw,
  other_actual_aggregated AS other_mw,
  other_renewable_actual_aggregated AS other_renewable_mw,
  solar_actual_aggregated AS solar_mw,
  waste_actual_aggregated AS waste_mw,
  wind_offshore_actual_aggregated AS wind_offshore_mw,
  wind_onshore_actual_aggregated AS wind_onshore_mw
FROM generation_landed
"""

LATEST_ACTUALS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY zone, valid_time
    ORDER BY ingest_ts DESC, wind_onshore_mw DESC NULLS LAST, wind_offshore_mw DESC NULLS LAST,
      solar_mw DESC NULLS LAST, biomass_mw DESC NULLS LAST, fossil_brown_coal_lignite_mw DESC NULLS LAST,
      fossil_coal_derived_gas_mw DESC NULLS LAST, fossil_gas_mw DESC NULLS LAST,
      fossil_hard_coal_mw DESC NULLS LAST, fossil_oil_mw DESC NULLS LAST, geothermal_mw DESC NULLS LAST,
      hydro_pumped_storage_mw DESC NULLS LAST, hydro_pumped_storage_consumption_mw DESC NULLS LAST,
      hydro_run_of_river_mw DESC NULLS LAST, hydro_water_reservoir_mw DESC NULLS LAST,
      other_mw DESC NULLS LAST, other_renewable_mw DESC NULLS LAST, waste_mw DESC NULLS LAST
  ) AS rn
  FROM ({STAGED_GENERATION_SQL})
) WHERE rn = 1
"""

ACTUAL_OUTPUT_SQL = """
SELECT zone, valid_time, ingest_ts,
  wind_onshore_actual_aggregated + COALESCE(wind_offshore_actual_aggregated, 0.0) AS actual_wind_mw,
  solar_actual_aggregated AS actual_solar_mw
FROM generation_landed
"""

GENERATION_TIME_UTC_SQL = """
SELECT DISTINCT zone, ingest_ts, local_time, strptime(local_time, '%Y-%m-%dT%H:%M%z') AS valid_time
FROM generation_responses
"""

LOCAL_DAY_SLICE_SQL = """
WITH t AS (
  SELECT *, strptime(local_time, '%Y-%m-%dT%H:%M%z') AS valid_time,
    CAST(timezone('Europe/Brussels', ingest_ts) AS DATE) - 1 AS req_day
  FROM generation_responses
)
SELECT zone, ingest_ts, local_time, production_type, measure, mw, valid_time FROM t
WHERE valid_time >= timezone('Europe/Brussels', CAST(req_day AS TIMESTAMP))
  AND valid_time < timezone('Europe/Brussels', CAST(req_day + 1 AS TIMESTAMP))
"""

RENEWABLE_SHARE_SQL = f"""
WITH l AS ({LATEST_ACTUALS_SQL}), s AS (
  SELECT zone, valid_time,
    COALESCE(wind_onshore_mw, 0) + COALESCE(wind_offshore_mw, 0) + COALESCE(solar_mw, 0)
      + COALESCE(biomass_mw, 0) + COALESCE(geothermal_mw, 0) + COALESCE(hydro_run_of_river_mw, 0)
      + COALESCE(hydro_water_reservoir_mw, 0) + COALESCE(other_renewable_mw, 0) AS renewable_mw,
    COALESCE(biomass_mw, 0) + COALESCE(fossil_brown_coal_lignite_mw, 0) + COALESCE(fossil_coal_derived_gas_mw, 0)
      + COALESCE(fossil_gas_mw, 0) + COALESCE(fossil_hard_coal_mw, 0) + COALESCE(fossil_oil_mw, 0)
      + COALESCE(geothermal_mw, 0) + COALESCE(hydro_pumped_storage_mw, 0) + COALESCE(hydro_run_of_river_mw, 0)
      + COALESCE(hydro_water_reservoir_mw, 0) + COALESCE(other_mw, 0) + COALESCE(other_renewable_mw, 0)
      + COALESCE(solar_mw, 0) + COALESCE(waste_mw, 0) + COALESCE(wind_offshore_mw, 0)
      + COALESCE(wind_onshore_mw, 0) AS total_mw
  FROM l
)
SELECT zone, valid_time, renewable_mw, total_mw, renewable_mw / NULLIF(total_mw, 0) AS share FROM s
"""

CHECK_GENERATION_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT zone, valid_time FROM ({LATEST_ACTUALS_SQL})),
p AS (
  SELECT zone, valid_time AS gap_after, lead(valid_time) OVER (PARTITION BY zone ORDER BY valid_time) AS gap_before
  FROM t
),
d AS (SELECT *, epoch_us(gap_before) - epoch_us(gap_after) AS diff FROM p WHERE gap_before IS NOT NULL),
r AS (SELECT zone, MIN(diff) AS res FROM d GROUP BY zone)
SELECT d.zone, gap_after, gap_before, (res // 60000000)::BIGINT AS resolution_minutes,
  (diff // res - 1)::BIGINT AS missing_intervals
FROM d JOIN r ON d.zone = r.zone WHERE diff > res
"""

GENERATION_REVISION_AUDIT_SQL = f"""
WITH s AS (
  SELECT *, wind_onshore_mw + COALESCE(wind_offshore_mw, 0.0) AS w,
    row_number() OVER (PARTITION BY zone, valid_time ORDER BY ingest_ts DESC, wind_onshore_mw DESC NULLS LAST,
      wind_offshore_mw DESC NULLS LAST, solar_mw DESC NULLS LAST, biomass_mw DESC NULLS LAST,
      fossil_brown_coal_lignite_mw DESC NULLS LAST, fossil_coal_derived_gas_mw DESC NULLS LAST,
      fossil_gas_mw DESC NULLS LAST, fossil_hard_coal_mw DESC NULLS LAST, fossil_oil_mw DESC NULLS LAST,
      geothermal_mw DESC NULLS LAST, hydro_pumped_storage_mw DESC NULLS LAST,
      hydro_pumped_storage_consumption_mw DESC NULLS LAST, hydro_run_of_river_mw DESC NULLS LAST,
      hydro_water_reservoir_mw DESC NULLS LAST, other_mw DESC NULLS LAST, other_renewable_mw DESC NULLS LAST,
      waste_mw DESC NULLS LAST) AS rn_last,
    row_number() OVER (PARTITION BY zone, valid_time ORDER BY ingest_ts ASC, wind_onshore_mw DESC NULLS LAST,
      wind_offshore_mw DESC NULLS LAST, solar_mw DESC NULLS LAST, biomass_mw DESC NULLS LAST,
      fossil_brown_coal_lignite_mw DESC NULLS LAST, fossil_coal_derived_gas_mw DESC NULLS LAST,
      fossil_gas_mw DESC NULLS LAST, fossil_hard_coal_mw DESC NULLS LAST, fossil_oil_mw DESC NULLS LAST,
      geothermal_mw DESC NULLS LAST, hydro_pumped_storage_mw DESC NULLS LAST,
      hydro_pumped_storage_consumption_mw DESC NULLS LAST, hydro_run_of_river_mw DESC NULLS LAST,
      hydro_water_reservoir_mw DESC NULLS LAST, other_mw DESC NULLS LAST, other_renewable_mw DESC NULLS LAST,
      waste_mw DESC NULLS LAST) AS rn_first
  FROM ({STAGED_GENERATION_SQL})
)
SELECT zone, valid_time, COUNT(DISTINCT ingest_ts) AS pulls,
  MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts,
  to_microseconds(epoch_us(MAX(ingest_ts)) - epoch_us(MIN(ingest_ts))) AS revision_delay,
  ANY_VALUE(w) FILTER (WHERE rn_first = 1) AS first_wind_mw,
  ANY_VALUE(w) FILTER (WHERE rn_last = 1) AS last_wind_mw,
  (ANY_VALUE(w) FILTER (WHERE rn_first = 1)) IS DISTINCT FROM (ANY_VALUE(w) FILTER (WHERE rn_last = 1)) AS changed
FROM s GROUP BY zone, valid_time
"""


def _widen_sql() -> str:
    cols = ",\n  ".join(
        f"MAX(mw) FILTER (WHERE production_type = '{pt}' AND measure = '{m}') AS {c}"
        for (pt, m), c in zip(schemas.SERIES_LABELS, schemas.SERIES_COLUMNS)
    )
    return (
        f"SELECT zone, ingest_ts, local_time,\n  {cols}\n"
        "FROM generation_responses GROUP BY zone, ingest_ts, local_time"
    )


GENERATION_WIDEN_SQL = _widen_sql()


def _ingest_sql() -> str:
    cols = ",\n  ".join(
        f"MAX(mw) FILTER (WHERE production_type = '{pt}' AND measure = '{m}') AS {c}"
        for (pt, m), c in zip(schemas.SERIES_LABELS, schemas.SERIES_COLUMNS)
    )
    return (
        f"SELECT zone, valid_time, ingest_ts, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date,\n  {cols}\n"
        f"FROM ({LOCAL_DAY_SLICE_SQL}) GROUP BY zone, valid_time, ingest_ts"
    )


GENERATION_INGEST_SQL = _ingest_sql()


GENERATION_MIX_DAILY_SQL = f"""
WITH l AS ({LATEST_ACTUALS_SQL}),
t AS (SELECT DISTINCT zone, valid_time FROM l),
d AS (
  SELECT zone, epoch_us(valid_time) - lag(epoch_us(valid_time)) OVER (PARTITION BY zone ORDER BY valid_time) AS step
  FROM t
),
r AS (SELECT zone, COALESCE(MIN(step), 3600000000) AS res FROM d GROUP BY zone),
long AS (
  UNPIVOT (SELECT zone, valid_time, {", ".join(schemas.STAGED_COLUMNS)} FROM l)
  ON {", ".join(schemas.STAGED_COLUMNS)} INTO NAME series VALUE mw
)
SELECT long.zone, CAST(timezone('Europe/Brussels', valid_time) AS DATE) AS day, series,
  COUNT(*) AS intervals, SUM(mw) * res / 3600000000 AS energy_mwh
FROM long JOIN r ON long.zone = r.zone
GROUP BY long.zone, day, series, res
"""

_KNOWN_LABELS = ", ".join(f"('{pt}', '{m}')" for pt, m in schemas.SERIES_LABELS)

GENERATION_QUARANTINE_SQL = f"""
WITH known(production_type, measure) AS (VALUES {_KNOWN_LABELS}), pulls AS (
  SELECT r.zone, r.ingest_ts, bool_or(r.zone IN (SELECT zone FROM zone_areas)) AS has_area,
    COUNT(DISTINCT CASE WHEN k.measure IS NULL THEN r.production_type || '/' || r.measure END) AS unknown_labels
  FROM generation_backlog r LEFT JOIN known k USING (production_type, measure) GROUP BY ALL
)
SELECT zone, ingest_ts, CASE WHEN has_area THEN 'unknown_series' ELSE 'no_area_code' END AS reason, unknown_labels
FROM pulls WHERE NOT has_area OR unknown_labels > 0
"""
