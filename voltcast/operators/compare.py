"""Forecast against outcome: the join of national weather to the newest actuals, and fits on it.

Both sides are reduced before they meet: national weather is aggregated per
vintage and actuals are cut to the newest pull per interval, so the join
shuffles one row per vintage-hour and one per interval, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import elapsed, elapsed_micros
from voltcast.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from voltcast.operators.generation import actual_wind, zone_resolution
from voltcast.operators.sequence import running_sum, with_previous


def latest_output(latest: DataFrame) -> DataFrame:
    """Actual wind and solar output of the newest pull per zone and interval."""
    return latest.select(
        "zone",
        "valid_time",
        actual_wind().alias("actual_wind_mw"),
        F.col("solar_mw").alias("actual_solar_mw"),
    )


def forecast_vs_actual(national: DataFrame, latest: DataFrame) -> DataFrame:
    """Every national vintage of an hour joined to the newest actual of that zone and hour.

    Inner join on equal zone and valid_time: hours without an actual and
    actuals at instants with no forecast are dropped.
    """
    joined = national.join(latest_output(latest), ["zone", "valid_time"], "inner")
    return joined.withColumn("lead_time", elapsed("valid_time", "ingest_ts")).select(*schemas.FVA_COLUMNS)


def join_coverage(national: DataFrame, latest: DataFrame) -> DataFrame:
    """Per vintage: national hours, and how many found a newest actual."""
    keys = latest.select("zone", "valid_time").distinct().withColumn("_hit", F.lit(1))
    marked = national.select("zone", "valid_time", "ingest_ts").join(keys, ["zone", "valid_time"], "left")
    return (
        marked.groupBy("zone", "ingest_ts")
        .agg(F.count(F.lit(1)).alias("hours"), F.count("_hit").alias("matched"))
        .withColumn("matched_share", F.col("matched") / F.col("hours"))
    )


def next_day_rows(fva: DataFrame, x: str, y: str) -> DataFrame:
    """Training rows: lead time in [0, 24 h), non-NULL target and predictor."""
    lead_us = elapsed_micros("valid_time", "ingest_ts")
    return fva.where(
        (lead_us >= 0) & (lead_us < 24 * MICROS_PER_HOUR) & F.col(x).isNotNull() & F.col(y).isNotNull()
    ).select("zone", F.col(x).alias("x"), F.col(y).alias("y"))


def quadratic_fit(rows: DataFrame) -> DataFrame:
    """Per-zone least-squares fit ``y = a + b x + c x^2`` from ``(zone, x, y)`` rows, in one pass.

    The normal equations are written in the predictor centred on its mean,
    where they need only central moments: the variance, skewness and
    kurtosis of x give its 2nd to 4th central moments, and the covariances of
    x and x^2 with y give the right-hand side. Spark computes all of these
    with numerically stable, mergeable updates, so the fit is one grouped
    aggregation with map-side partial states and no second pass; the
    residual sum of squares follows from the normal equations. NULL
    coefficients when fewer than 3 distinct x; NULL r2 also without spread in y.
    """
    x, y = F.col("x"), F.col("y")
    m = rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(x).alias("distinct_x"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("v2"),
        F.skewness(x).alias("skew"),
        F.kurtosis(x).alias("kurt"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.covar_pop(x * x, y).alias("cx2y"),
    )
    v2, mx, my, vy = F.col("v2"), F.col("mx"), F.col("my"), F.col("vy")
    v3 = F.col("skew") * F.pow(v2, 1.5)
    v4 = (F.col("kurt") + 3) * v2 * v2
    t1 = F.col("cxy")
    t2 = F.col("cx2y") - 2 * mx * F.col("cxy")
    det = v2 * (v4 - v2 * v2) - v3 * v3
    bp = (t1 * (v4 - v2 * v2) - v3 * t2) / det
    cp = (v2 * t2 - v3 * t1) / det
    ap = my - v2 * cp
    usable = (F.col("distinct_x") >= 3) & (det != 0)
    return m.select(
        "zone",
        F.col("n").cast("bigint").alias("n"),
        F.when(usable, ap - bp * mx + cp * mx * mx).alias("a"),
        F.when(usable, bp - 2 * cp * mx).alias("b"),
        F.when(usable, cp).alias("c"),
        F.when(usable, F.try_divide(bp * t1 + cp * t2, vy)).alias("r2"),
    )


def proportional_fit(rows: DataFrame) -> DataFrame:
    """Per-zone least-squares fit ``y = k x`` through the origin, with its r^2, in one pass.

    k = sum(xy) / sum(x^2); the residual sum of squares is
    sum(y^2) - sum(xy)^2 / sum(x^2) and the total sum of squares n * var_pop(y),
    all from one grouped aggregation with map-side partial sums.
    """
    x, y = F.col("x"), F.col("y")
    sums = rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.var_pop(y).alias("vy"),
    )
    k = F.try_divide(F.col("sxy"), F.col("sxx"))
    ssr = F.col("syy") - F.coalesce(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")), F.lit(0.0))
    sst = F.col("n") * F.col("vy")
    return sums.select(
        "zone",
        "n",
        k.alias("k"),
        F.when(k.isNotNull() & (sst != 0), 1 - ssr / sst).alias("r2"),
    )


def wind_output_regression(fva: DataFrame) -> DataFrame:
    """Quadratic fit of actual wind output on next-day forecast wind speed at 120 m, per zone.

    A zone whose output never changes has nothing to explain and gets NULL coefficients.
    """
    fit = quadratic_fit(next_day_rows(fva, "wind_speed_120m_weighted", "actual_wind_mw"))
    return fit.withColumns({c: F.when(F.col("r2").isNotNull(), F.col(c)) for c in ("a", "b", "c")})


def solar_output_regression(fva: DataFrame) -> DataFrame:
    """Proportional fit of actual solar output on next-day forecast shortwave radiation, per zone."""
    return proportional_fit(next_day_rows(fva, "shortwave_radiation_weighted", "actual_solar_mw"))


def wind_power_curve(fva: DataFrame, band_kmh: float = 2.0) -> DataFrame:
    """Mean, least and greatest actual wind output per zone and wind-speed band."""
    rows = next_day_rows(fva, "wind_speed_120m_weighted", "actual_wind_mw")
    band = (F.floor(F.col("x") / band_kmh) * band_kmh).cast("double")
    return rows.groupBy("zone", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("mean_actual_wind_mw"),
        F.min("y").alias("min_actual_wind_mw"),
        F.max("y").alias("max_actual_wind_mw"),
    )


def forecast_skill_scores(fva: DataFrame) -> DataFrame:
    """Errors of the next-day wind fit applied to every lead day, per zone.

    The fit has one row of three numbers per market zone (some dozens), so it
    is broadcast, and the comparison rows are never shuffled by zone.
    """
    coef = wind_output_regression(fva).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("c").isNotNull()
    )
    v = F.col("wind_speed_120m_weighted")
    scored = fva.where(v.isNotNull() & F.col("actual_wind_mw").isNotNull()).join(
        F.broadcast(coef.select("zone", "a", "b", "c")), "zone"
    )
    err = (F.col("a") + F.col("b") * v + F.col("c") * v * v) - F.col("actual_wind_mw")
    lead_day = F.floor(elapsed_micros("valid_time", "ingest_ts") / MICROS_PER_DAY).cast("int")
    return scored.groupBy("zone", lead_day.alias("lead_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def zone_capacity(cells: DataFrame) -> DataFrame:
    """Installed wind plus solar capacity per zone, from its grid."""
    return cells.groupBy("zone").agg((F.sum("wind_mw") + F.sum("solar_mw")).alias("capacity_mw"))


def low_output_events(latest: DataFrame, cells: DataFrame, share: float, min_hours: float) -> DataFrame:
    """Maximal runs of consecutive intervals whose wind plus solar output stays below a capacity share.

    A low interval starts a run unless the previous low interval of its zone
    is exactly one resolution earlier; runs are numbered by a running count of
    starts. Both the predecessor and the running count come from two-level
    ordered scans (day buckets), so no task holds a whole zone, and each run
    reduces to one row with combinable aggregates.
    """
    out = latest_output(latest).select(
        "zone", "valid_time", (F.col("actual_wind_mw") + F.col("actual_solar_mw")).alias("output_mw")
    )
    res = zone_resolution(latest).where(F.col("resolution_us").isNotNull())
    low = (
        out.join(zone_capacity(cells), "zone")
        .join(res, "zone")
        .where(F.col("output_mw") < F.lit(share) * F.col("capacity_mw"))
    )
    events = consecutive_runs(low)
    return events.where(
        F.col("intervals") * F.col("resolution_us") >= F.lit(min_hours * MICROS_PER_HOUR)
    ).drop("resolution_us")


def consecutive_runs(low: DataFrame) -> DataFrame:
    """Maximal runs of rows (zone, valid_time, output_mw) that follow each other by their ``resolution_us``."""
    step = F.unix_micros("valid_time") - F.unix_micros("prev")
    starts = with_previous(low, "zone", "valid_time").withColumn(
        "_start", F.when(F.col("prev").isNull() | (step != F.col("resolution_us")), 1).otherwise(0)
    )
    runs = running_sum(starts, "zone", "valid_time", "_start", "_run")
    events = runs.groupBy("zone", "_run", "resolution_us").agg(
        F.min("valid_time").alias("event_start"),
        F.max("valid_time").alias("_last"),
        F.count(F.lit(1)).alias("intervals"),
        F.min("output_mw").alias("min_output_mw"),
        F.avg("output_mw").alias("mean_output_mw"),
    )
    return events.select(
        "zone",
        "event_start",
        F.timestamp_micros(F.unix_micros("_last") + F.col("resolution_us")).alias("event_end"),
        "intervals",
        "min_output_mw",
        "mean_output_mw",
        "resolution_us",
    )


def predicted_output(forecasts: DataFrame, history: DataFrame, cells: DataFrame) -> DataFrame:
    """Wind plus solar output expected for each forecast row, from fits on past forecasts, with the installed capacity.

    A technology without capacity in the zone adds nothing; without a fit or a
    forecast value for one that counts, the prediction is NULL.
    """
    wind = quadratic_fit(next_day_rows(history, "wind_speed_120m_weighted", "actual_wind_mw"))
    solar = proportional_fit(next_day_rows(history, "shortwave_radiation_weighted", "actual_solar_mw"))
    capacity = cells.groupBy("zone").agg(F.sum("wind_mw").alias("_wind_mw"), F.sum("solar_mw").alias("_solar_mw"))
    zones = capacity.join(wind.select("zone", "a", "b", "c"), "zone", "left").join(solar.select("zone", "k"), "zone", "left")
    v = F.col("wind_speed_120m_weighted")
    blown = F.col("a") + F.col("b") * v + F.col("c") * v * v
    from_wind = F.when(F.col("_wind_mw") == 0, 0.0).when(blown < 0, 0.0).otherwise(blown)
    from_sun = F.when(F.col("_solar_mw") == 0, 0.0).otherwise(F.col("k") * F.col("shortwave_radiation_weighted"))
    # One row per market zone, some dozens.
    return forecasts.join(F.broadcast(zones), "zone").select(
        "zone", "valid_time", (from_wind + from_sun).alias("output_mw"),
        (F.col("_wind_mw") + F.col("_solar_mw")).alias("capacity_mw"),
    )


def low_output_outlook(newest: DataFrame, history: DataFrame, cells: DataFrame, share: float = 0.1) -> DataFrame:
    """Coming windows in which a zone's predicted output stays below a share of its capacity, hour after hour."""
    predicted = predicted_output(newest, history, cells)
    low = predicted.where(F.col("output_mw") < share * F.col("capacity_mw"))
    return consecutive_runs(low.withColumn("resolution_us", F.lit(MICROS_PER_HOUR))).select(
        "zone",
        F.col("event_start").alias("window_start"),
        F.col("event_end").alias("window_end"),
        F.col("intervals").alias("hours"),
        F.col("min_output_mw").alias("min_predicted_mw"),
        F.col("mean_output_mw").alias("mean_predicted_mw"),
    )


def zone_shortage_overlap(history: DataFrame, share: float = 0.1) -> DataFrame:
    """How often low output in one zone coincides with low output in another, and how their outputs correlate.

    Hours are cut to their newest row first. What meets in an hour are the
    market zones, some dozens, and their pairs are what is asked for; they are
    summed up before they are shuffled again.
    """
    output = F.struct((F.col("actual_wind_mw") + F.col("actual_solar_mw")).alias("mw"),
                      (F.col("total_wind_mw") + F.col("total_solar_mw")).alias("capacity"))
    newest = history.groupBy("zone", "valid_time").agg(F.max_by(output, "ingest_ts").alias("o"))
    shares = newest.select("zone", "valid_time", F.try_divide("o.mw", "o.capacity").alias("share")).where("share IS NOT NULL")
    a = shares.select(F.col("zone").alias("zone_a"), "valid_time", F.col("share").alias("a"))
    b = shares.select(F.col("zone").alias("zone_b"), "valid_time", F.col("share").alias("b"))
    pairs = a.join(b, "valid_time").where("zone_a < zone_b")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return pairs.groupBy("zone_a", "zone_b").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("a") < share).alias("low_a"),
        F.count_if(F.col("b") < share).alias("low_b"),
        F.count_if((F.col("a") < share) & (F.col("b") < share)).alias("low_both"),
        F.when(varied, F.corr("a", "b")).alias("correlation"),
    )


FORECAST_VS_ACTUAL_SQL_TEMPLATE = """
WITH national AS ({national}), latest AS ({latest})
SELECT n.zone, n.valid_time, n.ingest_ts,
  to_microseconds(epoch_us(n.valid_time) - epoch_us(n.ingest_ts)) AS lead_time,
  wind_speed_10m_weighted, wind_speed_80m_weighted, wind_speed_120m_weighted, wind_speed_180m_weighted,
  shortwave_radiation_weighted, direct_radiation_weighted, diffuse_radiation_weighted,
  total_wind_mw, total_solar_mw,
  l.wind_onshore_mw + COALESCE(l.wind_offshore_mw, 0.0) AS actual_wind_mw,
  l.solar_mw AS actual_solar_mw
FROM national n JOIN latest l ON n.zone = l.zone AND n.valid_time = l.valid_time
"""


def _sql():
    from voltcast.operators.generation import LATEST_ACTUALS_SQL
    from voltcast.operators.weather import NATIONAL_WEATHER_SQL

    return FORECAST_VS_ACTUAL_SQL_TEMPLATE.format(national=NATIONAL_WEATHER_SQL, latest=LATEST_ACTUALS_SQL)


FORECAST_VS_ACTUAL_SQL = _sql()

JOIN_COVERAGE_SQL_TEMPLATE = """
WITH national AS ({national}), latest AS ({latest})
SELECT n.zone, n.ingest_ts, COUNT(*) AS hours, COUNT(l.zone) AS matched, COUNT(l.zone) / COUNT(*) AS matched_share
FROM national n LEFT JOIN (SELECT DISTINCT zone, valid_time FROM latest) l
  ON n.zone = l.zone AND n.valid_time = l.valid_time
GROUP BY n.zone, n.ingest_ts
"""


def _coverage_sql():
    from voltcast.operators.generation import LATEST_ACTUALS_SQL
    from voltcast.operators.weather import NATIONAL_WEATHER_SQL

    return JOIN_COVERAGE_SQL_TEMPLATE.format(national=NATIONAL_WEATHER_SQL, latest=LATEST_ACTUALS_SQL)


JOIN_COVERAGE_SQL = _coverage_sql()

WIND_POWER_CURVE_SQL = f"""
WITH f AS ({FORECAST_VS_ACTUAL_SQL})
SELECT zone, (2 * floor(wind_speed_120m_weighted / 2))::DOUBLE AS band, COUNT(*) AS n,
  AVG(actual_wind_mw) AS mean_actual_wind_mw, MIN(actual_wind_mw) AS min_actual_wind_mw,
  MAX(actual_wind_mw) AS max_actual_wind_mw
FROM f
WHERE epoch_us(valid_time) - epoch_us(ingest_ts) >= 0
  AND epoch_us(valid_time) - epoch_us(ingest_ts) < 86400000000
  AND actual_wind_mw IS NOT NULL AND wind_speed_120m_weighted IS NOT NULL
GROUP BY ALL
"""

SOLAR_OUTPUT_REGRESSION_SQL = f"""
WITH f AS ({FORECAST_VS_ACTUAL_SQL}), t AS (
  SELECT zone, shortwave_radiation_weighted AS x, actual_solar_mw AS y FROM f
  WHERE epoch_us(valid_time) - epoch_us(ingest_ts) >= 0
    AND epoch_us(valid_time) - epoch_us(ingest_ts) < 86400000000
    AND actual_solar_mw IS NOT NULL AND shortwave_radiation_weighted IS NOT NULL
), k AS (
  SELECT zone, COUNT(*) AS n, SUM(x * y) / NULLIF(SUM(x * x), 0) AS k, AVG(y) AS my FROM t GROUP BY zone
)
SELECT k.zone, k.n, k.k,
  CASE WHEN SUM((t.y - k.my) * (t.y - k.my)) <> 0
    THEN 1 - SUM((t.y - k.k * t.x) * (t.y - k.k * t.x)) / SUM((t.y - k.my) * (t.y - k.my)) END AS r2
FROM k JOIN t ON k.zone = t.zone GROUP BY k.zone, k.n, k.k
"""


def _low_output_sql(share: float, min_hours: float) -> str:
    from voltcast.operators.generation import LATEST_ACTUALS_SQL

    return f"""
WITH l AS ({LATEST_ACTUALS_SQL}),
o AS (SELECT zone, valid_time, (wind_onshore_mw + COALESCE(wind_offshore_mw, 0.0)) + solar_mw AS output_mw FROM l),
t AS (SELECT DISTINCT zone, valid_time FROM o),
d AS (
  SELECT zone, epoch_us(valid_time) - lag(epoch_us(valid_time)) OVER (PARTITION BY zone ORDER BY valid_time) AS step
  FROM t
),
r AS (SELECT zone, MIN(step) AS res FROM d GROUP BY zone HAVING MIN(step) IS NOT NULL),
c AS (SELECT zone, SUM(wind_mw) + SUM(solar_mw) AS cap FROM capacity_cells GROUP BY zone),
low AS (
  SELECT o.zone, o.valid_time, o.output_mw, r.res FROM o JOIN c ON o.zone = c.zone JOIN r ON o.zone = r.zone
  WHERE output_mw < {share} * cap
),
s AS (
  SELECT *, CASE WHEN epoch_us(valid_time) - lag(epoch_us(valid_time)) OVER (PARTITION BY zone ORDER BY valid_time)
                      = res THEN 0 ELSE 1 END AS st
  FROM low
),
g AS (SELECT *, SUM(st) OVER (PARTITION BY zone ORDER BY valid_time ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT zone, MIN(valid_time) AS event_start, MAX(valid_time) + to_microseconds(res) AS event_end,
  COUNT(*) AS intervals, MIN(output_mw) AS min_output_mw, AVG(output_mw) AS mean_output_mw
FROM g GROUP BY zone, run, res
HAVING COUNT(*) * res >= {int(min_hours * 3_600_000_000)}
"""


LOW_OUTPUT_EVENTS_SQL = _low_output_sql(0.1, 3.0)

ZONE_SHORTAGE_OVERLAP_SQL = """
WITH newest AS (
  SELECT * FROM comparison_history
  QUALIFY row_number() OVER (PARTITION BY zone, valid_time ORDER BY ingest_ts DESC) = 1
), s AS (
  SELECT zone, valid_time, (actual_wind_mw + actual_solar_mw) / NULLIF(total_wind_mw + total_solar_mw, 0) AS share FROM newest
), known AS (SELECT * FROM s WHERE share IS NOT NULL)
SELECT a.zone AS zone_a, b.zone AS zone_b, COUNT(*) AS hours,
  COUNT(*) FILTER (WHERE a.share < 0.1) AS low_a, COUNT(*) FILTER (WHERE b.share < 0.1) AS low_b,
  COUNT(*) FILTER (WHERE a.share < 0.1 AND b.share < 0.1) AS low_both,
  CASE WHEN MIN(a.share) < MAX(a.share) AND MIN(b.share) < MAX(b.share) THEN corr(a.share, b.share) END AS correlation
FROM known a JOIN known b ON a.valid_time = b.valid_time AND a.zone < b.zone GROUP BY ALL
"""
