"""Reports over past actuals and comparisons: revisions as versions, storage needs, and a replay of the outlook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import elapsed_micros
from voltcast.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from voltcast.operators.generation import LATEST_ACTUALS_SQL, latest_order
from voltcast.operators.sequence import running_sum


def actuals_versions(staged: DataFrame) -> DataFrame:
    """Every state of each interval's actuals with the period in which it was current.

    Pulls that repeat the series of the one before extend its version; a return
    to earlier values is a new one. ``known_until`` is NULL for the version that
    is current now. Reading back the past as of T takes the versions with
    ``known_from <= T`` and ``known_until`` after T or NULL.
    """
    interval = Window.partitionBy("zone", "valid_time")
    series = F.struct(*schemas.STAGED_COLUMNS)
    by_pull = interval.orderBy(*latest_order())
    first_of_pull = F.coalesce(F.lag("ingest_ts").over(by_pull) != F.col("ingest_ts"), F.lit(True))
    states = staged.withColumn("_first", first_of_pull).where("_first")
    in_time = interval.orderBy("ingest_ts")
    before = F.lag(F.struct(series.alias("series"))).over(in_time)
    changed = states.withColumn("_new", before.isNull() | ~before["series"].eqNullSafe(series)).where("_new")
    return changed.select(
        "zone", "valid_time", F.col("ingest_ts").alias("known_from"), F.lead("ingest_ts").over(in_time).alias("known_until"), *schemas.STAGED_COLUMNS
    )


def storage_need(history: DataFrame) -> DataFrame:
    """The smallest lossless storage that turns each zone's wind and solar output into steady supply of its mean.

    Summed up hour by hour, what supply takes from the storage rises above its
    lowest point so far by what has been drained since; the greatest such rise
    is the storage needed. Sums and lowest points are found within days first
    and carried on from day to day, so no task holds all hours of a zone.
    """
    output = (F.col("actual_wind_mw") + F.col("actual_solar_mw")).alias("output")
    hours = history.groupBy("zone", "valid_time").agg(F.max_by(output, "ingest_ts").alias("output")).where("output IS NOT NULL")
    zones = hours.groupBy("zone").agg(F.count(F.lit(1)).alias("hours"), F.avg("output").alias("supply_mw"))
    drained = running_sum(hours.join(zones, "zone").withColumn("taken", F.col("supply_mw") - F.col("output")), "zone", "valid_time", "taken", "after")
    start = F.struct((F.col("after") - F.col("taken")).alias("level"), F.col("valid_time").alias("since"))
    days = drained.withColumn("start", start).withColumn("_day", F.floor(F.unix_micros("valid_time") / MICROS_PER_DAY))
    so_far = Window.partitionBy("zone", "_day").orderBy("valid_time")
    earlier = Window.partitionBy("zone").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    lowest = days.groupBy("zone", "_day").agg(F.min("start").alias("_low")).select("zone", "_day", F.min("_low").over(earlier).alias("_carried"))
    runs = days.withColumn("_own", F.min("start").over(so_far)).join(lowest, ["zone", "_day"]).withColumn("low", F.least("_own", "_carried"))
    need = F.struct((F.col("after") - F.col("low.level")).alias("mwh"), F.col("low.since").alias("since"), F.col("valid_time").alias("until"))
    most = runs.groupBy("zone").agg(F.first("hours").alias("hours"), F.first("supply_mw").alias("supply_mw"), F.max(need).alias("need"))
    positive = F.col("need.mwh") > 0
    return most.select(
        "zone", "hours", "supply_mw", F.greatest("need.mwh", F.lit(0.0)).alias("storage_mwh"),
        F.when(positive, F.col("need.since")).alias("drained_from"), F.when(positive, F.col("need.until")).alias("drained_until"),
    )


# Wind speeds are summed up as distances from a common one (km/h), which keeps the sums of their powers exact enough.
MIDDLE_SPEED = 25.0


def _fits_by_day(history: DataFrame) -> DataFrame:
    """Per zone and UTC day the fits of wind and solar output on next-day forecasts of all earlier days.

    The sums that the normal equations need are taken per day and added up over
    the days before, so every row is read once, however many days are replayed.
    """
    lead = elapsed_micros("valid_time", "ingest_ts")
    x, y = F.col("wind_speed_120m_weighted") - MIDDLE_SPEED, F.col("actual_wind_mw")
    sun, z = F.col("shortwave_radiation_weighted"), F.col("actual_solar_mw")
    both = x.isNotNull() & y.isNotNull()
    sums = {
        "n": F.when(both, 1.0), "x1": F.when(both, x), "x2": F.when(both, x * x), "x3": F.when(both, x * x * x), "x4": F.when(both, x * x * x * x),
        "y1": F.when(both, y), "xy": x * y, "x2y": x * x * y, "ss": F.when(z.isNotNull(), sun * sun), "sz": sun * z,
    }
    next_day = (lead >= 0) & (lead < MICROS_PER_DAY)
    day = F.floor(F.unix_micros("valid_time") / MICROS_PER_DAY)
    used = history.where(next_day).groupBy("zone", day.alias("day")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    pulled = history.select("zone", F.floor(F.unix_micros("ingest_ts") / MICROS_PER_DAY).alias("day")).distinct()
    before = Window.partitionBy("zone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = pulled.join(used, ["zone", "day"], "full").select("zone", "day", *[F.sum(n).over(before).alias(n) for n in sums])

    def mean(name: str) -> Column:
        return F.try_divide(F.col(name), F.col("n"))

    m, v2 = mean("x1"), mean("x2") - mean("x1") * mean("x1")
    v3 = mean("x3") - 3 * m * mean("x2") + 2 * m * m * m
    v4 = mean("x4") - 4 * m * mean("x3") + 6 * m * m * mean("x2") - 3 * m * m * m * m
    cxy = mean("xy") - m * mean("y1")
    cx2y = mean("x2y") - mean("x2") * mean("y1") - 2 * m * cxy
    moments = days.select("zone", "day", m.alias("m"), mean("y1").alias("my"), v2.alias("v2"), v3.alias("v3"), v4.alias("v4"),
                          cxy.alias("cxy"), cx2y.alias("cx2y"), F.try_divide("sz", "ss").alias("k"))
    det = F.col("v2") * (F.col("v4") - F.col("v2") * F.col("v2")) - F.col("v3") * F.col("v3")
    unique = det > 1e-9 * F.col("v2") * F.col("v4")
    b = F.when(unique, (F.col("cxy") * (F.col("v4") - F.col("v2") * F.col("v2")) - F.col("v3") * F.col("cx2y")) / det)
    c = F.when(unique, (F.col("v2") * F.col("cx2y") - F.col("v3") * F.col("cxy")) / det)
    return moments.select("zone", "day", (F.col("m") + MIDDLE_SPEED).alias("m"), (F.col("my") - F.col("v2") * c).alias("a"), b.alias("b"), c.alias("c"), "k")


def outlook_backtest(history: DataFrame, share: float = 0.1) -> DataFrame:
    """How well the low-output outlook would have warned, by zone and whole days ahead.

    Each pull is predicted with fits on days before its own, so later rows
    never change its predictions. Hours without an actual or a prediction are
    left out.
    """
    pull_day = F.floor(F.unix_micros("ingest_ts") / MICROS_PER_DAY).alias("day")
    lead = elapsed_micros("valid_time", "ingest_ts")
    rows = history.where(lead >= 0).select("*", pull_day, F.floor(lead / (24 * MICROS_PER_HOUR)).cast("int").alias("lead_day"))
    rows = rows.join(_fits_by_day(history), ["zone", "day"])
    v = F.col("wind_speed_120m_weighted") - F.col("m")
    blown = F.col("a") + F.col("b") * v + F.col("c") * v * v
    from_wind = F.when(F.col("total_wind_mw") == 0, 0.0).when(blown < 0, 0.0).otherwise(blown)
    from_sun = F.when(F.col("total_solar_mw") == 0, 0.0).otherwise(F.col("k") * F.col("shortwave_radiation_weighted"))
    scored = rows.select(
        "zone", "lead_day", (from_wind + from_sun).alias("predicted"), (F.col("actual_wind_mw") + F.col("actual_solar_mw")).alias("actual"),
        (share * (F.col("total_wind_mw") + F.col("total_solar_mw"))).alias("least"),
    ).where("predicted IS NOT NULL AND actual IS NOT NULL")
    low, warned = F.col("actual") < F.col("least"), F.col("predicted") < F.col("least")
    return scored.groupBy("zone", "lead_day").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(low).alias("low_hours"), F.count_if(warned).alias("warned_hours"),
        F.count_if(low & warned).alias("hits"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae_mw"),
    )


_SERIES = ", ".join(schemas.STAGED_COLUMNS)

ACTUALS_VERSIONS_SQL = f"""
WITH s AS ({LATEST_ACTUALS_SQL.replace("PARTITION BY zone, valid_time", "PARTITION BY zone, valid_time, ingest_ts")}),
c AS (SELECT *, row_number() OVER w AS n, lag(ROW({_SERIES})) OVER w AS was FROM s
  WINDOW w AS (PARTITION BY zone, valid_time ORDER BY ingest_ts)),
v AS (SELECT * FROM c WHERE n = 1 OR was IS DISTINCT FROM ROW({_SERIES}))
SELECT zone, valid_time, ingest_ts AS known_from,
  lead(ingest_ts) OVER (PARTITION BY zone, valid_time ORDER BY ingest_ts) AS known_until, {_SERIES}
FROM v
"""

STORAGE_NEED_SQL = """
WITH h AS (
  SELECT zone, valid_time, max_by({'o': actual_wind_mw + actual_solar_mw}, ingest_ts).o AS output
  FROM comparison_history GROUP BY zone, valid_time
), k AS (SELECT zone, valid_time, output, avg(output) OVER (PARTITION BY zone) AS supply FROM h WHERE output IS NOT NULL),
s AS (SELECT *, sum(supply - output) OVER (PARTITION BY zone ORDER BY valid_time) AS after FROM k),
r AS (SELECT *, after - min(after - (supply - output)) OVER (PARTITION BY zone ORDER BY valid_time) AS drained FROM s)
SELECT zone, count(*) AS hours, any_value(supply) AS supply_mw, greatest(max(drained), 0) AS storage_mwh FROM r GROUP BY zone
"""
