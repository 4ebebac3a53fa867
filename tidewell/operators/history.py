"""What flights looked like at earlier times, and how their airline, airport and route did before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.clean import DATE_PARTS, MEASURES, SILVER_COLUMNS, SILVER_KEY, add_derived

HISTORY_DAYS = 30
HISTORY_KEYS = {"airline": "airline", "origin": "origin_airport", "route": "route"}


def flight_versions(states: DataFrame) -> DataFrame:
    """Every state of each flight with its version and time of validity: silver's columns, landed_at, version and valid_to.

    ``states`` holds cleaned flights, or what an earlier call returned, or both.
    A flight's states are taken in order of landing. One that repeats the state
    before it starts no version: its ``version`` and ``valid_to`` are NULL. It
    is kept all the same, because a state that lands late can come between the
    two. Of states that landed together the greatest counts, as in silver.
    """
    facts = DATE_PARTS + MEASURES
    # One state per flight and landing; copies are dropped before the shuffle.
    landed = states.groupBy(*SILVER_KEY, "landed_at").agg(F.max(F.struct(*facts)).alias("state"))
    flight = Window.partitionBy(*SILVER_KEY).orderBy("landed_at")
    later = Window.partitionBy(*SILVER_KEY).orderBy(F.desc("landed_at")).rowsBetween(Window.unboundedPreceding, -1)
    before = landed.withColumn("before", F.lag(F.struct("state")).over(flight))
    starts = before.withColumn("starts", F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state")))
    numbered = starts.withColumns({
        "version": F.when(F.col("starts"), F.count_if("starts").over(flight).cast("int")),
        "valid_to": F.when(F.col("starts"), F.last(F.when(F.col("starts"), F.col("landed_at")), ignorenulls=True).over(later)),
    })
    return add_derived(numbered.select(*SILVER_KEY, "state.*", "landed_at", "version", "valid_to")).select(*SILVER_COLUMNS, "landed_at", "version", "valid_to")


def recent_delays(silver: DataFrame, key: str, day: Column, days: int = HISTORY_DAYS) -> DataFrame:
    """For each value of ``key`` and day with flights: number and mean delay of its flights in the ``days`` days before.

    Flights are added up by day first, so the window sees a row per day however many flights a day has.
    """
    daily = silver.select(F.col(key).alias("value"), day.alias("day"), "arr_delay").where("day is not null").groupBy("value", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count("arr_delay").alias("known"), F.sum("arr_delay").alias("total")
    )
    past = Window.partitionBy("value").orderBy("day").rangeBetween(-days, -1)
    return daily.select("value", "day", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("flights"), F.try_divide(F.sum("total").over(past), F.sum("known").over(past)).alias("delay"))


def delay_history(silver: DataFrame, days: int = HISTORY_DAYS, keep: list[str] | None = None) -> DataFrame:
    """Each flight with its airline's, origin's and route's flights and mean delay in the ``days`` days before its date.

    The flight's own day is left out, so the figures are known the evening before.
    ``keep`` names further columns of silver to return.
    """
    day = F.unix_date(F.try_to_date("fl_date", "yyyy-MM-dd"))
    rows = silver.select(*SILVER_KEY, "year", "arr_delay", "route", *(keep or []), day.alias("day"))
    for name, key in HISTORY_KEYS.items():
        past = recent_delays(silver, key, day, days).select("value", F.col("day").alias("past_day"), F.col("flights").alias(f"{name}_flights"), F.col("delay").alias(f"{name}_delay"))
        rows = rows.join(past, F.col(key).eqNullSafe(F.col("value")) & (F.col("day") == F.col("past_day")), "left").drop("value", "past_day")
    return rows.fillna(0, [f"{name}_flights" for name in HISTORY_KEYS]).drop("route", "day")
