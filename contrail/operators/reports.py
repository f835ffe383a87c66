"""Checks and reports the jobs print between stages, and dashboard aggregates.

Every report here is an aggregate with a partial (map-side) phase, so hot
keys are combined before any shuffle.  Where a report compares rows with a
table-wide value (the gold mark, the earliest date) that value is a scalar
subquery, planned and run once by Spark, never a join or a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.delays import delay_hours, delay_label, delay_minutes
from contrail.functions.text import finite_double, flight_date_of


def rows_per_month(flights: DataFrame) -> DataFrame:
    """``year, month, rows_per_month`` by the year and month of the parsed ``flight_date``.

    Unparseable dates count under NULL year and month, listed last.
    """
    d = flight_date_of("flight_date")
    return (
        flights.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows_per_month"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def latest_date(flights: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """One row, ``max_date``: the latest parseable flight date, comparing full dates."""
    return flights.select(F.max(flight_date_of(date_col)).alias("max_date"))


def latest_partition(flights: DataFrame) -> DataFrame:
    """One row ``max_date, max_month, max_day``; all NULL when no date parses."""
    d = F.col("max_date")
    return latest_date(flights).select(
        d, F.month(d).alias("max_month"), F.dayofmonth(d).alias("max_day")
    )


def mark_of(gold: DataFrame):
    """The gold mark as a scalar subquery column: its latest flight date."""
    return latest_date(gold).scalar()


def distinct_flight_dates(records: DataFrame) -> DataFrame:
    """``flight_date, records, is_earliest`` for every parseable date of a batch.

    The earliest date is a scalar subquery over the per-date counts.
    """
    d = flight_date_of("flight_date")
    per_day = (
        records.where(d.isNotNull())
        .groupBy(d.alias("flight_date"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    first = per_day.select(F.min("flight_date")).scalar()
    return per_day.withColumn("is_earliest", F.col("flight_date") == first)


def stage_row_counts(records: DataFrame, gold: DataFrame) -> DataFrame:
    """``stage, rows`` for bronze, silver, gold and labelled rows; one scan per table."""
    bronze = records.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count_if(flight_date_of("flight_date").isNotNull()).alias("silver"),
    )
    golden = gold.agg(
        F.count(F.lit(1)).alias("gold"),
        F.count_if(finite_double("arr_delay").isNotNull()).alias("labelled"),
    )
    return bronze.select(
        F.expr("stack(2, 'bronze', bronze, 'silver', silver) AS (stage, rows)")
    ).unionByName(
        golden.select(F.expr("stack(2, 'gold', gold, 'labelled', labelled) AS (stage, rows)"))
    )


def late_rows(records: DataFrame, gold: DataFrame) -> DataFrame:
    """``flight_date, late_records, first_landed_at, last_landed_at`` for records dated on
    or before the gold mark, which an append skips."""
    d = flight_date_of("flight_date")
    return (
        records.where(d <= mark_of(gold))
        .groupBy(d.alias("flight_date"))
        .agg(
            F.count(F.lit(1)).alias("late_records"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def delay_percentiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``dep_airport, flights, p50, p90`` of arrival delay per departure airport.

    ``percentile_approx`` keeps a mergeable sketch per airport, so a hub is
    summarised map-side; the rank error is at most ``1 / accuracy``.
    """
    delay = finite_double("arr_delay")
    airport = F.col("dept_airport_iata")
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (
        gold.where(delay.isNotNull() & airport.isNotNull() & (airport != "None"))
        .groupBy(airport.alias("dep_airport"))
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("dep_airport", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def distinct_aircraft(records: DataFrame) -> DataFrame:
    """``airline_iata, flight_date, records, aircraft``: distinct registrations and records
    per airline and day.

    A HyperLogLog sketch undercounts small groups whenever two registrations
    share a register, which a fleet panel of small carriers notices.  The
    distinct count here is exact and still scales: Spark aggregates it in two
    phases, first by (airline, day, registration) with a map-side combine,
    shuffling by the registration as well, so a busy airline-day spreads over
    many tasks; distinct triples are far fewer than records.
    """
    reg = F.col("aircraft.registration")
    airline = F.col("airline.iata")
    d = flight_date_of("flight_date")
    return (
        records.where(reg.isNotNull() & airline.isNotNull() & d.isNotNull())
        .groupBy(airline.alias("airline_iata"), d.alias("flight_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(reg).alias("aircraft"),
        )
    )


def delay_formats(gold: DataFrame) -> DataFrame:
    """``arr_delay, delay_mins, delay_hours, delay_minutes, delay_hhmm`` per distinct delay."""
    delays = gold.select(finite_double("arr_delay").alias("arr_delay")).where(
        F.col("arr_delay").isNotNull()
    ).distinct()
    mins = F.round(F.col("arr_delay"), 1)
    return delays.select(
        "arr_delay",
        mins.alias("delay_mins"),
        delay_hours(mins).alias("delay_hours"),
        delay_minutes(mins).alias("delay_minutes"),
        delay_label(mins).alias("delay_hhmm"),
    )


def error_metrics(scored: DataFrame, label: str, prediction: str, prefix: str = "") -> DataFrame:
    """One row ``n, rmse, mae, r2`` of ``prediction`` against ``label``, in one pass.

    ``r2 = 1 - SSE/SST``; it is NULL when the labels are constant or absent.
    """
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col(label)).alias("var"),
    )
    r2 = F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var"))
    return agg.select(
        F.col("n").alias(f"{prefix}n"),
        F.sqrt("mse").alias("rmse"),
        F.col("mae"),
        r2.alias("r2"),
    )


def naive_delay_metrics(gold: DataFrame) -> DataFrame:
    """Departure delay judged as a predictor of arrival delay: ``n, rmse, mae, r2``."""
    pairs = gold.select(
        finite_double("dept_airport_delay").alias("prediction"),
        finite_double("arr_delay").alias("label"),
    ).where(F.col("prediction").isNotNull() & F.col("label").isNotNull())
    return error_metrics(pairs, "label", "prediction").select("n", "rmse", "mae", "r2")


def operated_flights(records: DataFrame) -> DataFrame:
    """``flight_date, operator_iata, records, marketing_records, operated_flights`` per day.

    A codeshare copy names its operator in ``flight.codeshared``; it is
    counted under that operator and its flight number, so each physical
    flight counts once however many carriers sell it.  A carrier may use a
    number for several legs, so a flight is a number and an airport it leaves
    from; they are counted exactly with a two-phase aggregate.
    """
    d = flight_date_of("flight_date")
    cs = F.col("flight.codeshared")
    shared = cs.isNotNull()
    operator = F.when(shared, cs["airline_iata"]).otherwise(F.col("airline.iata"))
    number = F.when(shared, cs["flight_number"]).otherwise(F.col("flight.number"))
    return (
        records.where(d.isNotNull() & operator.isNotNull())
        .groupBy(d.alias("flight_date"), operator.alias("operator_iata"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(shared).alias("marketing_records"),
            F.count_distinct(F.when(number.isNotNull(), F.struct(number, F.col("departure.iata")))).alias("operated_flights"),
        )
    )


def on_time_performance(typed_gold: DataFrame, on_time_minutes: float = 15.0) -> DataFrame:
    """``airline, year, month, flights, mean_arr_delay, on_time_share`` of labelled gold rows.

    A flight is on time when it arrives at most ``on_time_minutes`` late.
    Names that differ only in case or in blanks around them are one airline.
    """
    delay = F.col("arr_delay")
    airline = F.nullif(F.lower(F.trim("airline_name")), F.lit(""))
    return (
        typed_gold.where(delay.isNotNull() & airline.isNotNull() & F.col("flight_date").isNotNull())
        .groupBy(airline.alias("airline"), "year", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(delay).alias("mean_arr_delay"),
            F.avg(F.when(delay <= on_time_minutes, 1.0).otherwise(0.0)).alias("on_time_share"),
        )
    )


def rows_per_date(typed: DataFrame) -> DataFrame:
    """``flight_date, rows`` of typed flights that have a date."""
    return typed.where(F.col("flight_date").isNotNull()).groupBy("flight_date").agg(F.count("*").alias("rows"))


def refresh_effect(before: DataFrame, after: DataFrame, batch: DataFrame) -> DataFrame:
    """``flight_date, rows_before, rows_after, replaced``: what refreshing gold with ``batch`` did.

    ``before`` and ``after`` are counts per date; a date was replaced if the batch holds it.
    """
    counts = before.withColumnRenamed("rows", "rows_before").join(
        after.withColumnRenamed("rows", "rows_after"), "flight_date", "full"
    )
    dates = batch.select("flight_date", F.lit(True).alias("replaced")).distinct()
    return counts.join(dates, "flight_date", "left").na.fill({"rows_before": 0, "rows_after": 0, "replaced": False})


def forecast_errors(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per target date how far the scores of scheduled flights were from their arrival delays.

    ``forecasts`` has ``target_date, flight_number, score`` and ``outcomes``
    one row per flight.  A forecast without a known delay counts as scheduled only.
    """
    known = outcomes.where(F.col("arr_delay").isNotNull())
    known = known.select(F.col("flight_date").alias("target_date"), "flight_number", "arr_delay")
    error = F.col("score") - F.col("arr_delay")
    return (
        forecasts.join(known, ["target_date", "flight_number"], "left")
        .groupBy("target_date")
        .agg(
            F.count("*").alias("scheduled"),
            F.count("arr_delay").alias("matched"),
            F.avg("arr_delay").alias("mean_actual"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
