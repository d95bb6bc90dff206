"""Calendars built from rules: a date spine and US federal / New York holiday flags.

Holiday dates are computed per year with Spark date functions from a small rule table, so a
calendar for any span is one narrow job: explode the years, evaluate every rule, broadcast the
few holiday dates per year and left-join them to the dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.relational import join_dimension

# US federal holidays.  ("observed", month, day): a fixed date; when it falls on a Saturday the
# Friday before is observed, on a Sunday the Monday after (both days are flagged).
# ("nth", month, weekday, n): the n-th given weekday of the month, n = -1 for the last one.
FEDERAL_RULES = [
    ("New Year's Day", ("observed", 1, 1)),
    ("Martin Luther King Jr. Day", ("nth", 1, "MON", 3)),
    ("Washington's Birthday", ("nth", 2, "MON", 3)),
    ("Memorial Day", ("nth", 5, "MON", -1)),
    ("Juneteenth National Independence Day", ("observed", 6, 19)),
    ("Independence Day", ("observed", 7, 4)),
    ("Labor Day", ("nth", 9, "MON", 1)),
    ("Columbus Day", ("nth", 10, "MON", 2)),
    ("Veterans Day", ("observed", 11, 11)),
    ("Thanksgiving", ("nth", 11, "THU", 4)),
    ("Christmas Day", ("observed", 12, 25)),
]

# New York state holidays that are not federal.  ("fixed", month, day): the date itself, with no
# observed weekday.  ("election", 11): the Tuesday after the first Monday in November.
NEW_YORK_RULES = [
    ("Lincoln's Birthday", ("fixed", 2, 12)),
    ("Susan B. Anthony Day", ("fixed", 2, 15)),
    ("Election Day", ("election", 11)),
]


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (ISO date strings)."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias("date"))


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    first = F.make_date(year, F.lit(month), F.lit(1))
    if n > 0:
        return F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (n - 1))
    return F.next_day(F.date_sub(F.last_day(first), 7), weekday)


def _rule_dates(year: Column, rule: tuple) -> list[Column]:
    kind = rule[0]
    if kind == "fixed":
        return [F.make_date(year, F.lit(rule[1]), F.lit(rule[2]))]
    if kind == "observed":
        actual = F.make_date(year, F.lit(rule[1]), F.lit(rule[2]))
        dow = F.dayofweek(actual)
        observed = F.when(dow == 7, F.date_sub(actual, 1)).when(dow == 1, F.date_add(actual, 1)).otherwise(actual)
        return [actual, observed]
    if kind == "nth":
        return [_nth_weekday(year, rule[1], rule[2], rule[3])]
    if kind == "election":
        first_monday = _nth_weekday(year, rule[1], "MON", 1)
        return [F.date_add(first_monday, 1)]
    raise ValueError(f"unknown holiday rule {rule!r}")


def holiday_dates(years: DataFrame, rules: list[tuple]) -> DataFrame:
    """Distinct (date, name) of the rules' holidays in each ``year`` of ``years``."""
    entries = []
    for name, rule in rules:
        for d in _rule_dates(F.col("year"), rule):
            entries.append(F.struct(d.alias("date"), F.lit(name).alias("name")))
    return years.select(F.inline(F.array(*entries))).distinct()


def holiday_calendar(
    dates: DataFrame, federal_rules: list[tuple] = FEDERAL_RULES, state_rules: list[tuple] = NEW_YORK_RULES
) -> DataFrame:
    """Flag each date: ``is_national_holiday`` for federal holidays (actual or observed day) and
    ``is_new_york_holiday`` for state holidays that are not also federal."""
    # A New Year's Day on a Saturday is observed in the year before.
    year = F.year("date")
    years = dates.select(F.explode(F.array(year, year + 1)).alias("year")).distinct()
    federal = holiday_dates(years, federal_rules).select("date", F.lit(1).alias("_federal")).distinct()
    state = holiday_dates(years, state_rules).select("date", F.lit(1).alias("_state")).distinct()
    flagged = join_dimension(join_dimension(dates.select("date").distinct(), federal, "date", "left"), state, "date", "left")
    national = F.coalesce("_federal", F.lit(0)).cast("int")
    return flagged.select(
        "date",
        national.alias("is_national_holiday"),
        ((F.coalesce("_state", F.lit(0)) == 1) & (national == 0)).cast("int").alias("is_new_york_holiday"),
    )


def loaded_calendar_span(holiday_loads: DataFrame) -> tuple:
    """First and last date of a loaded holiday calendar."""
    row = holiday_loads.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def holiday_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based holiday flags for every date the loaded calendar spans."""
    from ridemart.sources.tables import HOLIDAY_LOADS, read_table

    lo, hi = loaded_calendar_span(read_table(spark, data_dir, HOLIDAY_LOADS))
    return holiday_calendar(date_spine(spark, lo.isoformat(), hi.isoformat())).orderBy("date")


def holiday_load_disagreements(holiday_loads: DataFrame) -> DataFrame:
    """Per load and date, loaded flags that differ from the rule-based calendar."""
    rules = holiday_calendar(holiday_loads.select("date").distinct()).select(
        "date", F.col("is_national_holiday").alias("rule_national"), F.col("is_new_york_holiday").alias("rule_new_york")
    )
    loads = holiday_loads.groupBy("_ingested_at", "date").agg(
        F.max("is_national_holiday").alias("loaded_national"), F.max("is_new_york_holiday").alias("loaded_new_york")
    )
    joined = join_dimension(loads, rules, "date")
    return (
        joined.where((F.col("loaded_national") != F.col("rule_national")) | (F.col("loaded_new_york") != F.col("rule_new_york")))
        .select(
            F.col("_ingested_at").alias("load_ingested_at"),
            "date",
            "loaded_national",
            "rule_national",
            "loaded_new_york",
            "rule_new_york",
        )
        .orderBy("load_ingested_at", "date")
    )


def holiday_load_disagreements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday loads whose flags differ from the rules, date by date."""
    from ridemart.sources.tables import HOLIDAY_LOADS, read_table

    return holiday_load_disagreements(read_table(spark, data_dir, HOLIDAY_LOADS))
