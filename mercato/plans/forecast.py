"""Weekly demand per store and product, forecast by exponential smoothing.

Weeks are blocks of seven days counted back from the latest sale. The smoothed level of a pair is a weighted mean of
its weekly units since its first sale, older weeks weighing less by a constant factor. The factor is the one that
would have done best in the weeks before the forecast. All of it is sums per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 4
#: Weight of a week relative to the one after it.
FACTORS = (0.5, 0.7, 0.85, 0.95, 0.99)
PAIR = ["store_id", "product"]


def weekly_units(sales: DataFrame) -> DataFrame:
    """Units per pair and week; ``age`` counts the weeks from the newest (0) back."""
    latest = sales.agg(F.max("sale_date").alias("latest"))
    age = F.floor(F.datediff("latest", "sale_date") / 7).cast("int")
    return sales.crossJoin(latest).groupBy(*PAIR, "latest", age.alias("age")).agg(F.sum("quantity_sold").alias("units"))


def smoothed(weekly: DataFrame, newest: int) -> DataFrame:
    """One level for each of FACTORS per pair, from the weeks aged ``newest`` or more."""
    weeks = F.max("age") - newest + 1
    levels = [F.sum(F.col("units") * F.pow(F.lit(factor), F.col("age") - newest)) * (1 - factor) / (1 - F.pow(F.lit(factor), weeks)) for factor in FACTORS]
    return weekly.where(F.col("age") >= newest).groupBy(*PAIR, "latest").agg(F.array(*levels).alias("levels"))


def with_units(levels: DataFrame, weekly: DataFrame, newest: int) -> DataFrame:
    """The pairs of ``levels`` in each of the WEEKS weeks from ``newest`` on, with the units sold then."""
    weeks = levels.withColumn("age", F.explode(F.sequence(F.lit(newest), F.lit(newest + WEEKS - 1))))
    joined = weeks.join(weekly.drop("latest"), [*PAIR, "age"], "left")
    return joined.withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))


def best_factor(weekly: DataFrame, newest: int) -> int:
    """Place in FACTORS of the one with the least squared error in the WEEKS weeks from ``newest`` on."""
    tried = with_units(smoothed(weekly, newest + WEEKS), weekly, newest)
    errors = tried.agg(*[F.sum(F.pow(F.get("levels", F.lit(n)) - F.col("units"), F.lit(2))) for n in range(len(FACTORS))]).first()
    return min(range(len(FACTORS)), key=lambda n: (errors[n] is None, errors[n]))


def _week_start(age: Column) -> Column:
    return F.date_sub("latest", (age + 1) * 7 - 1)


def held_out_forecast(weekly: DataFrame) -> DataFrame:
    """The newest WEEKS weeks as sold and as forecast from the weeks before them."""
    forecast = F.get("levels", F.lit(best_factor(weekly, WEEKS)))
    rows = with_units(smoothed(weekly, WEEKS), weekly, 0)
    return rows.select(*PAIR, _week_start(F.col("age")).alias("week_start"), "units", forecast.alias("forecast_units"))


def next_weeks_forecast(weekly: DataFrame) -> DataFrame:
    """The forecast for the WEEKS weeks after the latest sale."""
    forecast = F.get("levels", F.lit(best_factor(weekly, 0)))
    rows = smoothed(weekly, 0).withColumn("age", F.explode(F.sequence(F.lit(-WEEKS), F.lit(-1))))
    return rows.select(*PAIR, _week_start(F.col("age")).alias("week_start"), forecast.alias("forecast_units"))
