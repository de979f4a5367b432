"""The demand forecast beats repeating the last week and covers every pair and week."""

from pyspark.sql import functions as F

from mercato.plans import forecast
from mercato.plans.load import final_rows


def test_forecast_beats_the_last_week(spark, data_dir):
    weekly = forecast.weekly_units(final_rows(spark, f"{data_dir}/sf0.01", "store_sales")).cache()
    rows = forecast.held_out_forecast(weekly)
    pairs = weekly.where("age >= 4").select(*forecast.PAIR).distinct().count()
    last = weekly.where("age = 4").select(*forecast.PAIR, F.col("units").alias("last"))
    square = lambda guess: F.sum(F.pow(guess - F.col("units"), F.lit(2)))
    count, least, own, naive = rows.join(last, forecast.PAIR, "left").agg(
        F.count("forecast_units"), F.min("forecast_units"), square(F.col("forecast_units")), square(F.coalesce("last", F.lit(0)))).first()
    assert count == 4 * pairs and least >= 0 and own < naive
    latest = weekly.agg(F.max("latest")).first()[0]
    ahead = forecast.next_weeks_forecast(weekly).agg(F.min("week_start"), F.count("*"), F.countDistinct("week_start")).first()
    assert (ahead[0] - latest).days == 1 and ahead[2] == 4
