"""Year-by-year views of each building: energy mix, savings and how well its models predict new years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.config import KBTU_PER_KWH, KBTU_PER_THERM, BaselineSettings
from meterlens.functions.columns import exact_sum, round_half_even
from meterlens.operators import baseline

FUELS = {"electricity": "kwh", "gas": "therms"}


def _year():
    return F.substring("billing_month", 1, 4).cast("int")


def _fuel_sum(fuel: str, value: str):
    return F.coalesce(exact_sum(F.when(F.col("utility_type") == fuel, F.col(value))), F.lit(0.0))


def fuel_mix_trend(fragments: DataFrame) -> DataFrame:
    """Shares of electricity and gas in a building's yearly energy, and their change from the year before."""
    yearly = fragments.groupBy("building_id", _year().alias("year")).agg(
        F.size(F.collect_set("billing_month")).cast("bigint").alias("months"),  # twelve at most
        (_fuel_sum("electricity", "usage") * KBTU_PER_KWH).alias("electricity"), (_fuel_sum("gas", "usage") * KBTU_PER_THERM).alias("gas"))
    total = F.col("electricity") + F.col("gas")
    shares = yearly.select("building_id", "year", "months", *[F.when(total > 0, F.col(f) / total).alias(f"{f}_share") for f in FUELS])
    by_year = Window.partitionBy("building_id").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    return shares.select("*", *[F.when(follows, F.col(f"{f}_share") - F.lag(f"{f}_share").over(by_year)).alias(f"{f}_share_change") for f in FUELS])


def weather_normalized_savings(expected: DataFrame) -> DataFrame:
    """Per building and year: actual and expected usage of each fuel, and how far actual usage stayed below."""
    sums = expected.groupBy("building_id", _year().alias("year")).agg(
        *[_fuel_sum(f, c).alias(f"{f}_{c}") for f in FUELS for c in ("usage", "predicted_usage")])
    columns = []
    for fuel, unit in FUELS.items():
        actual, wanted = F.col(f"{fuel}_usage"), F.col(f"{fuel}_predicted_usage")
        columns += [round_half_even(c, 1).alias(f"{fuel}_{name}_{unit}")
                    for name, c in (("actual", actual), ("expected", wanted), ("savings", wanted - actual))]
    return sums.select("building_id", "year", *columns)


def backtest_baselines(inputs: DataFrame, settings: BaselineSettings = BaselineSettings()) -> DataFrame:
    """Errors of each building's models on every year, when trained on the years before it.

    A row trains the models of all later years of its group, so each of them is a group of its
    own, named by fuel and year.
    """
    inputs = inputs.withColumn("year", _year())
    years = inputs.select(*baseline.GROUP, F.col("year").alias("tested")).distinct()
    named = lambda year: F.concat_ws(" ", "utility_type", year)
    train = inputs.join(years, baseline.GROUP).where("year < tested").withColumn("utility_type", named("tested")).drop("year", "tested")
    models = baseline.fit_models(train, settings)
    scored = baseline.score(inputs.withColumn("utility_type", named("year")), models)
    error = F.col("predicted_usage") - F.col("usage")
    tested = scored.groupBy(*baseline.GROUP, "year", "model_type").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.sum(error).alias("error"), F.avg(error * error).alias("square"), exact_sum(F.col("usage")).alias("used"))
    positive = lambda c: F.when(F.col("used") > 0, c)
    return tested.join(models.select(*baseline.GROUP, F.col("n_rows").alias("train_rows")), baseline.GROUP).select(
        "building_id", F.split("utility_type", " ")[0].alias("utility_type"), "year", "model_type", "train_rows", "scored_rows",
        positive(F.col("error") / F.col("used")).alias("bias"),
        positive(F.sqrt("square") / (F.col("used") / F.col("scored_rows"))).alias("cv_rmse"))


def cost_change_drivers(monthly: DataFrame, expected: DataFrame) -> DataFrame:
    """Change of each building's energy cost from the year before, split into price, weather and its own usage.

    ``monthly`` has one row per building, fuel and month.  Only months billed in full in both years are compared.
    Weather counts as the change of expected usage, at the old price; what usage changed beyond that is the building's own.
    """
    month = ["building_id", "utility_type", "billing_month"]
    # Repeated weather months repeat a fragment.
    once = expected.groupBy(*month, "upload_id", "source_row").agg(F.avg("predicted_usage").alias("expected"))
    full = monthly.where(F.col("days_covered") >= F.dayofmonth(F.last_day(F.to_date("billing_month", "yyyy-MM"))))
    known = full.join(once.groupBy(*month).agg(F.sum("expected").alias("expected")), month)
    # Each month stands for itself and for the year before in the next year's comparison.
    sides = known.select("building_id", "utility_type", F.substring("billing_month", 6, 2).alias("month"), "usage", "cost", "expected",
                         _year().alias("own_year"), F.explode(F.array(_year(), _year() + 1)).alias("year"))
    now = F.col("own_year") == F.col("year")
    figures = {f"{c}_{when}": F.when(side, F.col(c)) for c in ("usage", "cost", "expected") for when, side in (("now", now), ("before", ~now))}
    compared = sides.groupBy("building_id", "utility_type", "year", "month").agg(
        F.count(F.lit(1)).alias("sides"), *[F.max(c).alias(name) for name, c in figures.items()]).where("sides = 2")
    total = compared.groupBy("building_id", "utility_type", "year").agg(
        F.count(F.lit(1)).alias("months"), *[F.sum(name).alias(name) for name in figures]).where("usage_now > 0 AND usage_before > 0")
    price = F.col("cost_before") / F.col("usage_before")
    weather = F.col("expected_now") - F.col("expected_before")
    effects = {"cost_before": F.col("cost_before"), "cost_after": F.col("cost_now"), "price_effect": F.col("cost_now") - F.col("usage_now") * price,
               "weather_effect": weather * price, "usage_effect": (F.col("usage_now") - F.col("usage_before") - weather) * price}
    return total.select("building_id", "utility_type", "year", "months", *[round_half_even(c, 2).alias(name) for name, c in effects.items()])
