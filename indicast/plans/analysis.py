"""Analyses that bring weekly counts, vaccinations and attributes together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicast.functions.dates import parse_iso_date
from indicast.functions.text import strip_unicode
from indicast.plans.vaccinations import NEW_MEASURES

INDICATORS = ("cases", "deaths")


def weekly_rates_per_100k(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Weekly vaccination totals per 100,000 people, by the feed's population of
    that week; NULL without one."""
    population = rates.groupBy("country_code", "date").agg(F.max("population").alias("population"))
    per_100k = [(F.try_divide(F.col(m) * 100_000.0, F.col("population"))).alias(f"{m}_per_100k") for m in NEW_MEASURES]
    return totals.join(population, ["country_code", "date"], "left").select("country_code", "date", "population", *per_100k)


def fully_vaccinated_by_day(rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """``country_code, date, vaccinated``: the largest national total of each reported day."""
    day = parse_iso_date("date")
    national = rows.where(F.col("cumulative_persons_fully_vaccinated").isNotNull()).groupBy(
        "location_key", day.alias("day")).agg(F.max("cumulative_persons_fully_vaccinated").alias("vaccinated"))
    codes = code_map.select(F.col("iso2").alias("location_key"), F.col("iso3").alias("country_code"))
    return national.where("day IS NOT NULL").join(codes, "location_key").groupBy(
        "country_code", F.col("day").alias("date")).agg(F.max("vaccinated").alias("vaccinated"))


def fatality_by_coverage(latest: DataFrame, vaccinated: DataFrame, step: int = 10) -> DataFrame:
    """Deaths per 100 cases of country-weeks, by the share vaccinated at that time.

    Weeks and vaccination days of a country are put in one order by date, and each
    week takes the last figure before it.  A window does that in one pass; no week
    is compared with other days.
    """
    count = lambda indicator, column: F.max(F.when(F.col("indicator") == indicator, F.col(column)))
    weeks = latest.where(F.col("indicator").isin(*INDICATORS)).groupBy("country_code", "date").agg(
        count("cases", "weekly_count").alias("cases"), count("deaths", "weekly_count").alias("deaths"),
        count("cases", "population").alias("population")
    ).where("cases IS NOT NULL AND deaths IS NOT NULL AND population > 0")
    both = weeks.unionByName(vaccinated, allowMissingColumns=True)
    of_country = Window.partitionBy("country_code")
    # on one day, the vaccination figure comes before the week
    until_then = of_country.orderBy("date", F.col("cases").isNotNull())
    both = both.withColumn("figures", F.count("vaccinated").over(of_country)).withColumn(
        "vaccinated", F.coalesce(F.last("vaccinated", ignorenulls=True).over(
            until_then.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))
    share = F.col("vaccinated") * (100.0 / step) / F.col("population")
    return both.where("cases IS NOT NULL AND figures > 0").groupBy((F.floor(share) * step).alias("coverage_from")).agg(
        F.count(F.lit(1)).alias("country_weeks"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
    ).withColumn("deaths_per_100_cases", F.try_divide(F.col("deaths") * 100, F.col("cases")))


def attribute_correlations(attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """Pearson correlation of each country attribute with total cases and deaths per head.

    One aggregation computes all attributes; its one row per indicator is then
    turned into a row per attribute.
    """
    names = [c for c, t in attributes.dtypes if c not in ("country", "population", "climate_classification") and t != "string"]
    usable = (F.coalesce("country_code", F.lit("")) != "") & F.col("cumulative_count").isNotNull() & (F.col("population") > 0)
    totals = latest.where(usable & F.col("indicator").isin(*INDICATORS)).groupBy("country_code", "indicator").agg(
        F.max_by(F.struct("country", "cumulative_count", "population"), "date").alias("last")).select(
        "indicator", strip_unicode("last.country").alias("country"),
        (F.col("last.cumulative_count") * 100_000 / F.col("last.population")).alias("rate"))
    pairs = totals.join(attributes.select("country", *names), "country").drop("country")
    # so that an indicator without any pair still has a row
    each = totals.sparkSession.createDataFrame([(i,) for i in INDICATORS], "indicator string")
    pairs = pairs.unionByName(each, allowMissingColumns=True)

    def measured(name: str):
        value, rate = F.col(name).cast("double"), F.when(F.col(name).isNotNull(), F.col("rate"))
        # corr() would divide by zero where one side is constant
        varies = (F.min(value) < F.max(value)) & (F.min(rate) < F.max(rate))
        correlation = F.try_divide(F.covar_pop(value, rate), F.stddev_pop(value) * F.stddev_pop(rate))
        return F.struct(F.lit(name).alias("attribute"), F.count(value).alias("pairs"),
                        F.when(varies, correlation).alias("correlation"))

    wide = pairs.groupBy("indicator").agg(F.array(*[measured(n) for n in names]).alias("found"))
    return wide.select("indicator", F.explode("found").alias("f")).select("f.attribute", "indicator", "f.pairs", "f.correlation")
