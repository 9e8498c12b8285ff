"""Repairs of names and codes that differ between sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.functions.text import strip_unicode
from indicast.plans.feed_audit import COUNTRY_CODE_PATTERN, record_format_rules
from indicast.schemas import FEED_COLUMNS

_SPACES = r"(?U)[\s\x{1c}-\x{1f}]+"


def _words(name: Column) -> Column:
    return F.split(F.lower(strip_unicode(name)), _SPACES)


def match_names(names: DataFrame, profiles: DataFrame) -> DataFrame:
    """Propose an attribute-file name for each row of ``names`` (country, ...).

    An attribute name is a candidate when its words occur side by side and in
    order in the country's name, ignoring case.  The one with the most words is
    proposed, unless several have as many.  Adds ``candidates`` and
    ``profile_country``.

    Every run of words of a name, up to the length of the longest attribute
    name, is looked up by equality, so no name is compared with all others.
    """
    known = profiles.select(strip_unicode("country").alias("profile_country")).where("profile_country <> ''").distinct()
    known = known.select("profile_country", F.array_join(_words(F.col("profile_country")), " ").alias("run"),
                         F.size(_words(F.col("profile_country"))).alias("words"))
    longest = known.select(F.coalesce(F.max("words"), F.lit(0))).scalar()
    words = names.select("country", _words(F.col("country")).alias("words")).withColumn("longest", longest)
    starts = words.select("country", "words", "longest", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("start"))
    lengths = F.sequence(F.lit(0), F.least("longest", F.size("words") - F.col("start") + 1))
    runs = starts.select("country", F.explode(F.transform(
        lengths, lambda n: F.array_join(F.slice("words", F.col("start"), n), " "))).alias("run")).where("run <> ''").distinct()
    by_length = runs.join(known, "run").groupBy("country", "words").agg(
        F.count(F.lit(1)).alias("n"), F.max("profile_country").alias("name"))
    best = by_length.groupBy("country").agg(
        F.sum("n").alias("candidates"), F.max(F.struct("words", "n", "name")).alias("best"))
    return names.join(best, "country", "left").select(
        *names.columns, F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
        F.when(F.col("best.n") == 1, F.col("best.name")).alias("profile_country"))


def country_codes(records: DataFrame) -> DataFrame:
    """``named, code``: the only well-formed code used with each country name."""
    used = records.where(F.col("country_code").rlike(COUNTRY_CODE_PATTERN)).groupBy(strip_unicode("country").alias("named")).agg(
        F.min("country_code").alias("code"), F.max("country_code").alias("other"))
    return used.where("named IS NOT NULL AND code = other").select("named", "code")


def repair_records(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Records with a bad week, indicator or code, repaired where one reading is clear.

    Surrounding white space goes, the indicator becomes lower and the code upper
    case, ``2021-W09`` becomes ``2021-09``, and a missing code becomes the one that
    ``codes`` (:func:`country_codes`) has for the country.  ``repaired`` tells
    whether the record can now be loaded.  Repairing it again changes nothing.
    """
    rules = record_format_rules()
    broken = records.where(rules["bad_year_week"] | rules["bad_indicator"] | rules["bad_code"])
    clean = {
        "country": strip_unicode("country"),
        "country_code": F.upper(strip_unicode("country_code")),
        "indicator": F.lower(strip_unicode("indicator")),
        "year_week": F.regexp_replace(strip_unicode("year_week"), r"^([0-9]{4})-W([0-9]{2})\z", "$1-$2"),
    }
    tidy = broken.select("delivery_id", "record_pos", *[clean.get(c, F.col(c)).alias(c) for c in FEED_COLUMNS])
    found = tidy.join(codes, F.col("country") == F.col("named"), "left").withColumn(
        "country_code", F.when(F.coalesce("country_code", F.lit("")) == "", F.coalesce("code", "country_code"))
        .otherwise(F.col("country_code")))
    return found.select("delivery_id", "record_pos", *FEED_COLUMNS,
                        (~(rules["bad_year_week"] | rules["bad_indicator"] | rules["bad_code"])).alias("repaired"))
