"""indicast: country indicator time series on Spark.

Loads weekly case and death feeds, country attributes, ISO code lookups,
country polygons and daily vaccination rows; cleans, deduplicates and
enriches them into one wide "global table"; keeps that table current by
keyed upserts; and answers ranking, ratio and data-quality reports.

Every operation is a ``DataFrame -> DataFrame`` function over Spark, with
reading and writing at the edges (``sources``, ``sinks``).
"""

__version__ = "0.1.0"
