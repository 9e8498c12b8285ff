"""Secret scan with corpus-wide ownership frequency.

Candidate credentials are located with regular expressions.  The hash of each
candidate is then counted over distinct repositories and owners: a value that
many owners carry in many repositories is a copied example, any other looks
live.  Repositories of one name count once, so a key that only spread with the
forks of one repository still looks live.  Only candidates (never texts) are shuffled, and they are reduced
to distinct (hash, owner, repository) rows first, so a value that a third of
all documents repeat costs one row per owner.

Null texts count as empty.  Null owners and repositories are one owner and one
repository of their own.  Repeated rows are scanned and returned one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.llm.common import stored

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# Long tokens that mix both letter cases and digits: reported only when they
# look live.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+"
MIXED = r"^(?=.*[0-9].*[0-9])(?=.*[a-z])(?=.*[A-Z])"
KINDS = ["assign", "access", "hex", "opaque"]
ASSIGN_MIN_VALUE = 6
EXAMPLE_OWNERS = 10
EXAMPLE_REPOSITORIES = 10
SPAN = "struct<start:int,rank:int,end:int,value:string>"


def _located(text: Column, pattern: str, rank: int, value_group: int) -> Column:
    """Every match of ``pattern`` as (start, rank, end, value), in code points.

    ``split`` returns the text between the matches, so a match starts where
    the pieces and matches before it end.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["gap"])
        end = start + F.coalesce(F.length(m["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    spans = F.aggregate(found, start, step, lambda acc: acc["spans"])
    # the last gap has no match behind it
    spans = F.filter(spans, lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidate_spans(text: Column) -> tuple[Column, Column]:
    """(certain spans, spans that count only when they look live)."""
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(_located(text, ASSIGN, 0, 1), lambda s: F.length(s["value"]) >= ASSIGN_MIN_VALUE)
    base = F.concat(assign, _located(text, ACCESS, 1, 0), _located(text, HEX, 2, 0))
    opaque = F.filter(_located(text, OPAQUE, 3, 0), lambda s: s["value"].rlike(MIXED))
    return base, opaque


def owner_frequency(candidates: DataFrame) -> DataFrame:
    """``hash, owners, repositories`` from rows of ``hash, owner, repository``."""
    # a struct counts even when what it holds is null
    return candidates.select("hash", "owner", "repository").distinct().groupBy("hash").agg(
        F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("repository")).alias("repositories"))


def _joined(spans: Column) -> Column:
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kind, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, text: Column, owner: Column, repository: Column, keep: dict[str, Column]) -> DataFrame:
    """One row per input row: the ``keep`` columns and what was found.

    ``base`` and ``spans`` are arrays of (start, rank, end, live): ``base``
    holds every assignment, access key and long hex run, ``spans`` adds opaque
    tokens that look live.  ``live`` is false where at least EXAMPLE_OWNERS
    owners and EXAMPLE_REPOSITORIES repositories share the value.
    """
    base, opaque = candidate_spans(text)
    slim = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("hash")))
    found = stored(docs.select(
        F.struct(*[c.alias(k) for k, c in keep.items()]).alias("kept"),
        owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
        F.monotonically_increasing_id().alias("row"),
        base.alias("base"), opaque.alias("opaque"),
    ).select("kept", "owner", "repository", "row", slim(F.concat("base", F.filter(
        "opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"]))))).alias("found")),
        "secret-candidates")
    each = found.select("row", "owner", "repository", F.explode("found").alias("s")).select(
        "row", "owner", "repository", "s", F.col("s.hash").alias("hash"))
    live = (F.col("owners") < EXAMPLE_OWNERS) | (F.col("repositories") < EXAMPLE_REPOSITORIES)
    judged = each.join(owner_frequency(each), "hash").where((F.col("s.rank") < 3) | live)
    span = F.struct("s.start", "s.rank", "s.end", live.alias("live"))
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    out = found.select("kept", "row").join(per_row, "row", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,live:boolean>>")
    return (out.withColumn("spans", F.coalesce("spans", none))
            .select("kept.*", F.filter("spans", lambda s: s["rank"] < 3).alias("base"), "spans"))


def span_report(scanned: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the certain spans, and all spans as text."""
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return scanned.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        live.alias("n_live"), (F.size("spans") - live).alias("n_example"))


def masked(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every live span replaced; overlapping spans become one."""
    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        piece = F.when(s["start"] >= acc["at"], F.concat(gap, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], piece).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    live = F.filter(spans, lambda s: s["live"])
    done = F.aggregate(live, start, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.greatest(F.length(text) - acc["at"], F.lit(0)))))
    return F.when(F.size(live) > 0, done).otherwise(text)
