"""Spark plans against DuckDB statements of the same results, on the clean
and the odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from indicast import jobs
from indicast.plans import countries, feed_audit, rates, reports, vaccinations
from tests.compare import assert_same, duck

CASES = [
    ("incremental_refresh", jobs.incremental_refresh, rates.REPLAY_SQL),
    ("rates_as_of", jobs.rates_as_of, rates.REPLAY_AS_OF_2022_SQL),
    ("refresh_rates_by_indicator", jobs.refresh_rates_by_indicator, rates.REPLAY_BY_INDICATOR_SQL),
    ("refresh_rates_normalized_keys", jobs.refresh_rates_normalized_keys, rates.REPLAY_NORMALIZED_KEYS_SQL),
    ("ingest_rates_full", lambda s, d: rates.load_full(jobs.deliveries(s, d), jobs.records(s, d)), rates.FULL_LOAD_SQL),
    ("latest_rates_by_key", jobs.latest_rates_by_key, feed_audit.LATEST_BY_KEY_SQL),
    ("rate_revisions", jobs.rate_revisions, feed_audit.REVISIONS_SQL),
    ("cumulative_mismatch", jobs.cumulative_mismatch, feed_audit.CUMULATIVE_MISMATCH_SQL),
    ("rate_14_day_check", jobs.rate_14_day_check, feed_audit.RATE_14_DAY_CHECK_SQL),
    ("validate_deliveries", jobs.validate_deliveries, feed_audit.VALIDATE_DELIVERIES_SQL),
    ("quarantine_feed_records", jobs.quarantine_feed_records, feed_audit.QUARANTINE_REASONS_SQL),
    ("prepare_vaccinations", jobs.prepare_vaccinations, vaccinations.PREPARE_SQL),
    ("national_vaccinations", jobs.national_vaccinations, vaccinations.NATIONAL_SQL),
    ("vaccination_level_overcount", jobs.vaccination_level_overcount, vaccinations.LEVEL_OVERCOUNT_SQL),
    ("unmapped_locations", jobs.unmapped_locations, vaccinations.UNMAPPED_SQL),
    ("vaccination_quality", jobs.vaccination_quality, vaccinations.QUALITY_SQL),
    ("country_attributes_numeric", jobs.country_attributes_numeric, countries.NUMERIC_ATTRIBUTES_SQL),
    ("check_primary_key", jobs.check_primary_key, feed_audit.PRIMARY_KEY_VIOLATIONS_SQL),
    ("continent_weekly_totals", jobs.continent_weekly_totals, reports.CONTINENT_WEEKLY_TOTALS_SQL),
    ("stale_countries", jobs.stale_countries, reports.STALE_COUNTRIES_SQL),
    ("unmatched_countries", jobs.unmatched_countries, reports.UNMATCHED_COUNTRIES_SQL),
    ("missing_shapes", jobs.missing_shapes, reports.MISSING_SHAPES_SQL),
    ("country_join_fanout", jobs.country_join_fanout, reports.JOIN_FANOUT_SQL),
    ("weekly_vaccination_totals", jobs.weekly_vaccination_totals, vaccinations.WEEKLY_TOTALS_SQL),
    ("vaccination_coverage_latest", jobs.vaccination_coverage_latest, vaccinations.COVERAGE_LATEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_tolerance(spark, request, which):
    """p50 and p90 are values whose rank is within 1% of n of ceil(q * n)."""
    import math

    from indicast.schemas import ROLLUP_COUNTRY

    folder = request.getfixturevalue(which)
    got = {(r.continent, r.indicator): r for r in jobs.approx_weekly_count_quantiles(spark, folder).collect()}
    rates_rows = jobs.incremental_refresh(spark, folder).collect()
    groups = {}
    for r in rates_rows:
        if r.country is not None and r.country.strip() == ROLLUP_COUNTRY:
            continue
        groups.setdefault((r.continent, r.indicator), []).append(r.weekly_count)
    assert set(groups) == set(got)
    for key, values in groups.items():
        row = got[key]
        assert row.rows == len(values)
        vals = sorted(v for v in values if v is not None)
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
