"""Physical plan checks: one shuffle for the replay, broadcast dimensions,
partial aggregation before the roll-up shuffle, pruned scans and no Python
evaluation in the core jobs."""

import contextlib
import io

from indicast import jobs
from indicast.plans import rates


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _main_plan(text: str) -> str:
    return text.split("===== Subqueries =====")[0]


def test_replay_uses_one_exchange(spark, sf001):
    text = _main_plan(plan(jobs.incremental_refresh(spark, sf001)))
    exchanges = [line for line in text.splitlines() if line.startswith("(") and "Exchange" in line and "Broadcast" not in line]
    assert len(exchanges) == 1
    assert "WindowGroupLimit" in text
    assert "hashpartitioning(country_code" in text


def test_dimensions_are_broadcast(spark, sf001):
    text = plan(jobs.global_rows(spark, sf001))
    assert text.count("BroadcastHashJoin LeftOuter") >= 2


def test_rollup_combines_before_shuffle(spark, sf001):
    text = plan(jobs.prepare_vaccinations(spark, sf001))
    assert "partial_sum" in text


def test_no_python_in_core_jobs(spark, sf001):
    for job in (jobs.incremental_refresh, jobs.prepare_vaccinations, jobs.global_rows, jobs.vaccination_quality,
                jobs.latest_rates_by_key, jobs.country_centroids):
        text = plan(job(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_scans_are_pruned(spark, sf001):
    text = plan(jobs.unmapped_locations(spark, sf001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema") and "location_key" in line][0]
    assert "new_persons_vaccinated" not in read


def test_upsert_reads_the_batch_once(spark, sf0001, tmp_path):
    jobs.ingest_rates_full(spark, sf0001).write.parquet(f"{tmp_path}/stored")
    stored = spark.read.parquet(f"{tmp_path}/stored")
    text = plan(rates.apply_daily(stored, jobs.deliveries(spark, sf0001), jobs.records(spark, sf0001)))
    assert text.count("rate_records.parquet") == 1


def test_quality_reads_and_shuffles_whole_rows_once(spark, sf001):
    text = _main_plan(plan(jobs.vaccination_quality(spark, sf001)))
    assert text.count("vaccination_rows.parquet") == 1
    # whole rows, then one row a location and day, then one a prefix
    assert len([line for line in text.splitlines() if line.startswith("(") and "Exchange" in line]) == 3


def test_vaccination_series_reads_the_rows_twice(spark, sf001):
    # once for which locations report, once for their figures
    text = _main_plan(plan(jobs.country_vaccination_series(spark, sf001)))
    assert text.count("vaccination_rows.parquet") == 2
