"""Property and plan checks."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow import jobs
from changeflow.operators import tables
from changeflow.plans import rentals, shop
from changeflow.sources.records import read_table_files

MOVIE = "id long, main_actor string, title string, year int"

names = st.sampled_from([None, "A", "a", "A ", "B", "Bé"])
rows = st.dictionaries(st.integers(0, 12), st.tuples(names, names, st.one_of(st.none(), st.integers(1990, 1995))),
                       max_size=10)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=rows, new=rows)
def test_applying_a_diff_to_old_gives_new(spark, old, new):
    old_df = spark.createDataFrame([(k, *v) for k, v in old.items()], MOVIE)
    new_df = spark.createDataFrame([(k, *v) for k, v in new.items()], MOVIE)
    diff = tables.diff_changes(old_df, new_df, "movie")
    ops = {r["id"]: r["op"] for r in diff.collect()}
    assert set(ops) == {k for k in set(old) | set(new) if old.get(k) != new.get(k)}
    changes = diff.selectExpr("id AS entity_id", "after AS row", "0 AS partition", "0L AS offset")
    applied = tables.apply_changes(old_df, changes, "movie")
    assert sorted(tuple(r) for r in applied.collect()) == sorted((k, *v) for k, v in new.items())
    twice = tables.apply_changes(applied, changes, "movie")
    assert sorted(tuple(r) for r in twice.collect()) == sorted((k, *v) for k, v in new.items())


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _stays_on_the_jvm(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
    jobs.late_dimension_misses, jobs.fold_latest_table, jobs.decode_change_values, jobs.word_count_batch,
    jobs.capture_lag_percentiles, jobs.dimension_version_history,
])
def test_core_plans_stay_on_the_jvm(spark, data_dir, job):
    assert _stays_on_the_jvm(job(spark, f"{data_dir}/sf0.001"))


def test_plans_of_stored_results_stay_on_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    feeds = rentals.ShopFeeds.load(spark, folder)
    for plan in (rentals.enrich_latest, rentals.enrich_as_of, rentals.enrich_db_lookup):
        assert _stays_on_the_jvm(plan(feeds))
    assert _stays_on_the_jvm(shop.accept_requests(feeds, read_table_files(spark, folder, "rental_requests")))
