"""The enrichment jobs against a plain-Python reading of the shipped tables."""

import pytest

from brute import current, enrich, load
from changeflow import jobs

ACTOR = "Valder Krossmann"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mode", ["latest", "as_of"])
def test_enrichment_matches_brute_force(spark, data_dir, folder, mode):
    path = f"{data_dir}/{folder}"
    job = jobs.enrich_rentals_latest if mode == "latest" else jobs.enrich_rentals_as_of
    got = {
        (r["partition"], r["offset"]): (r["customer_id"], r["rental"]["id"], r["movie"]["id"], r["movie"]["title"],
                                        r["customer"]["id"])
        for r in job(spark, path, ACTOR).collect()
    }
    expected = enrich(path, ACTOR, mode)
    assert got == expected
    assert len(expected) > 0


@pytest.mark.parametrize("table", ["movie", "customer", "rental"])
def test_fold_matches_brute_force(spark, data_dir, table):
    path = f"{data_dir}/odd"
    got = {r["id"]: r.asDict() for r in jobs.fold_latest_table(spark, path, table).collect()}
    expected = {i: row for i, row in current(load(path, table)).items()}
    assert got == expected
