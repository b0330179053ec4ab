"""Plans over decoded records, whose size Spark cannot tell from their compressed files."""

from changeflow.operators import joins, tables
from changeflow.plans import rentals
from records import envelope, key, records

ACTOR = "Valder Krossmann"


def _feeds(spark, folder):
    """One made-up rental of one movie by one customer, stored as files."""
    movie = {"id": 1, "main_actor": ACTOR, "title": "A", "year": 2001}
    customer = {"id": 2, "first_name": "B", "last_name": "C", "twitter_handle": "@b"}
    rental = {"id": 3, "rental_duration": 4, "start_date": 5, "customer_id": 2, "movie_id": 1}
    for t, row, pos in (("movie", movie, 1), ("customer", customer, 2), ("rental", rental, 3)):
        value = envelope(row, pos=pos, table=t)
        records(spark, [(key(row["id"]), value, 0, pos)], f"shopdb.inventory.{t}").coalesce(1).write.parquet(f"{folder}/{t}_records.parquet")
    return rentals.ShopFeeds.load(spark, folder)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_current_tables_are_never_broadcast_on_an_estimate(spark, work_dir, capsys):
    enriched = rentals.enrich_latest(_feeds(spark, work_dir), ACTOR)
    assert "SortMergeJoin" in (plan := _plan(enriched, capsys)) and "Broadcast" not in plan
    assert [r.customer_id for r in enriched.collect()] == [2]


def test_versions_are_never_broadcast_on_an_estimate(spark, work_dir, capsys):
    feeds = _feeds(spark, work_dir)
    found = joins.enrich_as_of(rentals.positioned_rentals(feeds.changes("rental")), tables.version_history(feeds.changes("movie"), "movie"),
                               "_movie_id", "movie")
    assert "SortMergeJoin" in (plan := _plan(found, capsys)) and "Broadcast" not in plan
    assert [r.movie.title for r in found.collect()] == ["A"]


def test_compaction_broadcasts_no_movie_ids_on_an_estimate(spark, work_dir, capsys):
    last = rentals.compact_enriched(rentals.enrich_as_of(_feeds(spark, work_dir), ACTOR, keep_position=True))
    assert "SortMergeJoin" in (plan := _plan(last, capsys)) and "Broadcast" not in plan
    assert [(r.customer_id, r.rental.id) for r in last.collect()] == [(2, 3)]
