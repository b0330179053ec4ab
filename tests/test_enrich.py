"""Enrichment on small made-up topics: the golden case and the edge cases of both modes."""

from changeflow.plans.rentals import ShopFeeds, enrich_as_of, enrich_db_lookup, enrich_latest, late_dimension_misses
from records import envelope, key, records

ACTOR = "Valder Krossmann"


def movie(i, actor):
    return {"id": i, "main_actor": actor, "title": f"Title {i}", "year": 2000 + i}


def customer(i):
    return {"id": i, "first_name": f"F{i}", "last_name": f"L{i}", "twitter_handle": f"@h{i}"}


def rental(i, customer_id, movie_id, start=1558108932000, days=7):
    return {"id": i, "rental_duration": days, "start_date": start, "customer_id": customer_id, "movie_id": movie_id}


def feeds(spark, movies, customers, rentals):
    def recs(items, table):
        rows = []
        for offset, (row_id, value_row, before, op, pos) in enumerate(items):
            value = envelope(value_row, before=before, op=op, pos=pos, table=table)
            rows.append((key(row_id), value, 0, offset))
        return records(spark, rows, topic=f"shopdb.inventory.{table}")

    return ShopFeeds(rental=recs(rentals, "rental"), movie=recs(movies, "movie"), customer=recs(customers, "customer"))


def golden(spark):
    """Two customers, nine movies (2, 4, 5, 8 with the actor), eight rentals; only rental 8 is new."""
    movies = [(i, movie(i, ACTOR if i in (2, 4, 5, 8) else "Other"), None, "c", 7943) for i in range(1, 10)]
    customers = [(i, customer(i), None, "c", 7943) for i in (1, 2)]
    pairs = [(2, 6), (2, 9), (2, 7), (2, 3), (1, 1), (1, 3), (1, 6), (2, 5)]
    rentals = [(i + 1, rental(i + 1, c, m), None, "c", 8144 if i == 7 else 7943) for i, (c, m) in enumerate(pairs)]
    return feeds(spark, movies, customers, rentals)


def test_golden_case(spark):
    f = golden(spark)
    for mode in (enrich_latest, enrich_as_of):
        rows = mode(f, ACTOR).collect()
        assert len(rows) == 1
        r = rows[0]
        assert (r["customer_id"], r["rental"]["id"], r["movie"]["id"], r["customer"]["id"]) == (2, 8, 5, 2)
        assert r["rental"]["_eventType"] == "UPSERT" and r["movie"]["main_actor"] == ACTOR


def test_modes_differ_on_late_padded_and_deleted_dimensions(spark):
    m = ACTOR
    movies = [
        (1, movie(1, m + " "), None, "c", 10),      # padded when rented, restored later
        (1, movie(1, m), movie(1, m + " "), "u", 30),
        (2, movie(2, m), None, "c", 30),            # created after its rental
        (3, movie(3, m), None, "c", 10),            # deleted after its rental
        (3, None, movie(3, m), "d", 30),
        (4, movie(4, m), None, "c", 10),            # deleted before its rental
        (4, None, movie(4, m), "d", 15),
        (5, movie(5, m), None, "c", 10),
    ]
    customers = [(1, customer(1), None, "c", 1)]
    rentals = [
        (10, rental(10, 1, 1), None, "c", 20),
        (11, rental(11, 1, 2), None, "c", 20),
        (12, rental(12, 1, 3), None, "c", 20),
        (13, rental(13, 1, 4), None, "c", 20),
        (14, rental(14, 1, 5), None, "c", 20),
        (14, rental(14, 1, 5, days=9), rental(14, 1, 5), "u", 21),   # matching rental created, then updated
        (15, rental(15, 99, 5), None, "c", 20),     # unknown customer
    ]
    f = feeds(spark, movies, customers, rentals)
    latest = {r["rental"]["id"] for r in enrich_latest(f, ACTOR).collect()}
    as_of = sorted(r["rental"]["id"] for r in enrich_as_of(f, ACTOR).collect())
    assert latest == {10, 11, 14}
    assert as_of == [12, 14, 14]
    looked = {r["id"]: r for r in enrich_db_lookup(f, ACTOR).collect() if r["id"] == 15}
    assert looked[15]["route"] == "match" and looked[15]["customer"] is None and '"customer" : null' in looked[15]["body"]
    misses = {(r["rental_id"], r["mode"], r["movie_reason"], r["customer_reason"])
              for r in late_dimension_misses(f, ACTOR).collect()}
    assert misses == {
        (10, "latest_only", "actor_then", None),
        (11, "latest_only", "missing_then", None),
        (12, "as_of_only", "deleted_now", None),
    }


def test_two_matches_for_one_customer(spark, work_dir):
    from changeflow.plans import notify
    from changeflow.plans.rentals import compact_enriched

    movies = [(1, movie(1, ACTOR), None, "c", 10)]
    customers = [(7, customer(7), None, "c", 10)]
    rentals = [(20, rental(20, 7, 1), None, "c", 30), (21, rental(21, 7, 1), None, "c", 40)]
    f = feeds(spark, movies, customers, rentals)
    enriched = enrich_as_of(f, ACTOR, keep_position=True)
    assert sorted(r["rental"]["id"] for r in enriched.collect()) == [20, 21]
    compacted = compact_enriched(enriched).collect()
    assert [(r["customer_id"], r["rental"]["id"]) for r in compacted] == [(7, 21)]
    contacts = notify.contacts(enriched).collect()
    assert [(r["email"], r["last_rental_id"]) for r in contacts] == [("h7@example.com", 21)]
    # made-up catalogue file for the message texts
    facts = spark.createDataFrame([("facts-fr.json", '[{"id":"1","fact":"un"},{"id":"2","fact":"deux"}]')],
                                  "file_name string, body string")
    box = notify.outbox(enriched, facts, chat_id=3).collect()
    assert len(box) == 2 and len({r["message_id"] for r in box}) == 2
