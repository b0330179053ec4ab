"""What each day of the change log brings: reminders of rentals due back, and changes of the enriched view.

Both follow from the times at which changes arrived, so the days that a run has stored are
never different in a later run, which only adds the days since. No day is replayed on its own: the
state of every row is turned into the days for which it held, and these are compared.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions.time import utc_day
from changeflow.plans.demand import DAY_MS
from changeflow.plans.rentals import DEFAULT_ACTOR

#: End of states that still hold.
OPEN = date(9999, 12, 31)


def log_days(records: DataFrame, topic: str) -> tuple[date | None, date | None]:
    """UTC days of the first and last record on a topic; None when it has none."""
    days = records.where(F.col("topic") == topic).select(utc_day(F.unix_millis("timestamp")).alias("day"))
    return tuple(days.agg(F.min("day"), F.max("day")).first())


def due_reminders(changes: DataFrame, span: int = 10_000) -> DataFrame:
    """Rentals due back on each day, by the rental table as it was when that day began.

    A change speaks for its rental on the day it names as due if it had arrived by then and no later change had.
    So the earliest arrival among an id's later changes decides. It is found within spans of offsets first and
    then over the small table of spans, which splits an id that changes very often. Rentals without start or
    duration give no reminder.
    """
    known = changes.where(F.col("entity_id").isNotNull()).select(
        "entity_id", "offset", F.struct("partition", F.floor(F.col("offset") / span).alias("part")).alias("span"),
        F.unix_millis("timestamp").alias("at"), "row")
    later = Window.partitionBy("entity_id", "span").orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, -1)
    later_spans = Window.partitionBy("entity_id").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = (known.groupBy("entity_id", "span").agg(F.min("at").alias("first"))
              .select("entity_id", "span", F.min("first").over(later_spans).alias("beyond")))
    replaced = F.least("here", "beyond")
    morning = F.floor(F.col("due") / DAY_MS) * DAY_MS
    return (known.withColumn("here", F.min("at").over(later)).join(beyond, ["entity_id", "span"])
            .withColumn("due", F.col("row.start_date") + F.col("row.rental_duration").cast("bigint") * DAY_MS)
            .where((F.col("at") < morning) & (replaced.isNull() | (replaced >= morning)))
            .select(utc_day(F.col("due")).alias("due_day"), F.col("row.id").alias("rental_id"), F.timestamp_millis("due").alias("due_at"),
                    "row.customer_id", "row.movie_id").distinct())


def reminder_messages(reminders: DataFrame, chat_id: int = 0) -> DataFrame:
    """One chat message per reminder, under an id that stays the same when it is sent again."""
    return reminders.select(
        F.concat_ws("-", F.lit("due"), "due_day", "rental_id").alias("message_id"), F.lit(chat_id).cast("bigint").alias("chat_id"),
        F.concat(F.lit("Rental "), F.col("rental_id").cast("string"), F.lit(" is due back today.")).alias("text"), "rental_id", "customer_id")


def daily_states(changes: DataFrame, name: str) -> DataFrame:
    """Each row's states at the ends of days, as the struct `name`, with the days `since` and `until` (exclusive) of each.

    The state after a day is the last change in log order among all that had arrived, so a change that arrives
    after its successor changes nothing. An id has one row per day at most, however often it changed.
    """
    order = F.struct("partition", "offset")
    by_day = changes.where(F.col("entity_id").isNotNull()).groupBy("entity_id", utc_day(F.unix_millis("timestamp")).alias("since")).agg(
        F.max(order).alias("order"), F.max_by("row", order).alias("row"))
    days = Window.partitionBy("entity_id").orderBy("since")
    states = by_day.select(F.max(F.struct("order", "row")).over(days.rowsBetween(Window.unboundedPreceding, 0))["row"].alias(name), "since",
                           F.coalesce(F.lead("since").over(days), F.lit(OPEN)).alias("until"))
    return states.where(F.col(name).isNotNull())


def _while_both(left: DataFrame, right: DataFrame, same: Column) -> DataFrame:
    """Join states on `same` for the days on which both held."""
    right = right.withColumnsRenamed({"since": "_since", "until": "_until"})
    joined = left.join(right, same & (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until")))
    return joined.withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}).drop("_since", "_until")


def view_states(rentals: DataFrame, movies: DataFrame, customers: DataFrame, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Rows of the view of rentals whose movie has `actor`, with movie and customer, and the days on which each held.

    The arguments are changes of the three tables.
    """
    starring = daily_states(movies, "movie").where(F.col("movie.main_actor") == actor)
    matched = _while_both(daily_states(rentals, "rental"), starring, F.col("rental.movie_id") == F.col("movie.id"))
    return _while_both(matched, daily_states(customers, "customer"), F.col("rental.customer_id") == F.col("customer.id"))


def view_changes(states: DataFrame) -> DataFrame:
    """Additions ('c'), revisions ('u') and removals ('d') that lead from each day's view to the next, one per day and rental at most."""
    parts = F.struct(*[F.struct(*[F.col(t)[c].alias(c) for c in schemas.columns(t)]).alias(t) for t in ("rental", "movie", "customer")])
    days = Window.partitionBy("rental_id").orderBy("since")
    held = states.select(F.col("rental.id").alias("rental_id"), "since", "until", parts.alias("new"))
    beside = held.select("*", F.lag("until").over(days).alias("before"), F.lag("new").over(days).alias("old"), F.lead("since").over(days).alias("next"))
    follows = F.coalesce(F.col("before") == F.col("since"), F.lit(False))
    begun = beside.where(~follows | ~F.col("old").eqNullSafe(F.col("new"))).select(
        F.col("since").alias("day"), "rental_id", F.when(follows, "u").otherwise("c").alias("op"), "new.*")
    ended = beside.where((F.col("until") < F.lit(OPEN)) & (F.col("next").isNull() | (F.col("next") > F.col("until"))))
    nothing = [F.lit(None).cast(schemas.row_type(t)).alias(t) for t in ("rental", "movie", "customer")]
    return begun.unionByName(ended.select(F.col("until").alias("day"), "rental_id", F.lit("d").alias("op"), *nothing))
