"""What the shop's rentals say about demand: copies needed of each movie, and actors by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.time import utc_day

DAY_MS = 86_400_000


def peak_copies(rentals: DataFrame) -> DataFrame:
    """Most rentals of each movie that were out at once, and the first instant at which they were.

    A rental is out from its start up to, but not including, its due time. Starts and ends are swept in
    order of time, in two levels: running sums within each day of a movie, and on top of them the
    sums of its days. So a movie in a tenth of all rentals is spread over as many groups as it has days.
    Rentals without movie, start or a duration of at least one day are left out.
    """
    due = F.col("start_date") + F.col("rental_duration").cast("bigint") * DAY_MS
    moves = rentals.where(F.col("movie_id").isNotNull() & F.col("start_date").isNotNull() & (F.col("rental_duration") >= 1)).select(
        "movie_id", F.explode(F.array(F.struct(F.col("start_date").alias("at"), F.lit(1).alias("change")),
                                      F.struct(due.alias("at"), F.lit(-1).alias("change")))).alias("m"))
    instants = moves.groupBy("movie_id", F.floor(F.col("m.at") / DAY_MS).alias("day"), F.col("m.at").alias("at")).agg(
        F.sum("m.change").alias("change"), F.count_if(F.col("m.change") == 1).alias("started"))
    so_far = Window.partitionBy("movie_id", "day").orderBy("at")
    days = (instants.withColumn("out", F.sum("change").over(so_far)).groupBy("movie_id", "day")
            .agg(F.sum("change").alias("change"), F.sum("started").alias("started"), F.max(F.struct("out", -F.col("at"))).alias("top")))
    earlier = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    top = F.struct((F.col("top.out") + F.coalesce(F.sum("change").over(earlier), F.lit(0))).alias("peak"), F.col("top.col2").alias("minus_at"))
    return (days.select("movie_id", "started", top.alias("top")).groupBy("movie_id")
            .agg(F.sum("started").alias("rentals"), F.max("top").alias("top"))
            .select("movie_id", "rentals", F.col("top.peak").alias("peak"), F.timestamp_millis(-F.col("top.minus_at")).alias("peak_at")))


def week_of(epoch_ms: Column) -> Column:
    """The Monday of the UTC week that epoch milliseconds fall in."""
    return F.trunc(utc_day(epoch_ms), "week")


def actors_by_week(rentals: DataFrame, movies: DataFrame) -> DataFrame:
    """Main actors ranked by the rentals of their movies in each week; ties share a rank. Names compare exactly."""
    starring = movies.where(F.col("main_actor").isNotNull()).select(F.col("id").alias("movie_id"), "main_actor")
    counts = (rentals.where(F.col("start_date").isNotNull()).join(starring, "movie_id")
              .groupBy(week_of(F.col("start_date")).alias("week"), "main_actor")
              .agg(F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("customers")))
    return counts.withColumn("rank", F.rank().over(Window.partitionBy("week").orderBy(F.desc("rentals"))))


def outreach_effect(rentals: DataFrame, contacted: DataFrame, days: int = 14) -> DataFrame:
    """How many rentals were followed by another of the same customer within `days`, by week and by whether they caused a contact.

    `contacted` has the `rental_id` of those that did. Only the customer's next later start matters. It is looked
    up within the customer's week first and then among the first starts of its weeks, so that a customer
    with very many rentals is spread over groups. Rentals without customer or start are left out.
    """
    starts = rentals.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "id", "customer_id", "start_date", week_of(F.col("start_date")).alias("week"))
    instants = starts.select("customer_id", "week", "start_date").distinct()
    following = instants.withColumn("next", F.lead("start_date").over(Window.partitionBy("customer_id", "week").orderBy("start_date")))
    firsts = instants.groupBy("customer_id", "week").agg(F.min("start_date").alias("first"))
    later = firsts.select("customer_id", "week", F.lead("first").over(Window.partitionBy("customer_id").orderBy("week")).alias("later"))
    returned = following.join(later, ["customer_id", "week"]).select(
        "customer_id", "week", "start_date", F.coalesce(F.coalesce("next", "later") - F.col("start_date") <= days * DAY_MS, F.lit(False)).alias("returned"))
    marked = contacted.select(F.col("rental_id").alias("id"), F.lit(True).alias("contacted")).distinct()
    return (starts.join(returned, ["customer_id", "week", "start_date"]).join(marked, "id", "left")
            .groupBy("week", F.coalesce("contacted", F.lit(False)).alias("contacted"))
            .agg(F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("customers"), F.count_if("returned").alias("returned")))
