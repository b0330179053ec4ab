"""Mixing document sources to target weights under a token budget.

The budget flows down a tree, by default domain, language, source. Each node's
share follows its weight among its siblings; what a node cannot use, because it
holds too few tokens even when repeated, goes to its siblings first and leaves
the subtree only when all of them are full. Each leaf then takes the first
tokens of its seeded epochs: whole shuffled passes, the last one cut short.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import stored

#: Slices of a leaf's shuffled order. Only the slice in which the budget ends is ever sorted.
SLICES = 1 << 16


def count_tokens(text: Column) -> Column:
    """Words, numbers and punctuation marks of a text; 0 for null.

    Subword tokenizers make more tokens of them, and not equally many in each language. For
    exact shares of tokens, give `mix_sources` their real counts as `tokens`.
    """
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+")), F.lit(0)).cast("bigint")


def share_out(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column) -> DataFrame:
    """`leaves` with each leaf's `share` of the budget.

    `leaves` has one row per leaf with the `levels` columns and `capacity`, the most it can
    give. Unlisted values weigh 1. At each level the children of a node get
    min(capacity, rate * weight), with the one rate that spends the node's budget. The rate
    is the greatest that results from taking the first k children, ordered by capacity per
    weight, as full.
    """
    given = leaves.withColumn("share", budget.cast("double"))
    for depth, level in enumerate(levels):
        above, path = list(levels[:depth]), list(levels[:depth + 1])
        nodes = given.groupBy(*path).agg(F.sum("capacity").alias("_room"), F.first("share").alias("_budget"))
        table = weights.get(level, {})
        weight = F.coalesce(*[F.when(F.col(level) == k, F.lit(float(v))) for k, v in table.items()], F.lit(1.0))
        nodes = nodes.withColumn("_weight", weight)
        siblings = Window.partitionBy(*above)
        filling = siblings.orderBy(F.when(F.col("_weight") > 0, F.col("_room") / F.col("_weight")).asc_nulls_last(), level)
        full = filling.rowsBetween(Window.unboundedPreceding, -1)
        rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        nodes = (nodes
                 .withColumn("_rate", F.try_divide(F.col("_budget") - F.coalesce(F.sum("_room").over(full), F.lit(0)),
                                                   F.sum("_weight").over(rest)))
                 .withColumn("_rate", F.max("_rate").over(siblings))
                 .withColumn("_all", F.sum(F.when(F.col("_weight") > 0, F.col("_room")).otherwise(0)).over(siblings))
                 .select(*path, F.when(F.col("_weight") <= 0, 0.0)
                         .when(F.col("_all") <= F.col("_budget"), F.col("_room").cast("double"))
                         .otherwise(F.least(F.col("_room").cast("double"), F.col("_rate") * F.col("_weight"))).alias("_share")))
        given = given.drop("share").join(nodes, path).withColumnRenamed("_share", "share")
    return given


def mix_sources(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                budget_share: float = 1.0, most_epochs: int = 2, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Rows of `documents` repeated and cut so that the sources' tokens follow the target weights.

    `levels` names the tree's levels from the top and gives each one's value for a document
    (null is a value of its own). The budget is `budget_share` of all tokens, and a document
    is taken at most `most_epochs` times. Returns the columns of `documents` and `epoch`, the
    pass that took the row, from 0; a column of that name is replaced. A leaf's last pass
    stops with the document that reaches its share. Documents without tokens are never taken.
    Rows alike in id and text are taken or left together. An empty table gives an empty one, and
    a text is never split, however long, so a leaf may exceed its share by its last document.
    """
    def named(value: str) -> str:
        return f"={value}"

    rank = F.xxhash64(F.lit(seed), F.col("doc_id"), "text")
    slice_of = F.shiftrightunsigned("_rank", 48).cast("int")
    names = {level: f"_level{i}" for i, level in enumerate(levels)}
    keys = list(names.values())
    kept = [c for c in documents.columns if c != "epoch"]
    marked = documents.select(
        F.struct(*kept).alias("_row"), *[F.coalesce(F.concat(F.lit(named("")), value.cast("string")), F.lit("")).alias(names[level])
               for level, value in levels.items()],
        rank.alias("_rank"), (count_tokens(F.col("text")) if tokens is None else tokens).alias("_tokens"))
    sizes = stored(marked.select(*keys, "_rank", "_tokens").filter("_tokens > 0"), "document-sizes")

    slices = sizes.groupBy(*keys, slice_of.alias("_slice")).agg(F.sum("_tokens").alias("_tokens"))
    slices = stored(slices, "slice-sizes")
    leaves = slices.groupBy(*keys).agg(F.sum("_tokens").alias("_size"))
    total = slices.agg(F.sum("_tokens")).first()[0] or 0
    shares = share_out(leaves.withColumn("capacity", F.col("_size") * most_epochs), keys,
                       {names[level]: {named(k): w for k, w in table.items()} for level, table in weights.items()},
                       F.lit(total * budget_share))
    shares = stored(shares.withColumn("_whole", F.floor(F.col("share") / F.col("_size")).cast("int"))
                    .withColumn("_part", F.col("share") - F.col("_whole") * F.col("_size")), "shares")

    along = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (slices.withColumn("_before", F.coalesce(F.sum("_tokens").over(along), F.lit(0)))
             .join(shares.select(*keys, "_part"), keys)
             .filter((F.col("_before") < F.col("_part")) & (F.col("_part") <= F.col("_before") + F.col("_tokens")))
             .select(*keys, F.col("_slice").alias("_edge"), (F.col("_part") - F.col("_before")).alias("_left")))
    within = Window.partitionBy(*keys).orderBy("_rank").rangeBetween(Window.unboundedPreceding, -1)
    last = (sizes.join(edges, keys).filter(slice_of == F.col("_edge"))
            .withColumn("_before", F.coalesce(F.sum("_tokens").over(within), F.lit(0)))
            .filter(F.col("_before") < F.col("_left"))
            .groupBy(*keys, "_edge").agg(F.max("_rank").alias("_last")))
    plan = stored(shares.select(*keys, "_whole").join(last, keys, "left"), "leaf-plans")

    before_end = (slice_of < F.col("_edge")) | ((slice_of == F.col("_edge")) & (F.col("_rank") <= F.col("_last")))
    passes = F.col("_whole") + F.when(before_end, 1).otherwise(0)
    taken = marked.filter("_tokens > 0").join(plan, keys).withColumn("_passes", passes).filter("_passes > 0")
    return taken.select("_row.*", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)).alias("epoch"))
