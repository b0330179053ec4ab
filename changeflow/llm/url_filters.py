"""URL filtering by rules, and by boosted trees over lexical features where no rule fits.

The trees learn from labelled URLs. Beside an address's length, depth, digits, entropy and
parameters they see how often the URLs under its host suffixes and top folder were blocked,
so a judgement on `example.org/de/` carries over to hosts that were never labelled. All of
it is built-in expressions and Spark's own tree learner; no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import stored

_AFTER_SCHEME = "(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Labelled URLs' worth of the overall share that a suffix's own share starts from.
PRIOR_WEIGHT = 5.0
LEXICAL = ["url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio", "hyphens", "parameters", "entropy"]
SUFFIXES = ["top_label", "two_labels", "folder", "label_and_folder"]


@dataclass(frozen=True)
class Rule:
    """A verdict on all URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty for null and for text without `://`."""
    host = F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _CAPITALS, _CAPITALS.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """`rule` (host and path) and `verdict` of the longest rule that fits; null if none does.

    Rules are part of the plan, so no join is needed; meant for lists of up to a few thousand.
    Of equally long rules, the last in alphabetical order wins.
    """
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text))
    return F.when(F.length(text) > 0, -F.aggregate(shares, F.lit(0.0), lambda total, p: total + p * F.log2(p))).otherwise(0.0)


def with_features(urls: DataFrame) -> DataFrame:
    """`url` (null counts as empty) with the numbers `LEXICAL` and the texts `SUFFIXES`."""
    host, path = host_and_path(F.col("url"))
    rows = urls.withColumns({"url": F.coalesce("url", F.lit("")), "_host": host, "_path": path})
    host, path, url = F.col("_host"), F.col("_path"), F.col("url")
    labels, query = F.split(host, r"\."), F.regexp_extract(url, r"\?([^#]*)", 1)
    folder = F.regexp_extract(path, "^/[^/]*/", 0)
    top = F.element_at(labels, -1)
    return rows.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path), "host_labels": F.size(labels),
        "depth": F.regexp_count(path, F.lit("/[^/]")), "hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")), "entropy": _entropy(url),
        "top_label": top, "two_labels": F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2)),
        "folder": folder, "label_and_folder": F.concat(top, folder)}).drop("_host", "_path")


@dataclass
class UrlFilter:
    """`shares` has the blocked share of every labelled suffix; without trees, every URL scores `base`."""

    shares: DataFrame
    base: float
    trees: PipelineModel | None


def _with_shares(rows: DataFrame, shares: DataFrame, base: float) -> DataFrame:
    # There are at most four suffixes for each URL of the bounded sample.
    for name in SUFFIXES:
        known = F.broadcast(shares.filter(F.col("kind") == name).select(F.col("suffix").alias(name), F.col("share").alias(f"{name}_share")))
        rows = rows.join(known, name, "left").fillna(base, [f"{name}_share"])
    return rows


def fit_url_filter(labelled: DataFrame, sample_size: int = 20_000) -> UrlFilter:
    """Learn from `url` and `blocked` (boolean), of up to `sample_size` distinct labelled URLs picked by hash.

    Half of the sample gives the suffixes' shares and the other half the trees, so that no URL's own
    label is among its features. URLs labelled both ways count as blocked. Null labels are ignored.
    """
    known = labelled.filter("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").cast("int").alias("blocked"))
    sample = stored(with_features(known.orderBy(F.xxhash64("url"), "url").limit(sample_size))
                    .withColumn("half", F.pmod(F.xxhash64(F.reverse("url")), F.lit(2))), "labelled-urls")
    first, second = sample.filter("half = 0"), sample.filter("half = 1")
    base = sample.agg(F.avg("blocked")).first()[0] or 0.0
    share = (F.sum("blocked") + PRIOR_WEIGHT * base) / (F.count("blocked") + PRIOR_WEIGHT)
    kinds = F.explode(F.array(*[F.struct(F.lit(s).alias("kind"), F.col(s).alias("suffix")) for s in SUFFIXES])).alias("s")
    shares = stored(first.select("blocked", kinds).groupBy("s.kind", "s.suffix").agg(share.alias("share")), "url-suffixes")
    if second.select("blocked").distinct().count() < 2:
        return UrlFilter(shares, base, None)
    inputs = VectorAssembler(inputCols=[*LEXICAL, *(f"{s}_share" for s in SUFFIXES)], outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(inputs.transform(_with_shares(second, shares, base)))
    return UrlFilter(shares, base, PipelineModel([inputs, trees]))


def filter_urls(pages: DataFrame, rules: list[Rule], model: UrlFilter, threshold: float = 0.5, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per row of `pages`: the columns `keep`, then `url, host, path, rule, verdict, block_score`.

    The verdict, `allow` or `block`, is that of the longest fitting rule; where none fits, it is the trees',
    which block from a score of `threshold` on. Null and malformed URLs have an empty host and
    path and are judged by the trees like any other. Only `url` and `keep` are read.
    """
    host, path = host_and_path(F.col("page.url"))
    rows = with_features(pages.select(F.struct(*dict.fromkeys([*keep, "url"])).alias("page"), "url"))
    if model.trees is None:
        rows = rows.withColumn("block_score", F.lit(model.base))
    else:
        rows = model.trees.transform(_with_shares(rows, model.shares, model.base)).withColumn("block_score", vector_to_array("probability")[1])
    judged = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return (rows.select("page", "block_score", host.alias("host"), path.alias("path"))
            .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
            .select(*[F.col("page")[c].alias(c) for c in keep], F.col("page.url").alias("url"), "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", judged).alias("verdict"), "block_score"))


def labelled_by_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """`url` and `blocked` of the pages that a rule decides: labels for the trees where no others exist."""
    fit = longest_rule(*host_and_path(F.col("url")), rules)
    return pages.select("url", (fit["verdict"] == "block").alias("blocked")).filter("blocked is not null")
