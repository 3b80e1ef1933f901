"""URL filtering: rules first, then gradient-boosted trees on lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnocast.session import checkpointed

#: The trees are fitted on at most so many labelled URLs, the first in hash order.
TRAINING_URLS = 20_000
FEATURES = ("length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "suffix_blocked", "suffix_count")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or NULL."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _without_suffix(url: Column, host: Column, suffix: Column) -> Column:
    end = F.instr(url, "://") + 2 + F.length(host)
    return F.concat(F.left(url, end - F.length(suffix)), F.substr(url, end + 1))


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.length(url)
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: length - F.length(F.replace(url, c, F.lit(""))))
    plogp = F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0.0), lambda s, n: s + n * F.log2(n.cast("double")))
    share = lambda x: x / F.greatest(length, F.lit(1))
    return {
        "length": length,
        "host_length": F.length(host),
        "depth": F.size(F.filter(F.split(path, "/"), lambda x: x != "")),
        "digits": share(length - F.length(F.translate(url, "0123456789", ""))),
        "entropy": F.log2(F.greatest(length, F.lit(1)).cast("double")) - share(plogp),
        "parameters": length - F.length(F.translate(url, "=&", "")),
        "hyphens": F.length(host) - F.length(F.translate(host, "-", "")),
    }


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Allows or blocks every URL.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (the longest rule that fits, as host and path; else NULL)
    and ``verdict``: the rule's, else that of trees trained on the URLs which rules decide.
    Their features are lengths, path depth, digit share, character entropy, parameters and
    hyphens, all without the host's suffix, and what is known of that suffix: how many URLs
    it has and the share of its decided URLs that is blocked.  Both are neutral unless two
    rules or more decide URLs of the suffix, so that a single path rule isn't spread over
    its whole suffix.  A NULL URL has an empty host and path and counts as an empty text.
    If rules decide no URL, the others are allowed; if all decisions are alike, the others
    get the same.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "ruled": verdict, "suffix": F.substring_index("host", ".", -1)})
    # The suffix has features of its own; its letters would tell it from others just as well.
    bare = parts.withColumn("url", _without_suffix(F.col("url"), F.col("host"), F.col("suffix")))
    host = F.left("host", F.length("host") - F.length("suffix"))
    parts = checkpointed(bare.withColumns(_lexical(F.col("url"), host, F.col("path"))).drop("url"))

    blocked = F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("double"))
    by_rule = parts.groupBy("suffix", "rule").agg(F.count("*").alias("n"), F.count(blocked).alias("decided"), F.sum(blocked).alias("blocked"))
    # One rule's labels are alike, so anything that tells its suffix from others would give the label away.
    known = lambda feature, neutral: F.when(F.count("rule") > 1, feature).otherwise(neutral)
    seen = by_rule.groupBy("suffix").agg(
        known(F.log1p(F.sum("n")), 0.0).alias("suffix_count"),
        known((F.sum("blocked") + 1) / (F.sum("decided") + 2), 0.5).alias("suffix_blocked"),
    )
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(parts.join(seen, "suffix"))

    decided = {r["ruled"] for r in parts.select("ruled").where("ruled is not null").distinct().collect()}
    if len(decided) < 2:
        judged = rows.withColumn("guess", F.lit(next(iter(decided), "allow")))
    else:
        labelled = rows.where("ruled is not null").withColumn("blocked", blocked)
        sample = checkpointed(labelled.orderBy(F.xxhash64("page_id"), "page_id").select("features", "blocked").limit(TRAINING_URLS))
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=1, cacheNodeIds=False).fit(sample)
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
        judged = trees.transform(rows).withColumn("guess", guess)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "guess").alias("verdict"))
