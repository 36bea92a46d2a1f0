"""Allow or block URLs: by rules where one fits, else by boosted trees on lexical features.

The trees learn from labelled URLs. Features are length, depth, digit ratio, entropy,
number of parameters and how often labelled URLs with the same suffix were blocked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_BUCKETS = 4096


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://` or for a null."""
    text = F.coalesce(url, F.lit(""))
    found = lambda group: F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(found(1), UPPER, LOWER), found(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of the `rules` (`host/path` -> verdict) that fits, and its verdict."""
    names, verdicts = [], []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        names.append(F.when(fits, rule))
        verdicts.append(F.when(fits, rules[rule]))
    return F.coalesce(*names, F.lit(None).cast("string")), F.coalesce(*verdicts, F.lit(None).cast("string"))


def _suffix(host: str) -> int:
    """Bucket of a host's last label."""
    return sum(b * 31**k for k, b in enumerate(host.rpartition(".")[2].encode())) % SUFFIX_BUCKETS


def lexical_features(url: str, host: str, path: str, blocked_share: np.ndarray) -> list[float]:
    counts = np.array(list(Counter(url).values()), dtype=float)
    share = counts / max(1, len(url))
    query = url.partition("?")[2].partition("#")[0]
    labels = host.split(".")
    return [
        len(url), len(host), len(labels), len([p for p in path.split("/") if p]), sum(c.isdigit() for c in url) / max(1, len(url)),
        float(-(share * np.log2(share)).sum()), len([p for p in query.split("&") if p]), host.count("-"),
        float(path.endswith("/")), max(map(len, labels)), blocked_share[_suffix(host)],
    ]


def judge_urls(pages: DataFrame, rules: dict[str, str], most_labelled: int = 20_000, trees: int = 10) -> DataFrame:
    """page_id, host, path, rule, verdict and blocked_score of every page.

    pages: page_id, url; other columns are ignored. URLs that a rule decides are the
    labelled ones; at most `most_labelled` of them, drawn evenly by hash, train the trees,
    while suffix statistics count all. Where labelled URLs have one verdict only, that is
    the model's, and `allow` where there are none. A null URL is judged as an empty one.
    Repeated rows keep their row; an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, decided = fitting_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": rule, "decided": decided})
    labelled = parsed.where("decided is not null").withColumn("label", (F.col("decided") == "block").cast("double"))

    def buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"bucket": frame["host"].map(_suffix), "blocked": frame["label"], "urls": 1}).groupby(
                "bucket", as_index=False
            ).sum()

    share = np.full(SUFFIX_BUCKETS, 0.5)
    statistics = labelled.select("host", "label").mapInPandas(buckets, "bucket long, blocked double, urls long")
    for r in statistics.groupBy("bucket").agg(F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls")).collect():
        share[r.bucket] = (r.blocked + 1) / (r.urls + 2)

    @F.pandas_udf("array<double>")
    def features(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([lexical_features(u, h, p, share) for u, h, p in zip(url, host, path, strict=True)])

    vector = array_to_vector(features("url", "host", "path"))
    sample = labelled.orderBy(F.xxhash64("url", "page_id"), "page_id").limit(most_labelled)
    seen = sorted(r.label for r in labelled.select("label").distinct().collect())
    if len(seen) == 2:
        model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=4, seed=0).fit(
            sample.select("label", vector.alias("features")).coalesce(2)
        )
        scored = model.transform(parsed.withColumn("features", vector)).withColumn(
            "blocked_score", vector_to_array("probability")[1]
        )
    else:
        scored = parsed.withColumn("blocked_score", F.lit(seen[0] if seen else 0.0))
    verdict = F.coalesce("decided", F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_score")
