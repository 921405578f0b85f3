"""Allow or block web pages by their address: explicit rules first, then a learnt score.

Addresses without a rule are judged by logistic regression on hashed
character n-grams of host and path, trained on a small table of labelled
addresses. All of it runs as Spark expressions and Spark ML transformers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, where the path begins with ``path``."""

    allow: bool
    host: str
    path: str = "/"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path``; both are empty without a ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER),
        "path": F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1),
    })


def _fits(rule: Rule) -> Column:
    host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
    return host & F.col("path").startswith(rule.path)


def _grams(column: str, mark: str, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    text = F.concat(F.lit("^"), F.lower(column), F.lit("$"))
    return F.concat(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - (n - 1))),
                    lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
        for n in sizes])


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_grams", F.concat(_grams("host", "h"), _grams("path", "p")))


def train(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit the classifier; ``labelled`` has ``url`` and ``blocked`` (true or false), both kinds present.

    Each kind has the same weight in all. Rows without a label are left out.
    """
    rows = with_host_and_path(labelled.select("url", "blocked").where("blocked is not null"))
    counts = {r.blocked: r.n for r in rows.groupBy("blocked").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("labelled addresses must hold both allowed and blocked ones")
    weight = F.when(F.col("blocked"), 0.5 / counts[True]).otherwise(0.5 / counts[False])
    ready = _with_grams(rows).select("_grams", F.col("blocked").cast("double").alias("_label"), weight.alias("_weight"))
    return Pipeline(stages=[
        HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", probabilityCol="_chance",
                           rawPredictionCol="_raw", predictionCol="_predicted", maxIter=25, regParam=1e-4,
                           standardization=False),
    ]).fit(ready.coalesce(1))


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``blocked_chance`` and ``verdict`` (allow or block).

    The longest fitting rule decides; of equally long ones, the first given.
    Where none fits, ``rule`` is null and an address is blocked from a chance
    of one half. A null address has an empty host and path. Columns of
    ``pages`` that have one of the new names are replaced.
    """
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    rule = F.coalesce(*[F.when(_fits(r), F.lit(r.host + r.path)) for r in ordered], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(_fits(r), F.lit("allow" if r.allow else "block")) for r in ordered],
                         F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow"))
    new = ["host", "path", "rule", "blocked_chance", "verdict"]
    scored = model.transform(_with_grams(with_host_and_path(pages.drop(*new)))).withColumn(
        "blocked_chance", vector_to_array("_chance")[1])
    return scored.withColumns({"rule": rule, "verdict": verdict}).select(*pages.drop(*new).columns, *new)
