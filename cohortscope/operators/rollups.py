"""Upkeep of the stored coverage rollup: facts that did not change are not read.

The rollup holds, per (study, domain, code), the largest measures and the
number of facts (see :func:`cohortscope.operators.coverage.code_rollup`).
Maxima only grow when facts are added, so an append merges the new facts'
rollup into the stored one. Where facts go, the studies that lost some are
rolled up again from what they have left, and all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.coverage import code_rollup


def with_added(rollup: DataFrame, added: DataFrame) -> DataFrame:
    """The rollup after the facts ``added`` joined the stored ones."""
    return rollup.unionByName(code_rollup(added)).groupBy("study_id", "domain_code", "code").agg(
        F.max("max_obs").alias("max_obs"), F.max("max_subj").alias("max_subj"), F.sum("n_facts").alias("n_facts")
    )


def without_studies(rollup: DataFrame, gone: DataFrame) -> DataFrame:
    """The rollup after the studies ``gone`` (column study_id) left with all their facts."""
    return rollup.join(gone, "study_id", "left_anti").select(*rollup.columns)


def without_facts(rollup: DataFrame, left: DataFrame, touched: DataFrame) -> DataFrame:
    """The rollup after single facts went: ``left`` are all facts that stay,
    ``touched`` (column study_id) the studies that lost some."""
    again = code_rollup(left.join(touched.distinct(), "study_id", "left_semi"))
    return without_studies(rollup, touched).unionByName(again)
