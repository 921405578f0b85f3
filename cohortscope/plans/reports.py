"""Page-level reports: everything one page shows, from one shared cohort.

The per-study facet status (how many active facets each study fails) is
computed once and checkpointed; the cohort, its size, its first page, every
facet count and the coverage summary all derive from it, so the facts are
matched against the selection once per page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import cohort as co
from cohortscope.operators import coverage as cv
from cohortscope.operators import facets as fa
from cohortscope.operators import listings as ls
from cohortscope.plans.browse import EXAMPLE_SELECTION, domain_coverage, variable_coverage
from cohortscope.selection import Between, Selection, selections_frame
from cohortscope.session import ensure_checkpoint_dir

REPORT_COLUMNS = ("section", "study_id", "name", "value", "n_a", "n_b", "share", "pos")


def _section(df: DataFrame, section: str, **cols) -> DataFrame:
    types = {"study_id": "string", "name": "string", "value": "string", "n_a": "bigint", "n_b": "bigint",
             "share": "double", "pos": "int"}
    out = [F.lit(section).alias("section")]
    for c, t in types.items():
        out.append((cols[c] if c in cols else F.lit(None)).cast(t).alias(c))
    return df.select(*out)


def filter_page(cat: Catalog, selections: Sequence[Selection], page_size: int = 10) -> DataFrame:
    """Cohort size, first page of studies, all checkbox facet counts and the
    cohort's per-domain summary, as one long table keyed by ``section``.
    Selections that do not narrow the cohort (empty, or spanning the whole
    range) are dropped first."""
    ensure_checkpoint_dir(cat.spark)
    active = fa.active_only(cat, selections)
    with_between = any(isinstance(s, Between) for s in active)
    status = co.study_status(cat, selections_frame(cat.spark, active), with_between).checkpoint(eager=True)
    cohort_ids = status.where(F.col("n_failed") == 0).select("study_id")
    n_total = status.select(F.count(F.lit(1))).scalar()
    size = cohort_ids.agg(F.count(F.lit(1)).alias("n")).select("n", n_total.alias("total"))
    first = ls.page(cohort_ids, [F.col("study_id")], 1, page_size)
    counts = fa.all_facet_counts(cat, active, status=status)
    summary = domain_coverage(cat, cohort_ids)
    return (
        _section(size, "cohort_size", n_a=F.col("n"), n_b=F.col("total"))
        .unionByName(_section(first, "page", study_id=F.col("study_id"), pos=F.col("pos")))
        .unionByName(_section(counts, "facet_count", name=F.col("name"), value=F.col("value"),
                              n_a=F.col("n_studies")))
        .unionByName(_section(summary, "domain_summary", study_id=F.col("study_id"), name=F.col("domain_code"),
                              n_a=F.col("n_obs"), n_b=F.col("n_subj")))
    )


def explorer(cat: Catalog, cohort_ids: DataFrame) -> DataFrame:
    """The explorer for a cohort: per-domain study-by-variable cells, the
    cross-study age-band cells with their shares, and domain totals."""
    facts = co.restrict(cat.facts, cohort_ids, cat.studies)
    vc = variable_coverage(cat, cohort_ids)
    rollup = cv.cross_study_rollup(cv.qualifier_sums(facts, cat.domain_defs))
    share = cv.with_share(rollup)
    totals = cv.domain_totals(vc, cat.domain_defs)
    return (
        _section(vc, "variable", study_id=F.col("study_id"), name=F.col("domain_code"), value=F.col("var_code"),
                 n_a=F.col("n_obs"), n_b=F.col("n_subj"))
        .unionByName(_section(share, "age",
                              name=F.col("domain_code"), value=F.concat_ws("|", "var_code", "qual_code"),
                              n_a=F.col("n_obs"), n_b=F.col("n_studies"), share=F.col("share")))
        .unionByName(_section(totals, "domain_total", name=F.col("domain_code"), value=F.col("label"),
                              n_a=F.col("n_obs"), pos=F.col("pos")))
    )


def filter_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Everything the filter page shows for the example selection, as one long table."""
    return filter_page(Catalog.open(spark, root), EXAMPLE_SELECTION)


def explorer_report(spark: SparkSession, root: str) -> DataFrame:
    """Everything the explorer shows for the example cohort, as one long table."""
    cat = Catalog.open(spark, root)
    return explorer(cat, co.cohort(cat, EXAMPLE_SELECTION))
