"""Page reports agree with the individual queries they bundle."""

from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import cohort as co
from cohortscope.operators import coverage as cv
from cohortscope.operators import facets as fa
from cohortscope.plans import browse, reports
from tests.conftest import data_dir


def _set(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_filter_page_sections_match_queries(spark):
    root = data_dir("sf0.01")
    cat = Catalog.open(spark, root)
    rep = reports.filter_page_report(spark, root)
    active = fa.active_only(cat, browse.EXAMPLE_SELECTION)
    size = rep.where(F.col("section") == "cohort_size").select("n_a", "n_b").first()
    cohort = co.cohort(cat, active)
    assert size["n_a"] == cohort.count() and size["n_b"] == cat.studies.count()
    counts = rep.where(F.col("section") == "facet_count").select("name", "value", "n_a")
    assert _set(counts) == _set(fa.all_facet_counts(cat, active))
    summary = rep.where(F.col("section") == "domain_summary").select("study_id", "name", "n_a", "n_b")
    assert _set(summary) == _set(cv.domain_summary(co.restrict(cat.facts, cohort)))
    page = rep.where(F.col("section") == "page").select("study_id")
    assert page.count() == min(10, size["n_a"])


def test_explorer_totals_match_query(spark):
    root = data_dir("sf0.01")
    cat = Catalog.open(spark, root)
    cohort = co.cohort(cat, browse.EXAMPLE_SELECTION)
    rep = reports.explorer_report(spark, root)
    totals = rep.where(F.col("section") == "domain_total").select("name", "value", "n_a", "pos")
    facts = co.restrict(cat.facts, cohort)
    want = cv.domain_totals(cv.variable_counts(facts, cat.domain_defs, cat.variable_dict), cat.domain_defs)
    assert _set(totals) == _set(want)
    cells = rep.where(F.col("section") == "variable").count()
    assert cells == cv.variable_counts(facts, cat.domain_defs, cat.variable_dict).count()
