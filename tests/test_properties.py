"""Laws of cohorts and facet counts, partitioning independence, plan checks."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import cohort as co
from cohortscope.operators import facets as fa
from cohortscope.plans import browse, ingest
from cohortscope.selection import AnyOf, Range
from tests.conftest import data_dir

ROOT = data_dir("sf0.01")
TYPES = ["Longitudinal Cohort", "Randomized Trial", "longitudinal cohort", "Cross-sectional"]
COUNTRIES = ["KEN", "IND", "BGD", "PAK", "USA", "ZAF", "PHL", "CHN"]
LABS = ["SNO81", "RYW", "YTVL", "PMIKU", "QRDM91", "WEVHQ"]

selections = st.fixed_dictionaries({
    "types": st.lists(st.sampled_from(TYPES), max_size=2, unique=True),
    "countries": st.lists(st.sampled_from(COUNTRIES), max_size=3, unique=True),
    "labs": st.lists(st.sampled_from(LABS), max_size=2, unique=True),
    "years": st.one_of(st.none(), st.tuples(st.integers(1985, 2010), st.integers(0, 20))),
})


def build(d):
    sel = [AnyOf("STUDY_TYPE", d["types"]), AnyOf("COUNTRY", d["countries"]), AnyOf("LAB", d["labs"])]
    if d["years"]:
        sel.append(Range("START_YEAR", d["years"][0], d["years"][0] + d["years"][1]))
    return [s for s in sel if not getattr(s, "empty", False)]


def ids(df):
    return {r[0] for r in df.collect()}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(selections, st.sampled_from(COUNTRIES))
def test_cohort_laws(spark, d, extra_country):
    cat = Catalog.open(spark, ROOT)
    sel = build(d)
    base = ids(co.cohort(cat, sel))
    narrower = ids(co.cohort(cat, sel + [AnyOf("FUNDER", ["nobody"]), AnyOf("MICRO", ["none"])]))
    assert narrower <= base
    widened = [AnyOf("COUNTRY", list(s.values) + [extra_country]) if s.name == "COUNTRY" else s for s in sel]
    if any(s.name == "COUNTRY" for s in sel):
        assert base <= ids(co.cohort(cat, widened))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(selections)
def test_one_pass_counts_equal_per_facet_definition(spark, d):
    cat = Catalog.open(spark, ROOT)
    sel = build(d)
    counts = {(r["name"], r["value"]): r["n_studies"] for r in fa.all_facet_counts(cat, sel).collect()}
    for facet in ("COUNTRY", "LAB", "STUDY_TYPE"):
        others = [s for s in sel if s.name != facet]
        base = co.cohort(cat, others)
        if facet == "LAB":
            having = co.study_codes(cat.facts).where("domain_code = 'LAB'").select("study_id", F.col("code").alias("value"))
        else:
            having = cat.study_values.where(F.col("field_name") == facet).select("study_id", "value").distinct()
        direct = {r["value"]: r["n"] for r in having.join(base, "study_id", "left_semi").groupBy("value").agg(
            F.count("*").alias("n")).collect()}
        for (name, value), n in counts.items():
            if name == facet:
                assert n == direct.get(value, 0), (facet, value)


def test_results_do_not_depend_on_partitioning(spark):
    jobs = [browse.all_facet_counts, browse.variable_by_qualifier, browse.member_lists, browse.selected_first,
            browse.facet_options, ingest.load_count_files, ingest.load_study_sheets]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(repr, job(spark, ROOT).collect())) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_python_runs_only_in_file_readers(spark):
    jobs = [browse.flagship_cohort_coverage, browse.all_facet_counts, browse.age_coverage_matrix,
            browse.fact_variable_names, browse.member_lists, ingest.load_count_files, ingest.load_study_sheets,
            ingest.variable_dictionary]
    for job in jobs:
        plan = job(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"EvalPython|InPandas|PythonUDF", plan), job.__name__
