"""Jobs behind the study explorer: cohorts and coverage roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import cohort as co
from cohortscope.operators import coverage as cv
from cohortscope.operators import estimates as est
from cohortscope.operators import facets as fa
from cohortscope.operators import listings as ls
from cohortscope.operators import options as opt
from cohortscope.selection import AnyOf, Between, Range

# The cohort used across the explorer examples: two study types, eight
# countries, three laboratory variables and a start-year window. NOSUCH names
# no facet and is ignored.
EXAMPLE_SELECTION = (
    AnyOf("STUDY_TYPE", ["Longitudinal Cohort", "Randomized Trial"]),
    AnyOf("COUNTRY", ["KEN", "IND", "BGD", "PAK", "NPL", "TZA", "UGA", "MWI"]),
    AnyOf("LAB", ["SNO81", "RYW", "YTVL"]),
    Range("START_YEAR", 1995, 2020),
    AnyOf("NOSUCH", ["X"]),
)

# Studies of two types that measured any of three laboratory variables.
FLAGSHIP_SELECTION = (
    AnyOf("STUDY_TYPE", ["Longitudinal Cohort", "Randomized Trial"]),
    AnyOf("LAB", ["SNO81", "RYW", "YTVL"]),
)


def domain_coverage(cat: Catalog, cohort_ids: DataFrame | None = None) -> DataFrame:
    """Per (study, domain) maxima, for a cohort or all studies; from the
    stored rollup when the catalogue has one, else from the facts."""
    if cat.code_rollup is not None:
        src = cat.code_rollup if cohort_ids is None else co.restrict(cat.code_rollup, cohort_ids, cat.studies)
        return cv.summary_from_rollup(src)
    src = cat.facts if cohort_ids is None else co.restrict(cat.facts, cohort_ids, cat.studies)
    return cv.domain_summary(src)


def variable_coverage(cat: Catalog, cohort_ids: DataFrame | None = None,
                      domain_defs: DataFrame | None = None) -> DataFrame:
    """Per (study, measurement domain, variable) maxima with labels, for a
    cohort or all studies; from the stored rollup when there is one."""
    domains = cat.domain_defs if domain_defs is None else domain_defs
    if cat.code_rollup is not None:
        src = cat.code_rollup if cohort_ids is None else co.restrict(cat.code_rollup, cohort_ids, cat.studies)
        return cv.variable_counts_from_rollup(src, domains, cat.variable_dict)
    src = cat.facts if cohort_ids is None else co.restrict(cat.facts, cohort_ids, cat.studies)
    return cv.variable_counts(src, domains, cat.variable_dict)


def flagship_cohort_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage per study and domain for the flagship cohort: every fact of
    a cohort study counts, not only the facts that matched the selection."""
    cat = Catalog.open(spark, root)
    return domain_coverage(cat, co.cohort(cat, FLAGSHIP_SELECTION))


def counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Every fact spread into one row per code that tags it, with the domain's label."""
    cat = Catalog.open(spark, root)
    return cv.counts_long(cat.facts, cat.domain_defs)


def domain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per study and domain (qualifiers included): the largest n_obs and n_subj, each on its own."""
    return domain_coverage(Catalog.open(spark, root))


def code_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Each fact as one row with one column per domain holding its code there."""
    return cv.code_pivot(Catalog.open(spark, root).facts)


def variable_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per study and measurement-domain variable: the largest n_obs and n_subj, with the label."""
    return variable_coverage(Catalog.open(spark, root))


def variable_by_qualifier(spark: SparkSession, root: str) -> DataFrame:
    """Per study, variable and age band: summed n_obs and n_subj of facts tagged with both."""
    cat = Catalog.open(spark, root)
    return cv.variable_by_qualifier(cat.facts, cat.domain_defs, cat.variable_dict)


def variable_by_family_member(spark: SparkSession, root: str) -> DataFrame:
    """Per study, variable and family member (the RELTIVE qualifier): the
    summed observations and subjects of facts tagged with both."""
    cat = Catalog.open(spark, root)
    return cv.variable_by_qualifier(cat.facts, cat.domain_defs, cat.variable_dict, "RELTIVE")


def longitudinal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How steadily each study followed each variable over age: first and last band, longest run."""
    cat = Catalog.open(spark, root)
    return cv.longitudinal_coverage(cv.variable_bands(cat.facts, cat.domain_defs))


def domain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement domain with data: the sum of per-study, per-variable maxima, ordered by label."""
    cat = Catalog.open(spark, root)
    return cv.domain_totals(variable_counts(spark, root), cat.domain_defs)


def cross_study_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Age-band coverage over all studies: summed measures and study counts per variable and age band."""
    cat = Catalog.open(spark, root)
    return cv.cross_study_rollup(cv.qualifier_sums(cat.facts, cat.domain_defs))


def coverage_share(spark: SparkSession, root: str) -> DataFrame:
    """Each cross-study cell's study count over (its domain's largest count + 1)."""
    return cv.coverage_share(cross_study_rollup(spark, root))


def matrix_extent(spark: SparkSession, root: str) -> DataFrame:
    """The largest cell of each domain's study-by-variable matrix, for both measures."""
    return cv.matrix_extent(variable_counts(spark, root))


def axis_order(spark: SparkSession, root: str) -> DataFrame:
    """Positions on the matrix axes: studies, domains by label, each domain's codes."""
    cat = Catalog.open(spark, root)
    return cv.axis_order(cat.studies, cat.facts, cat.domain_defs, cat.code_rollup)


def age_coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The age-band heat map of every domain: totals, study counts, shares, labels, axis positions."""
    cat = Catalog.open(spark, root)
    return cv.age_coverage_matrix(cat.studies, cat.facts, cat.domain_defs, cat.variable_dict, rollup=cat.code_rollup)


def domain_coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The summary heat map: per study and domain the largest measures with axis positions."""
    cat = Catalog.open(spark, root)
    return cv.domain_coverage_matrix(cat.studies, cat.facts, cat.domain_defs)


def variable_coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each domain's study-by-variable heat map with axis positions."""
    cat = Catalog.open(spark, root)
    return cv.variable_coverage_matrix(cat.studies, cat.facts, cat.domain_defs, cat.variable_dict)


def catalog_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers: total observations over all facts and the number of studies."""
    cat = Catalog.open(spark, root)
    return cv.catalog_totals(cat.facts, cat.studies)


def filter_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The cohort of the example selection: studies meeting every active facet."""
    return co.cohort(Catalog.open(spark, root), EXAMPLE_SELECTION)


def cohort_size(spark: SparkSession, root: str) -> DataFrame:
    """How many studies the example selection picks out of all studies."""
    cat = Catalog.open(spark, root)
    n_total = cat.studies.select(F.count(F.lit(1))).scalar()
    return co.cohort(cat, EXAMPLE_SELECTION).agg(F.count(F.lit(1)).alias("n_selected")).select(
        "n_selected", n_total.alias("n_total")
    )


def filter_attr_in(spark: SparkSession, root: str) -> DataFrame:
    """Studies whose COUNTRY is KEN, IND or BGD (whole, case-sensitive values)."""
    cat = Catalog.open(spark, root)
    return co.attr_in(cat.studies, cat.study_values, "COUNTRY", ["KEN", "IND", "BGD"])


def filter_attr_range(spark: SparkSession, root: str) -> DataFrame:
    """Studies with a numeric START_YEAR between 2000 and 2015."""
    cat = Catalog.open(spark, root)
    return co.attr_range(cat.studies, cat.study_values, "START_YEAR", 2000, 2015)


def filter_attr_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Studies whose AGE_LOWER_LIMIT lies between '12' and '6' in text order."""
    cat = Catalog.open(spark, root)
    return co.attr_between(cat.studies, cat.study_values, "AGE_LOWER_LIMIT", "12", "6")


def filter_code_in(spark: SparkSession, root: str) -> DataFrame:
    """Studies with a fact tagged LAB PMIKU, QRDM91 or WEVHQ."""
    cat = Catalog.open(spark, root)
    return co.code_in(cat.studies, cat.facts, "LAB", ["PMIKU", "QRDM91", "WEVHQ"])


def filter_code_range(spark: SparkSession, root: str) -> DataFrame:
    """Studies with a fact whose age-band code, read as a number, is between 0 and 6."""
    cat = Catalog.open(spark, root)
    return co.code_range(cat.studies, cat.facts, "AGECAT", 0, 6)


def filter_code_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Studies with a fact in an age band from 'Birth' to 'Year 1.00' in option order."""
    cat = Catalog.open(spark, root)
    return co.code_between(cat.studies, cat.facts, cat.variable_dict, "AGECAT", "Birth", "Year 1.00")


def select_studies(spark: SparkSession, root: str) -> DataFrame:
    """A cohort from explicit study ids; unknown ids are ignored."""
    cat = Catalog.open(spark, root)
    return co.select_studies(cat.studies, ["PANCOHORT01", "pancohort01", "NO_SUCH_STUDY"])


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    """Every facet's options from the whole catalogue, with their display positions."""
    cat = Catalog.open(spark, root)
    return opt.facet_options(cat.facet_defs, cat.domain_defs, cat.study_values, cat.variable_dict).select(
        "name", "value", "label", "pos"
    )


def all_facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Study counts for every option of every checkbox facet under the example selection."""
    return fa.all_facet_counts(Catalog.open(spark, root), EXAMPLE_SELECTION)


def facet_counts_attr(spark: SparkSession, root: str) -> DataFrame:
    """Study counts per COUNTRY option under every other active facet of the example selection."""
    counts = fa.all_facet_counts(Catalog.open(spark, root), EXAMPLE_SELECTION, only=["COUNTRY"])
    return counts.select("value", "n_studies")


def facet_counts_code(spark: SparkSession, root: str) -> DataFrame:
    """Distinct-study counts per LAB variable under every other active facet of the example selection."""
    counts = fa.all_facet_counts(Catalog.open(spark, root), EXAMPLE_SELECTION, only=["LAB"])
    return counts.select(F.col("value").alias("code"), "n_studies")


def facet_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last option of every slider facet (numbers for ranges, labels for ordinals)."""
    return fa.facet_bounds(Catalog.open(spark, root))


def facet_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement domain's distinct non-blank variable categories with their sizes."""
    cat = Catalog.open(spark, root)
    return fa.facet_categories(cat.variable_dict, cat.domain_defs)


def option_position(spark: SparkSession, root: str) -> DataFrame:
    """Each ordinal slider option label with its first position."""
    return fa.option_position(Catalog.open(spark, root))


# Selections described on the filter page, in request order.
LABELLED_SELECTION = (
    AnyOf("LAB", ["QRDM91", "PMIKU", "NOSUCH"]),
    AnyOf("COUNTRY", ["IND", "KEN"]),
    Range("START_YEAR", 2000, 2015),
    Between("AGECAT", "Birth", "Year 1.00"),
)


def selection_labels(spark: SparkSession, root: str) -> DataFrame:
    """The filter page's selections described in words, in request order."""
    return fa.selection_labels(Catalog.open(spark, root), LABELLED_SELECTION)


def options_by_category(spark: SparkSession, root: str) -> DataFrame:
    """LAB options with their study counts, ordered by category, then code."""
    return fa.options_by_category(Catalog.open(spark, root), "LAB")


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """The sorted, distinct codes and labels of LAB variables."""
    return fa.search_terms(Catalog.open(spark, root).variable_dict, "LAB")


def facet_validate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each numeric-range facet's field holds only numeric values."""
    cat = Catalog.open(spark, root)
    return fa.facet_validate(cat.facet_defs, cat.study_values)


# Selections checked for whether they narrow the cohort at all.
RANGE_CHECK_SELECTION = (
    AnyOf("COUNTRY", []),
    Range("START_YEAR", 1900, 2100),
    Range("STOP_YEAR", 2000, 2100),
    Range("SUBJECT_COUNT", 100, 1000000000),
    Between("AGECAT", "Prenatal", "Two Years Plus"),
)


def filter_full_range(spark: SparkSession, root: str) -> DataFrame:
    """Which of a set of selections actually narrow the cohort."""
    return fa.narrowing_selections(Catalog.open(spark, root), RANGE_CHECK_SELECTION)


def visible_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields shown on the list page, the filter page, either or both, in display order."""
    return ls.visible_fields(Catalog.open(spark, root).field_defs)


def domain_directory(spark: SparkSession, root: str) -> DataFrame:
    """Domains and qualifiers listed by label, with the first domain marked."""
    return ls.domain_directory(Catalog.open(spark, root).domain_defs)


def value_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Each stored (field, value) with the number of studies holding it."""
    return ls.value_dictionary(Catalog.open(spark, root).study_values)


def member_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each stored (field, value) with its study ids joined into one text."""
    return ls.member_lists(Catalog.open(spark, root).study_values)


def fact_variable_names(spark: SparkSession, root: str) -> DataFrame:
    """Each fact described by the display names of its codes."""
    cat = Catalog.open(spark, root)
    return ls.fact_variable_names(cat.facts, cat.variable_dict)


def sorted_page(spark: SparkSession, root: str) -> DataFrame:
    """Second page of fifty laboratory variables ordered by label."""
    return ls.sorted_variables_page(Catalog.open(spark, root).variable_dict, "LAB", 2, 50)


def cohort_page(spark: SparkSession, root: str) -> DataFrame:
    """First page of ten cohort studies by id."""
    cat = Catalog.open(spark, root)
    return ls.page(co.cohort(cat, EXAMPLE_SELECTION), [F.col("study_id")], 1, 10)


def cohort_page_fields(spark: SparkSession, root: str) -> DataFrame:
    """The first cohort page with its filter-page fields, reduced for the
    page's ten studies only."""
    cat = Catalog.open(spark, root)
    ids = cohort_page(spark, root)
    fields = ls.visible_fields(cat.field_defs).where(F.col("page") == "filter")
    return ls.page_fields(ids, cat.study_values, cat.field_defs, fields).join(ids, "study_id")


def study_list_page_fields(spark: SparkSession, root: str) -> DataFrame:
    """The third study-list page with its list-page fields in display order,
    reduced for the page's studies only."""
    cat = Catalog.open(spark, root)
    ids = study_list_page(spark, root).select("study_id", "pos")
    fields = ls.visible_fields(cat.field_defs).where(F.col("page") == "list")
    return ls.page_fields(ids, cat.study_values, cat.field_defs, fields).join(ids, "study_id")


def selected_first(spark: SparkSession, root: str) -> DataFrame:
    """All studies, cohort members first, numbered for search by name."""
    cat = Catalog.open(spark, root)
    return ls.selected_first(cat.studies, co.cohort(cat, EXAMPLE_SELECTION))


def study_list_page(spark: SparkSession, root: str) -> DataFrame:
    """Third page of twenty studies sorted by Start Year."""
    cat = Catalog.open(spark, root)
    return ls.study_list_page(cat.study_values, cat.field_defs, 3, 20)


def variable_lookup(spark: SparkSession, root: str) -> DataFrame:
    """LAB variables of category 'Verzensti' whose code or label is exactly 'Yormo'."""
    return ls.variable_lookup(Catalog.open(spark, root).variable_dict, "LAB", "Verzensti", "Yormo")


def variable_search(spark: SparkSession, root: str) -> DataFrame:
    """LAB options whose code or label contains 'Dor', plus the selected PMIKU."""
    return ls.variable_search(Catalog.open(spark, root).variable_dict, "LAB", "Dor", ["PMIKU"])


def approx_studies_per_variable(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct studies per (domain, code); exact when the snapshot has a rollup."""
    cat = Catalog.open(spark, root)
    if cat.code_rollup is not None:
        return est.studies_per_variable_from_rollup(cat.code_rollup)
    return est.approx_studies_per_variable(cat.facts)


def approx_cell_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of per-study variable coverage per domain."""
    return est.approx_cell_quantiles(variable_counts(spark, root))


def study_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each study's reduced value per field: list values joined, the
    largest number for numeric fields, the longest text otherwise."""
    cat = Catalog.open(spark, root)
    return ls.study_profile_long(cat.study_values, cat.field_defs)
