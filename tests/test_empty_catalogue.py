"""Every job runs on an empty catalogue and returns an empty or zero result."""

import tempfile

import pytest

from cohortscope.plans import browse, exports, ingest, reports
from cohortscope.schema import TABLES

JOBS = [getattr(m, n) for m, names in [
    (browse, ["flagship_cohort_coverage", "counts_long", "domain_summary", "code_pivot", "variable_counts",
              "variable_by_qualifier", "domain_totals", "cross_study_rollup", "coverage_share", "matrix_extent",
              "axis_order", "age_coverage_matrix", "catalog_totals", "filter_cohort", "cohort_size",
              "filter_attr_in", "filter_attr_range", "filter_code_in", "filter_code_range", "select_studies",
              "facet_options", "all_facet_counts", "facet_counts_attr", "facet_counts_code", "facet_bounds",
              "facet_categories", "option_position", "selection_labels", "options_by_category", "search_terms",
              "facet_validate", "visible_fields", "domain_directory", "value_dictionary", "member_lists",
              "fact_variable_names", "sorted_page", "cohort_page", "selected_first", "study_list_page",
              "variable_lookup", "variable_search", "approx_studies_per_variable", "approx_cell_quantiles",
              "study_profile", "domain_coverage_matrix", "variable_coverage_matrix"]),
    (ingest, ["ascii_scrub", "null_markers", "field_catalog", "study_dedup", "attr_unpivot", "numeric_clean",
              "list_split", "type_validate", "field_retype", "load_study_sheets", "file_routing", "header_profile",
              "idx_row_filter", "load_count_files", "variable_dictionary", "qualifier_dictionary",
              "register_studies", "append_study_sheets", "reload_studies_keep_fields", "facet_carry_over",
              "cascade_delete", "load_report", "integrity_check"]),
    (exports, ["export_domain_variables", "export_domain_by_age", "cohort_export_all_domains"]),
    (reports, ["explorer_report"]),
] for n in names]


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="empty-catalog-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_catalogue(spark, empty_root, job):
    rows = job(spark, empty_root).collect()
    if job.__name__ == "catalog_totals":
        assert [tuple(r) for r in rows] == [(0, 0)]
    elif job.__name__ == "cohort_size":
        assert [tuple(r) for r in rows] == [(0, 0)]
    elif job.__name__ == "load_report":
        assert all(r["added"] == 0 for r in rows)
    elif job.__name__ == "selection_labels":
        texts = {r["name"]: r["text"] for r in rows}
        assert texts == {"LAB": "Invalid | Invalid | Invalid", "COUNTRY": "Invalid | Invalid",
                         "START_YEAR": "2000 - 2015", "AGECAT": "Birth - Year 1.00"}
    else:
        assert rows == [], job.__name__


@pytest.mark.parametrize("job", [browse.filter_attr_ordinal, browse.filter_code_ordinal])
def test_ordinal_filters_refuse_unknown_bounds(spark, empty_root, job):
    with pytest.raises(ValueError):
        job(spark, empty_root).collect()
