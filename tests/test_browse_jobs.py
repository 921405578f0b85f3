"""Explorer jobs against SQL stating the same results on the generated catalogues."""

import pytest

from cohortscope.operators import cohort as co
from cohortscope.operators import coverage as cv
from cohortscope.plans import browse
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (browse.flagship_cohort_coverage, co.FLAGSHIP_COHORT_COVERAGE_SQL),
    (browse.counts_long, cv.COUNTS_LONG_SQL),
    (browse.domain_summary, cv.DOMAIN_SUMMARY_SQL),
    (browse.code_pivot, cv.CODE_PIVOT_SQL),
    (browse.variable_counts, cv.VARIABLE_COUNTS_SQL),
    (browse.variable_by_qualifier, cv.VARIABLE_BY_QUALIFIER_SQL),
    (browse.variable_by_family_member, cv.VARIABLE_BY_FAMILY_MEMBER_SQL),
    (browse.domain_totals, cv.DOMAIN_TOTALS_SQL),
    (browse.cross_study_rollup, cv.CROSS_STUDY_ROLLUP_SQL),
    (browse.coverage_share, cv.COVERAGE_SHARE_SQL),
    (browse.matrix_extent, cv.MATRIX_EXTENT_SQL),
    (browse.axis_order, cv.AXIS_ORDER_SQL),
    (browse.age_coverage_matrix, cv.AGE_COVERAGE_MATRIX_SQL),
    (browse.catalog_totals, cv.CATALOG_TOTALS_SQL),
    (browse.domain_coverage_matrix, cv.DOMAIN_COVERAGE_MATRIX_SQL),
    (browse.variable_coverage_matrix, cv.VARIABLE_COVERAGE_MATRIX_SQL),
    (browse.filter_cohort, co.FILTER_COHORT_SQL),
    (browse.cohort_size, co.COHORT_SIZE_SQL),
    (browse.filter_attr_in, co.FILTER_ATTR_IN_SQL),
    (browse.filter_attr_range, co.FILTER_ATTR_RANGE_SQL),
    (browse.filter_attr_ordinal, co.FILTER_ATTR_ORDINAL_SQL),
    (browse.filter_code_in, co.FILTER_CODE_IN_SQL),
    (browse.filter_code_range, co.FILTER_CODE_RANGE_SQL),
    (browse.filter_code_ordinal, co.FILTER_CODE_ORDINAL_SQL),
    (browse.select_studies, co.SELECT_STUDIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)
