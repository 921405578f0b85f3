"""Facet jobs against SQL stating the same results on the generated catalogues."""

import pytest

from cohortscope.operators import facets as fa
from cohortscope.operators import options as opt
from cohortscope.plans import browse
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (browse.facet_options, opt.FACET_OPTIONS_SQL),
    (browse.all_facet_counts, fa.ALL_FACET_COUNTS_SQL),
    (browse.facet_counts_attr, fa.FACET_COUNTS_ATTR_SQL),
    (browse.facet_counts_code, fa.FACET_COUNTS_CODE_SQL),
    (browse.facet_bounds, fa.FACET_BOUNDS_SQL),
    (browse.facet_categories, fa.FACET_CATEGORIES_SQL),
    (browse.option_position, fa.OPTION_POSITION_SQL),
    (browse.selection_labels, fa.SELECTION_LABELS_SQL),
    (browse.options_by_category, fa.OPTIONS_BY_CATEGORY_SQL),
    (browse.search_terms, fa.SEARCH_TERMS_SQL),
    (browse.facet_validate, fa.FACET_VALIDATE_SQL),
    (browse.filter_full_range, fa.FILTER_FULL_RANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)
