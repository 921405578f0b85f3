"""Listing jobs against SQL stating the same results on the generated catalogues."""

import pytest
from cohortscope.plans import browse
from tests.conftest import data_dir


def test_cohort_page_fields_cover_only_the_page(spark):
    rows = browse.cohort_page_fields(spark, data_dir("sf0.01")).collect()
    ids = {r["study_id"] for r in browse.cohort_page(spark, data_dir("sf0.01")).collect()}
    assert rows and {r["study_id"] for r in rows} <= ids
