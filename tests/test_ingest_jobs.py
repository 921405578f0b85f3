"""Study-sheet ingestion jobs against SQL stating the same results."""

import pytest

from cohortscope.operators import count_ingest as ci
from cohortscope.operators import study_ingest as si
from cohortscope.operators import upkeep as up
from cohortscope.plans import ingest
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (ingest.ascii_scrub, si.ASCII_SCRUB_SQL),
    (ingest.null_markers, si.NULL_MARKERS_SQL),
    (ingest.field_catalog, si.FIELD_CATALOG_SQL),
    (ingest.field_type_conflicts, si.FIELD_TYPE_CONFLICTS_SQL),
    (ingest.study_dedup, si.STUDY_DEDUP_SQL),
    (ingest.attr_unpivot, si.ATTR_UNPIVOT_SQL),
    (ingest.numeric_clean, si.NUMERIC_CLEAN_SQL),
    (ingest.list_split, si.LIST_SPLIT_SQL),
    (ingest.type_validate, si.TYPE_VALIDATE_SQL),
    (ingest.field_retype, si.FIELD_RETYPE_SQL),
    (ingest.load_study_sheets, si.LOAD_STUDY_SHEETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)


COUNT_CASES = [
    (ingest.file_routing, ci.FILE_ROUTING_SQL),
    (ingest.header_profile, ci.HEADER_PROFILE_SQL),
    (ingest.idx_row_filter, ci.IDX_ROW_FILTER_SQL),
    (ingest.load_count_files, ci.LOAD_COUNT_FILES_SQL),
    (ingest.variable_dictionary, ci.VARIABLE_DICTIONARY_SQL),
    (ingest.qualifier_dictionary, ci.QUALIFIER_DICTIONARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", COUNT_CASES, ids=[c[0].__name__ for c in COUNT_CASES])
def test_count_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)


UPKEEP_CASES = [
    (ingest.register_studies, up.REGISTER_STUDIES_SQL),
    (ingest.append_study_sheets, up.APPEND_STUDY_SHEETS_SQL),
    (ingest.reload_studies_keep_fields, up.RELOAD_STUDIES_KEEP_FIELDS_SQL),
    (ingest.facet_carry_over, up.FACET_CARRY_OVER_SQL),
    (ingest.cascade_delete, up.CASCADE_DELETE_SQL),
    (ingest.load_report, up.LOAD_REPORT_SQL),
    (ingest.integrity_check, up.INTEGRITY_CHECK_SQL),
    (ingest.unloaded_files, up.UNLOADED_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", UPKEEP_CASES, ids=[c[0].__name__ for c in UPKEEP_CASES])
def test_upkeep_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)
