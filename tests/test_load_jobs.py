"""Whole loads and audits against SQL stating the same results."""

import pytest

from cohortscope.operators import count_ingest as ci
from cohortscope.operators import coverage as cv
from cohortscope.operators import upkeep as up
from cohortscope.plans import browse, ingest, loads
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (loads.append_uploads, loads.APPEND_UPLOADS_SQL),
    (loads.rebuild_catalog, loads.REBUILD_CATALOG_SQL),
    (loads.coverage_upkeep, loads.COVERAGE_UPKEEP_SQL),
    (loads.config_update, loads.CONFIG_UPDATE_SQL),
    (ingest.reload_preview, up.RELOAD_PREVIEW_SQL),
    (ingest.repeated_facts, up.REPEATED_FACTS_SQL),
    (ingest.variable_label_conflicts, ci.VARIABLE_LABEL_CONFLICTS_SQL),
    (browse.longitudinal_coverage, cv.LONGITUDINAL_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)
