"""Whole loads written as snapshots, reread and queried; config upserts."""

import tempfile

from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import config, count_ingest as ci, coverage as cv, upkeep as up
from cohortscope.operators.dictionary import field_labels
from cohortscope.plans import loads
from cohortscope.sources.snapshots import write_catalog
from tests.conftest import data_dir


def test_append_load_agrees_with_its_report(spark):
    old = Catalog.open(spark, data_dir("sf0.01"))
    new = loads.append_load(old, tempfile.mkdtemp(prefix="load-test-"))
    report = {r["table_name"]: r for r in up.load_report(old).collect()}
    for table in ("studies", "facts", "variable_dict"):
        assert new.table(table).count() == report[table]["after"], table
    assert new.study_values.distinct().count() == report["study_values"]["after"]
    assert new.facts.select("obs_id").distinct().count() == new.facts.count()
    manifest = spark.read.parquet(f"{new.root}/_manifest")
    assert manifest.count() == old.upload_files.where("kind = 'counts'").count()
    loaded = manifest.where("status = 'ok'").select("file_id")
    assert loaded.exceptAll(ci.count_layouts(old.upload_files, old.domain_defs).select("file_id")).count() == 0


def test_replace_keeps_count_only_studies(spark):
    cat = Catalog.open(spark, data_dir("sf0.01"))
    after = loads.replace_studies(cat)
    sheet_ids = {r[0] for r in after.study_values.select("study_id").distinct().collect()}
    fact_ids = {r[0] for r in after.facts.select("study_id").distinct().collect()}
    metadata_before = {r[0] for r in cat.study_values.select("study_id").distinct().collect()}
    assert not ((metadata_before - sheet_ids) & fact_ids)
    count_only = {r[0] for r in cat.studies.collect()} - metadata_before
    assert count_only <= {r[0] for r in after.studies.collect()}
    fields = {r[0] for r in after.field_defs.select("field_name").collect()}
    assert {r[0] for r in after.facet_defs.where("field_name is not null").select("field_name").collect()} <= fields


def test_snapshot_preserves_tables(spark):
    cat = Catalog.open(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="snap-test-") + "/catalog"
    new = write_catalog(cat, out)
    for t in ("facts", "study_values", "studies", "variable_dict"):
        assert sorted(map(repr, new.table(t).collect())) == sorted(map(repr, cat.table(t).collect())), t


def test_config_upserts(spark):
    cat = Catalog.open(spark, data_dir("sf0.01"))
    # Made-up configuration rows for the test.
    doms = spark.createDataFrame([("lab", "Dup", False), ("xray", "X-Ray Films", False)],
                                 "domain_code string, label string, is_qualifier boolean")
    merged = config.insert_domains(cat.domain_defs, doms)
    assert merged.count() == cat.domain_defs.count() + 1
    assert merged.where("domain_code = 'LAB'").first()["label"] == "Laboratory Panels"
    upd = spark.createDataFrame([("start_year", "Year Started", None, None, 2), ("NEW_FIELD", None, "int", None, None)],
                                "field_name string, label string, field_type string, big_order int, lil_order int")
    fields = {r["field_name"]: r for r in config.update_fields(cat.field_defs, upd).collect()}
    assert fields["START_YEAR"]["label"] == "Year Started" and fields["START_YEAR"]["lil_order"] == 2
    assert fields["START_YEAR"]["field_type"] == "int" and fields["NEW_FIELD"]["big_order"] == -1
    facets = spark.createDataFrame([("XRAY", None, None, "XRAY", "checkbox", "{}"),
                                    ("LAB", "Other", None, "LAB", "checkbox", "{}")], cat.facet_defs.schema)
    out = config.insert_facets(cat.facet_defs, facets, merged, field_labels(cat.field_defs))
    assert out.count() == cat.facet_defs.count() + 1
    assert out.where("name = 'XRAY'").first()["label"] == "X-Ray Films"


def test_replace_and_delete_snapshots(spark):
    root = data_dir("sf0.01")
    base = tempfile.mkdtemp(prefix="replace-")
    replaced = loads.run_replace_load(spark, root, base + "/replaced")
    cat = Catalog.open(spark, root)
    assert replaced.field_defs.count() == up.reloaded_fields(cat).count()
    deleted = loads.run_cascade_delete(spark, root, base + "/deleted")
    gone = up.withdrawn_studies(cat.study_values)
    assert deleted.facts.join(gone, "study_id", "left_semi").count() == 0
    assert deleted.facet_defs.count() == cat.facet_defs.count()
    assert deleted.facts.count() == cat.facts.join(gone, "study_id", "left_anti").count()


def test_list_page_fields_only_list_fields(spark):
    from cohortscope.plans import browse

    got = browse.study_list_page_fields(spark, data_dir("sf0.1"))
    listed = {r["field_name"] for r in browse.visible_fields(spark, data_dir("sf0.1")).where("page = 'list'").collect()}
    assert got.count() > 0 and {r["field_name"] for r in got.collect()} <= listed


def test_snapshot_rollup_gives_same_answers(spark, duck):
    from tests.compare import assert_same
    from cohortscope.operators import cohort as co_ops
    from cohortscope.operators import facets as fa_ops
    from cohortscope.plans import browse, exports

    raw = data_dir("odd")
    out = tempfile.mkdtemp(prefix="rollup-") + "/catalog"
    snap = write_catalog(Catalog.open(spark, raw), out)
    assert snap.code_rollup is not None and Catalog.open(spark, raw).code_rollup is None
    cases = [
        (browse.flagship_cohort_coverage, co_ops.FLAGSHIP_COHORT_COVERAGE_SQL),
        (browse.domain_summary, cv.DOMAIN_SUMMARY_SQL),
        (browse.variable_counts, cv.VARIABLE_COUNTS_SQL),
        (browse.domain_totals, cv.DOMAIN_TOTALS_SQL),
        (browse.axis_order, cv.AXIS_ORDER_SQL),
        (browse.age_coverage_matrix, cv.AGE_COVERAGE_MATRIX_SQL),
        (browse.filter_cohort, co_ops.FILTER_COHORT_SQL),
        (browse.all_facet_counts, fa_ops.ALL_FACET_COUNTS_SQL),
        (browse.options_by_category, fa_ops.OPTIONS_BY_CATEGORY_SQL),
        (exports.export_domain_variables, exports.EXPORT_DOMAIN_VARIABLES_SQL),
        (exports.cohort_export_all_domains, exports.COHORT_EXPORT_ALL_DOMAINS_SQL),
        (exports.export_domain_by_age, exports.EXPORT_DOMAIN_BY_AGE_SQL),
    ]
    for job, sql in cases:
        assert_same(job(spark, out), duck("odd"), sql)
    exact = duck("odd").execute(
        "SELECT domain_code, code, CAST(count(DISTINCT study_id) AS DOUBLE) FROM "
        "(SELECT study_id, unnest(codes, recursive := true) FROM facts) GROUP BY 1, 2").fetchall()
    got = browse.approx_studies_per_variable(spark, out).collect()
    assert sorted(map(tuple, got)) == sorted(exact)
