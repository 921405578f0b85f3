"""Loads, audits and upkeep of a tiny catalogue with known answers (all values are made up for the tests)."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import count_ingest as ci
from cohortscope.operators import coverage as cv
from cohortscope.operators import upkeep as up
from cohortscope.operators.config import checked_update
from cohortscope.plans import loads
from cohortscope.schema import TABLES
from cohortscope.sources import snapshots as sn
from tests.test_small_cases import fact, make, rows

DAYS = [datetime(2020, 1, d) for d in range(1, 9)]
COUNT_HEADER = ["STUDYID", "FOOTESTCD", "FOOTEST", "AGECAT", "AGECATN", "COUNT_OBS", "COUNT_SUBJ"]


def upload(i, name, kind, header):
    return (i, name, kind, None, header, DAYS[i], DAYS[i])


STORED = {
    "domain_defs": [("FOO", "Foo", False), ("AGECAT", "Age", True)],
    "variable_dict": [("FOO", "f1", "First", None), ("AGECAT", "1", "One", None)],
    "field_defs": [("COUNTRY", "Land", "list", 1, 1), ("YEAR", None, None, 2, -1), ("OLD", "Old", "str", 3, 3)],
    "facet_defs": [("COUNTRY", None, "COUNTRY", None, "checkbox", "{}"), ("OLD", None, "OLD", None, "checkbox", "{}"),
                   ("FOO", None, None, "FOO", "checkbox", "{}"), ("LOST", None, "LOST", None, "checkbox", "{}")],
    "studies": [("s1",), ("s2",)],
    "study_values": [("s1", "COUNTRY", "KEN"), ("s1", "YEAR", "1994.0"), ("s2", "COUNTRY", "IND"), ("s2", "OLD", "x")],
    "facts": [fact(7, "s1", 10, 5, ("AGECAT", "1"), ("FOO", "f1")), fact(9, "s2", 30, 3, ("FOO", "f1"))],
    "upload_files": [
        upload(1, "a.csv", "studies", ["STUDYID", "Country::list", "Year"]),
        upload(2, "b.csv", "studies", ["ID", "LOST"]),
        upload(3, "IDX_FOO.csv", "counts", COUNT_HEADER),
        upload(4, "IDX_BAR.csv", "counts", COUNT_HEADER),
        upload(5, "IDX_FOO.csv", "counts", COUNT_HEADER[:-1]),
    ],
    "sheet_rows": [(1, 1, ["s1", "KEN, UGA", "1994"]), (1, 2, ["s3", "", "NA"]), (2, 1, ["s9", "y"])],
    "count_rows": [
        (3, 1, ["s1", "f1", "first", "One", "1.0", "40", "4"]),
        (3, 2, ["s4", "f2", "Second", "Two", "2", "50", "5"]),
        (3, 3, ["s4", "f2", "Second", "Two", "2", "50", "5"]),
        (3, 4, ["s4", "f2", "", "Two", "2", "60", "."]),
        (4, 1, ["s5", "f1", "First", "One", "1", "1", "1"]),
        (5, 1, ["s5", "f1", "First", "One", "1", "1"]),
    ],
}


@pytest.fixture(scope="module")
def stored(spark):
    """The tiny catalogue as a folder of tables."""
    root = tempfile.mkdtemp(prefix="tiny-catalogue-")
    cat = make(spark, **STORED)
    for name in TABLES:
        cat.table(name).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_append_reports_what_changed(spark, stored):
    store = tempfile.mkdtemp(prefix="appended-")
    changes = loads.append_uploads(spark, stored, store)
    assert rows(changes) == [("s1", False, 2, 1, 50), ("s3", True, 0, 0, 0), ("s4", True, 0, 2, 100)]
    new = sn.current(spark, store)
    assert rows(new.studies) == [("s1",), ("s2",), ("s3",), ("s4",)]
    assert rows(new.study_values.where("study_id = 's1'"), "field_name", "value") == [
        ("COUNTRY", "KEN"), ("COUNTRY", "UGA"), ("YEAR", "1994"), ("YEAR", "1994.0")]
    ids = [r[0] for r in new.facts.select("obs_id").collect()]
    assert len(ids) == len(set(ids)) == 5 and {7, 9} < set(ids) and min(set(ids) - {7, 9}) > 9
    assert rows(new.variable_dict, "code", "label") == [("1", "One"), ("2", "Two"), ("f1", "First"), ("f2", "Second")]
    assert rows(new.field_defs, "field_name", "label") == [("COUNTRY", "Land"), ("OLD", "Old"), ("YEAR", None)]
    audit = {t: rows(spark.read.parquet(f"{new.root}/{t}")) for t in ("_manifest", "_unloaded", "_quarantine")}
    assert audit["_quarantine"] == [(3, 4, "no_measure")]
    assert [(r[0], r[3], r[4]) for r in audit["_manifest"]] == [
        (3, "ok", None), (4, "unknown_domain", "BAR"), (5, "missing_column", "COUNT_SUBJ")]
    assert [(r[0], r[3], r[5]) for r in audit["_unloaded"]] == [
        (2, "no_key", 1), (4, "unknown_domain", 1), (5, "missing_column", 1)]


def test_append_writes_only_new_rows_and_can_be_copied_whole(spark, stored):
    store = tempfile.mkdtemp(prefix="twice-")
    first = loads.append_load(Catalog.open(spark, stored), store)
    uploads = {t: Catalog.open(spark, stored).table(t) for t in ("upload_files", "sheet_rows", "count_rows")}
    second = loads.append_load(first.replace(**uploads), store)
    assert spark.read.parquet(f"{second.root}/facts.parquet").count() == 3
    assert spark.read.parquet(f"{second.root}/study_values.parquet").count() == 0
    assert second.facts.count() == 8 and second.facts.select("obs_id").distinct().count() == 8
    whole = sn.write_catalog(second, tempfile.mkdtemp(prefix="whole-") + "/c", sn.CATALOGUE_TABLES)
    assert whole.folders("facts") == [f"{whole.root}/facts.parquet"]
    assert rows(whole.study_values) == rows(second.study_values)


def test_rebuild_needs_no_stored_rows(spark, stored):
    store = tempfile.mkdtemp(prefix="rebuilt-")
    expected = [("s1", 3, 1, 40, 1), ("s3", 0, 0, 0, 0), ("s4", 0, 2, 100, 1)]
    assert rows(loads.rebuild_catalog(spark, stored, store)) == expected
    first = sn.current(spark, store)
    assert rows(first.field_defs) == [("COUNTRY", "Land", "list", 1, 1), ("YEAR", "Year", "str", 2, -1)]
    assert rows(first.facet_defs, "name") == [("COUNTRY",), ("FOO",)]
    assert rows(first.variable_dict, "code", "label") == [("1", "One"), ("2", "Two"), ("f1", "first"), ("f2", "Second")]
    assert rows(loads.rebuild_catalog(spark, stored, store)) == expected
    again = sn.current(spark, store)
    assert again.root != first.root
    for t in sn.CATALOGUE_TABLES:
        assert sorted(map(repr, again.table(t).collect())) == sorted(map(repr, first.table(t).collect())), t


def test_rebuild_from_unusable_files_replaces_nothing(spark):
    bad = make(spark, **{**STORED, "upload_files": [upload(2, "b.csv", "studies", ["ID"])]})
    store = tempfile.mkdtemp(prefix="refused-")
    with pytest.raises(ValueError):
        loads.rebuild_load(bad, store)
    assert sn.current(spark, store) is None


def test_unfinished_snapshot_is_never_current(spark, stored):
    store = tempfile.mkdtemp(prefix="store-")
    out = sn.next_snapshot(spark, store)
    sn.extend_catalog(Catalog.open(spark, stored), out)
    assert sn.current(spark, store) is None and sn.next_snapshot(spark, store).endswith("/2")
    sn.publish(spark, out)
    assert rows(sn.current(spark, store).studies) == [("s1",), ("s2",)]


def test_rollup_follows_deletes_and_appends(spark, stored):
    """After any change the stored rollup equals one built from the facts."""
    store = tempfile.mkdtemp(prefix="upkeep-")
    given = Catalog.open(spark, stored)
    uploads = {t: given.table(t) for t in ("upload_files", "sheet_rows", "count_rows")}
    cat = loads.with_rollup(given, store)
    steps = [
        lambda c: loads.append_load(c.replace(**uploads), store),
        lambda c: loads.delete_facts(c, F.col("n_obs") == 40, store),
        lambda c: loads.delete_studies(c, spark.createDataFrame([("s4",)], "study_id string"), store),
        lambda c: loads.append_load(c.replace(**uploads), store),
    ]
    largest = []
    for step in steps:
        cat = step(cat)
        assert rows(cat.code_rollup) == rows(cv.code_rollup(cat.facts))
        assert rows(spark.read.parquet(f"{cat.root}/domain_summary.parquet")) == rows(cv.domain_summary(cat.facts))
        largest.append(rows(cat.code_rollup.where("code = 'f1'"), "study_id", "max_obs"))
    assert largest == [[("s1", 40), ("s2", 30)], [("s1", 10), ("s2", 30)], [("s1", 10), ("s2", 30)],
                       [("s1", 40), ("s2", 30)]]


def test_deleting_facts_writes_the_others_as_they_lie(spark):
    """Deleting neither shuffles nor sorts the facts that stay."""
    root, store = tempfile.mkdtemp(prefix="unsorted-"), tempfile.mkdtemp(prefix="deleted-")
    cat = make(spark, **{**STORED, "facts": [fact(i, f"s{i % 3}", i, 1, ("FOO", "f1")) for i in (5, 1, 4, 2, 3)]})
    for name in TABLES:
        cat.table(name).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    left = loads.delete_facts(loads.with_rollup(Catalog.open(spark, root), store), F.col("n_obs") == 4, store)
    assert [r.obs_id for r in left.facts.collect()] == [5, 1, 2, 3]


def test_config_update_refuses_types_that_values_do_not_fit(spark, stored):
    cat = Catalog.open(spark, stored)
    domains = spark.createDataFrame([("XRAY", "Imaging", False), ("FOO", "Other", False)], TABLES["domain_defs"])
    fields = spark.createDataFrame(
        [("YEAR", "Start", "int", 9, 9), ("COUNTRY", "Nation", "float", 9, 9), ("NOSUCH", "No", "str", 1, 1)],
        TABLES["field_defs"])
    facets = spark.createDataFrame([("XRAY", "Imaging", None, "XRAY", "checkbox", "{}"),
                                    ("OLD", "Older", "OLD", None, "checkbox", "{}")], TABLES["facet_defs"])
    new = checked_update(cat, domains, fields, facets)
    assert {(r["kind"], r["name"]): r["change"] for r in new.changes.collect()} == {
        ("domain", "FOO"): "kept", ("domain", "AGECAT"): "kept", ("domain", "XRAY"): "added",
        ("field", "YEAR"): "updated", ("field", "COUNTRY"): "refused", ("field", "OLD"): "kept",
        ("facet", "COUNTRY"): "kept", ("facet", "OLD"): "kept", ("facet", "FOO"): "kept", ("facet", "LOST"): "kept",
        ("facet", "XRAY"): "added"}
    assert rows(new.field_defs) == [
        ("COUNTRY", "Land", "list", 1, 1), ("OLD", "Old", "str", 3, 3), ("YEAR", "Start", "int", 9, 9)]


def test_reload_preview_lists_values_lost_and_gained(spark, stored):
    assert rows(up.reload_preview(Catalog.open(spark, stored))) == [
        ("s1", "COUNTRY", "changed", [], ["UGA"]), ("s1", "YEAR", "changed", ["1994.0"], ["1994"]),
        ("s2", "COUNTRY", "removed", ["IND"], []), ("s2", "OLD", "removed", ["x"], [])]


def test_longest_run_of_bands(spark):
    facts = [fact(i, "s", 1, 1, ("AGECAT", a), ("FOO", "f")) for i, a in enumerate(["-1", "0", "3", "4", "5", "5", "x"])]
    facts += [fact(20 + i, "t", 1, 1, ("AGECAT", a), ("FOO", "f")) for i, a in enumerate(["7", "8", "2", "1"])]
    facts.append(fact(30, "u", 1, 1, ("FOO", "f")))
    cat = make(spark, domain_defs=STORED["domain_defs"], facts=facts)
    found = cv.longitudinal_coverage(cv.variable_bands(cat.facts, cat.domain_defs))
    assert rows(found) == [("s", "FOO", "f", 5, -1, 5, 3, 3), ("t", "FOO", "f", 4, 1, 8, 2, 1)]


def test_equal_facts_whatever_the_order_of_their_codes(spark):
    cat = make(spark, facts=[
        fact(5, "s", 10, 2, ("FOO", "f"), ("AGECAT", "1")), fact(3, "s", 10, 2, ("FOO", "f"), ("AGECAT", "1"), ("FOO", "f")),
        fact(4, "s", 10, 3, ("FOO", "f"), ("AGECAT", "1")), fact(6, "s", 10, 2, ("FOO", "f")),
        fact(8, "t", 7, 1), fact(9, "t", 7, 1), fact(2, "t", 7, 1)])
    # the order of a fact's codes is free
    turned = cat.facts.withColumn("codes", F.when(F.col("obs_id") == 5, F.reverse("codes")).otherwise(F.col("codes")))
    assert rows(up.repeated_facts(turned)) == [(2, "t", "FOO", 3, 14, 2), (3, "s", "FOO", 2, 10, 2)]
    once = up.without_repeats(turned)
    assert rows(once, "obs_id") == [(2,), (3,), (4,), (6,)] and up.repeated_facts(once).count() == 0


def test_labels_that_a_load_drops(spark, stored):
    cat = Catalog.open(spark, stored)
    found = ci.variable_label_conflicts(cat.variable_dict, cat.upload_files, cat.count_rows, cat.domain_defs)
    assert rows(found) == [("FOO", "f1", "First", 0, 0, True), ("FOO", "f1", "first", 1, 1, False)]
    empty = cat.variable_dict.limit(0)
    assert ci.variable_label_conflicts(empty, cat.upload_files, cat.count_rows, cat.domain_defs).count() == 0


def test_single_facts_are_ruled_out_by_their_hash(spark):
    """The first count over all facts keeps a number for each, not its texts and codes."""
    cat = make(spark, facts=[fact(1, "s", 10, 2, ("FOO", "f")), fact(2, "s", 10, 2, ("FOO", "f")), fact(3, "t", 1, 1)])
    found = up.repeated_facts(cat.facts)
    assert rows(found) == [(1, "s", "FOO", 2, 10, 2)]
    assert "Aggregate [_hash" in found._jdf.queryExecution().optimizedPlan().toString()
