"""Small hand-built catalogues with known answers (values made up for the tests)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.functions import default_label, is_number, is_whole_number
from cohortscope.operators import cohort as co
from cohortscope.operators import count_ingest as ci
from cohortscope.operators import coverage as cv
from cohortscope.operators import facets as fa
from cohortscope.operators import study_ingest as si
from cohortscope.operators import upkeep as up
from cohortscope.schema import TABLES
from cohortscope.selection import AnyOf, Between, Range


def make(spark, **tables):
    return Catalog(spark, {k: spark.createDataFrame(v, TABLES[k]) for k, v in tables.items()})


def rows(df, *cols):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


DOMAINS = [("FOO", "Foo", False), ("BAR", "Bar", False), ("AGECAT", "Age", True)]


def fact(i, study, n_obs, n_subj, *codes):
    return (i, study, codes[0][0] if codes else "FOO", n_obs, n_subj, [{"domain_code": d, "code": c} for d, c in codes])


@pytest.fixture
def r1(spark):
    return make(
        spark,
        domain_defs=DOMAINS,
        studies=[("s1",), ("s2",)],
        variable_dict=[("FOO", "f", "Foo var", None), ("BAR", "b", "Bar var", None), ("AGECAT", "1", "One", None)],
        facts=[
            fact(1, "s2", 21, 5, ("FOO", "f")),
            fact(2, "s1", 22, 5, ("AGECAT", "1"), ("FOO", "f")),
            fact(3, "s1", 23, 5, ("AGECAT", "1"), ("FOO", "f"), ("BAR", "b")),
        ],
    )


def test_rollups_r1(r1):
    assert cv.counts_long(r1.facts, r1.domain_defs).count() == 6
    assert cv.code_pivot(r1.facts).count() == 3
    assert rows(cv.domain_summary(r1.facts), "study_id", "domain_code", "n_obs") == [
        ("s1", "AGECAT", 23), ("s1", "BAR", 23), ("s1", "FOO", 23), ("s2", "FOO", 21)]
    vc = cv.variable_counts(r1.facts, r1.domain_defs, r1.variable_dict).where("domain_code = 'FOO'")
    assert rows(vc, "study_id", "n_obs") == [("s1", 23), ("s2", 21)]
    vq = cv.variable_by_qualifier(r1.facts, r1.domain_defs, r1.variable_dict).where("domain_code = 'FOO'")
    assert rows(vq, "study_id", "qual_code", "n_obs", "n_subj") == [("s1", "1", 45, 10)]
    totals = cv.domain_totals(cv.variable_counts(r1.facts, r1.domain_defs, r1.variable_dict), r1.domain_defs)
    assert rows(totals.where("domain_code = 'FOO'"), "n_obs") == [(44,)]
    assert cv.catalog_totals(r1.facts, r1.studies).first()["n_obs"] == 66


@pytest.fixture
def r2(spark):
    plan = [("4", "violin", "q1", 11), ("4", None, "q2", 12), ("3", "violin", "q1", 13), ("3", "violin", "q2", 14),
            ("-1", "piano", "q1", 11), ("-1", None, "q2", 12), ("1", "violin", "q1", 13), ("1", "violin", "q2", 14)]
    facts, i = [], 0
    for study, extra in (("study_1", 0), ("study_2", 10)):
        for age, dom, qual, n in plan:
            i += 1
            codes = [("AGECAT", age), ("QUAL", qual)] + ([(dom.upper(), dom)] if dom else [])
            facts.append(fact(i, study, n + extra, 5, *codes))
    return make(
        spark,
        domain_defs=[("VIOLIN", "Violin", False), ("PIANO", "Piano", False), ("AGECAT", "Age", True),
                     ("QUAL", "Qual", True)],
        studies=[("study_1",), ("study_2",), ("study_3",)],
        variable_dict=[("VIOLIN", "violin", "Violin", None), ("PIANO", "piano", "Piano", None)],
        facts=facts,
    )


def test_rollups_r2(r2):
    axes = cv.axis_order(r2.studies, r2.facts, r2.domain_defs)
    assert [r["item"] for r in axes.where("axis = 'AGECAT'").orderBy("pos").collect()] == ["-1", "1", "3", "4"]
    assert [r["item"] for r in axes.where("axis = 'study'").orderBy("pos").collect()] == [
        "study_1", "study_2", "study_3"]
    vq = cv.variable_by_qualifier(r2.facts, r2.domain_defs, r2.variable_dict).where("domain_code = 'VIOLIN'")
    assert rows(vq, "study_id", "qual_code", "n_obs") == [
        ("study_1", "1", 27), ("study_1", "3", 27), ("study_1", "4", 11),
        ("study_2", "1", 47), ("study_2", "3", 47), ("study_2", "4", 21)]
    roll = cv.cross_study_rollup(vq)
    assert rows(roll, "qual_code", "n_obs", "n_studies") == [("1", 74, 2), ("3", 74, 2), ("4", 32, 2)]
    share = cv.coverage_share(roll)
    assert {round(r["share"], 6) for r in share.collect()} == {round(2 / 3, 6)}
    totals = cv.domain_totals(cv.variable_counts(r2.facts, r2.domain_defs, r2.variable_dict), r2.domain_defs)
    assert rows(totals.where("domain_code = 'VIOLIN'"), "n_obs") == [(38,)]
    assert cv.catalog_totals(r2.facts, r2.studies).first()["n_obs"] == 280


FACETS = [
    ("STUDY_TYPE", None, "STUDY_TYPE", None, "checkbox", "{}"),
    ("COUNTRY", None, "COUNTRY", None, "checkbox", "{}"),
    ("START_YEAR", None, "START_YEAR", None, "double slider", "{}"),
    ("FOO", None, None, "FOO", "checkbox", "{}"),
    ("AGECAT", None, None, "AGECAT", "double slider", "{}"),
    ("X", None, None, "X", "discrete slider", "{}"),
]


def test_cohort_c1_numeric_range(spark):
    cat = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[(f"s{i}",) for i in range(4)],
               study_values=[(f"s{i}", "START_YEAR", f"{1991 + i}.0") for i in range(4)])
    assert rows(co.cohort(cat, [Range("START_YEAR", 1992, 1993)])) == [("s1",), ("s2",)]


def test_cohort_c2_label_range_on_domain(spark):
    cat = make(
        spark, facet_defs=FACETS, domain_defs=DOMAINS + [("X", "Ex", False)],
        studies=[("s0",), ("s1",), ("s2",), ("s3",)],
        variable_dict=[("X", "0", "A", None), ("X", "1", "B", None), ("X", "-2", "C", None), ("X", "11", "D", None)],
        facts=[fact(i, f"s{i}", 1, 1, ("X", c)) for i, c in enumerate(["0", "1", "-2", "11"])],
    )
    assert rows(co.cohort(cat, [Between("X", "B", "D")])) == [("s1",), ("s2",), ("s3",)]
    pos = {r["label"]: r["pos"] for r in fa.option_position(cat).collect()}
    assert pos["B"] == 1 and pos["D"] == 3
    with pytest.raises(Exception):
        co.cohort(cat, [Between("X", "B", "NOPE")]).collect()


def test_cohort_c3_whole_values(spark):
    cat = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[("s1",), ("s2",)],
               study_values=[("s1", "COUNTRY", "pineapple"), ("s1", "COUNTRY", "orange"), ("s2", "COUNTRY", "apple")])
    assert rows(co.cohort(cat, [AnyOf("COUNTRY", ["apple"])])) == [("s2",)]


def test_cohort_c4_type_and_code_range(spark):
    cat = make(
        spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[(f"s{i}",) for i in range(4)],
        study_values=[(f"s{i}", "STUDY_TYPE", f"T{i}") for i in range(4)],
        facts=[fact(i, f"s{i}", 1, 1, ("AGECAT", str(i))) for i in range(4)],
    )
    got = co.cohort(cat, [AnyOf("STUDY_TYPE", ["T0", "T1"]), Range("AGECAT", 1, 2)])
    assert rows(got) == [("s1",)]


def test_counts_c5_c6_c7(spark):
    c5 = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[(f"s{i}",) for i in range(4)],
              study_values=[("s0", "COUNTRY", "USA"), ("s1", "COUNTRY", "USA")]
              + [(s, "COUNTRY", c) for s in ("s2", "s3") for c in ("CAN", "MEX", "USA")])
    got = fa.all_facet_counts(c5, []).where("name = 'COUNTRY'")
    assert rows(got, "value", "n_studies") == [("CAN", 2), ("MEX", 2), ("USA", 4)]

    c6 = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[("s1",), ("s2",)],
              variable_dict=[("FOO", "FOO1", "Foo", None), ("FOO", "BAR1", "Bar", None)],
              study_values=[("s1", "STUDY_TYPE", "A"), ("s2", "STUDY_TYPE", "B")],
              facts=[fact(1, "s1", 1, 1, ("FOO", "FOO1")), fact(2, "s2", 1, 1, ("FOO", "BAR1"))])
    got = fa.all_facet_counts(c6, [AnyOf("FOO", ["FOO1"])]).where("name = 'STUDY_TYPE'")
    assert rows(got, "value", "n_studies") == [("A", 1), ("B", 0)]

    c7 = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[(f"s{i}",) for i in range(1, 5)],
              study_values=[("s1", "STUDY_TYPE", "A"), ("s1", "COUNTRY", "USA"), ("s2", "STUDY_TYPE", "A"),
                            ("s2", "COUNTRY", "CAN"), ("s3", "STUDY_TYPE", "B"), ("s3", "COUNTRY", "USA"),
                            ("s3", "COUNTRY", "CAN"), ("s4", "STUDY_TYPE", "B"), ("s4", "COUNTRY", "MEX"),
                            ("s4", "COUNTRY", "MEX")])
    sel = [AnyOf("STUDY_TYPE", ["A"]), AnyOf("COUNTRY", ["USA"])]
    assert rows(co.cohort(c7, sel)) == [("s1",)]
    got = fa.all_facet_counts(c7, sel)
    assert rows(got.where("name = 'STUDY_TYPE'"), "value", "n_studies") == [("A", 1), ("B", 1)]
    assert rows(got.where("name = 'COUNTRY'"), "value", "n_studies") == [("CAN", 1), ("MEX", 0), ("USA", 1)]
    one_by_one = fa.all_facet_counts(c7, sel, only=["COUNTRY"])
    assert rows(one_by_one, "value", "n_studies") == rows(got.where("name = 'COUNTRY'"), "value", "n_studies")


def test_full_range_c8(spark):
    cat = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[(f"s{i}",) for i in range(5)],
               study_values=[(f"s{i}", "START_YEAR", str(1991 + i)) for i in range(4)])
    flags = {r["name"]: r["active"] for r in fa.narrowing_selections(
        cat, [Range("START_YEAR", 1991, 1994), AnyOf("COUNTRY", [])]).collect()}
    assert flags == {"START_YEAR": False, "COUNTRY": False}
    assert rows(fa.narrowing_selections(cat, [Range("START_YEAR", 1991, 1993)]), "active") == [(True,)]
    assert fa.active_only(cat, [Range("START_YEAR", 1991, 1994)]) == []


def test_facets_match_per_study_c9(spark):
    cat = make(spark, facet_defs=FACETS + [("AGE", None, None, "AGECAT", "checkbox", "{}")], domain_defs=DOMAINS,
               studies=[("s1",)],
               facts=[fact(1, "s1", 1, 1, ("FOO", "HGB"), ("AGECAT", "1")),
                      fact(2, "s1", 1, 1, ("FOO", "HCT"), ("AGECAT", "0"))])
    assert rows(co.cohort(cat, [AnyOf("FOO", ["HGB"]), AnyOf("AGE", ["0"])])) == [("s1",)]


def test_no_facet_is_every_study_and_ids_are_exact(spark):
    cat = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[("A1",), ("a1",)])
    assert rows(co.cohort(cat, [])) == [("A1",), ("a1",)]
    assert rows(co.cohort(cat, [AnyOf("NOSUCH", ["x"])])) == [("A1",), ("a1",)]
    assert rows(co.select_studies(cat.studies, ["A1", "A1", "zz"])) == [("A1",)]
    assert co.select_studies(cat.studies, []).count() == 0
    with pytest.raises(ValueError):
        co.select_studies(cat.studies, ["A1"], [AnyOf("COUNTRY", ["X"])])


def test_loading_text_rules_l1_l2_l3(spark):
    df = spark.createDataFrame([("PI_IN_CHARGE", "USA,, ,", "-12.0"), ("AGE2X_y", " a ,b,a", "1.6")], "f string, v string, n string")
    out = df.select(default_label("f").alias("label"), si.split_list(F.col("v")).alias("items"),
                    is_whole_number("n").alias("whole"), is_number("n").alias("num")).collect()
    assert out[0]["label"] == "Pi In Charge" and out[1]["label"] == "Age2X Y"
    assert [(i["item"], i["pos"]) for i in out[0]["items"]] == [("USA", 0)]
    assert [(i["item"], i["pos"]) for i in out[1]["items"]] == [("a", 0), ("b", 1)]
    assert out[0]["whole"] and not out[1]["whole"] and out[1]["num"]
    vals = spark.createDataFrame([("s", "F", "12.3"), ("s", "F", "cat")], TABLES["study_values"])
    bad = si.type_validate(vals, spark.createDataFrame([("F", None, "float", 1, 1)], TABLES["field_defs"]))
    assert rows(bad, "value") == [("cat",)]


T0 = datetime(2025, 1, 1)


def test_last_row_wins_l4(spark):
    header = ["STUDYID", "A", "B"]
    cat = make(spark, upload_files=[(1, "s.csv", "studies", None, header, T0, T0)],
               sheet_rows=[(1, 1, ["S1", "x", "y"]), (1, 2, ["S1", "NA", "z"]), (1, 3, ["", "q", "q"])])
    got = si.load_study_sheets(cat.upload_files, cat.sheet_rows, cat.field_defs)
    assert rows(got, "study_id", "field_name", "value") == [("S1", "B", "z")]


def _count_file(file_id, header, name="IDX_LAB.csv"):
    return (file_id, name, "counts", None, header, T0, T0)


def test_qualifier_columns_l5(spark):
    quals = [("*SPEC", "Specimen", True), ("LAB", "Lab", False)]
    ok = make(spark, domain_defs=quals, upload_files=[_count_file(1, ["STUDYID", "TESTSPEC", "TESTSPECN", "COUNT_OBS", "COUNT_SUBJ"])])
    prof = ci.header_profile(ok.upload_files, ok.domain_defs).first()
    assert (prof["label_column"], prof["code_column"], prof["clash"]) == ("TESTSPEC", "TESTSPECN", False)
    bad = make(spark, domain_defs=quals, upload_files=[_count_file(1, ["STUDYID", "TESTSPEC", "TEST2SPEC", "COUNT_OBS", "COUNT_SUBJ"])])
    assert ci.header_profile(bad.upload_files, bad.domain_defs).first()["clash"]
    assert ci.count_layouts(bad.upload_files, bad.domain_defs).count() == 0


def test_count_rows_l6_l7_l8(spark):
    doms = [("LAB", "Lab", False), ("AGECAT", "Age", True)]
    header = ["STUDYID", "LABTESTCD", "LABTEST", "AGECATN", "AGECAT", "COUNT_OBS", "COUNT_SUBJ"]
    rows6 = [(1, i, [f"S{i}", f"V{i}", "label", "3.0", "three", "10" if i % 2 else "NaN", "4"]) for i in range(10)]
    cat = make(spark, domain_defs=doms, upload_files=[_count_file(1, header)], count_rows=rows6)
    facts = ci.load_count_files(cat.upload_files, cat.count_rows, cat.domain_defs)
    assert facts.count() == 5 and facts.select("study_id").distinct().count() == 5
    assert {tuple(map(tuple, r["codes"])) for r in facts.collect()} >= {(("AGECAT", "3"), ("LAB", "V1"))}
    vd = ci.variable_dictionary(spark.createDataFrame([], TABLES["variable_dict"]), cat.upload_files,
                                cat.count_rows, cat.domain_defs)
    assert vd.count() == 5

    rows7 = [(1, i, ["S1", "V", "label", "1", "one", "10", "4"]) for i in range(10)]
    cat7 = make(spark, domain_defs=doms, upload_files=[_count_file(1, header)], count_rows=rows7)
    assert ci.load_count_files(cat7.upload_files, cat7.count_rows, cat7.domain_defs).count() == 10
    vd7 = ci.variable_dictionary(spark.createDataFrame([], TABLES["variable_dict"]), cat7.upload_files,
                                 cat7.count_rows, cat7.domain_defs)
    assert rows(vd7, "code", "is_new") == [("V", True)]

    no_subj = make(spark, domain_defs=doms, upload_files=[_count_file(1, header[:-1])], count_rows=rows7)
    assert ci.load_count_files(no_subj.upload_files, no_subj.count_rows, no_subj.domain_defs).count() == 0


def test_unknown_bounds_fail(spark):
    cat = make(spark, facet_defs=FACETS, domain_defs=DOMAINS, studies=[("s1",)],
               study_values=[("s1", "AGE", "12"), ("s1", "AGE", "6")],
               variable_dict=[("AGECAT", "0", "Birth", None)])
    assert rows(co.attr_between(cat.studies, cat.study_values, "AGE", "12", "6")) == [("s1",)]
    assert co.attr_between(cat.studies, cat.study_values, "AGE", "6", "12").count() == 0
    with pytest.raises(ValueError):
        co.attr_between(cat.studies, cat.study_values, "AGE", "12", "7")
    with pytest.raises(ValueError):
        co.code_between(cat.studies, cat.facts, cat.variable_dict, "AGECAT", "Birth", "Nope")


def test_renamed_count_columns(spark):
    doms = [("LAB", "Lab", False)]
    header = ["SID", "LABTESTCD", "OBS", "SUBJ"]
    cat = make(spark, domain_defs=doms, upload_files=[_count_file(1, header)],
               count_rows=[(1, 1, ["S1", "V", "3", "2"]), (1, 2, ["S2", "V", "x", "2"])])
    assert ci.load_count_files(cat.upload_files, cat.count_rows, cat.domain_defs).count() == 0
    got = ci.load_count_files(cat.upload_files, cat.count_rows, cat.domain_defs, ("SID", "OBS", "SUBJ"))
    assert rows(got, "study_id", "n_obs", "n_subj") == [("S1", 3, 2)]


def test_delete_field_cascades(spark):
    cat = make(spark, field_defs=[("A", None, None, 1, 1), ("B", None, None, 1, 1)],
               study_values=[("s1", "A", "x"), ("s1", "B", "y")],
               facet_defs=[("A", None, "A", None, "checkbox", "{}"), ("LAB", None, None, "LAB", "checkbox", "{}")])
    after = up.delete_fields(cat, spark.createDataFrame([("A",)], "field_name string"))
    assert rows(after.field_defs, "field_name") == [("B",)]
    assert rows(after.study_values, "field_name") == [("B",)]
    assert rows(after.facet_defs, "name") == [("LAB",)]


def test_field_type_conflicts(spark):
    # Made-up sheet headers for the test.
    files = [(1, "a.csv", "studies", None, ["STUDYID", "Country::list", "Year::int"], T0, T0),
             (2, "b.csv", "studies", None, ["STUDYID", "country::str", "Year"], T0, T0),
             (3, "c.csv", "studies", None, ["STUDYID", "COUNTRY::list"], T0, T0)]
    cat = make(spark, upload_files=files)
    got = rows(si.field_type_conflicts(cat.upload_files))
    assert got == [("COUNTRY", "list", 1), ("COUNTRY", "list", 3), ("COUNTRY", "str", 2)]


def test_files_left_out_have_a_reason(spark):
    day = datetime(2020, 1, 1)

    def upload(i, name, kind, *header):
        return (i, name, kind, None, list(header), day, day)

    full = ("STUDYID", "FOOTESTCD", "COUNT_OBS", "COUNT_SUBJ")
    cat = make(
        spark,
        domain_defs=[("FOO", "Foo", False), ("*SPEC", "Specimen", True)],
        upload_files=[
            upload(1, "a.csv", "studies", "STUDYID", "COUNTRY"),
            upload(2, "b.csv", "studies", "ID", "COUNTRY"),
            upload(3, "IDX_FOO.csv", "counts", *full),
            upload(4, "foo.csv", "counts", *full),
            upload(5, "IDX_NEW.csv", "counts", *full),
            upload(6, "IDX_FOO.csv", "counts", *full[:3]),
            upload(7, "IDX_FOO.csv", "counts", *full, "ASPEC", "BSPEC"),
        ],
        sheet_rows=[(2, 1, ["x", "y"]), (2, 2, ["x", "y"])],
        count_rows=[(7, 1, ["s"])],
    )
    assert rows(up.unloaded_files(cat), "file_id", "reason", "item", "n_rows") == [
        (2, "no_key", "STUDYID", 2), (4, "bad_name", None, 0), (5, "unknown_domain", "NEW", 0),
        (6, "missing_column", "COUNT_SUBJ", 0), (7, "qualifier_clash", "*SPEC", 1)]
