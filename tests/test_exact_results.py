"""Results worked out by hand, on small made-up rows."""

import pytest

from cohortscope.catalog import Catalog
from cohortscope.operators import cohort, coverage
from cohortscope.operators import study_ingest as si
from cohortscope.sources.exports import write_csv_per_key

CODES = "array<struct<domain_code:string,code:string>>"


def facts(spark, rows):
    return spark.createDataFrame(rows, f"obs_id long, study_id string, source_domain string, n_obs long, n_subj long, codes {CODES}")


def test_every_domain_has_its_file(spark, tmp_path):
    rows = spark.createDataFrame([("A/B", " s1 ", 'x,"y"'), ("C*", "s2", None)], "domain string, study_id string, label string")
    names = spark.createDataFrame([("A/B", "One.csv"), ("C*", "Two.csv"), ("D", "None.csv")], "domain string, file_name string")
    write_csv_per_key(rows, "domain", names, str(tmp_path))
    assert (tmp_path / "One.csv").read_text() == 'study_id,label\n s1 ,"x,""y"""\n'
    assert (tmp_path / "Two.csv").read_text() == "study_id,label\ns2,\n"
    clash = spark.createDataFrame([("A/B", "One.csv"), ("C*", "One.csv")], names.schema)
    with pytest.raises(ValueError, match="One.csv"):
        write_csv_per_key(rows, "domain", clash, str(tmp_path))


def test_new_facts_drop_the_old_rollup(spark):
    old = facts(spark, [(1, "s1", "LAB", 5, 2, [("LAB", "HGB")]), (2, "s2", "LAB", 7, 3, [("LAB", "HGB")])])
    cat = Catalog(spark, {"facts": old, "code_rollup": coverage.code_rollup(old)})
    left = cat.replace(facts=old.where("study_id = 's2'"))
    assert left.code_rollup is None
    assert left.replace(studies=old.select("study_id")).code_rollup is None
    assert cat.replace(studies=old.select("study_id")).code_rollup is not None


def test_plain_cleaning_and_hot_studies_shuffle_little(spark, capsys):
    rows = spark.createDataFrame([(1, 1, ["NA", "é1"])], "file_id long, row_no long, cells array<string>")
    si.null_markers(rows).explain()
    assert "Exchange" not in capsys.readouterr().out
    many = facts(spark, [(k, "s1", "LAB", 5, 2, [("LAB", "HGB")]) for k in range(9)])
    cohort.code_in(many.select("study_id").distinct(), many, "LAB", ["HGB"]).explain()
    plan = capsys.readouterr().out
    assert "partial" in plan or "HashAggregate" in plan
