"""Exports written to files, and approximate statistics within bounds."""

import csv
import os
import tempfile

import duckdb
import pytest

from cohortscope.operators import coverage as cv
from cohortscope.plans import browse, exports
from cohortscope.sources.exports import read_csv, write_csv
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (exports.export_domain_variables, exports.EXPORT_DOMAIN_VARIABLES_SQL),
    (exports.export_domain_by_age, exports.EXPORT_DOMAIN_BY_AGE_SQL),
    (exports.cohort_export_all_domains, exports.COHORT_EXPORT_ALL_DOMAINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_export_rows_match_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)


def _read(path):
    with open(path, newline="") as f:
        return list(csv.reader(f))


def test_domain_export_file(spark):
    out = tempfile.mkdtemp(prefix="export-test-")
    found = exports.export_domain_variables(spark, data_dir("sf0.01"), out)
    assert os.listdir(out) == ["LaboratoryPanels.csv"]
    rows = _read(f"{out}/LaboratoryPanels.csv")
    assert rows[0] == ["study_id", "var_code", "var_label", "n_obs", "n_subj"]
    assert sorted([["" if v is None else str(v) for v in r] for r in found.collect()]) == sorted(rows[1:])
    assert [r[:2] for r in rows[1:]] == sorted(r[:2] for r in rows[1:]) and len(rows) > 2


def test_by_age_export_file(spark):
    out = tempfile.mkdtemp(prefix="export-test-")
    found = exports.export_domain_by_age(spark, data_dir("sf0.01"), out)
    assert os.listdir(out) == ["LaboratoryPanels_by_age.csv"]
    rows = _read(f"{out}/LaboratoryPanels_by_age.csv")
    assert rows[0] == ["study_id", "var_code", "var_label", "qual_code", "qual_label", "n_obs", "n_subj"]
    assert len(rows) - 1 == found.count()


def test_all_domain_exports(spark):
    out = tempfile.mkdtemp(prefix="export-test-")
    found = exports.cohort_export_all_domains(spark, data_dir("sf0.01"), out)
    files = os.listdir(out)
    assert len(files) == found.select("domain_code").distinct().count()
    assert sum(len(_read(f"{out}/{p}")) - 1 for p in files) == found.count()
    for p in files:
        assert _read(f"{out}/{p}")[0] == ["study_id", "var_code", "var_label", "n_obs", "n_subj"]


def test_export_reads_back_as_written(spark):
    """Made-up texts: an empty one, a null, quotes, a line break, spaces and a name with a plus."""
    out = tempfile.mkdtemp(prefix="export-test-")
    texts = [("a", ""), ("b", None), ("c", 'x,"y"'), ("d", "two\nlines"), ("e", " z ")]
    df = spark.createDataFrame(texts, "study_id string, label string").orderBy("study_id")
    path = write_csv(df, f"{out}/A+B.csv")
    back = read_csv(spark, [path], "study_id string, label string")
    assert [tuple(r) for r in back.orderBy("study_id").collect()] == texts
    assert back.select("_metadata.file_name").first()[0] == "A+B.csv"
    with pytest.raises(FileExistsError):
        write_csv(df, path)


def test_empty_cohort_export_has_header(spark):
    out = tempfile.mkdtemp(prefix="export-test-")
    df = spark.createDataFrame([], "study_id string, n_obs bigint")
    path = write_csv(df, os.path.join(out, "Empty.csv"))
    assert _read(path) == [["study_id", "n_obs"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_studies_per_variable_within_five_percent(spark, folder):
    est = {(r[0], r[1]): r[2] for r in browse.approx_studies_per_variable(spark, data_dir(folder)).collect()}
    con = duckdb.connect()
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        f"SELECT domain_code, code, count(DISTINCT study_id) FROM "
        f"(SELECT study_id, unnest(codes, recursive := true) FROM '{data_dir(folder)}/facts.parquet') GROUP BY 1, 2"
    ).fetchall())
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bound(spark, duck, folder):
    con = duck(folder)
    values = {}
    for d, n in con.execute(f"SELECT domain_code, n_obs FROM ({cv.VARIABLE_COUNTS_SQL})").fetchall():
        values.setdefault(d, []).append(n)
    got = {r["domain_code"]: r for r in browse.approx_cell_quantiles(spark, data_dir(folder)).collect()}
    assert got.keys() == values.keys()
    for d, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in zip((0.25, 0.5, 0.75, 0.9), ("p25", "p50", "p75", "p90")):
            v = got[d][name]
            lo_rank = sum(1 for x in vals if x < v) + 1
            hi_rank = sum(1 for x in vals if x <= v)
            lo_ok = q * n - 0.01 * n - 1
            hi_ok = q * n + 0.01 * n + 1
            assert hi_rank >= lo_ok and lo_rank <= hi_ok, (d, name, v)
