"""Coverage exports for a selected cohort: per domain, by age band, and all
domains at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import cohort as co
from cohortscope.operators import coverage as cv
from cohortscope.plans.browse import EXAMPLE_SELECTION, variable_coverage
from cohortscope.session import scratch_dir
from cohortscope.sources import exports as ex

EXPORT_DOMAIN = "LAB"


def domain_variables(cat: Catalog, cohort_ids: DataFrame, domain: str) -> DataFrame:
    """Per-study variable coverage of one domain for a cohort."""
    vc = variable_coverage(cat, cohort_ids, cat.domain_defs.where(F.col("domain_code") == domain))
    return vc.select("study_id", "var_code", "var_label", "n_obs", "n_subj")


def domain_by_age(cat: Catalog, cohort_ids: DataFrame, domain: str) -> DataFrame:
    """Per-study coverage of one domain by variable and age band."""
    facts = co.restrict(cat.facts, cohort_ids, cat.studies)
    vq = cv.variable_by_qualifier(facts, cat.domain_defs.where(
        (F.col("domain_code") == domain) | F.col("is_qualifier")), cat.variable_dict)
    return vq.where(F.col("domain_code") == domain).select(
        "study_id", "var_code", "var_label", "qual_code", "qual_label", "n_obs", "n_subj"
    )


def all_domains(cat: Catalog, cohort_ids: DataFrame) -> DataFrame:
    return variable_coverage(cat, cohort_ids).select(
        "domain_code", "study_id", "var_code", "var_label", "n_obs", "n_subj"
    )


def _file_name(cat: Catalog, domain: str, suffix: str = "") -> str:
    """Name of a domain's export; a domain without settings gives its code."""
    found = ex.domain_file_names(cat.domain_defs.where(F.col("domain_code") == domain), suffix).first()
    return found["file_name"] if found else ex.export_name(domain, suffix)


def write_domain_variables(cat: Catalog, cohort_ids: DataFrame, domain: str, folder: str) -> str:
    """Write a cohort's export of ``domain`` as ``<Label>.csv`` in ``folder``."""
    rows = domain_variables(cat, cohort_ids, domain).orderBy("study_id", "var_code")
    return ex.write_csv(rows, f"{folder.rstrip('/')}/{_file_name(cat, domain)}")


def write_domain_by_age(cat: Catalog, cohort_ids: DataFrame, domain: str, folder: str) -> str:
    """Write a cohort's by-age export of ``domain`` as ``<Label>_by_age.csv`` in ``folder``."""
    rows = domain_by_age(cat, cohort_ids, domain).orderBy("study_id", "var_code", "qual_code")
    return ex.write_csv(rows, f"{folder.rstrip('/')}/{_file_name(cat, domain, '_by_age')}")


def write_all_domains(cat: Catalog, cohort_ids: DataFrame, folder: str) -> dict[str, str]:
    """Write one export per measurement domain with rows for the cohort; the path for each domain code."""
    return ex.write_csv_per_key(all_domains(cat, cohort_ids), "domain_code", ex.domain_file_names(cat.domain_defs),
                                folder, ["study_id", "var_code"])


VARIABLE_COLUMNS = "study_id string, var_code string, var_label string, n_obs bigint, n_subj bigint"
AGE_COLUMNS = ("study_id string, var_code string, var_label string, qual_code string, qual_label string, "
               "n_obs bigint, n_subj bigint")


def export_domain_variables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export the LAB coverage of the example cohort to a CSV file in ``folder`` (by default a scratch folder); its rows."""
    cat = Catalog.open(spark, root)
    path = write_domain_variables(cat, co.cohort(cat, EXAMPLE_SELECTION), EXPORT_DOMAIN, folder or scratch_dir(spark, "export"))
    return ex.read_csv(spark, [path], VARIABLE_COLUMNS)


def export_domain_by_age(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export the LAB coverage by age band of the example cohort to a CSV file in ``folder`` (by default a scratch folder); its rows."""
    cat = Catalog.open(spark, root)
    path = write_domain_by_age(cat, co.cohort(cat, EXAMPLE_SELECTION), EXPORT_DOMAIN, folder or scratch_dir(spark, "export"))
    return ex.read_csv(spark, [path], AGE_COLUMNS)


def cohort_export_all_domains(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export every domain's coverage of the example cohort, a CSV file each, to ``folder`` (by default a scratch folder); all rows."""
    cat = Catalog.open(spark, root)
    written = write_all_domains(cat, co.cohort(cat, EXAMPLE_SELECTION), folder or scratch_dir(spark, "export"))
    if not written:
        return spark.createDataFrame([], f"domain_code string, {VARIABLE_COLUMNS}")
    names = spark.createDataFrame([(d, p.rsplit("/", 1)[1]) for d, p in written.items()], "domain_code string, _name string")
    rows = ex.read_csv(spark, list(written.values()), VARIABLE_COLUMNS)
    named = rows.select("*", F.col("_metadata.file_name").alias("_name"))
    return named.join(F.broadcast(names), "_name").select("domain_code", *rows.columns)


def _cohort_sql() -> str:
    return co.FILTER_COHORT_SQL


EXPORT_DOMAIN_VARIABLES_SQL = f"""
WITH c AS ({_cohort_sql()}), vc AS ({cv.VARIABLE_COUNTS_SQL})
SELECT study_id, var_code, var_label, n_obs, n_subj FROM vc
WHERE domain_code = 'LAB' AND study_id IN (SELECT study_id FROM c)
"""

EXPORT_DOMAIN_BY_AGE_SQL = f"""
WITH c AS ({_cohort_sql()}), q AS ({cv.VARIABLE_BY_QUALIFIER_SQL})
SELECT study_id, var_code, var_label, qual_code, qual_label, n_obs, n_subj FROM q
WHERE domain_code = 'LAB' AND study_id IN (SELECT study_id FROM c)
"""

COHORT_EXPORT_ALL_DOMAINS_SQL = f"""
WITH c AS ({_cohort_sql()}), vc AS ({cv.VARIABLE_COUNTS_SQL})
SELECT domain_code, study_id, var_code, var_label, n_obs, n_subj FROM vc
WHERE study_id IN (SELECT study_id FROM c)
"""
