"""Whole loads: uploaded sheets and count files into a new catalogue
snapshot, by appending, by replacing the metadata, or from nothing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.functions.ordering import with_positions
from cohortscope.operators import count_ingest as ci
from cohortscope.operators import coverage as cv
from cohortscope.operators import rollups
from cohortscope.operators import study_ingest as si
from cohortscope.operators import upkeep as up
from cohortscope.operators.config import checked_update
from cohortscope.operators.dictionary import measurement_domains
from cohortscope.schema import TABLES
from cohortscope.session import scratch_dir
from cohortscope.sources import snapshots as sn
from cohortscope.sources.folders import staging


@dataclass(frozen=True)
class Incoming:
    """What all uploaded files bring, each row judged once.

    ``judged`` has every row of the loadable count files with the reason
    against it, ``accepted`` those without one, ``values`` the metadata of
    the study sheets, and ``studies`` every study that either mentions."""

    judged: DataFrame
    values: DataFrame
    studies: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.judged.where(F.col("reason").isNull())


@contextmanager
def incoming(cat: Catalog) -> Iterator[Incoming]:
    """Read the uploads of ``cat`` once, for all steps of a load inside the block."""
    with staging(cat.spark, "load") as keep:
        judged = keep(ci.judged_rows(cat.upload_files, cat.count_rows, cat.domain_defs), "judged")
        winners = keep(si.winning_rows(cat.upload_files, cat.sheet_rows), "winners")
        values = keep(si.typed_values(cat.upload_files, winners, cat.field_defs), "values")
        counted = judged.where(F.col("reason").isNull()).select("study_id")
        yield Incoming(judged, values, winners.select("study_id").unionByName(counted).distinct())


def numbered_facts(accepted: DataFrame, taken: int = 0) -> DataFrame:
    """Facts of accepted rows with ids above ``taken``, the same in every run:
    each file has a range of ids, in which a row's number gives its place."""
    files = accepted.groupBy("file_id").agg(F.max("row_no").alias("_rows"))
    room = (files.agg(F.max("_rows")).first()[0] or 0) + 1
    places = with_positions(files.select("file_id"), [F.col("file_id")], name="_file", kind="long")
    return ci.facts_of(accepted).join(places, "file_id").select(
        (F.lit(taken + 1) + F.col("_file") * room + F.col("row_no")).cast("long").alias("obs_id"),
        "study_id", "source_domain", "n_obs", "n_subj", "codes")


def seen_codes(accepted: DataFrame) -> DataFrame:
    """Dictionary entries of the variables and qualifier values in accepted rows."""
    return ci.seen_variables(accepted).unionByName(ci.seen_qualifiers(accepted), allowMissingColumns=True)


def write_audit(cat: Catalog, load: Incoming, out: str) -> None:
    """What a load left out, beside its snapshot: ``_manifest`` has the status
    of every count file, ``_unloaded`` the files that stay out as a whole with
    the reason, and ``_quarantine`` the rejected rows with theirs."""
    ci.file_status(cat.upload_files, cat.domain_defs).write.parquet(f"{out}/_manifest")
    up.unloaded_files(cat).write.parquet(f"{out}/_unloaded")
    load.judged.where(F.col("reason").isNotNull()).select("file_id", "row_no", "reason").write.parquet(
        f"{out}/_quarantine")


def append_load(cat: Catalog, store: str) -> Catalog:
    """Add every uploaded sheet and count file to the stored catalogue ``cat``
    and publish the result in ``store``.

    Nothing stored is changed, read again or copied: the snapshot holds the
    new rows only and builds on the old one. New fields get their settings
    from the sheets; stored settings stay. A stored rollup is merged with that
    of the new facts."""
    out = sn.next_snapshot(cat.spark, store)
    with incoming(cat) as load:
        taken = cat.facts.agg(F.coalesce(F.max("obs_id"), F.lit(0))).first()[0]
        fields = up.reloaded_fields(cat).join(cat.field_defs, "field_name", "left_anti")
        sn.extend_catalog(cat, out, added={
            "studies": load.studies.join(cat.studies, "study_id", "left_anti"),
            "study_values": load.values.join(cat.study_values, ["study_id", "field_name", "value"], "left_anti"),
            "facts": numbered_facts(load.accepted, taken),
            "variable_dict": seen_codes(load.accepted).join(cat.variable_dict, ["domain_code", "code"], "left_anti"),
            "field_defs": fields,
        }, rollup=None if cat.code_rollup is None else rollups.with_added(
            cat.code_rollup, ci.facts_of(load.accepted)))
        load.studies.write.parquet(f"{out}/_brought")
        write_audit(cat, load, out)
    return sn.publish(cat.spark, out)


def append_changes(before: Catalog, after: Catalog) -> DataFrame:
    """What an append changed for each study that the uploads bring, read from
    the tables it wrote: study_id, is_new, values_added, facts_added, n_obs."""
    def own(name: str) -> DataFrame:
        return before.spark.read.parquet(f"{after.root}/{name}")

    zero = F.lit(0).cast("long")
    brought = own("_brought")
    figures = (
        brought.select("study_id", zero.alias("values_added"), zero.alias("facts_added"), zero.alias("n_obs"))
        .unionByName(own("study_values.parquet").select("study_id", F.lit(1).alias("values_added"),
                                                        zero.alias("facts_added"), zero.alias("n_obs")))
        .unionByName(own("facts.parquet").select("study_id", zero.alias("values_added"),
                                                 F.lit(1).alias("facts_added"), zero.alias("n_obs")))
        .unionByName(after.facts.select("study_id", zero.alias("values_added"), zero.alias("facts_added"), "n_obs"))
        .groupBy("study_id").agg(*[F.sum(c).alias(c) for c in ("values_added", "facts_added", "n_obs")])
    )
    new = own("studies.parquet").select("study_id", F.lit(True).alias("is_new"))
    return figures.join(brought, "study_id", "left_semi").join(new, "study_id", "left").select(
        "study_id", F.coalesce("is_new", F.lit(False)).alias("is_new"), "values_added", "facts_added", "n_obs")


def append_uploads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add all uploads to the catalogue at ``root``; what changed for each study they bring.

    The new catalogue is published in ``store``, by default a new scratch
    folder, with the rejected rows and files beside it."""
    cat = Catalog.open(spark, root)
    return append_changes(cat, append_load(cat, store or scratch_dir(spark, "appended")))


def rebuild_load(cat: Catalog, store: str) -> Catalog:
    """Build the catalogue anew from the uploaded files and publish it in ``store``.

    Of what is stored only the configuration outlives it: domains, labels and
    orders of the fields that the sheets define, and facets whose target
    exists. Files are checked first: if there are some and none can be loaded,
    a ValueError leaves the store as it is. The old catalogue stays current
    until the new one is complete, and the same files always give the same
    catalogue."""
    spark = cat.spark
    if not cat.upload_files.isEmpty() and cat.upload_files.join(
            up.unloaded_files(cat), "file_id", "left_anti").isEmpty():
        raise ValueError("none of the uploaded files can be loaded")
    out = sn.next_snapshot(spark, store)
    with incoming(cat) as load:
        new = Catalog(spark, {
            "domain_defs": cat.domain_defs,
            "variable_dict": seen_codes(load.accepted),
            "field_defs": up.reloaded_fields(cat),
            "facet_defs": up.restored_facets(cat),
            "studies": load.studies,
            "study_values": load.values.select("study_id", "field_name", "value"),
            "facts": numbered_facts(load.accepted),
        })
        sn.write_catalog(new, out, sn.CATALOGUE_TABLES)
        write_audit(cat, load, out)
    return sn.publish(spark, out)


def study_contents(cat: Catalog) -> DataFrame:
    """What the catalogue holds for each study: study_id, n_values, n_facts, n_obs, n_variables."""
    values = cat.study_values.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_values"))
    facts = cat.facts.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_facts"), F.sum("n_obs").alias("n_obs"))
    variables = cat.code_rollup.join(measurement_domains(cat.domain_defs), "domain_code", "left_semi").groupBy(
        "study_id").agg(F.count(F.lit(1)).alias("n_variables"))
    return cat.studies.join(values, "study_id", "left").join(facts, "study_id", "left").join(
        variables, "study_id", "left").fillna(0).select("study_id", "n_values", "n_facts", "n_obs", "n_variables")


def rebuild_catalog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the catalogue from the uploads at ``root`` alone; what each study then holds.

    The new catalogue is published in ``store``, by default a new scratch
    folder, with the rejected rows and files beside it."""
    return study_contents(rebuild_load(Catalog.open(spark, root), store or scratch_dir(spark, "rebuilt")))


#: The configuration update of :func:`config_update`: an imaging domain, new
#: settings of three fields, and facets on the domain and on two fields.
UPDATE_DOMAINS = [("XRAY", "Imaging", False), ("LAB", "Lab Tests", False)]
UPDATE_FIELDS = [
    ("START_YEAR", "First Year", "str", 3, 2), ("CHILD_COUNT", "Children", "int", 4, -1),
    ("REPOSITORY_NAME", "Repository", "int", 5, 4), ("NOSUCH", "None", "str", 6, 5),
]
UPDATE_FACETS = [
    ("XRAY", "Imaging", None, "XRAY", "checkbox", "{}"), ("NOTES", "Notes", "NOTES", None, "checkbox", "{}"),
    ("COUNTRY", "Nation", "COUNTRY", None, "checkbox", "{}"),
]


def config_update(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add domains and facets and change field settings; what became of every setting.

    The new configuration is published in ``store``, by default a new scratch
    folder; a field whose stored values don't fit its new type stays as it is."""
    cat = Catalog.open(spark, root)
    store = store or scratch_dir(spark, "configured")
    new = checked_update(cat, spark.createDataFrame(UPDATE_DOMAINS, TABLES["domain_defs"]),
                         spark.createDataFrame(UPDATE_FIELDS, TABLES["field_defs"]),
                         spark.createDataFrame(UPDATE_FACETS, TABLES["facet_defs"]))
    out = sn.next_snapshot(spark, store)
    sn.extend_catalog(cat, out, replaced={
        "domain_defs": new.domain_defs, "field_defs": new.field_defs, "facet_defs": new.facet_defs})
    sn.publish(spark, out)
    return new.changes


def replace_studies(cat: Catalog) -> Catalog:
    """The catalogue after replacing all study metadata with a fresh load
    of the sheets: configured labels and orders kept, facets restored when
    their target survives. Studies whose metadata the new sheets no longer
    mention are deleted with their facts; studies known only from count
    files keep theirs."""
    sheet_ids = si.sheet_studies(cat.upload_files, cat.sheet_rows)
    had_metadata = cat.study_values.select("study_id").distinct()
    removed = had_metadata.join(sheet_ids, "study_id", "left_anti").join(cat.studies, "study_id", "left_semi")
    remaining = up.cascade_delete(cat, removed)
    studies = remaining.studies.unionByName(sheet_ids.join(remaining.studies, "study_id", "left_anti"))
    return remaining.replace(
        studies=studies,
        study_values=si.load_study_sheets(cat.upload_files, cat.sheet_rows, cat.field_defs).select(
            "study_id", "field_name", "value"
        ),
        field_defs=up.reloaded_fields(cat),
        facet_defs=up.restored_facets(cat),
    )


def run_replace_load(spark: SparkSession, root: str, out_root: str) -> Catalog:
    """Replace all study metadata with a fresh load of the sheets and write
    the new snapshot. Sheets are validated (rejected without a STUDYID
    column) before anything is replaced; the old snapshot stays intact."""
    return sn.write_catalog(replace_studies(Catalog.open(spark, root)), out_root)


def run_cascade_delete(spark: SparkSession, root: str, out_root: str) -> Catalog:
    """Delete the studies marked withdrawn with their facts and metadata and
    write the new snapshot; facets and dictionaries are copied unchanged."""
    cat = Catalog.open(spark, root)
    return sn.write_catalog(up.cascade_delete(cat, up.withdrawn_studies(cat.study_values)), out_root)


def with_rollup(cat: Catalog, store: str) -> Catalog:
    """The stored catalogue ``cat`` with a rollup of its facts, published in ``store``."""
    out = sn.next_snapshot(cat.spark, store)
    sn.extend_catalog(cat, out, rollup=cv.code_rollup(cat.facts))
    return sn.publish(cat.spark, out)


def delete_studies(cat: Catalog, gone: DataFrame, store: str) -> Catalog:
    """Delete studies (column study_id) with their facts and metadata; the rollup loses their rows."""
    out = sn.next_snapshot(cat.spark, store)
    left = up.cascade_delete(cat, gone)
    sn.extend_catalog(cat, out, left={t: left.table(t) for t in ("studies", "study_values", "facts")},
                      rollup=rollups.without_studies(cat.code_rollup, gone))
    return sn.publish(cat.spark, out)


def delete_facts(cat: Catalog, wrong: Column, store: str) -> Catalog:
    """Delete the facts for which ``wrong`` is true; only the studies that lose some are rolled up again."""
    out = sn.next_snapshot(cat.spark, store)
    left = cat.facts.where(~F.coalesce(wrong, F.lit(False)))
    touched = cat.facts.where(wrong).select("study_id")
    sn.extend_catalog(cat, out, left={"facts": left},
                      rollup=rollups.without_facts(cat.code_rollup, left, touched))
    return sn.publish(cat.spark, out)


#: More observations than a study can have for one variable; such a count is an entry error.
MOST_OBSERVATIONS = 1_000_000_000


def coverage_upkeep(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Largest measures per study and code after withdrawn studies went, all uploads were appended and entry errors removed.

    Each change is published in ``store`` (by default a new scratch folder)
    with its facts, its rollup and its per-study domain summary."""
    store = store or scratch_dir(spark, "upkeep")
    given = Catalog.open(spark, root)
    uploads = {t: given.table(t) for t in ("upload_files", "sheet_rows", "count_rows")}
    cat = with_rollup(given, store)
    cat = delete_studies(cat, up.withdrawn_studies(cat.study_values), store)
    cat = append_load(cat.replace(**uploads), store)
    cat = delete_facts(cat, F.col("n_obs") > MOST_OBSERVATIONS, store)
    return cat.code_rollup.where("domain_code is not null and code is not null").select(
        "study_id", "domain_code", "code", F.col("max_obs").alias("n_obs"), F.col("max_subj").alias("n_subj"))


# The same results stated as SQL, for DuckDB over the same tables --------------------------------

APPEND_UPLOADS_SQL = f"""
WITH v AS ({si.LOAD_STUDY_SHEETS_SQL}), c AS ({ci.LOAD_COUNT_FILES_SQL}), s AS ({si.STUDY_DEDUP_SQL}),
ids AS (SELECT study_id FROM s UNION SELECT study_id FROM c)
SELECT i.study_id, i.study_id NOT IN (SELECT study_id FROM studies) AS is_new,
       (SELECT count(*) FROM v WHERE v.study_id = i.study_id AND NOT EXISTS (
          SELECT 1 FROM study_values o WHERE o.study_id = v.study_id AND o.field_name = v.field_name
            AND o.value = v.value)) AS values_added,
       (SELECT count(*) FROM c WHERE c.study_id = i.study_id) AS facts_added,
       CAST(coalesce((SELECT sum(n_obs) FROM c WHERE c.study_id = i.study_id), 0)
          + coalesce((SELECT sum(n_obs) FROM facts f WHERE f.study_id = i.study_id), 0) AS BIGINT) AS n_obs
FROM ids i
"""

REBUILD_CATALOG_SQL = f"""
WITH v AS ({si.LOAD_STUDY_SHEETS_SQL}), c AS ({ci.LOAD_COUNT_FILES_SQL}), s AS ({si.STUDY_DEDUP_SQL}),
ids AS (SELECT study_id FROM s UNION SELECT study_id FROM c),
cc AS (SELECT DISTINCT study_id, domain_code, code FROM (SELECT study_id, unnest(codes, recursive := true) FROM c)
       WHERE domain_code IN (SELECT domain_code FROM domain_defs WHERE NOT is_qualifier))
SELECT i.study_id, (SELECT count(*) FROM v WHERE v.study_id = i.study_id) AS n_values,
       (SELECT count(*) FROM c WHERE c.study_id = i.study_id) AS n_facts,
       CAST(coalesce((SELECT sum(n_obs) FROM c WHERE c.study_id = i.study_id), 0) AS BIGINT) AS n_obs,
       (SELECT count(*) FROM cc WHERE cc.study_id = i.study_id) AS n_variables
FROM ids i
"""

COVERAGE_UPKEEP_SQL = f"""
WITH c AS ({ci.LOAD_COUNT_FILES_SQL}),
gone AS (SELECT study_id FROM study_values WHERE field_name = 'DATA_STATUS' AND value = 'Withdrawn'),
f AS (
  SELECT study_id, n_obs, n_subj, codes FROM facts WHERE study_id NOT IN (SELECT study_id FROM gone)
  UNION ALL SELECT study_id, n_obs, n_subj, codes FROM c
),
e AS (SELECT study_id, n_obs, n_subj, unnest(codes, recursive := true) FROM f WHERE n_obs <= 1000000000)
SELECT study_id, domain_code, code, max(n_obs) AS n_obs, max(n_subj) AS n_subj FROM e
WHERE domain_code IS NOT NULL AND code IS NOT NULL GROUP BY 1, 2, 3
"""

CONFIG_UPDATE_SQL = """
WITH d(domain_code, label) AS (VALUES ('XRAY', 'Imaging'), ('LAB', 'Lab Tests')),
f(field_name, label, field_type, big_order, lil_order) AS (VALUES
  ('START_YEAR', 'First Year', 'str', 3, 2), ('CHILD_COUNT', 'Children', 'int', 4, -1),
  ('REPOSITORY_NAME', 'Repository', 'int', 5, 4), ('NOSUCH', 'None', 'str', 6, 5)),
a(name, label) AS (VALUES ('XRAY', 'Imaging'), ('NOTES', 'Notes'), ('COUNTRY', 'Nation')),
unfit AS (
  SELECT DISTINCT v.field_name FROM study_values v JOIN f ON f.field_name = v.field_name AND f.field_type = 'int'
  WHERE NOT regexp_full_match(v.value, '[+-]?([0-9]+(\\.0*)?|\\.0+)') OR v.value LIKE '%.'
),
s AS (
  SELECT o.field_name, f.field_name IS NOT NULL AS named, u.field_name IS NOT NULL AS refused,
         o.label, o.field_type, o.big_order, o.lil_order, f.label AS l2, f.field_type AS t2, f.big_order AS b2, f.lil_order AS o2
  FROM field_defs o LEFT JOIN f ON f.field_name = o.field_name LEFT JOIN unfit u ON u.field_name = o.field_name
)
SELECT 'domain' AS kind, domain_code AS name, label, NULL AS field_type, NULL AS big_order, NULL AS lil_order,
       'kept' AS change FROM domain_defs
UNION ALL SELECT 'domain', domain_code, label, NULL, NULL, NULL, 'added' FROM d
  WHERE domain_code NOT IN (SELECT domain_code FROM domain_defs)
UNION ALL SELECT 'facet', name, label, NULL, NULL, NULL, 'kept' FROM facet_defs
UNION ALL SELECT 'facet', name, label, NULL, NULL, NULL, 'added' FROM a WHERE name NOT IN (SELECT name FROM facet_defs)
UNION ALL SELECT 'field', field_name,
       CASE WHEN named AND NOT refused THEN l2 ELSE label END, CASE WHEN named AND NOT refused THEN t2 ELSE field_type END,
       CASE WHEN named AND NOT refused THEN b2 ELSE big_order END, CASE WHEN named AND NOT refused THEN o2 ELSE lil_order END,
       CASE WHEN refused THEN 'refused' WHEN named THEN 'updated' ELSE 'kept' END FROM s
"""
