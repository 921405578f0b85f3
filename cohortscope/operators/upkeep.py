"""Catalogue upkeep: registering studies, appending and reloading metadata,
restoring facets, cascading deletes, load reports and integrity audits.

Every operator returns new DataFrames; writing them as a new snapshot is
left to :mod:`cohortscope.sources.snapshots`, so a failed step never leaves
a half-replaced table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators import count_ingest as ci
from cohortscope.operators import study_ingest as si
from cohortscope.session import ensure_checkpoint_dir
from cohortscope.sources.uploads import STUDY_KEY, clean_names


def register_studies(cat: Catalog) -> DataFrame:
    """Studies that uploaded sheets or accepted count rows mention but the
    catalogue lacks; source is 'sheet' when a sheet has a winning row."""
    sheet = si.sheet_studies(cat.upload_files, cat.sheet_rows).select("study_id", F.lit(0).alias("_src"))
    counts = (
        ci.load_count_files(cat.upload_files, cat.count_rows, cat.domain_defs)
        .select("study_id", F.lit(1).alias("_src"))
    )
    cands = sheet.unionByName(counts).groupBy("study_id").agg(F.min("_src").alias("_src"))
    return cands.join(cat.studies, "study_id", "left_anti").select(
        "study_id", F.when(F.col("_src") == 0, F.lit("sheet")).otherwise(F.lit("counts")).alias("source")
    )


def append_study_sheets(cat: Catalog) -> DataFrame:
    """Stored metadata plus every sheet's loaded metadata, one row per
    (study, field, value); a loaded row's position wins over a stored one."""
    stored = cat.study_values.select("study_id", "field_name", "value", F.lit(0).alias("pos"), F.lit(1).alias("_src"))
    loaded = si.load_study_sheets(cat.upload_files, cat.sheet_rows, cat.field_defs).select(
        "study_id", "field_name", "value", "pos", F.lit(0).alias("_src")
    )
    return stored.unionByName(loaded).groupBy("study_id", "field_name", "value").agg(
        F.min_by("pos", "_src").cast("int").alias("pos")
    )


def reload_preview(cat: Catalog) -> DataFrame:
    """What replacing the stored metadata with a fresh load of the sheets
    would change: per study and field with different value sets, whether the
    field is 'added', 'removed' or 'changed', and the values lost and gained.

    Values compare as text, as sets. Columns: study_id, field_name, change,
    lost, gained (sorted arrays)."""
    fresh = si.load_study_sheets(cat.upload_files, cat.sheet_rows, cat.field_defs)
    absent = F.lit(None).cast("string")
    both = cat.study_values.select("study_id", "field_name", F.col("value").alias("_old"), absent.alias("_new")).unionByName(
        fresh.select("study_id", "field_name", absent.alias("_old"), F.col("value").alias("_new")))
    sets = both.groupBy("study_id", "field_name").agg(
        F.collect_set("_old").alias("_old"), F.collect_set("_new").alias("_new"))
    return sets.select(
        "study_id", "field_name",
        F.when(F.size("_old") == 0, F.lit("added")).when(F.size("_new") == 0, F.lit("removed"))
        .otherwise(F.lit("changed")).alias("change"),
        F.sort_array(F.array_except("_old", "_new")).alias("lost"),
        F.sort_array(F.array_except("_new", "_old")).alias("gained"),
    ).where((F.size("lost") > 0) | (F.size("gained") > 0))


def repeated_facts(facts: DataFrame) -> DataFrame:
    """Facts stored more than once, for instance by loading a file twice: per
    group of equal facts its smallest obs_id, study, source domain, size, and
    what the surplus ones add to summed measures.

    The sorted, distinct codes are part of the key, so the order of codes and
    a code given twice make no difference. Nearly all facts are single: hashes,
    which take little memory, rule most of them out before facts are compared.
    Counting in each task first keeps a fact repeated a million times from
    meeting in one."""
    same = ["study_id", "source_domain", "n_obs", "n_subj", "_codes"]
    hashed = facts.withColumn("_codes", F.sort_array(F.array_distinct("codes"))).select(
        "obs_id", *same, F.xxhash64(*same).alias("_hash"))
    several = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    groups = hashed.join(several, "_hash", "left_semi").groupBy(*same).agg(
        F.min("obs_id").alias("first_obs_id"), F.count(F.lit(1)).alias("n_facts")).where(F.col("n_facts") > 1)
    extra = F.col("n_facts") - 1
    return groups.select("first_obs_id", "study_id", "source_domain", "n_facts",
                         (F.col("n_obs") * extra).alias("surplus_obs"), (F.col("n_subj") * extra).alias("surplus_subj"))


def without_repeats(facts: DataFrame) -> DataFrame:
    """The facts with only the smallest obs_id of each group of equal ones."""
    first = facts.groupBy("study_id", "source_domain", "n_obs", "n_subj",
                          F.sort_array(F.array_distinct("codes")).alias("_codes")).agg(F.min("obs_id").alias("obs_id"))
    return facts.join(first.select("obs_id"), "obs_id", "left_semi").select(*facts.columns)


def reloaded_fields(cat: Catalog) -> DataFrame:
    """Field settings after replacing all metadata with a fresh load: the
    fields loadable sheets define, keeping configured labels and orders."""
    catalog = si.field_catalog(cat.upload_files, cat.field_defs, loadable_only=True)
    return catalog.where(F.col("in_sheets")).select("field_name", "label", "field_type", "big_order", "lil_order")


def facet_carry_over(cat: Catalog, fields: DataFrame | None = None) -> DataFrame:
    """Whether each configured facet survives a metadata reload: its domain
    must be configured and its field among ``fields`` (column field_name; by
    default those that some sheet header defines)."""
    if fields is None:
        fields = si.field_catalog(cat.upload_files, cat.field_defs).where(F.col("in_sheets"))
    fields = fields.select("field_name", F.lit(True).alias("_field_ok")).distinct()
    domains = cat.domain_defs.select("domain_code", F.lit(True).alias("_dom_ok")).distinct()
    f = cat.facet_defs.join(domains, "domain_code", "left").join(fields, "field_name", "left")
    dom_bad = F.col("domain_code").isNotNull() & F.col("_dom_ok").isNull()
    field_bad = F.col("field_name").isNotNull() & F.col("_field_ok").isNull()
    neither = F.col("domain_code").isNull() & F.col("field_name").isNull()
    kept = ~dom_bad & ~field_bad & ~neither
    return f.select(
        "name", kept.alias("kept"),
        F.when(kept, F.lit(None).cast("string")).when(dom_bad, F.lit("no_domain")).otherwise(F.lit("no_field"))
        .alias("reason"),
    )


def restored_facets(cat: Catalog) -> DataFrame:
    """The facet table to write back after a reload: the facets whose domain
    is configured and whose field the reloaded catalogue has."""
    kept = facet_carry_over(cat, reloaded_fields(cat)).where(F.col("kept")).select("name")
    return cat.facet_defs.join(kept, "name", "left_semi")


def withdrawn_studies(study_values: DataFrame, status_field: str = "DATA_STATUS",
                      status: str = "Withdrawn") -> DataFrame:
    return study_values.where((F.col("field_name") == status_field) & (F.col("value") == status)).select(
        "study_id"
    ).distinct()


def cascade_delete(cat: Catalog, doomed: DataFrame) -> Catalog:
    """The catalogue without the given studies, their facts and metadata;
    facets and dictionaries are unchanged."""
    def keep(df: DataFrame) -> DataFrame:
        return df.join(doomed, "study_id", "left_anti").select(*df.columns)

    return cat.replace(studies=keep(cat.studies), study_values=keep(cat.study_values), facts=keep(cat.facts))


def delete_fields(cat: Catalog, fields: DataFrame) -> Catalog:
    """The catalogue without the given metadata fields (column field_name):
    their settings, stored values and the facets targeting them go."""
    names = fields.select("field_name").distinct()
    return cat.replace(
        field_defs=cat.field_defs.join(names, "field_name", "left_anti").select(*cat.field_defs.columns),
        study_values=cat.study_values.join(names, "field_name", "left_anti").select(*cat.study_values.columns),
        facet_defs=cat.facet_defs.join(names, "field_name", "left_anti").select(*cat.facet_defs.columns),
    )


def _count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def load_report(cat: Catalog) -> DataFrame:
    """Rows each catalogue table gains from a combined append load of all
    uploaded sheets and count files.

    The count rows are judged once: their distinct studies and codes, with
    the number of rows of each, answer for all tables."""
    ensure_checkpoint_dir(cat.spark)
    accepted = ci.accepted_rows(cat.upload_files, cat.count_rows, cat.domain_defs)
    seen = ci.seen_keys(accepted).checkpoint(eager=True)
    counted = seen.where(F.col("domain_code").isNull())
    known = si.sheet_studies(cat.upload_files, cat.sheet_rows).unionByName(
        counted.select(F.col("code").alias("study_id"))).distinct()
    new_studies = known.join(cat.studies, "study_id", "left_anti")
    new_codes = seen.where(F.col("domain_code").isNotNull()).join(
        cat.variable_dict, ["domain_code", "code"], "left_anti")
    n_facts = counted.select(F.coalesce(F.sum("n_rows"), F.lit(0))).scalar()
    rows = [
        ("studies", _count(cat.studies), _count(cat.studies) + _count(new_studies)),
        ("study_values", _count(cat.study_values), _count(append_study_sheets(cat))),
        ("facts", _count(cat.facts), _count(cat.facts) + n_facts),
        ("variable_dict", _count(cat.variable_dict), _count(cat.variable_dict) + _count(new_codes)),
    ]
    spark = cat.spark
    out = None
    for name, before, after in rows:
        one = spark.range(1).select(
            F.lit(name).alias("table_name"), before.cast("long").alias("before"), after.cast("long").alias("after")
        )
        out = one if out is None else out.unionByName(one)
    return out.withColumn("added", F.col("after") - F.col("before"))


def unloaded_files(cat: Catalog) -> DataFrame:
    """Uploaded files that a load leaves out as a whole, with the first
    reason that applies, the name it is about and the number of their rows.

    Sheets lack the study key ('no_key'). Count files have a 'bad_name' or an
    'unknown_domain', lack a column ('missing_column'), or have several
    columns for one qualifier ('qualifier_clash')."""
    names = clean_names("header")
    sheets = cat.upload_files.where(
        (F.col("kind") == "studies") & ~F.coalesce(F.array_contains(names, STUDY_KEY), F.lit(False))
    ).select("file_id", "file_name", "kind", F.lit("no_key").alias("reason"), F.lit(STUDY_KEY).alias("item"))
    counts = ci.file_status(cat.upload_files, cat.domain_defs).where("status <> 'ok'").select(
        "file_id", "file_name", F.lit("counts").alias("kind"), F.col("status").alias("reason"), "item")
    rows = cat.sheet_rows.select("file_id", F.lit("studies").alias("kind")).unionByName(
        cat.count_rows.select("file_id", F.lit("counts").alias("kind"))
    ).groupBy("file_id", "kind").agg(F.count(F.lit(1)).alias("n_rows"))
    return sheets.unionByName(counts).join(rows, ["file_id", "kind"], "left").select(
        "file_id", "file_name", "kind", "reason", "item", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def integrity_check(cat: Catalog) -> DataFrame:
    """One row per violation: duplicate keys, keys not in upper case, orphan
    facts and values, codes missing from the dictionary, and facets whose
    target is missing or ambiguous. Columns: check, table, item."""
    def dup(df: DataFrame, table: str, *keys: str) -> DataFrame:
        item = F.concat_ws("|", *[F.col(k) for k in keys])
        return df.groupBy(*keys).count().where(F.col("count") > 1).select(
            F.lit("duplicate_key").alias("check"), F.lit(table).alias("table"), item.alias("item")
        )

    def not_upper(df: DataFrame, table: str, col: str) -> DataFrame:
        return df.where(F.col(col) != F.upper(col)).select(
            F.lit("not_upper").alias("check"), F.lit(table).alias("table"), F.col(col).alias("item")
        ).distinct()

    def orphans(df: DataFrame, check: str, table: str) -> DataFrame:
        return df.select("study_id").distinct().join(cat.studies, "study_id", "left_anti").select(
            F.lit(check).alias("check"), F.lit(table).alias("table"), F.col("study_id").alias("item")
        )

    dictionary = cat.variable_dict.select("domain_code", "code").distinct()
    unknown = cat.facts.select(F.inline("codes")).distinct().join(
        dictionary, ["domain_code", "code"], "left_anti"
    ).select(
        F.lit("unknown_code").alias("check"), F.lit("facts").alias("table"),
        F.concat_ws("|", "domain_code", "code").alias("item"),
    )
    fields = cat.field_defs.select("field_name", F.lit(True).alias("_f")).distinct()
    domains = cat.domain_defs.select("domain_code", F.lit(True).alias("_d")).distinct()
    fj = cat.facet_defs.join(fields, "field_name", "left").join(domains, "domain_code", "left")
    both_or_neither = F.col("field_name").isNull() == F.col("domain_code").isNull()
    missing = (F.col("field_name").isNotNull() & F.col("_f").isNull()) | (
        F.col("domain_code").isNotNull() & F.col("_d").isNull()
    )
    facets = fj.where(both_or_neither | missing).select(
        F.lit("facet_target").alias("check"), F.lit("facet_defs").alias("table"), F.col("name").alias("item")
    ).distinct()
    parts = [
        dup(cat.studies, "studies", "study_id"),
        dup(cat.variable_dict, "variable_dict", "domain_code", "code"),
        dup(cat.field_defs, "field_defs", "field_name"),
        dup(cat.domain_defs, "domain_defs", "domain_code"),
        dup(cat.facet_defs, "facet_defs", "name"),
        not_upper(cat.domain_defs, "domain_defs", "domain_code"),
        not_upper(cat.variable_dict, "variable_dict", "domain_code"),
        not_upper(cat.field_defs, "field_defs", "field_name"),
        not_upper(cat.study_values, "study_values", "field_name"),
        not_upper(cat.facet_defs.where(F.col("domain_code").isNotNull()), "facet_defs", "domain_code"),
        not_upper(cat.facet_defs.where(F.col("field_name").isNotNull()), "facet_defs", "field_name"),
        orphans(cat.facts, "orphan_fact", "facts"),
        orphans(cat.study_values, "orphan_value", "study_values"),
        unknown,
        facets,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# The same results stated as SQL, for DuckDB over the same tables --------------------------------

REGISTER_STUDIES_SQL = f"""
WITH s AS ({si.STUDY_DEDUP_SQL}), c AS ({ci.LOAD_COUNT_FILES_SQL}),
cand AS (SELECT study_id, 0 AS src FROM s UNION ALL SELECT study_id, 1 FROM c)
SELECT study_id, CASE WHEN min(src) = 0 THEN 'sheet' ELSE 'counts' END AS source
FROM cand WHERE study_id NOT IN (SELECT study_id FROM studies) GROUP BY study_id
"""

APPEND_STUDY_SHEETS_SQL = f"""
WITH l AS ({si.LOAD_STUDY_SHEETS_SQL}),
u AS (SELECT study_id, field_name, value, 0 AS pos, 1 AS src FROM study_values
      UNION ALL SELECT study_id, field_name, value, pos, 0 FROM l)
SELECT study_id, field_name, value, CAST(arg_min(pos, src) AS INTEGER) AS pos FROM u GROUP BY 1, 2, 3
"""

RELOAD_STUDIES_KEEP_FIELDS_SQL = f"""
WITH {si.SHEET_FILES_CTE},
hf AS (
  SELECT f.file_id, f.landed_at, {si.sql_field_name('n')} AS field_name, {si.sql_header_type('n')} AS header_type
  FROM (SELECT file_id, landed_at, unnest(names) AS n FROM kf WHERE key_pos > 0) f WHERE n <> 'STUDYID'
),
d AS (
  SELECT field_name, arg_max(header_type, (landed_at, file_id)) FILTER (WHERE header_type IS NOT NULL) AS header_type
  FROM hf GROUP BY 1
)
SELECT d.field_name,
       coalesce(fd.label, trim(array_to_string(list_transform(string_split(replace(d.field_name, '_', ' '), ''),
         lambda ch, i: CASE WHEN regexp_full_match(ch, '[A-Za-z]')
              AND (i = 1 OR NOT regexp_full_match(string_split(replace(d.field_name, '_', ' '), '')[i - 1], '[A-Za-z]'))
              THEN upper(ch) ELSE lower(ch) END), ''))) AS label,
       coalesce(d.header_type, fd.field_type, 'str') AS field_type,
       coalesce(fd.big_order, -1) AS big_order, coalesce(fd.lil_order, -1) AS lil_order
FROM d LEFT JOIN field_defs fd ON fd.field_name = d.field_name
"""

FACET_CARRY_OVER_SQL = f"""
WITH fc AS ({si.FIELD_CATALOG_SQL}),
f AS (
  SELECT name,
         domain_code IS NOT NULL AND domain_code NOT IN (SELECT domain_code FROM domain_defs) AS dom_bad,
         field_name IS NOT NULL AND field_name NOT IN (SELECT field_name FROM fc WHERE in_sheets) AS field_bad,
         domain_code IS NULL AND field_name IS NULL AS neither
  FROM facet_defs
)
SELECT name, NOT (dom_bad OR field_bad OR neither) AS kept,
       CASE WHEN NOT (dom_bad OR field_bad OR neither) THEN NULL WHEN dom_bad THEN 'no_domain' ELSE 'no_field' END
         AS reason
FROM f
"""

CASCADE_DELETE_SQL = """
SELECT * FROM facts WHERE study_id NOT IN (
  SELECT study_id FROM study_values WHERE field_name = 'DATA_STATUS' AND value = 'Withdrawn')
"""

LOAD_REPORT_SQL = f"""
WITH r AS ({REGISTER_STUDIES_SQL}), a AS ({APPEND_STUDY_SHEETS_SQL}), c AS ({ci.LOAD_COUNT_FILES_SQL}),
v AS ({ci.VARIABLE_DICTIONARY_SQL}), q AS ({ci.QUALIFIER_DICTIONARY_SQL}),
t(table_name, before, after) AS (
  SELECT 'studies', (SELECT count(*) FROM studies), (SELECT count(*) FROM studies) + (SELECT count(*) FROM r)
  UNION ALL SELECT 'study_values', (SELECT count(*) FROM study_values), (SELECT count(*) FROM a)
  UNION ALL SELECT 'facts', (SELECT count(*) FROM facts), (SELECT count(*) FROM facts) + (SELECT count(*) FROM c)
  UNION ALL SELECT 'variable_dict', (SELECT count(*) FROM variable_dict),
    (SELECT count(*) FROM variable_dict) + (SELECT count(*) FROM v WHERE is_new)
      + (SELECT count(*) FROM q WHERE is_new)
)
SELECT table_name, CAST(before AS BIGINT) AS before, CAST(after AS BIGINT) AS after,
       CAST(after - before AS BIGINT) AS added FROM t
"""

INTEGRITY_CHECK_SQL = """
WITH fc AS (SELECT unnest(codes, recursive := true) FROM facts)
SELECT DISTINCT * FROM (
  SELECT 'duplicate_key' AS "check", 'studies' AS "table", study_id AS item FROM studies
    GROUP BY study_id HAVING count(*) > 1
  UNION ALL SELECT 'duplicate_key', 'variable_dict', domain_code || '|' || code FROM variable_dict
    GROUP BY domain_code, code HAVING count(*) > 1
  UNION ALL SELECT 'duplicate_key', 'field_defs', field_name FROM field_defs GROUP BY field_name HAVING count(*) > 1
  UNION ALL SELECT 'duplicate_key', 'domain_defs', domain_code FROM domain_defs GROUP BY domain_code HAVING count(*) > 1
  UNION ALL SELECT 'duplicate_key', 'facet_defs', name FROM facet_defs GROUP BY name HAVING count(*) > 1
  UNION ALL SELECT 'not_upper', 'domain_defs', domain_code FROM domain_defs WHERE domain_code <> upper(domain_code)
  UNION ALL SELECT 'not_upper', 'variable_dict', domain_code FROM variable_dict
    WHERE domain_code <> upper(domain_code)
  UNION ALL SELECT 'not_upper', 'field_defs', field_name FROM field_defs WHERE field_name <> upper(field_name)
  UNION ALL SELECT 'not_upper', 'study_values', field_name FROM study_values WHERE field_name <> upper(field_name)
  UNION ALL SELECT 'not_upper', 'facet_defs', domain_code FROM facet_defs WHERE domain_code <> upper(domain_code)
  UNION ALL SELECT 'not_upper', 'facet_defs', field_name FROM facet_defs WHERE field_name <> upper(field_name)
  UNION ALL SELECT 'orphan_fact', 'facts', study_id FROM facts WHERE study_id NOT IN (SELECT study_id FROM studies)
  UNION ALL SELECT 'orphan_value', 'study_values', study_id FROM study_values
    WHERE study_id NOT IN (SELECT study_id FROM studies)
  UNION ALL SELECT 'unknown_code', 'facts', domain_code || '|' || code FROM fc
    WHERE NOT EXISTS (SELECT 1 FROM variable_dict v WHERE v.domain_code = fc.domain_code AND v.code = fc.code)
  UNION ALL SELECT 'facet_target', 'facet_defs', name FROM facet_defs
    WHERE (field_name IS NULL) = (domain_code IS NULL)
       OR (field_name IS NOT NULL AND field_name NOT IN (SELECT field_name FROM field_defs))
       OR (domain_code IS NOT NULL AND domain_code NOT IN (SELECT domain_code FROM domain_defs))
)
"""

UNLOADED_FILES_SQL = f"""
WITH {ci.COUNT_FILES_CTE},
sheets AS (
  SELECT file_id, list_transform(header, lambda x: regexp_replace(x, '[^\\x00-\\x7F]', '', 'g')) AS names
  FROM upload_files WHERE kind = 'studies'
),
clashes AS (SELECT file_id, min(qualifier) AS clash FROM profile WHERE clash GROUP BY file_id),
counts AS (
  SELECT r.file_id, r.status, r.domain_code, c.clash,
         CASE WHEN NOT list_contains(names, 'STUDYID') THEN 'STUDYID'
              WHEN NOT list_contains(names, 'COUNT_SUBJ') THEN 'COUNT_SUBJ'
              WHEN NOT list_contains(names, 'COUNT_OBS') THEN 'COUNT_OBS' END AS missing
  FROM routing r JOIN cf USING (file_id) LEFT JOIN clashes c USING (file_id)
),
left_out AS (
  SELECT file_id, 'no_key' AS reason, 'STUDYID' AS item FROM sheets WHERE NOT list_contains(names, 'STUDYID')
  UNION ALL SELECT file_id, status, domain_code FROM counts WHERE status <> 'ok'
  UNION ALL SELECT file_id, 'missing_column', missing FROM counts WHERE status = 'ok' AND missing IS NOT NULL
  UNION ALL SELECT file_id, 'qualifier_clash', clash FROM counts
  WHERE status = 'ok' AND missing IS NULL AND clash IS NOT NULL
)
SELECT l.file_id, u.file_name, u.kind, l.reason, l.item,
       CASE WHEN u.kind = 'studies' THEN (SELECT count(*) FROM sheet_rows s WHERE s.file_id = l.file_id)
            ELSE (SELECT count(*) FROM count_rows c WHERE c.file_id = l.file_id) END AS n_rows
FROM left_out l JOIN upload_files u USING (file_id)
"""

RELOAD_PREVIEW_SQL = f"""
WITH fresh AS ({si.LOAD_STUDY_SHEETS_SQL}),
v AS (
  SELECT coalesce(o.study_id, n.study_id) AS study_id, coalesce(o.field_name, n.field_name) AS field_name,
         coalesce(o.value, n.value) AS value, o.value IS NOT NULL AS was, n.value IS NOT NULL AS becomes
  FROM (SELECT DISTINCT * FROM study_values) o FULL JOIN fresh n
    ON n.study_id = o.study_id AND n.field_name = o.field_name AND n.value = o.value
)
SELECT study_id, field_name,
       CASE WHEN NOT bool_or(was) THEN 'added' WHEN NOT bool_or(becomes) THEN 'removed' ELSE 'changed' END AS change,
       coalesce(list(value ORDER BY value) FILTER (WHERE NOT becomes), []) AS lost,
       coalesce(list(value ORDER BY value) FILTER (WHERE NOT was), []) AS gained
FROM v GROUP BY 1, 2 HAVING bool_or(was <> becomes)
"""

REPEATED_FACTS_SQL = """
WITH k AS (
  SELECT *, list_sort(list_distinct(list_transform(codes, lambda c: c.domain_code || chr(0) || c.code))) AS k FROM facts
)
SELECT min(obs_id) AS first_obs_id, study_id, source_domain, count(*) AS n_facts,
       n_obs * (count(*) - 1) AS surplus_obs, n_subj * (count(*) - 1) AS surplus_subj
FROM k GROUP BY study_id, source_domain, n_obs, n_subj, k HAVING count(*) > 1
"""
