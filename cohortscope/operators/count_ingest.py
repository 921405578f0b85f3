"""Count-file ingestion: per-domain files of pre-aggregated counts into facts.

A count file is named ``IDX_<DOMAIN>.csv`` and holds STUDYID, the measures
COUNT_OBS and COUNT_SUBJ, the domain's variable columns (``<D>TESTCD``,
``<D>TEST``, optional ``<D>CAT``) and, per qualifier, a label column found by
the qualifier's glob and a code column extending that name (``AGECAT`` and
``AGECATN``). Routing and header checks run once per file; each data row is
then judged and turned into one fact in a single projection.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions import canonical_int_code, glob_regex, null_if_marker, scrub_ascii
from cohortscope.session import ensure_checkpoint_dir
from cohortscope.sources.uploads import STUDY_KEY, clean_names

REQUIRED = (STUDY_KEY, "COUNT_OBS", "COUNT_SUBJ")
MAX_BROADCAST_FILES = 1_000_000
_ROUTE = "^IDX_(\\w*)\\.csv"


def file_routing(upload_files: DataFrame, domain_defs: DataFrame) -> DataFrame:
    """Each count file's domain from its name and a status: 'bad_name',
    'unknown_domain' or 'ok'."""
    measured = domain_defs.where(~F.col("is_qualifier")).select(
        "domain_code", F.lit(True).alias("_known")
    )
    files = upload_files.where(F.col("kind") == "counts").select(
        "file_id", "file_name", F.regexp_extract("file_name", "[^/]*$", 0).alias("_base")
    )
    routed = files.select(
        "file_id", "file_name",
        F.when(F.col("_base").rlike(_ROUTE), F.upper(F.regexp_extract("_base", _ROUTE, 1))).alias("domain_code"),
    )
    return routed.join(measured, "domain_code", "left").select(
        "file_id", "file_name", "domain_code",
        F.when(F.col("domain_code").isNull(), F.lit("bad_name"))
        .when(F.col("_known").isNull(), F.lit("unknown_domain"))
        .otherwise(F.lit("ok")).alias("status"),
    )


def _extends(name: Column, base: Column) -> Column:
    """True when ``name`` is ``base`` followed by one or more word characters."""
    return (
        F.startswith(name, base)
        & (F.length(name) > F.length(base))
        & F.substring(name, F.length(base) + 1, F.length(name)).rlike("^\\w+$")
    )


def header_profile(upload_files: DataFrame, domain_defs: DataFrame,
                   required: tuple[str, str, str] = REQUIRED) -> DataFrame:
    """Per count file and qualifier: the label column matching the
    qualifier's glob, its code column, whether the glob matches several
    columns, and whether the required columns are present."""
    quals = domain_defs.where(F.col("is_qualifier")).agg(
        F.sort_array(F.collect_list("domain_code")).alias("q")
    ).select("q").scalar()
    files = upload_files.where(F.col("kind") == "counts").select(
        "file_id", clean_names("header").alias("names")
    ).withColumn("_q", quals)
    per_q = files.select("file_id", "names", F.explode("_q").alias("qualifier"))
    matched = per_q.withColumn(
        "_m", F.filter("names", lambda n: F.regexp_like(n, glob_regex(F.col("qualifier"))))
    )
    label = F.when(F.size("_m") == 1, F.get(F.col("_m"), 0))
    with_label = matched.withColumn("label_column", label)
    code = F.get(F.filter("names", lambda n: _extends(n, F.col("label_column"))), 0)
    has_required = F.lit(True)
    for r in required:
        has_required = has_required & F.array_contains("names", r)
    return with_label.select(
        "file_id", "qualifier", "label_column",
        F.when(F.col("label_column").isNotNull(), F.coalesce(code, F.col("label_column"))).alias("code_column"),
        (F.size("_m") >= 2).alias("clash"),
        has_required.alias("has_required"),
    )


def file_status(upload_files: DataFrame, domain_defs: DataFrame,
                required: tuple[str, str, str] = REQUIRED) -> DataFrame:
    """Whether each count file loads: one row per file with status 'ok', or
    the first reason against it and the name that this reason is about.

    'bad_name' and 'unknown_domain' come from the file name; 'missing_column'
    is about the first required column that the header lacks, and
    'qualifier_clash' about the first qualifier that matches several columns.
    Columns: file_id, file_name, domain_code, status, item."""
    key, obs, subj = required
    clashes = header_profile(upload_files, domain_defs, required).where("clash").groupBy("file_id").agg(
        F.min("qualifier").alias("_clash")
    )
    names = upload_files.where(F.col("kind") == "counts").select("file_id", clean_names("header").alias("_names"))
    missing = F.coalesce(*[
        F.when(~F.coalesce(F.array_contains("_names", c), F.lit(False)), F.lit(c)) for c in (key, subj, obs)
    ])
    misnamed = F.col("status") != "ok"
    return file_routing(upload_files, domain_defs).join(names, "file_id").join(clashes, "file_id", "left").select(
        "file_id", "file_name", "domain_code",
        F.when(misnamed, F.col("status")).when(missing.isNotNull(), F.lit("missing_column"))
        .when(F.col("_clash").isNotNull(), F.lit("qualifier_clash")).otherwise(F.lit("ok")).alias("status"),
        F.when(misnamed, F.col("domain_code")).otherwise(F.coalesce(missing, "_clash")).alias("item"),
    )


_LAYOUTS: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def count_layouts(upload_files: DataFrame, domain_defs: DataFrame,
                  required: tuple[str, str, str] = REQUIRED) -> DataFrame:
    """The per-file layout table (see :func:`_build_layouts`), built once per
    pair of input DataFrames: a load that runs several steps over the same
    uploads materialises it once."""
    per_upload = _LAYOUTS.setdefault(upload_files, {})
    key = (id(domain_defs), required)
    hit = per_upload.get(key)
    if hit is not None and hit[0]() is domain_defs:
        return hit[1]
    layouts = _build_layouts(upload_files, domain_defs, required)
    per_upload[key] = (weakref.ref(domain_defs), layouts)
    return layouts


def _build_layouts(upload_files: DataFrame, domain_defs: DataFrame,
                   required: tuple[str, str, str] = REQUIRED) -> DataFrame:
    """Loadable count files with the 1-based positions of their columns,
    materialised once (one row per file) so every row-level plan starts
    from a small, exactly sized table.

    Columns: file_id, landed_at, domain_code, pos_study, pos_obs, pos_subj,
    pos_var, pos_label, pos_cat, quals (array of qualifier, code_pos,
    label_pos). A file loads when routed 'ok', it has the required columns
    and no qualifier glob matches two columns. ``required`` names the study
    id, observation count and subject count columns."""
    key, obs, subj = required
    routing = file_routing(upload_files, domain_defs).where(F.col("status") == "ok").select("file_id", "domain_code")
    prof = header_profile(upload_files, domain_defs, required)
    per_file = prof.groupBy("file_id").agg(
        F.bool_or("clash").alias("_clash"),
        F.collect_list(
            F.when(F.col("label_column").isNotNull(), F.struct("qualifier", "label_column", "code_column"))
        ).alias("_quals"),
    )
    files = upload_files.where(F.col("kind") == "counts").select(
        "file_id", "landed_at", clean_names("header").alias("names")
    )
    has_required = F.lit(True)
    for r in required:
        has_required = has_required & F.array_contains("names", r)
    ok = (
        files.join(routing, "file_id")
        .join(per_file, "file_id", "left")
        .where(~F.coalesce(F.col("_clash"), F.lit(False)) & has_required)
        .withColumn("_quals", F.coalesce("_quals", F.array().cast(per_file.schema["_quals"].dataType)))
    )

    def pos(name: Column) -> Column:
        return F.array_position("names", name).cast("int")

    d = F.col("domain_code")
    ensure_checkpoint_dir(upload_files.sparkSession)
    return ok.select(
        "file_id", "landed_at", "domain_code",
        pos(F.lit(key)).alias("pos_study"),
        pos(F.lit(obs)).alias("pos_obs"),
        pos(F.lit(subj)).alias("pos_subj"),
        pos(F.concat(d, F.lit("TESTCD"))).alias("pos_var"),
        pos(F.concat(d, F.lit("TEST"))).alias("pos_label"),
        pos(F.concat(d, F.lit("CAT"))).alias("pos_cat"),
        F.transform(
            F.array_sort("_quals"),
            lambda q: F.struct(
                q["qualifier"].alias("qualifier"),
                F.array_position("names", q["code_column"]).cast("int").alias("code_pos"),
                F.array_position("names", q["label_column"]).cast("int").alias("label_pos"),
            ),
        ).alias("quals"),
    ).checkpoint(eager=True)


def _at(pos: Column) -> Column:
    """The cleaned cell at 1-based ``pos``: only this cell is scrubbed."""
    return null_if_marker(scrub_ascii(F.when(pos > 0, F.try_element_at(F.col("cells"), pos))))


def judged_rows(upload_files: DataFrame, count_rows: DataFrame, domain_defs: DataFrame,
                required: tuple[str, str, str] = REQUIRED) -> DataFrame:
    """Rows of loadable count files with their cleaned fields and the
    reason for rejection (null when accepted)."""
    layouts = count_layouts(upload_files, domain_defs, required)
    # The layout table is materialised (one row per file), so its row count
    # is cheap and bounds the broadcast; a huge number of files falls back
    # to a shuffle join.
    small = F.broadcast(layouts) if layouts.count() <= MAX_BROADCAST_FILES else layouts
    rows = count_rows.join(small, "file_id")
    read = rows.select(
        "file_id", "row_no", "landed_at", "domain_code",
        _at(F.col("pos_study")).alias("study_id"),
        _at(F.col("pos_obs")).alias("_obs"),
        _at(F.col("pos_subj")).alias("_subj"),
        _at(F.col("pos_var")).alias("var_code"),
        _at(F.col("pos_label")).alias("var_label"),
        _at(F.col("pos_cat")).alias("var_category"),
        F.transform(
            "quals",
            lambda q: F.struct(
                q["qualifier"].alias("qualifier"),
                _at(q["code_pos"]).alias("code"),
                _at(q["label_pos"]).alias("label"),
            ),
        ).alias("qual_cells"),
    )
    digits = r"\A[0-9]+\z"
    n_obs = F.col("_obs").try_cast("long")
    n_subj = F.col("_subj").try_cast("long")
    reason = (
        F.when(F.col("study_id").isNull(), F.lit("no_study"))
        .when(
            ~F.coalesce(F.col("_obs").rlike(digits) & F.col("_subj").rlike(digits), F.lit(False))
            | n_obs.isNull() | n_subj.isNull(),
            F.lit("no_measure"),
        )
        .when(F.exists("qual_cells", lambda q: q["code"].isNull()), F.lit("no_qualifier"))
    )
    return read.select("*", n_obs.alias("n_obs"), n_subj.alias("n_subj"), reason.alias("reason"))


def idx_row_filter(upload_files: DataFrame, count_rows: DataFrame, domain_defs: DataFrame) -> DataFrame:
    """Every row of a loadable count file: accepted, or the first reason
    for rejecting it ('no_study', 'no_measure', 'no_qualifier')."""
    return judged_rows(upload_files, count_rows, domain_defs).select(
        "file_id", "row_no", F.col("reason").isNull().alias("accepted"), "reason"
    )


def accepted_rows(upload_files: DataFrame, count_rows: DataFrame, domain_defs: DataFrame) -> DataFrame:
    return judged_rows(upload_files, count_rows, domain_defs).where(F.col("reason").isNull())


def facts_of(accepted: DataFrame) -> DataFrame:
    """One fact per accepted row, tagged by its variable (when present) and
    its qualifier codes (whole numbers written '3.0' read '3'), codes sorted
    by domain."""
    var = F.when(
        F.col("var_code").isNotNull(),
        F.array(F.struct(F.col("domain_code").alias("domain_code"), F.col("var_code").alias("code"))),
    ).otherwise(F.array().cast("array<struct<domain_code:string,code:string>>"))
    quals = F.transform(
        "qual_cells",
        lambda q: F.struct(q["qualifier"].alias("domain_code"), canonical_int_code(q["code"]).alias("code")),
    )
    return accepted.select(
        "file_id", "row_no", "study_id", F.col("domain_code").alias("source_domain"),
        "n_obs", "n_subj", F.array_sort(F.concat(var, quals)).alias("codes"),
    )


def load_count_files(upload_files: DataFrame, count_rows: DataFrame, domain_defs: DataFrame,
                     required: tuple[str, str, str] = REQUIRED) -> DataFrame:
    """Facts from every loadable count file: one per accepted row.
    ``required`` renames the study id and measure columns if a source
    spells them differently."""
    judged = judged_rows(upload_files, count_rows, domain_defs, required)
    return facts_of(judged.where(F.col("reason").isNull()))


def variable_dictionary(variable_dict: DataFrame, upload_files: DataFrame, count_rows: DataFrame,
                        domain_defs: DataFrame) -> DataFrame:
    """The measurement-variable dictionary extended with variables that
    accepted rows introduce; the first row seen (landing order, file id,
    row number) gives a new variable's label and category."""
    qualifiers = domain_defs.where(F.col("is_qualifier")).select("domain_code")
    existing = (
        variable_dict.dropDuplicates(["domain_code", "code"])
        .join(qualifiers, "domain_code", "left_anti")
        .select("domain_code", "code", "label", "category", F.lit(False).alias("is_new"))
    )
    seen = seen_variables(accepted_rows(upload_files, count_rows, domain_defs))
    new = seen.join(existing.select("domain_code", "code"), ["domain_code", "code"], "left_anti")
    return existing.unionByName(new.withColumn("is_new", F.lit(True)))


def seen_variables(accepted: DataFrame) -> DataFrame:
    """The measurement variables of accepted rows, with the label and the
    category of the first row (landing order, file id, row number)."""
    coded = accepted.where(F.col("var_code").isNotNull())
    seen = coded.groupBy("domain_code", F.col("var_code").alias("code")).agg(
        F.min_by(F.struct("var_label", "var_category"), F.struct("landed_at", "file_id", "row_no")).alias("_f")
    )
    return seen.select("domain_code", "code", F.col("_f.var_label").alias("label"),
                       F.col("_f.var_category").alias("category"))


def qualifier_dictionary(variable_dict: DataFrame, upload_files: DataFrame, count_rows: DataFrame,
                         domain_defs: DataFrame) -> DataFrame:
    """Qualifier values extended with those accepted rows introduce; codes
    like '3.0' read '3'; the first row seen gives a new value's label."""
    qualifiers = domain_defs.where(F.col("is_qualifier")).select("domain_code")
    existing = (
        variable_dict.dropDuplicates(["domain_code", "code"])
        .join(qualifiers, "domain_code", "left_semi")
        .select("domain_code", "code", "label", F.lit(False).alias("is_new"))
    )
    seen = seen_qualifiers(accepted_rows(upload_files, count_rows, domain_defs))
    new = seen.join(existing.select("domain_code", "code"), ["domain_code", "code"], "left_anti")
    return existing.unionByName(new.withColumn("is_new", F.lit(True)))


def seen_qualifiers(accepted: DataFrame) -> DataFrame:
    """The qualifier values of accepted rows, with the label of the first row."""
    cells = accepted.select("file_id", "row_no", "landed_at", F.inline("qual_cells"))
    return cells.groupBy(F.col("qualifier").alias("domain_code"), canonical_int_code("code").alias("code")).agg(
        F.min_by("label", F.struct("landed_at", "file_id", "row_no")).alias("label")
    )


def seen_keys(accepted: DataFrame) -> DataFrame:
    """The distinct studies, variables and qualifier values of accepted rows,
    and how many rows have each: (domain_code, code, n_rows), where a null
    domain marks a study. One pass over the rows gives a table no larger than
    the catalogue's dictionaries."""
    def entry(domain: Column, code: Column) -> Column:
        return F.struct(domain.alias("domain_code"), code.alias("code"))

    study = entry(F.lit(None).cast("string"), F.col("study_id"))
    variable = entry(F.col("domain_code"), F.col("var_code"))
    values = F.transform("qual_cells", lambda q: entry(q["qualifier"], canonical_int_code(q["code"])))
    keys = accepted.select(F.inline(F.concat(F.array(study, variable), values)))
    return keys.where(F.col("code").isNotNull()).groupBy("domain_code", "code").agg(F.count(F.lit(1)).alias("n_rows"))


def variable_labels(variable_dict: DataFrame, upload_files: DataFrame, count_rows: DataFrame,
                    domain_defs: DataFrame) -> DataFrame:
    """Every label that the dictionary or accepted rows give a measurement
    variable, with the rows and files that carry it and whether a load keeps it.

    A stored variable keeps its stored label; a new one gets that of the
    first row that names it, which may be none. Columns: domain_code, code,
    label, n_rows, n_files, is_kept."""
    accepted = accepted_rows(upload_files, count_rows, domain_defs).where(F.col("var_code").isNotNull())
    per_file = accepted.groupBy("domain_code", F.col("var_code").alias("code"), F.col("var_label").alias("label"),
                                "landed_at", "file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("row_no").alias("row_no"))
    used = per_file.groupBy("domain_code", "code", "label").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.min(F.struct("landed_at", "file_id", "row_no")).alias("_first"))
    measured = domain_defs.where(~F.col("is_qualifier")).select("domain_code")
    known = variable_dict.dropDuplicates(["domain_code", "code"]).join(measured, "domain_code", "left_semi").select(
        "domain_code", "code", "label", F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_files"),
        F.lit(None).cast(used.schema["_first"].dataType).alias("_first"), F.lit(True).alias("_stored"))
    labels = used.withColumn("_stored", F.lit(False)).unionByName(known).groupBy("domain_code", "code", "label").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_files").alias("n_files"), F.min("_first").alias("_first"),
        F.bool_or("_stored").alias("_stored"))
    # a variable's labels are few: those of its files and one of the dictionary
    variable = Window.partitionBy("domain_code", "code")
    kept = F.when(F.bool_or("_stored").over(variable), F.col("_stored")).otherwise(
        F.col("_first") == F.min("_first").over(variable))
    return labels.withColumn("is_kept", kept).where(F.col("label").isNotNull()).select(
        "domain_code", "code", "label", "n_rows", "n_files", "is_kept")


def variable_label_conflicts(variable_dict: DataFrame, upload_files: DataFrame, count_rows: DataFrame,
                             domain_defs: DataFrame) -> DataFrame:
    """The rows of :func:`variable_labels` whose variable has several labels:
    a load keeps one of them and silently drops the others."""
    labels = variable_labels(variable_dict, upload_files, count_rows, domain_defs)
    several = F.count(F.lit(1)).over(Window.partitionBy("domain_code", "code")) > 1
    return labels.withColumn("_several", several).where("_several").drop("_several")


# The same results stated as SQL, for DuckDB over the same tables --------------------------------

def _clean(x: str) -> str:
    from cohortscope.operators.study_ingest import sql_clean

    return sql_clean(x)


COUNT_FILES_CTE = """cf AS (
  SELECT file_id, file_name, landed_at,
         list_transform(header, lambda x: regexp_replace(x, '[^\\x00-\\x7F]', '', 'g')) AS names
  FROM upload_files WHERE kind = 'counts'
),
routed AS (
  SELECT file_id, file_name,
         CASE WHEN regexp_matches(regexp_extract(file_name, '[^/]*$', 0), '^IDX_(\\w*)\\.csv')
              THEN upper(regexp_extract(regexp_extract(file_name, '[^/]*$', 0), '^IDX_(\\w*)\\.csv', 1)) END
           AS domain_code
  FROM cf
),
routing AS (
  SELECT r.file_id, r.file_name, r.domain_code,
         CASE WHEN r.domain_code IS NULL THEN 'bad_name'
              WHEN r.domain_code NOT IN (SELECT domain_code FROM domain_defs WHERE NOT is_qualifier)
                THEN 'unknown_domain'
              ELSE 'ok' END AS status
  FROM routed r
),
qm AS (
  SELECT cf.file_id, q.domain_code AS qualifier, cf.names,
         list_filter(cf.names, lambda n: n GLOB q.domain_code) AS m
  FROM cf CROSS JOIN (SELECT domain_code FROM domain_defs WHERE is_qualifier) q
),
prof AS (
  SELECT file_id, qualifier, names, CASE WHEN len(m) = 1 THEN m[1] END AS label_column, len(m) >= 2 AS clash,
         list_contains(names, 'STUDYID') AND list_contains(names, 'COUNT_OBS')
           AND list_contains(names, 'COUNT_SUBJ') AS has_required
  FROM qm
),
profile AS (
  SELECT file_id, qualifier, label_column,
         CASE WHEN label_column IS NOT NULL THEN coalesce(
           list_filter(names, lambda n: starts_with(n, label_column) AND length(n) > length(label_column)
                       AND regexp_full_match(substr(n, length(label_column) + 1), '\\w+'))[1],
           label_column) END AS code_column,
         clash, has_required
  FROM prof
),
loadable AS (
  SELECT cf.file_id, cf.landed_at, cf.names, r.domain_code FROM cf JOIN routing r USING (file_id)
  WHERE r.status = 'ok'
    AND cf.file_id NOT IN (SELECT file_id FROM profile WHERE clash OR NOT has_required)
),
crow AS (
  SELECT DISTINCT ON (file_id, row_no) file_id, row_no,
         list_transform(cells, lambda x: regexp_replace(x, '[^\\x00-\\x7F]', '', 'g')) AS c
  FROM count_rows
),
lr AS (
  SELECT l.file_id, r.row_no, l.landed_at, l.domain_code, l.names, r.c
  FROM loadable l JOIN crow r USING (file_id)
),
qc AS (
  SELECT lr.file_id, lr.row_no, p.qualifier,
         """ + _clean("lr.c[list_position(lr.names, p.code_column)]") + """ AS code,
         """ + _clean("lr.c[list_position(lr.names, p.label_column)]") + """ AS label
  FROM lr JOIN profile p ON p.file_id = lr.file_id AND p.label_column IS NOT NULL
),
judged AS (
  SELECT lr.file_id, lr.row_no, lr.landed_at, lr.domain_code,
         """ + _clean("lr.c[list_position(lr.names, 'STUDYID')]") + """ AS study_id,
         """ + _clean("lr.c[list_position(lr.names, 'COUNT_OBS')]") + """ AS obs,
         """ + _clean("lr.c[list_position(lr.names, 'COUNT_SUBJ')]") + """ AS subj,
         """ + _clean("lr.c[list_position(lr.names, lr.domain_code || 'TESTCD')]") + """ AS var_code,
         """ + _clean("lr.c[list_position(lr.names, lr.domain_code || 'TEST')]") + """ AS var_label,
         """ + _clean("lr.c[list_position(lr.names, lr.domain_code || 'CAT')]") + """ AS var_category,
         EXISTS (SELECT 1 FROM qc WHERE qc.file_id = lr.file_id AND qc.row_no = lr.row_no AND qc.code IS NULL)
           AS missing_qual
  FROM lr
),
reasons AS (
  SELECT *, CASE WHEN study_id IS NULL THEN 'no_study'
                 WHEN NOT coalesce(regexp_full_match(obs, '[0-9]+') AND regexp_full_match(subj, '[0-9]+'), false)
                   THEN 'no_measure'
                 WHEN missing_qual THEN 'no_qualifier' END AS reason
  FROM judged
),
acc AS (SELECT * FROM reasons WHERE reason IS NULL),
canon AS (
  SELECT qc.*, CASE WHEN regexp_full_match(code, '[+-]?[0-9]+\\.0+')
                    THEN CAST(CAST(regexp_extract(code, '^([+-]?[0-9]+)', 1) AS BIGINT) AS VARCHAR)
                    ELSE code END AS ccode
  FROM qc
)"""

FILE_ROUTING_SQL = f"WITH {COUNT_FILES_CTE} SELECT file_id, file_name, domain_code, status FROM routing"

HEADER_PROFILE_SQL = f"""
WITH {COUNT_FILES_CTE}
SELECT file_id, qualifier, label_column, code_column, clash, has_required FROM profile
"""

IDX_ROW_FILTER_SQL = f"WITH {COUNT_FILES_CTE} SELECT file_id, row_no, reason IS NULL AS accepted, reason FROM reasons"

LOAD_COUNT_FILES_SQL = f"""
WITH {COUNT_FILES_CTE},
codes AS (
  SELECT a.file_id, a.row_no,
         list_sort(list_concat(
           CASE WHEN a.var_code IS NOT NULL THEN [{{'domain_code': a.domain_code, 'code': a.var_code}}] ELSE [] END,
           coalesce((SELECT list({{'domain_code': c.qualifier, 'code': c.ccode}})
                     FROM canon c WHERE c.file_id = a.file_id AND c.row_no = a.row_no), []))) AS codes
  FROM acc a
)
SELECT a.file_id, a.row_no, a.study_id, a.domain_code AS source_domain,
       CAST(a.obs AS BIGINT) AS n_obs, CAST(a.subj AS BIGINT) AS n_subj, c.codes
FROM acc a JOIN codes c USING (file_id, row_no)
"""

VARIABLE_DICTIONARY_SQL = f"""
WITH {COUNT_FILES_CTE},
ex AS (
  SELECT DISTINCT ON (domain_code, code) domain_code, code, label, category FROM variable_dict
  WHERE domain_code NOT IN (SELECT domain_code FROM domain_defs WHERE is_qualifier)
),
seen AS (
  SELECT domain_code, var_code AS code,
         arg_min(var_label, (landed_at, file_id, row_no)) AS label,
         arg_min(var_category, (landed_at, file_id, row_no)) AS category
  FROM acc WHERE var_code IS NOT NULL GROUP BY 1, 2
)
SELECT domain_code, code, label, category, false AS is_new FROM ex
UNION ALL
SELECT s.domain_code, s.code, s.label, s.category, true FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.domain_code = s.domain_code AND ex.code = s.code)
"""

QUALIFIER_DICTIONARY_SQL = f"""
WITH {COUNT_FILES_CTE},
ex AS (
  SELECT DISTINCT ON (domain_code, code) domain_code, code, label FROM variable_dict
  WHERE domain_code IN (SELECT domain_code FROM domain_defs WHERE is_qualifier)
),
seen AS (
  SELECT c.qualifier AS domain_code, c.ccode AS code, arg_min(c.label, (a.landed_at, a.file_id, a.row_no)) AS label
  FROM canon c JOIN acc a USING (file_id, row_no) GROUP BY 1, 2
)
SELECT domain_code, code, label, false AS is_new FROM ex
UNION ALL
SELECT s.domain_code, s.code, s.label, true FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.domain_code = s.domain_code AND ex.code = s.code)
"""

VARIABLE_LABEL_CONFLICTS_SQL = f"""
WITH kept AS ({VARIABLE_DICTIONARY_SQL}), {COUNT_FILES_CTE},
l AS (
  SELECT domain_code, var_code AS code, var_label AS label, file_id FROM acc WHERE var_code IS NOT NULL
  UNION ALL SELECT domain_code, code, label, NULL FROM variable_dict
  WHERE domain_code IN (SELECT domain_code FROM domain_defs WHERE NOT is_qualifier)
),
n AS (SELECT domain_code, code, label, count(file_id) AS n_rows, count(DISTINCT file_id) AS n_files
      FROM l WHERE label IS NOT NULL GROUP BY 1, 2, 3)
SELECT n.domain_code, n.code, n.label, n.n_rows, n.n_files, coalesce(n.label = k.label, false) AS is_kept
FROM n JOIN kept k ON k.domain_code = n.domain_code AND k.code = n.code
QUALIFY count(*) OVER (PARTITION BY n.domain_code, n.code) > 1
"""
