"""Study metadata ingestion: wide sheets into key-value study metadata.

Sheets are wide: a STUDYID column and one column per metadata field. A
header may carry the field's type as ``Name::type``. Loading cleans text
(non-ASCII characters deleted, missing markers to null), picks one winning
row per study (latest-landing file, then last row), and melts it into
(study_id, field_name, value) rows: numbers lose thousands separators and
list values are split into trimmed, distinct items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions import (
    default_label,
    is_number,
    is_whole_number,
    null_if_marker,
    scrub_cells,
    strip_space,
    to_number,
)
from cohortscope.sources.uploads import STUDY_KEY, clean_cell, sheet_files

NUMERIC_TYPES = ("int", "float")


def field_name_of(name: Column) -> Column:
    """Field name of a header entry: text before '::', trimmed, upper case."""
    return F.upper(strip_space(F.substring_index(name, "::", 1)))


def _name_parts(name_col: str = "_n") -> list[Column]:
    n = F.col(name_col)
    return [
        field_name_of(n).alias("field_name"),
        F.when(F.instr(n, "::") > 0, strip_space(F.substr(n, F.instr(n, "::") + 2))).alias("header_type"),
    ]


def ascii_scrub(sheet_rows: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Every uploaded row with each cell's non-ASCII characters deleted."""
    return sheet_rows.unionByName(count_rows).select(
        "file_id", "row_no", scrub_cells("cells").alias("cells")
    )


def null_markers(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows with scrubbed cells and missing markers turned to null."""
    return sheet_rows.select(
        "file_id", "row_no",
        F.transform(scrub_cells("cells"), lambda c: null_if_marker(c)).alias("cells"),
    )


def header_fields(upload_files: DataFrame) -> DataFrame:
    """One row per study-sheet header entry other than the key: file_id,
    landed_at, col_pos (1-based), field_name, header_type."""
    files = sheet_files(upload_files)
    entries = files.select("file_id", "landed_at", F.posexplode("names").alias("_i", "_n"))
    return entries.where(F.col("_n") != STUDY_KEY).select(
        "file_id", "landed_at", (F.col("_i") + 1).alias("col_pos"), *_name_parts()
    )


def field_catalog(upload_files: DataFrame, field_defs: DataFrame, loadable_only: bool = False) -> DataFrame:
    """Field settings merged from sheet headers and configuration.

    The type comes from the latest-landing sheet that declares one, else
    the configuration, else ``str``; labels and orders come from the
    configuration (default label, order -1 otherwise)."""
    headers = header_fields(upload_files)
    if loadable_only:
        keyed = sheet_files(upload_files).where(F.col("key_pos") > 0).select("file_id")
        headers = headers.join(keyed, "file_id", "left_semi")
    declared = headers.groupBy("field_name").agg(
        F.max_by("header_type", F.when(F.col("header_type").isNotNull(), F.struct("landed_at", "file_id")))
        .alias("header_type"),
        F.lit(True).alias("in_sheets"),
    )
    merged = declared.join(field_defs, "field_name", "full")
    return merged.select(
        "field_name",
        F.coalesce("label", default_label("field_name")).alias("label"),
        F.coalesce("header_type", "field_type", F.lit("str")).alias("field_type"),
        F.coalesce("big_order", F.lit(-1)).alias("big_order"),
        F.coalesce("lil_order", F.lit(-1)).alias("lil_order"),
        F.coalesce("in_sheets", F.lit(False)).alias("in_sheets"),
    )


def field_type_conflicts(upload_files: DataFrame) -> DataFrame:
    """Fields whose '::type' differs between study sheets: one row per such
    field, declared type and sheet (file_id) declaring it."""
    declared = header_fields(upload_files).where(F.col("header_type").isNotNull()).select(
        "field_name", "header_type", "file_id"
    ).distinct()
    conflicting = declared.groupBy("field_name").agg(F.count_distinct("header_type").alias("_n")).where(
        F.col("_n") > 1
    )
    return declared.join(conflicting.select("field_name"), "field_name", "left_semi").select(
        "field_name", F.col("header_type").alias("field_type"), "file_id"
    )


def keyed_rows(upload_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows of sheets with a STUDYID column, with their cleaned study id.
    Columns: file_id, row_no, landed_at, names, key_pos, cells, study_id."""
    files = sheet_files(upload_files).where(F.col("key_pos") > 0)
    rows = sheet_rows.join(files, "file_id")
    return rows.withColumn("study_id", clean_cell(F.col("cells"), F.col("key_pos")))


def study_dedup(upload_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The winning row of each study id: latest-landing file (then file id),
    then largest row number; with the number of rows carrying the id."""
    rows = keyed_rows(upload_files, sheet_rows).where(F.col("study_id").isNotNull())
    win = rows.groupBy("study_id").agg(
        F.max_by(F.struct("file_id", "row_no"), F.struct("landed_at", "file_id", "row_no")).alias("_w"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return win.select("study_id", F.col("_w.file_id").alias("file_id"), F.col("_w.row_no").alias("row_no"), "n_rows")


def winning_rows(upload_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """As :func:`study_dedup`, with the winning row's cells, from one pass
    over the sheets: study_id, file_id, row_no, n_rows, cells."""
    rows = keyed_rows(upload_files, sheet_rows).where(F.col("study_id").isNotNull())
    win = rows.groupBy("study_id").agg(
        F.max(F.struct("landed_at", "file_id", "row_no", "cells")).alias("_w"), F.count(F.lit(1)).alias("n_rows")
    )
    return win.select("study_id", "_w.file_id", "_w.row_no", "n_rows", "_w.cells")


def winner_cells(upload_files: DataFrame, winners: DataFrame) -> DataFrame:
    """Cleaned non-key cells of the :func:`winning_rows`: study_id, file_id,
    col_pos, raw header name, value (null for missing cells)."""
    files = sheet_files(upload_files).select("file_id", "names", "key_pos")
    entries = winners.join(files, "file_id").select(
        "study_id", "file_id", "key_pos", "cells", F.posexplode("names").alias("_i", "_n")
    ).where(F.col("_i") + 1 != F.col("key_pos"))
    return entries.select(
        "study_id", "file_id", (F.col("_i") + 1).alias("col_pos"), "_n",
        clean_cell(F.col("cells"), F.col("_i") + 1).alias("value"),
    )


def attr_unpivot(upload_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Winning rows melted into (study_id, field_name, raw value), skipping
    missing cells."""
    winners = winning_rows(upload_files, sheet_rows)
    cells = winner_cells(upload_files, winners).where(F.col("value").isNotNull())
    return cells.select("study_id", field_name_of(F.col("_n")).alias("field_name"), "value")


def split_list(value: Column) -> Column:
    """Distinct trimmed, non-empty items of a comma-separated value, as an
    array of (item, pos) where pos is the item's first index among the
    kept items."""
    kept = F.filter(F.transform(F.split(value, ","), lambda x: strip_space(x)), lambda x: x != "")
    return F.transform(
        F.array_distinct(kept), lambda x: F.struct(x.alias("item"), (F.array_position(kept, x) - 1).cast("int").alias("pos"))
    )


def list_split(upload_files: DataFrame, sheet_rows: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Raw list cells of every sheet row split into distinct trimmed items
    with positions. List fields are those typed '::list' in the header or,
    untyped, ``list`` in the field settings."""
    files = sheet_files(upload_files)
    rows = sheet_rows.join(files.select("file_id", "names", "key_pos"), "file_id")
    entries = rows.select("file_id", "row_no", "cells", "key_pos", F.posexplode("names").alias("_i", "_n")).where(
        F.col("_i") + 1 != F.col("key_pos")
    )
    typed = entries.select(
        "file_id", "row_no", *_name_parts(),
        clean_cell(F.col("cells"), F.col("_i") + 1).alias("value"),
    ).join(field_defs.select("field_name", "field_type"), "field_name", "left")
    lists = typed.where(
        (F.col("value").isNotNull())
        & (F.coalesce(F.col("header_type"), F.col("field_type"), F.lit("str")) == "list")
    )
    return lists.select("file_id", "row_no", "field_name", F.inline(split_list(F.col("value"))))


def load_study_sheets(upload_files: DataFrame, sheet_rows: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Cleaned, typed key-value study metadata from every study sheet: one
    winning row per study; (study_id, field_name, value, pos)."""
    return typed_values(upload_files, winning_rows(upload_files, sheet_rows), field_defs)


def typed_values(upload_files: DataFrame, winners: DataFrame, field_defs: DataFrame) -> DataFrame:
    """The metadata that :func:`winning_rows` hold, cleaned and typed."""
    cells = winner_cells(upload_files, winners).where(F.col("value").isNotNull())
    named = cells.select("study_id", *_name_parts(), "value").join(
        field_defs.select("field_name", "field_type"), "field_name", "left"
    )
    kind = F.coalesce(F.col("header_type"), F.col("field_type"), F.lit("str"))
    items = F.when(kind == "list", split_list(F.col("value"))).when(
        kind.isin(*NUMERIC_TYPES),
        F.array(F.struct(F.regexp_replace("value", ",", "").alias("item"), F.lit(0).alias("pos"))),
    ).otherwise(F.array(F.struct(F.col("value").alias("item"), F.lit(0).alias("pos"))))
    exploded = named.select("study_id", "field_name", F.inline(items))
    return exploded.groupBy("study_id", "field_name", F.col("item").alias("value")).agg(
        F.min("pos").cast("int").alias("pos")
    )


def sheet_studies(upload_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Distinct study ids with a winning sheet row (even an all-empty one)."""
    return study_dedup(upload_files, sheet_rows).select("study_id")


def numeric_clean(study_values: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Stored values of int and float fields with commas removed and their
    numeric reading (null when not a plain decimal)."""
    numeric = field_defs.where(F.col("field_type").isin(*NUMERIC_TYPES)).select("field_name")
    rows = study_values.join(numeric, "field_name", "left_semi").dropDuplicates(
        ["study_id", "field_name", "value"]
    )
    clean = F.regexp_replace("value", ",", "")
    return rows.select("study_id", "field_name", "value", clean.alias("clean"), to_number(clean).alias("value_num"))


def type_validate(study_values: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Stored values that do not fit their int or float field."""
    numeric = field_defs.where(F.col("field_type").isin(*NUMERIC_TYPES)).select("field_name", "field_type")
    rows = study_values.join(numeric, "field_name").dropDuplicates(["study_id", "field_name", "value"])
    fits = F.when(F.col("field_type") == "int", is_whole_number("value")).otherwise(is_number("value"))
    return rows.where(~F.coalesce(fits, F.lit(False))).select("study_id", "field_name", "value", "field_type")


def invalid_fields(bad_values: DataFrame) -> DataFrame:
    """Fields holding at least one value that does not fit their type."""
    return bad_values.groupBy("field_name", "field_type").agg(F.count(F.lit(1)).alias("n_bad"))


def field_retype(study_values: DataFrame, field: str) -> DataFrame:
    """Study metadata after turning ``field`` into a list field: its values
    are re-split into trimmed items; every study keeps its items."""
    others = study_values.where(F.col("field_name") != field)
    target = study_values.where(F.col("field_name") == field).select(
        "study_id", "field_name", F.inline(split_list(F.col("value")))
    ).select("study_id", "field_name", F.col("item").alias("value"))
    return others.unionByName(target).distinct()


def retyped_fields(field_defs: DataFrame, field: str, field_type: str = "list") -> DataFrame:
    """Field settings with ``field``'s type set (added if absent)."""
    present = field_defs.where(F.col("field_name") == field)
    updated = field_defs.withColumn(
        "field_type", F.when(F.col("field_name") == field, F.lit(field_type)).otherwise(F.col("field_type"))
    )
    added = field_defs.sparkSession.createDataFrame(
        [(field, None, field_type, -1, -1)], field_defs.schema
    ).join(present.select("field_name"), "field_name", "left_anti")
    return updated.unionByName(added)


# The same results stated as SQL, for DuckDB over the same tables --------------------------------

def _sql_markers() -> str:
    from cohortscope.functions.text import MISSING_MARKERS

    return ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)


SQL_SCRUB = "regexp_replace({x}, '[^\\x00-\\x7F]', '', 'g')"
SQL_STRIP = "regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r \\x1c-\\x1f]+|[\\t\\n\\x0B\\f\\r \\x1c-\\x1f]+$', '', 'g')"


def sql_clean(x: str) -> str:
    s = SQL_SCRUB.format(x=x)
    return f"CASE WHEN {s} IN ({_sql_markers()}) THEN NULL ELSE {s} END"


def sql_field_name(x: str) -> str:
    return "upper(" + SQL_STRIP.format(x=f"split_part({x}, '::', 1)") + ")"


def sql_header_type(x: str) -> str:
    return f"CASE WHEN strpos({x}, '::') > 0 THEN " + SQL_STRIP.format(
        x=f"substr({x}, strpos({x}, '::') + 2)") + " END"


SHEET_FILES_CTE = """h AS (
  SELECT file_id, landed_at, list_transform(header, lambda x: """ + SQL_SCRUB.format(x="x") + """) AS h
  FROM upload_files WHERE kind = 'studies'
),
files AS (
  SELECT file_id, landed_at,
         list_transform(h, lambda n, i: CASE WHEN len(list_filter(h[1:i - 1], lambda m: m = n)) > 0
                THEN n || '.' || len(list_filter(h[1:i - 1], lambda m: m = n)) ELSE n END) AS names
  FROM h
),
kf AS (SELECT *, coalesce(list_position(names, 'STUDYID'), 0) AS key_pos FROM files),
rows AS (SELECT DISTINCT ON (file_id, row_no) file_id, row_no, cells FROM sheet_rows),
keyed AS (
  SELECT r.file_id, r.row_no, kf.landed_at, kf.names, kf.key_pos, r.cells,
         """ + sql_clean("r.cells[kf.key_pos]") + """ AS study_id
  FROM rows r JOIN kf USING (file_id) WHERE kf.key_pos > 0
),
win AS (
  SELECT study_id, arg_max(file_id, (landed_at, file_id, row_no)) AS file_id,
         arg_max(row_no, (landed_at, file_id, row_no)) AS row_no, count(*) AS n_rows
  FROM keyed WHERE study_id IS NOT NULL GROUP BY 1
),
wcells AS (
  SELECT k.study_id, k.file_id, i AS col_pos, k.names[i] AS n, """ + sql_clean("k.cells[i]") + """ AS value
  FROM (SELECT k.*, unnest(range(1, len(k.names) + 1)) AS i FROM keyed k JOIN win w
        ON w.study_id = k.study_id AND w.file_id = k.file_id AND w.row_no = k.row_no) k
  WHERE i <> k.key_pos
)"""

ASCII_SCRUB_SQL = """
SELECT file_id, row_no, list_transform(cells, lambda x: """ + SQL_SCRUB.format(x="x") + """) AS cells
FROM (SELECT DISTINCT ON (file_id, row_no) * FROM sheet_rows
      UNION ALL SELECT DISTINCT ON (file_id, row_no) * FROM count_rows)
"""

NULL_MARKERS_SQL = """
SELECT file_id, row_no, list_transform(cells, lambda x: """ + sql_clean("x") + """) AS cells
FROM (SELECT DISTINCT ON (file_id, row_no) * FROM sheet_rows)
"""

STUDY_DEDUP_SQL = f"WITH {SHEET_FILES_CTE} SELECT study_id, file_id, row_no, n_rows FROM win"

ATTR_UNPIVOT_SQL = (
    f"WITH {SHEET_FILES_CTE} SELECT study_id, " + sql_field_name("n")
    + " AS field_name, value FROM wcells WHERE value IS NOT NULL"
)

FIELD_CATALOG_SQL = f"""
WITH {SHEET_FILES_CTE},
hf AS (
  SELECT f.file_id, f.landed_at, {sql_field_name('n')} AS field_name, {sql_header_type('n')} AS header_type
  FROM (SELECT file_id, landed_at, unnest(names) AS n FROM files) f WHERE n <> 'STUDYID'
),
d AS (
  SELECT field_name, arg_max(header_type, (landed_at, file_id)) FILTER (WHERE header_type IS NOT NULL) AS header_type
  FROM hf GROUP BY 1
),
m AS (
  SELECT coalesce(d.field_name, fd.field_name) AS field_name, fd.label, d.header_type, fd.field_type,
         fd.big_order, fd.lil_order, d.field_name IS NOT NULL AS in_sheets
  FROM d FULL JOIN field_defs fd ON fd.field_name = d.field_name
)
SELECT field_name,
       coalesce(label, trim(array_to_string(list_transform(string_split(replace(field_name, '_', ' '), ''),
         lambda ch, i: CASE WHEN regexp_full_match(ch, '[A-Za-z]')
              AND (i = 1 OR NOT regexp_full_match(string_split(replace(field_name, '_', ' '), '')[i - 1], '[A-Za-z]'))
              THEN upper(ch) ELSE lower(ch) END), ''))) AS label,
       coalesce(header_type, field_type, 'str') AS field_type,
       coalesce(big_order, -1) AS big_order, coalesce(lil_order, -1) AS lil_order, in_sheets
FROM m
"""

_SPLIT_SQL = """
  SELECT {keys}, item, CAST(list_position(kept, item) - 1 AS INTEGER) AS pos
  FROM (SELECT {keys}, kept, unnest(list_distinct_ordered) AS item
        FROM (SELECT {keys}, kept, list_reduce(list_transform(kept, lambda x: [x]),
                     lambda acc, x: CASE WHEN list_contains(acc, x[1]) THEN acc ELSE list_concat(acc, x) END)
                     AS list_distinct_ordered
              FROM (SELECT {keys}, list_filter(list_transform(string_split({value}, ','),
                                 lambda x: """ + SQL_STRIP.format(x="x") + """), lambda x: x <> '') AS kept
                    FROM {source}) WHERE len(kept) > 0))
"""

LIST_SPLIT_SQL = f"""
WITH {SHEET_FILES_CTE},
lc AS (
  SELECT r.file_id, r.row_no, {sql_field_name('kf.names[i]')} AS field_name,
         {sql_header_type('kf.names[i]')} AS header_type, {sql_clean('r.cells[i]')} AS value
  FROM (SELECT r.*, unnest(range(1, len(kf.names) + 1)) AS i FROM rows r JOIN kf USING (file_id)) r
  JOIN kf USING (file_id) WHERE i <> kf.key_pos
),
lists AS (
  SELECT lc.* FROM lc LEFT JOIN field_defs fd USING (field_name)
  WHERE lc.value IS NOT NULL AND coalesce(lc.header_type, fd.field_type, 'str') = 'list'
)
""" + _SPLIT_SQL.format(keys="file_id, row_no, field_name", value="value", source="lists")

LOAD_STUDY_SHEETS_SQL = f"""
WITH {SHEET_FILES_CTE},
named AS (
  SELECT w.study_id, {sql_field_name('w.n')} AS field_name, {sql_header_type('w.n')} AS header_type, w.value
  FROM wcells w WHERE w.value IS NOT NULL
),
typed AS (
  SELECT n.study_id, n.field_name, n.value, coalesce(n.header_type, fd.field_type, 'str') AS kind
  FROM named n LEFT JOIN field_defs fd USING (field_name)
),
lists AS (SELECT * FROM typed WHERE kind = 'list'),
items AS (
  {_SPLIT_SQL.format(keys="study_id, field_name", value="value", source="lists")}
  UNION ALL SELECT study_id, field_name, replace(value, ',', ''), 0 FROM typed WHERE kind IN ('int', 'float')
  UNION ALL SELECT study_id, field_name, value, 0 FROM typed WHERE kind NOT IN ('list', 'int', 'float')
)
SELECT study_id, field_name, item AS value, CAST(min(pos) AS INTEGER) AS pos FROM items GROUP BY 1, 2, 3
"""

_NUM_RE = "[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)"

NUMERIC_CLEAN_SQL = """
SELECT DISTINCT v.study_id, v.field_name, v.value, replace(v.value, ',', '') AS clean,
       CASE WHEN regexp_full_match(replace(v.value, ',', ''), '""" + _NUM_RE + """')
            THEN CAST(replace(v.value, ',', '') AS DOUBLE) END AS value_num
FROM study_values v JOIN field_defs f ON f.field_name = v.field_name AND f.field_type IN ('int', 'float')
"""

TYPE_VALIDATE_SQL = """
SELECT DISTINCT v.study_id, v.field_name, v.value, f.field_type
FROM study_values v JOIN field_defs f ON f.field_name = v.field_name AND f.field_type IN ('int', 'float')
WHERE NOT regexp_full_match(v.value, '""" + _NUM_RE + """')
   OR (f.field_type = 'int' AND NOT regexp_full_match(v.value, '[+-]?([0-9]+(\\.0*)?|\\.0+)'))
"""

FIELD_RETYPE_SQL = """
WITH t AS (SELECT study_id, field_name, value FROM study_values WHERE field_name = 'INTERVENTION_TYPE')
SELECT DISTINCT study_id, field_name, value FROM (
  SELECT study_id, field_name, value FROM study_values WHERE field_name <> 'INTERVENTION_TYPE'
  UNION ALL
  SELECT study_id, field_name, item FROM (
""" + _SPLIT_SQL.format(keys="study_id, field_name", value="value", source="t") + """))
"""

FIELD_TYPE_CONFLICTS_SQL = f"""
WITH {SHEET_FILES_CTE},
hf AS (
  SELECT DISTINCT {sql_field_name('n')} AS field_name, {sql_header_type('n')} AS field_type, file_id
  FROM (SELECT file_id, unnest(names) AS n FROM files) WHERE n <> 'STUDYID'
),
typed AS (SELECT * FROM hf WHERE field_type IS NOT NULL)
SELECT field_name, field_type, file_id FROM typed
WHERE field_name IN (SELECT field_name FROM typed GROUP BY 1 HAVING count(DISTINCT field_type) > 1)
"""
