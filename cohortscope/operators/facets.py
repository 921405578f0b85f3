"""Facet counts, bounds and descriptions.

Facet counts follow one rule: an option's count is the number of studies
that have the option and meet every active facet *except the option's own*.
Instead of recomputing a cohort per facet, :func:`all_facet_counts` works
out once per study how many active facets it fails and, when exactly one,
which. A study then counts toward facet ``f`` when it fails nothing, or
fails only ``f``. One join of (study, facet, option) pairs to that status
and one aggregation give every count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.functions import is_blank, is_number, to_number
from cohortscope.functions.ordering import small_positions, with_positions
from cohortscope.operators.cohort import BROADCAST_COHORT_ROWS, distinct_study_codes, study_status
from cohortscope.operators.dictionary import facet_targets, field_labels, measurement_domains, variables
from cohortscope.operators.options import option_order, option_values
from cohortscope.selection import Between, Selection, selections_frame

CHECKBOX = "checkbox"
DOUBLE_SLIDER = "double slider"
DISCRETE_SLIDER = "discrete slider"


def _option_pairs(cat: Catalog, facets: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (study_id, name, value): studies holding each option."""
    field_facets = facets.where(F.col("target_kind") == "field").select("name", "field_name")
    domain_facets = facets.where(F.col("target_kind") == "domain").select("name", "domain_code")
    fields = (
        cat.study_values.select("study_id", "field_name", "value").distinct()
        .join(field_facets, "field_name")
        .select("study_id", "name", "value")
    )
    codes = (
        codes
        .join(domain_facets, "domain_code")
        .select("study_id", "name", F.col("code").alias("value"))
    )
    return fields.unionByName(codes)


def all_facet_counts(cat: Catalog, selections: Sequence[Selection],
                     only: Sequence[str] | None = None, status: DataFrame | None = None) -> DataFrame:
    """For every option of every checkbox facet (or the facets in ``only``):
    the studies having it under all the other active facets, 0 when none.
    ``status`` may pass a precomputed :func:`study_status` for the same
    selections."""
    codes = distinct_study_codes(cat)
    if status is None:
        with_between = any(isinstance(s, Between) for s in selections)
        status = study_status(cat, selections_frame(cat.spark, selections), with_between, codes)
    facets = facet_targets(cat.facet_defs, cat.domain_defs).where(F.col("widget") == CHECKBOX)
    if only is not None:
        facets = facets.where(F.col("name").isin(list(only)))
    status = status.where(F.col("n_failed") <= 1)
    # One status row per study: the study count bounds the broadcast.
    small = F.broadcast(status) if cat.studies.count() <= BROADCAST_COHORT_ROWS else status
    counted = (
        _option_pairs(cat, facets, codes)
        .join(small, "study_id")
        .where((F.col("n_failed") == 0) | (F.col("failed_facet") == F.col("name")))
        .groupBy("name", "value")
        .agg(F.count(F.lit(1)).alias("n_studies"))
    )
    options = option_values(
        cat.facet_defs.join(facets.select("name"), "name", "left_semi"),
        cat.domain_defs, cat.study_values, cat.variable_dict,
    ).select("name", "value")
    return options.join(counted, ["name", "value"], "left").select(
        "name", "value", F.coalesce("n_studies", F.lit(0)).cast("long").alias("n_studies")
    )


def facet_bounds(cat: Catalog) -> DataFrame:
    """First and last option of every slider facet: numeric ``lo``/``hi`` for
    double sliders, option labels for discrete sliders."""
    sliders = facet_targets(cat.facet_defs, cat.domain_defs).where(
        F.col("widget").isin(DOUBLE_SLIDER, DISCRETE_SLIDER)
    )
    opts = option_values(
        cat.facet_defs.join(sliders.select("name"), "name", "left_semi"),
        cat.domain_defs, cat.study_values, cat.variable_dict,
    )
    key = F.struct(
        F.col("k_num").isNull(), F.col("k_num"), F.col("k_text").isNull(), F.col("k_text"), F.col("value")
    )
    num = to_number(F.regexp_replace("value", ",", ""))
    agg = opts.groupBy("name").agg(
        F.min(num).alias("_lo"), F.max(num).alias("_hi"),
        F.min_by("label", key).alias("_first"), F.max_by("label", key).alias("_last"),
    )
    double = F.col("widget") == DOUBLE_SLIDER
    return sliders.select("name", "widget").join(agg, "name", "left").select(
        "name",
        F.when(double, F.col("_lo")).alias("lo"),
        F.when(double, F.col("_hi")).alias("hi"),
        F.when(~double, F.col("_first")).alias("first_option"),
        F.when(~double, F.col("_last")).alias("last_option"),
    )


def facet_categories(variable_dict: DataFrame, domain_defs: DataFrame) -> DataFrame:
    """Per measurement domain: its distinct non-blank variable categories
    and how many variables carry each."""
    vd = variables(variable_dict).join(measurement_domains(domain_defs), "domain_code", "left_semi")
    return vd.where(~is_blank("category")).groupBy("domain_code", "category").agg(
        F.count(F.lit(1)).alias("n_variables")
    )


def option_position(cat: Catalog) -> DataFrame:
    """Each option label of every discrete slider with its first position."""
    sliders = facet_targets(cat.facet_defs, cat.domain_defs).where(F.col("widget") == DISCRETE_SLIDER)
    opts = option_values(
        cat.facet_defs.join(sliders.select("name"), "name", "left_semi"),
        cat.domain_defs, cat.study_values, cat.variable_dict,
    )
    ranked = with_positions(opts, option_order(), partition_by=["name"])
    return ranked.groupBy("name", "label").agg(F.min("pos").alias("pos"))


def facet_label(cat: Catalog) -> DataFrame:
    """(name, label): the facet's own label, else its domain's, else its
    field's (configured or default)."""
    dom = cat.domain_defs.select("domain_code", F.col("label").alias("_dl"))
    fld = field_labels(cat.field_defs).select("field_name", F.col("label").alias("_fl"))
    return (
        cat.facet_defs.join(dom, "domain_code", "left")
        .join(fld, "field_name", "left")
        .select("name", F.coalesce("label", "_dl", "_fl").alias("label"))
    )


def selection_labels(cat: Catalog, selections: Sequence[Selection]) -> DataFrame:
    """Each selection in words: option labels joined by ' | ' in request
    order ('Invalid' for unknown values), or 'lo - hi' for ranges."""
    sel = selections_frame(cat.spark, selections, keep_empty=True)
    picks = sel.where(F.col("kind") == "any").select("sel_idx", "name", F.posexplode("vals").alias("i", "value"))
    opts = option_values(cat.facet_defs, cat.domain_defs, cat.study_values, cat.variable_dict).select(
        "name", "value", F.col("label").alias("_opt_label"), F.lit(True).alias("_known")
    )
    worded = picks.join(opts, ["name", "value"], "left").select(
        "sel_idx", "name", "i",
        F.when(F.col("_known"), F.coalesce("_opt_label", "value")).otherwise(F.lit("Invalid")).alias("word"),
    )
    joined = worded.groupBy("sel_idx", "name").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " | "
        ).alias("text")
    )
    ranges = sel.where(F.col("kind") != "any").select(
        "sel_idx", "name", F.concat_ws(" - ", "lo_text", "hi_text").alias("text")
    )
    empty = sel.where((F.col("kind") == "any") & (F.size("vals") == 0)).select(
        "sel_idx", "name", F.lit("").alias("text")
    )
    texts = joined.unionByName(ranges).unionByName(empty)
    return texts.join(facet_label(cat), "name", "left").select("name", "label", "text")


def options_by_category(cat: Catalog, domain: str) -> DataFrame:
    """A domain's options with their study counts, ordered by category
    (blank last), then code."""
    entries = variables(cat.variable_dict).where(F.col("domain_code") == domain)
    counts = (
        distinct_study_codes(cat).where(F.col("domain_code") == domain)
        .groupBy("code").agg(F.count(F.lit(1)).alias("n_studies"))
    )
    rows = entries.join(counts, "code", "left").select(
        "code", "label", "category", F.coalesce("n_studies", F.lit(0)).cast("long").alias("n_studies"),
        is_blank("category").alias("_blank"),
    )
    ranked = small_positions(rows, [F.col("_blank"), F.when(~F.col("_blank"), F.col("category")), F.col("code")])
    return ranked.select("code", "label", "category", "n_studies", "pos")


def search_terms(variable_dict: DataFrame, domain: str) -> DataFrame:
    """Distinct codes and labels of a domain's variables in code-point
    order."""
    entries = variable_dict.where(F.col("domain_code") == domain)
    terms = entries.select(F.explode(F.array("code", "label")).alias("term")).where(
        F.col("term").isNotNull()
    ).distinct()
    return small_positions(terms, [F.col("term")])


def facet_validate(facet_defs: DataFrame, study_values: DataFrame) -> DataFrame:
    """Double-slider facets on fields, with how many of their stored values
    are not plain numbers; valid when none."""
    facets = facet_defs.where((F.col("widget") == DOUBLE_SLIDER) & F.col("field_name").isNotNull()).select(
        "name", "field_name"
    )
    stats = study_values.join(facets.select("field_name").distinct(), "field_name", "left_semi").groupBy(
        "field_name"
    ).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(~is_number("value")).alias("n_bad"),
    )
    return facets.join(stats, "field_name", "left").select(
        "name", "field_name",
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
        (F.coalesce("n_bad", F.lit(0)) == 0).alias("valid"),
    )


def narrowing_selections(cat: Catalog, selections: Sequence[Selection]) -> DataFrame:
    """Which selections actually narrow the cohort: empty checkboxes and
    sliders spanning the facet's whole range are inactive. A numeric range
    over a field with no numeric values is inactive too."""
    sel = selections_frame(cat.spark, selections, keep_empty=True)
    bounds = facet_bounds(cat).select(
        "name", F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"), "first_option", "last_option"
    )
    full_numeric = F.col("lo_b").isNull() | ((F.col("lo") <= F.col("lo_b")) & (F.col("hi") >= F.col("hi_b")))
    full_labels = (F.col("lo_text") == F.col("first_option")) & (F.col("hi_text") == F.col("last_option"))
    active = (
        F.when(F.col("kind") == "any", F.size("vals") > 0)
        .when(F.col("kind") == "range", ~full_numeric)
        .otherwise(~F.coalesce(full_labels, F.lit(False)))
    )
    return sel.join(bounds, "name", "left").select("name", active.alias("active"))


def active_only(cat: Catalog, selections: Sequence[Selection]) -> list[Selection]:
    """The selections that narrow the cohort, for pages that drop the rest.

    Only the handful of selection flags (one boolean per selection the user
    made) comes back to the driver."""
    flags = {r["name"]: r["active"] for r in narrowing_selections(cat, selections).collect()}
    return [s for s in selections if flags.get(s.name, True)]


# The same results stated as SQL, for DuckDB over the same tables --------------------------------

_TARGETS_CTE = """t AS (
  SELECT f.name, f.widget, f.field_name, f.domain_code, coalesce(d.is_qualifier, false) AS q
  FROM facet_defs f LEFT JOIN domain_defs d ON d.domain_code = f.domain_code
  WHERE (f.field_name IS NULL) <> (f.domain_code IS NULL)
)"""

_VD_CTE = "vd AS (SELECT DISTINCT ON (domain_code, code) domain_code, code, label, category FROM variable_dict)"

_OPTS_CTE = f"""{_TARGETS_CTE}, {_VD_CTE},
opts AS (
  SELECT t.name, t.widget, v.value, v.value AS label, NULL::BIGINT AS k_num, v.value AS k_text
  FROM t JOIN (SELECT DISTINCT field_name, value FROM study_values) v ON v.field_name = t.field_name
  UNION ALL
  SELECT t.name, t.widget, vd.code, vd.label,
         CASE WHEN t.q AND regexp_full_match(vd.code, '-?[0-9]+') THEN TRY_CAST(vd.code AS BIGINT) END,
         CASE WHEN t.q THEN vd.code ELSE vd.label END
  FROM t JOIN vd ON vd.domain_code = t.domain_code
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY k_num ASC NULLS LAST, k_text ASC NULLS LAST, value) - 1
         AS pos
  FROM opts
)"""

_MATCHES_CTE = """fc AS (SELECT study_id, unnest(codes, recursive := true) FROM facts),
sv AS (
  SELECT study_id, field_name, value,
         CASE WHEN regexp_full_match(replace(value, ',', ''), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')
              THEN CAST(replace(value, ',', '') AS DOUBLE) END AS num
  FROM study_values
),
active(name) AS (VALUES ('STUDY_TYPE'), ('COUNTRY'), ('LAB'), ('START_YEAR')),
m AS (
  SELECT DISTINCT study_id, 'STUDY_TYPE' AS name FROM study_values
   WHERE field_name = 'STUDY_TYPE' AND value IN ('Longitudinal Cohort', 'Randomized Trial')
  UNION SELECT study_id, 'COUNTRY' FROM study_values
   WHERE field_name = 'COUNTRY' AND value IN ('KEN', 'IND', 'BGD', 'PAK', 'NPL', 'TZA', 'UGA', 'MWI')
  UNION SELECT study_id, 'LAB' FROM fc WHERE domain_code = 'LAB' AND code IN ('SNO81', 'RYW', 'YTVL')
  UNION SELECT study_id, 'START_YEAR' FROM sv WHERE field_name = 'START_YEAR' AND num BETWEEN 1995 AND 2020
)"""

ALL_FACET_COUNTS_SQL = f"""
WITH {_OPTS_CTE}, {_MATCHES_CTE},
box AS (SELECT * FROM t WHERE widget = 'checkbox'),
pairs AS (
  SELECT DISTINCT sv.study_id, box.name, sv.value FROM sv JOIN box ON box.field_name = sv.field_name
  UNION SELECT DISTINCT fc.study_id, box.name, fc.code FROM fc JOIN box ON box.domain_code = fc.domain_code
),
base AS (
  SELECT box.name AS fname, s.study_id FROM box CROSS JOIN studies s
  WHERE (SELECT count(*) FROM m WHERE m.study_id = s.study_id AND m.name <> box.name)
      = (SELECT count(*) FROM active a WHERE a.name <> box.name)
),
c AS (
  SELECT p.name, p.value, count(DISTINCT p.study_id) AS n
  FROM pairs p JOIN base b ON b.fname = p.name AND b.study_id = p.study_id GROUP BY 1, 2
)
SELECT o.name, o.value, coalesce(c.n, 0)::BIGINT AS n_studies
FROM opts o JOIN box ON box.name = o.name LEFT JOIN c ON c.name = o.name AND c.value = o.value
"""

FACET_COUNTS_ATTR_SQL = f"""
SELECT value, n_studies FROM ({ALL_FACET_COUNTS_SQL}) WHERE name = 'COUNTRY'
"""

FACET_COUNTS_CODE_SQL = f"""
SELECT value AS code, n_studies FROM ({ALL_FACET_COUNTS_SQL}) WHERE name = 'LAB'
"""

FACET_BOUNDS_SQL = f"""
WITH {_OPTS_CTE},
s AS (SELECT * FROM t WHERE widget IN ('double slider', 'discrete slider')),
agg AS (
  SELECT name,
         min(CASE WHEN regexp_full_match(replace(value, ',', ''), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')
                  THEN CAST(replace(value, ',', '') AS DOUBLE) END) AS lo,
         max(CASE WHEN regexp_full_match(replace(value, ',', ''), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')
                  THEN CAST(replace(value, ',', '') AS DOUBLE) END) AS hi,
         arg_min(label, pos) AS first_option, arg_max(label, pos) AS last_option
  FROM ranked GROUP BY name
)
SELECT s.name,
       CASE WHEN s.widget = 'double slider' THEN agg.lo END AS lo,
       CASE WHEN s.widget = 'double slider' THEN agg.hi END AS hi,
       CASE WHEN s.widget = 'discrete slider' THEN agg.first_option END AS first_option,
       CASE WHEN s.widget = 'discrete slider' THEN agg.last_option END AS last_option
FROM s LEFT JOIN agg ON agg.name = s.name
"""

FACET_CATEGORIES_SQL = f"""
WITH {_VD_CTE}
SELECT vd.domain_code, vd.category, count(*) AS n_variables
FROM vd JOIN domain_defs d ON d.domain_code = vd.domain_code AND NOT d.is_qualifier
WHERE vd.category IS NOT NULL AND NOT regexp_full_match(vd.category, '\\s*')
GROUP BY 1, 2
"""

OPTION_POSITION_SQL = f"""
WITH {_OPTS_CTE}
SELECT r.name, r.label, CAST(min(r.pos) AS INTEGER) AS pos
FROM ranked r JOIN t ON t.name = r.name AND t.widget = 'discrete slider'
GROUP BY 1, 2
"""

SELECTION_LABELS_SQL = f"""
WITH {_OPTS_CTE},
picks(name, i, value) AS (VALUES ('LAB', 0, 'QRDM91'), ('LAB', 1, 'PMIKU'), ('LAB', 2, 'NOSUCH'),
                                 ('COUNTRY', 0, 'IND'), ('COUNTRY', 1, 'KEN')),
words AS (
  SELECT p.name, p.i, CASE WHEN o.value IS NULL THEN 'Invalid' ELSE coalesce(o.label, o.value) END AS word
  FROM picks p LEFT JOIN opts o ON o.name = p.name AND o.value = p.value
),
texts AS (
  SELECT name, string_agg(word, ' | ' ORDER BY i) AS text FROM words GROUP BY name
  UNION ALL SELECT 'START_YEAR', '2000 - 2015'
  UNION ALL SELECT 'AGECAT', 'Birth - Year 1.00'
),
labels AS (
  SELECT f.name, coalesce(f.label, d.label, fd.label,
    trim(array_to_string(list_transform(string_split(replace(f.field_name, '_', ' '), ''),
      lambda ch, i: CASE WHEN regexp_full_match(ch, '[A-Za-z]')
                          AND (i = 1 OR NOT regexp_full_match(string_split(replace(f.field_name, '_', ' '), '')[i - 1], '[A-Za-z]'))
                         THEN upper(ch) ELSE lower(ch) END), ''))) AS label
  FROM facet_defs f LEFT JOIN domain_defs d ON d.domain_code = f.domain_code
  LEFT JOIN field_defs fd ON fd.field_name = f.field_name
)
SELECT texts.name, labels.label, texts.text FROM texts LEFT JOIN labels ON labels.name = texts.name
"""

OPTIONS_BY_CATEGORY_SQL = f"""
WITH {_VD_CTE}, fc AS (SELECT study_id, unnest(codes, recursive := true) FROM facts),
n AS (SELECT code, count(DISTINCT study_id) AS n FROM fc WHERE domain_code = 'LAB' GROUP BY 1),
rows AS (
  SELECT vd.code, vd.label, vd.category, coalesce(n.n, 0)::BIGINT AS n_studies,
         (vd.category IS NULL OR regexp_full_match(vd.category, '\\s*')) AS blank
  FROM vd LEFT JOIN n ON n.code = vd.code WHERE vd.domain_code = 'LAB'
)
SELECT code, label, category, n_studies,
       CAST(row_number() OVER (ORDER BY blank, CASE WHEN NOT blank THEN category END, code) - 1 AS INTEGER) AS pos
FROM rows
"""

SEARCH_TERMS_SQL = """
WITH terms AS (
  SELECT code AS term FROM variable_dict WHERE domain_code = 'LAB'
  UNION SELECT label FROM variable_dict WHERE domain_code = 'LAB' AND label IS NOT NULL
)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS pos FROM terms
"""

FACET_VALIDATE_SQL = """
SELECT f.name, f.field_name, count(v.value) AS n_values,
       count(v.value) FILTER (WHERE NOT regexp_full_match(v.value, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')) AS n_bad,
       count(v.value) FILTER (WHERE NOT regexp_full_match(v.value, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')) = 0
         AS valid
FROM facet_defs f LEFT JOIN study_values v ON v.field_name = f.field_name
WHERE f.widget = 'double slider' AND f.field_name IS NOT NULL
GROUP BY 1, 2
"""

FILTER_FULL_RANGE_SQL = f"""
WITH b AS ({FACET_BOUNDS_SQL}),
s(name, lo, hi, lo_text, hi_text, kind) AS (VALUES
  ('COUNTRY', NULL, NULL, NULL, NULL, 'empty'),
  ('START_YEAR', 1900, 2100, NULL, NULL, 'range'),
  ('STOP_YEAR', 2000, 2100, NULL, NULL, 'range'),
  ('SUBJECT_COUNT', 100, 1000000000, NULL, NULL, 'range'),
  ('AGECAT', NULL, NULL, 'Prenatal', 'Two Years Plus', 'labels'))
SELECT s.name,
       CASE s.kind WHEN 'empty' THEN false
                   WHEN 'range' THEN NOT (b.lo IS NULL OR (s.lo <= b.lo AND s.hi >= b.hi))
                   ELSE NOT coalesce(s.lo_text = b.first_option AND s.hi_text = b.last_option, false) END AS active
FROM s LEFT JOIN b ON b.name = s.name
"""
