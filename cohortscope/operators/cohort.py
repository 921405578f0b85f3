"""Cohort selection: which studies meet a set of facet selections.

A checkbox matches a study holding any selected value (field facet) or
having a fact tagged by any selected code (domain facet). A double slider
matches a study with a numeric value, or a fact whose code read as a number,
inside the closed range. A discrete slider selects every option between two
labels in the facet's option order. Each facet is matched per study on its
own; the cohort is the studies matching every active facet, and with no
active facet it is every study.

Facts are scanned once per call: all code selections are joined to the
exploded fact codes in one broadcast join, and all field selections likewise
to ``study_values``. Those broadcast sides are built from the caller's
selections, so their size is bounded by the parameters, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.functions import is_int_text, to_number
from cohortscope.functions.numbers import CODE_NUMBER_PATTERN
from cohortscope.operators.dictionary import facet_targets, variables
from cohortscope.operators.options import option_order, option_values
from cohortscope.functions.ordering import small_positions, with_positions
from cohortscope.selection import Between, Selection, selections_frame
from cohortscope.session import ensure_checkpoint_dir


def fact_codes(facts: DataFrame) -> DataFrame:
    """One row per fact and codes entry: study_id, domain_code, code."""
    return facts.select("study_id", F.inline("codes"))


def catalog_codes(cat: Catalog) -> DataFrame:
    """(study_id, domain_code, code) rows to match code facets against: the
    stored rollup when the catalogue has one, else the facts' codes."""
    if cat.code_rollup is not None:
        return cat.code_rollup.select("study_id", "domain_code", "code")
    return fact_codes(cat.facts)


def distinct_study_codes(cat: Catalog) -> DataFrame:
    """Distinct (study_id, domain_code, code) of the catalogue: the stored
    rollup's keys when there is one, else aggregated from the facts."""
    if cat.code_rollup is not None:
        return cat.code_rollup.select("study_id", "domain_code", "code")
    return study_codes(cat.facts)


def study_codes(facts: DataFrame) -> DataFrame:
    """Distinct (study_id, domain_code, code); partial aggregation runs
    before the shuffle, so a study holding many facts stays cheap."""
    return fact_codes(facts).distinct()


def _numeric_value(c: Column) -> Column:
    return to_number(F.regexp_replace(c, ",", ""))


def _field_between_checked(sel_fields: DataFrame, study_values: DataFrame) -> DataFrame:
    """Discrete-slider selections on fields; fails at once if a bound is
    not a stored value of the field."""
    between = sel_fields.where(F.col("kind") == "between")
    bounds = (
        study_values.join(F.broadcast(between.select("name", "field_name", "lo_text", "hi_text")), "field_name")
        .groupBy("name")
        .agg(
            F.bool_or(F.col("value") == F.col("lo_text")).alias("has_lo"),
            F.bool_or(F.col("value") == F.col("hi_text")).alias("has_hi"),
        )
    )
    checked = between.join(bounds, "name", "left")
    bad = checked.where(~F.coalesce(F.col("has_lo") & F.col("has_hi"), F.lit(False))).select("name").first()
    if bad is not None:
        raise ValueError(f"slider bound is not a stored value of facet {bad['name']}")
    return checked.select("name", "field_name", "kind", "vals", "lo", "hi", "lo_text", "hi_text")


def _label_ranges_to_codes(sel_domains: DataFrame, cat: Catalog) -> DataFrame:
    """Discrete-slider selections on domains as checkbox selections: the
    codes whose option position lies between the bounds' first positions."""
    between = sel_domains.where(F.col("kind") == "between").select("name", "domain_code", "lo_text", "hi_text")
    opts = option_values(cat.facet_defs, cat.domain_defs, cat.study_values, cat.variable_dict).join(
        F.broadcast(between.select("name")), "name", "left_semi"
    )
    ranked = with_positions(opts, option_order(), partition_by=["name"])
    first_pos = ranked.groupBy("name", "label").agg(F.min("pos").alias("label_pos"))
    lo = first_pos.select("name", F.col("label").alias("lo_text"), F.col("label_pos").alias("lo_pos"))
    hi = first_pos.select("name", F.col("label").alias("hi_text"), F.col("label_pos").alias("hi_pos"))
    bounded = between.join(lo, ["name", "lo_text"], "left").join(hi, ["name", "hi_text"], "left")
    bad = bounded.where(F.col("lo_pos").isNull() | F.col("hi_pos").isNull()).select("name").first()
    if bad is not None:
        raise ValueError(f"unknown option label in facet {bad['name']}")
    checked = bounded.select("name", "domain_code", "lo_pos", "hi_pos")
    codes = ranked.join(checked, "name").where(F.col("pos").between(F.col("lo_pos"), F.col("hi_pos")))
    selected = codes.groupBy("name", "domain_code").agg(F.collect_list("value").alias("vals"))
    return checked.select("name", "domain_code").join(selected, ["name", "domain_code"], "left").select(
        "name", "domain_code", F.lit("any").alias("kind"),
        F.coalesce("vals", F.array().cast("array<string>")).alias("vals"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
    )


def resolve(cat: Catalog, sel: DataFrame) -> DataFrame:
    """Selections joined to their facets; names without a facet drop out."""
    targets = facet_targets(cat.facet_defs, cat.domain_defs).select(
        "name", "target_kind", "field_name", "domain_code"
    )
    return sel.join(targets, "name")


def facet_matches(cat: Catalog, sel: DataFrame, with_between: bool = True,
                  codes: DataFrame | None = None) -> DataFrame:
    """(study_id, name) for every value or fact matching a selected facet;
    a pair repeats when several values or facts match, so callers reduce
    per study (``collect_set``, deduplicated map-side).

    ``with_between=False`` skips the discrete-slider branches when the
    selections hold no :class:`Between`; that is known from the parameters
    alone. ``codes`` may pass (study_id, domain_code, code) rows already
    computed for the same catalogue, so one scan of the facts serves both."""
    resolved = resolve(cat, sel)
    fields = resolved.where(F.col("target_kind") == "field")
    field_sel = fields.where(F.col("kind") != "between").select(
        "name", "field_name", "kind", "vals", "lo", "hi", "lo_text", "hi_text"
    )
    if with_between:
        field_sel = field_sel.unionByName(_field_between_checked(fields, cat.study_values))
    sv = cat.study_values
    field_hits = sv.join(F.broadcast(field_sel), "field_name").where(
        ((F.col("kind") == "any") & F.array_contains("vals", F.col("value")))
        | ((F.col("kind") == "range") & _numeric_value(F.col("value")).between(F.col("lo"), F.col("hi")))
        | ((F.col("kind") == "between") & F.col("value").between(F.col("lo_text"), F.col("hi_text")))
    ).select("study_id", "name")

    domains = resolved.where(F.col("target_kind") == "domain")
    code_sel = domains.where(F.col("kind") != "between").select(
        "name", "domain_code", "kind", "vals", "lo", "hi"
    )
    if with_between:
        code_sel = code_sel.unionByName(_label_ranges_to_codes(domains, cat))
    code_rows = catalog_codes(cat) if codes is None else codes
    code_hits = code_rows.join(F.broadcast(code_sel), "domain_code").where(
        ((F.col("kind") == "any") & F.array_contains("vals", F.col("code")))
        | ((F.col("kind") == "range")
           & to_number(F.col("code"), CODE_NUMBER_PATTERN).between(F.col("lo"), F.col("hi")))
    ).select("study_id", "name")
    return field_hits.unionByName(code_hits)


def _has_between(selections: Sequence[Selection]) -> bool:
    return any(isinstance(s, Between) for s in selections)


def active_facets(cat: Catalog, sel: DataFrame) -> DataFrame:
    """Names of the selections that target a facet."""
    return resolve(cat, sel).select("name").distinct()


def study_status(cat: Catalog, sel: DataFrame, with_between: bool = True,
                 codes: DataFrame | None = None) -> DataFrame:
    """Per study: how many active facets it fails, and which one if exactly
    one. Columns: study_id, n_failed, failed_facet."""
    active = active_facets(cat, sel)
    n_active = active.select(F.count(F.lit(1))).scalar()
    names = active.select(F.sort_array(F.collect_list("name"))).scalar()
    matched = facet_matches(cat, sel, with_between, codes).groupBy("study_id").agg(F.collect_set("name").alias("matched"))
    joined = cat.studies.select("study_id").join(matched, "study_id", "left")
    got = F.coalesce(F.col("matched"), F.array().cast("array<string>"))
    n_failed = (n_active - F.size(got)).cast("int")
    return joined.select(
        "study_id",
        n_failed.alias("n_failed"),
        F.when(n_failed == 1, F.get(F.array_except(names, got), 0)).alias("failed_facet"),
    )


def cohort(cat: Catalog, selections: Sequence[Selection]) -> DataFrame:
    """Studies meeting every active facet; every study when none is active."""
    sel = selections_frame(cat.spark, selections)
    if not selections or all(getattr(s, "empty", False) for s in selections):
        return cat.studies.select("study_id")
    n_active = active_facets(cat, sel).select(F.count(F.lit(1))).scalar()
    per_study = facet_matches(cat, sel, _has_between(selections)).groupBy("study_id").agg(
        F.size(F.collect_set("name")).alias("n")
    )
    return (
        cat.studies.select("study_id")
        .join(per_study, "study_id", "left")
        .where(F.coalesce(F.col("n"), F.lit(0)) == n_active)
        .select("study_id")
    )


def select_studies(studies: DataFrame, ids: Sequence[str] | None = None,
                   selections: Sequence[Selection] | None = None) -> DataFrame:
    """A cohort from explicit study ids (exact, case-sensitive). Unknown ids
    are ignored; an empty id list gives no studies. Ids and facets together
    are refused."""
    if ids and selections:
        raise ValueError("choose studies either by id or by facets, not both")
    wanted = studies.sparkSession.createDataFrame([(i,) for i in dict.fromkeys(ids or [])], "study_id string")
    return studies.select("study_id").join(F.broadcast(wanted), "study_id", "left_semi")


BROADCAST_COHORT_ROWS = 2_000_000


def restrict(df: DataFrame, cohort_ids: DataFrame, studies: DataFrame | None = None,
             max_broadcast_rows: int = BROADCAST_COHORT_ROWS) -> DataFrame:
    """Rows of ``df`` whose study is in the cohort.

    A cohort is a subset of ``studies``, so the study count bounds its
    size. Up to ``max_broadcast_rows`` studies the cohort is broadcast and
    the large side is filtered where it lies, with no shuffle; above that a
    shuffle semi-join takes over. Without ``studies`` the cohort itself is
    materialised (checkpointed) and counted."""
    ids = cohort_ids.select("study_id")
    if studies is not None:
        bound = studies.count()
    else:
        ensure_checkpoint_dir(ids.sparkSession)
        ids = ids.checkpoint(eager=True)
        bound = ids.count()
    if bound <= max_broadcast_rows:
        return df.join(F.broadcast(ids), "study_id", "left_semi")
    return df.join(ids, "study_id", "left_semi")


# Single-facet filters ------------------------------------------------------

def attr_in(studies: DataFrame, study_values: DataFrame, field: str, values: Sequence[str]) -> DataFrame:
    """Studies with a value of ``field`` equal to a selected value exactly."""
    hits = study_values.where((F.col("field_name") == field) & F.col("value").isin(list(values)))
    return studies.select("study_id").join(hits, "study_id", "left_semi")


def attr_range(studies: DataFrame, study_values: DataFrame, field: str, lo: float, hi: float) -> DataFrame:
    """Studies with a numeric value of ``field`` in ``[lo, hi]``; commas are
    thousands separators."""
    hits = study_values.where(
        (F.col("field_name") == field) & _numeric_value(F.col("value")).between(float(lo), float(hi))
    )
    return studies.select("study_id").join(hits, "study_id", "left_semi")


def attr_between(studies: DataFrame, study_values: DataFrame, field: str, lo: str, hi: str) -> DataFrame:
    """Studies with a value of ``field`` between two stored values in text
    (code point) order. Fails when a bound is not a stored value."""
    values = study_values.where(F.col("field_name") == field)
    found = values.where(F.col("value").isin(lo, hi)).select("value").distinct().count()
    if found < len({lo, hi}):
        raise ValueError(f"slider bound is not a stored value of {field}")
    hits = values.where(F.col("value").between(lo, hi))
    return studies.select("study_id").join(hits, "study_id", "left_semi")


def code_in(studies: DataFrame, facts: DataFrame, domain: str, codes: Sequence[str]) -> DataFrame:
    """Studies with a fact tagged (domain, c) for a selected code c."""
    hits = fact_codes(facts).where((F.col("domain_code") == domain) & F.col("code").isin(list(codes)))
    return studies.select("study_id").join(hits.select("study_id").distinct(), "study_id", "left_semi")


def code_range(studies: DataFrame, facts: DataFrame, domain: str, lo: float, hi: float) -> DataFrame:
    """Studies with a fact whose ``domain`` code, read as a number, lies in
    ``[lo, hi]``."""
    hits = fact_codes(facts).where(
        (F.col("domain_code") == domain)
        & to_number(F.col("code"), CODE_NUMBER_PATTERN).between(float(lo), float(hi))
    )
    return studies.select("study_id").join(hits.select("study_id").distinct(), "study_id", "left_semi")


def code_between(studies: DataFrame, facts: DataFrame, variable_dict: DataFrame, domain: str,
                 lo_label: str, hi_label: str) -> DataFrame:
    """Studies with a fact tagged by a ``domain`` code whose option lies
    between two labels. Options are the domain's dictionary entries ordered
    by code read as an integer (others last, then by text); a label stands
    for its first position. Reversed bounds select nothing; an unknown label
    fails the job."""
    entries = variables(variable_dict).where(F.col("domain_code") == domain).select(
        "code", "label",
        F.when(is_int_text("code"), F.col("code").try_cast("long")).alias("k_num"),
    )
    ranked = small_positions(
        entries, [F.col("k_num").asc_nulls_last(), F.col("code")]
    )
    first = ranked.groupBy("label").agg(F.min("pos").alias("label_pos"))
    bounds = first.agg(
        F.min(F.when(F.col("label") == lo_label, F.col("label_pos"))).alias("lo_pos"),
        F.min(F.when(F.col("label") == hi_label, F.col("label_pos"))).alias("hi_pos"),
    ).first()
    if bounds["lo_pos"] is None or bounds["hi_pos"] is None:
        raise ValueError(f"unknown option label for {domain}")
    chosen = ranked.where(F.col("pos").between(bounds["lo_pos"], bounds["hi_pos"])).select("code")
    hits = fact_codes(facts).where(F.col("domain_code") == domain).join(chosen, "code", "left_semi")
    return studies.select("study_id").join(hits.select("study_id").distinct(), "study_id", "left_semi")


# The same results stated as SQL, for DuckDB over the same tables --------------------------------

NUMERIC_SV_CTE = """sv AS (
  SELECT study_id, field_name, value,
         CASE WHEN regexp_full_match(replace(value, ',', ''), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')
              THEN CAST(replace(value, ',', '') AS DOUBLE) END AS num
  FROM study_values
)"""

FACT_CODES_CTE = """fc AS (SELECT study_id, unnest(codes, recursive := true) FROM facts)"""

FILTER_ATTR_IN_SQL = """
SELECT study_id FROM studies WHERE study_id IN (
  SELECT study_id FROM study_values WHERE field_name = 'COUNTRY' AND value IN ('KEN', 'IND', 'BGD'))
"""

FILTER_ATTR_RANGE_SQL = f"""
WITH {NUMERIC_SV_CTE}
SELECT study_id FROM studies WHERE study_id IN (
  SELECT study_id FROM sv WHERE field_name = 'START_YEAR' AND num BETWEEN 2000 AND 2015)
"""

FILTER_ATTR_ORDINAL_SQL = """
SELECT study_id FROM studies WHERE study_id IN (
  SELECT study_id FROM study_values WHERE field_name = 'AGE_LOWER_LIMIT' AND value >= '12' AND value <= '6')
"""

FILTER_CODE_IN_SQL = f"""
WITH {FACT_CODES_CTE}
SELECT study_id FROM studies WHERE study_id IN (
  SELECT study_id FROM fc WHERE domain_code = 'LAB' AND code IN ('PMIKU', 'QRDM91', 'WEVHQ'))
"""

FILTER_CODE_RANGE_SQL = f"""
WITH {FACT_CODES_CTE}
SELECT study_id FROM studies WHERE study_id IN (
  SELECT study_id FROM fc WHERE domain_code = 'AGECAT'
    AND regexp_full_match(code, '[+-]?[0-9]+(\\.[0-9]+)?') AND CAST(code AS DOUBLE) BETWEEN 0 AND 6)
"""

FILTER_CODE_ORDINAL_SQL = f"""
WITH {FACT_CODES_CTE},
opts AS (
  SELECT code, label, row_number() OVER (
           ORDER BY CASE WHEN regexp_full_match(code, '-?[0-9]+') THEN TRY_CAST(code AS BIGINT) END ASC NULLS LAST,
                    code) - 1 AS pos
  FROM (SELECT DISTINCT ON (code) code, label FROM variable_dict WHERE domain_code = 'AGECAT')
),
b AS (SELECT (SELECT min(pos) FROM opts WHERE label = 'Birth') AS lo,
             (SELECT min(pos) FROM opts WHERE label = 'Year 1.00') AS hi)
SELECT study_id FROM studies WHERE study_id IN (
  SELECT study_id FROM fc WHERE domain_code = 'AGECAT'
    AND code IN (SELECT code FROM opts, b WHERE pos BETWEEN b.lo AND b.hi))
"""

FILTER_COHORT_SQL = f"""
WITH {NUMERIC_SV_CTE}, {FACT_CODES_CTE}
SELECT study_id FROM studies
WHERE study_id IN (SELECT study_id FROM study_values WHERE field_name = 'STUDY_TYPE'
                   AND value IN ('Longitudinal Cohort', 'Randomized Trial'))
  AND study_id IN (SELECT study_id FROM study_values WHERE field_name = 'COUNTRY'
                   AND value IN ('KEN', 'IND', 'BGD', 'PAK', 'NPL', 'TZA', 'UGA', 'MWI'))
  AND study_id IN (SELECT study_id FROM fc WHERE domain_code = 'LAB' AND code IN ('SNO81', 'RYW', 'YTVL'))
  AND study_id IN (SELECT study_id FROM sv WHERE field_name = 'START_YEAR' AND num BETWEEN 1995 AND 2020)
"""

COHORT_SIZE_SQL = f"""
WITH c AS ({FILTER_COHORT_SQL})
SELECT (SELECT count(*) FROM c) AS n_selected, (SELECT count(*) FROM studies) AS n_total
"""

SELECT_STUDIES_SQL = """
SELECT study_id FROM studies WHERE study_id IN ('PANCOHORT01', 'pancohort01', 'NO_SUCH_STUDY')
"""

FLAGSHIP_COHORT_COVERAGE_SQL = f"""
WITH fc2 AS (SELECT study_id, n_obs, n_subj, unnest(codes, recursive := true) FROM facts),
{FACT_CODES_CTE}
SELECT study_id, domain_code, max(n_obs) AS n_obs, max(n_subj) AS n_subj
FROM fc2
WHERE study_id IN (SELECT study_id FROM studies)
  AND study_id IN (SELECT study_id FROM study_values WHERE field_name = 'STUDY_TYPE'
                   AND value IN ('Longitudinal Cohort', 'Randomized Trial'))
  AND study_id IN (SELECT study_id FROM fc WHERE domain_code = 'LAB' AND code IN ('SNO81', 'RYW', 'YTVL'))
GROUP BY study_id, domain_code
"""
