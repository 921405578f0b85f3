"""Coverage roll-ups over facts: by study and domain, variable and age band.

Facts are pre-aggregated counts tagged by codes (domain_code, code). Each
roll-up explodes the codes once, keeps map-side partial aggregation ahead of
every shuffle, and joins labels from the dictionaries only after
aggregating, so the dictionary joins see aggregated rows, not facts.

Two roll-ups take the maximum of each measure independently (per study and
domain, and per study and variable); the age-band roll-up sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions import is_int_text
from cohortscope.functions.ordering import small_positions, with_positions
from cohortscope.operators.dictionary import measurement_domains, variables

# Domain codes of the code pivot and the output column for each.
PIVOT_DOMAINS: tuple[tuple[str, str], ...] = (
    ("lab", "LAB"), ("micro", "MICRO"), ("growth", "GROWTH"), ("vitals", "VITALS"),
    ("diet", "DIET"), ("cogn", "COGN"), ("house", "HOUSE"), ("birth", "BIRTH"),
    ("mathx", "MATHX"), ("immun", "IMMUN"), ("sleep", "SLEEP"), ("spec", "*SPEC"),
    ("agecat", "AGECAT"), ("reltive", "RELTIVE"),
)

AGE_QUALIFIER = "AGECAT"


def exploded(facts: DataFrame) -> DataFrame:
    """One row per fact and codes entry (facts without codes give none)."""
    return facts.select("obs_id", "study_id", "n_obs", "n_subj", F.inline("codes"))


def code_rollup(facts: DataFrame) -> DataFrame:
    """Per (study, domain, code): the largest n_obs, the largest n_subj and
    the number of facts tagged with that code.

    Stored beside the facts in every catalogue snapshot, it answers cohort
    matching, facet counts, domain summaries and variable coverage without
    scanning the facts: it is bounded by studies times codes, not by facts.
    """
    coded = facts.select("study_id", "n_obs", "n_subj", F.inline("codes"))
    return coded.groupBy("study_id", "domain_code", "code").agg(
        F.max("n_obs").alias("max_obs"), F.max("n_subj").alias("max_subj"), F.count(F.lit(1)).alias("n_facts")
    )


def summary_from_rollup(rollup: DataFrame) -> DataFrame:
    """:func:`domain_summary` from the stored rollup: the largest of the
    per-code maxima is the largest over the domain's facts."""
    return rollup.groupBy("study_id", "domain_code").agg(
        F.max("max_obs").alias("n_obs"), F.max("max_subj").alias("n_subj")
    )


def variable_counts_from_rollup(rollup: DataFrame, domain_defs: DataFrame, variable_dict: DataFrame) -> DataFrame:
    """:func:`variable_counts` from the stored rollup, a filter and a label
    join with no aggregation."""
    rows = rollup.join(measurement_domains(domain_defs), "domain_code", "left_semi").select(
        "study_id", "domain_code", F.col("code").alias("var_code"),
        F.col("max_obs").alias("n_obs"), F.col("max_subj").alias("n_subj"),
    )
    labelled = _with_labels(rows, variable_dict, "var_code", "domain_code", None, "var_label")
    return labelled.select("study_id", "domain_code", "var_code", "var_label", "n_obs", "n_subj")


def counts_long(facts: DataFrame, domain_defs: DataFrame) -> DataFrame:
    """Every fact spread into one row per code, with the domain's label."""
    labels = domain_defs.select("domain_code", F.col("label").alias("domain_label"))
    return exploded(facts).join(labels, "domain_code", "left").select(
        "obs_id", "study_id", "domain_code", "code", "domain_label", "n_obs", "n_subj"
    )


def domain_summary(facts: DataFrame) -> DataFrame:
    """Per (study, domain): the largest n_obs and the largest n_subj of the
    facts with a code of that domain, qualifiers counted as domains."""
    per_fact = facts.select(
        "study_id", "n_obs", "n_subj",
        F.explode(F.array_distinct(F.transform("codes", lambda c: c["domain_code"]))).alias("domain_code"),
    )
    return per_fact.groupBy("study_id", "domain_code").agg(
        F.max("n_obs").alias("n_obs"), F.max("n_subj").alias("n_subj")
    )


def code_pivot(facts: DataFrame, domains: Sequence[tuple[str, str]] = PIVOT_DOMAINS) -> DataFrame:
    """One row per fact, one column per domain holding its code there (the
    smallest if several, null if none). A projection: no shuffle."""
    def code_of(domain: str):
        tagged = F.filter("codes", lambda c: c["domain_code"] == domain)
        return F.array_min(F.transform(tagged, lambda c: c["code"]))

    cols = [code_of(code).alias(name) for name, code in domains]
    return facts.select("obs_id", "study_id", "n_obs", "n_subj", *cols)


def _with_labels(df: DataFrame, variable_dict: DataFrame, code_col: str, domain_col: str | None,
                 domain: str | None, label_col: str) -> DataFrame:
    vd = variables(variable_dict)
    if domain is not None:
        vd = vd.where(F.col("domain_code") == domain)
    right = vd.select(
        F.col("domain_code").alias("_d"), F.col("code").alias("_c"), F.col("label").alias(label_col)
    )
    cond = df[code_col] == right["_c"]
    cond = cond & ((df[domain_col] == right["_d"]) if domain_col else (right["_d"] == F.lit(domain)))
    return df.join(right, cond, "left").drop("_d", "_c")


def variable_counts(facts: DataFrame, domain_defs: DataFrame, variable_dict: DataFrame) -> DataFrame:
    """Per (study, measurement domain, variable): the largest n_obs and the
    largest n_subj of the facts tagged with that variable, with its label."""
    agg = (
        exploded(facts)
        .join(measurement_domains(domain_defs), "domain_code", "left_semi")
        .groupBy("study_id", "domain_code", F.col("code").alias("var_code"))
        .agg(F.max("n_obs").alias("n_obs"), F.max("n_subj").alias("n_subj"))
    )
    labelled = _with_labels(agg, variable_dict, "var_code", "domain_code", None, "var_label")
    return labelled.select("study_id", "domain_code", "var_code", "var_label", "n_obs", "n_subj")


def qualifier_sums(facts: DataFrame, domain_defs: DataFrame, qualifier: str = AGE_QUALIFIER) -> DataFrame:
    """:func:`variable_by_qualifier` without the labels."""
    with_q = facts.select(
        "study_id", "n_obs", "n_subj", "codes",
        F.filter("codes", lambda c: c["domain_code"] == qualifier).alias("_q"),
    ).where(F.size("_q") > 0)
    pairs = (
        with_q.select("study_id", "n_obs", "n_subj", "codes", F.explode("_q").alias("_qe"))
        .select("study_id", "n_obs", "n_subj", F.col("_qe.code").alias("qual_code"), F.inline("codes"))
    )
    return (
        pairs.join(measurement_domains(domain_defs), "domain_code", "left_semi")
        .groupBy("study_id", "domain_code", F.col("code").alias("var_code"), "qual_code")
        .agg(F.sum("n_obs").alias("n_obs"), F.sum("n_subj").alias("n_subj"))
    )


def variable_by_qualifier(facts: DataFrame, domain_defs: DataFrame, variable_dict: DataFrame,
                          qualifier: str = AGE_QUALIFIER) -> DataFrame:
    """Per (study, measurement domain, variable, qualifier code): the sums of
    n_obs and n_subj over facts tagged with both; repeated facts count."""
    sums = qualifier_sums(facts, domain_defs, qualifier)
    labelled = _with_labels(sums, variable_dict, "var_code", "domain_code", None, "var_label")
    labelled = _with_labels(labelled, variable_dict, "qual_code", None, qualifier, "qual_label")
    return labelled.select(
        "study_id", "domain_code", "var_code", "var_label", "qual_code", "qual_label", "n_obs", "n_subj"
    )


def domain_totals(var_counts: DataFrame, domain_defs: DataFrame) -> DataFrame:
    """Per measurement domain with data: the sum of per-study, per-variable
    maxima of n_obs, with its label and position by label, then code."""
    totals = var_counts.groupBy("domain_code").agg(F.sum("n_obs").alias("n_obs"))
    labelled = totals.join(domain_defs.select("domain_code", "label"), "domain_code", "left")
    ranked = small_positions(labelled, [F.col("label").asc_nulls_last(), F.col("domain_code")])
    return ranked.select("domain_code", "label", "n_obs", "pos")


def cross_study_rollup(by_qualifier: DataFrame) -> DataFrame:
    """Per (domain, variable, qualifier code): summed measures over studies
    and the number of studies with such a cell."""
    return by_qualifier.groupBy("domain_code", "var_code", "qual_code").agg(
        F.sum("n_obs").alias("n_obs"),
        F.sum("n_subj").alias("n_subj"),
        F.count(F.lit(1)).alias("n_studies"),
    )


def with_share(rollup: DataFrame) -> DataFrame:
    """Rollup cells with ``share``: the cell's study count over (the
    domain's largest count + 1). A window per domain computes it in the same
    pass; a domain's cross-study cells are at most its variables times the
    age bands, so each window partition is bounded by the dictionary, not by
    the facts."""
    peak = F.max("n_studies").over(Window.partitionBy("domain_code"))
    return rollup.withColumn("share", F.col("n_studies") / (peak + 1))


def coverage_share(rollup: DataFrame) -> DataFrame:
    """Each cross-study cell's study count scaled by its domain's largest."""
    return with_share(rollup).select("domain_code", "var_code", "qual_code", "n_studies", "share")


def matrix_extent(var_counts: DataFrame) -> DataFrame:
    """Per domain: the largest cell of its study-by-variable matrix."""
    return var_counts.groupBy("domain_code").agg(
        F.max("n_obs").alias("max_obs"), F.max("n_subj").alias("max_subj")
    )


def study_axis(studies: DataFrame) -> DataFrame:
    """Every study by id, with its 0-based position."""
    return with_positions(studies.select(F.col("study_id").alias("item")), [F.col("item")]).select(
        F.lit("study").alias("axis"), "item", "pos"
    )


def domain_axes(facts: DataFrame, domain_defs: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """The 'domain' axis (domains in the facts by label, then code) and one
    axis per domain (its codes, numerically when every code is an
    integer). Both are bounded by the dictionaries, not by the facts, which
    are not read where their ``rollup`` is stored."""
    tagged = facts.select(F.inline("codes")) if rollup is None else rollup
    codes = tagged.select("domain_code", "code").distinct()
    present = codes.select("domain_code").distinct().join(
        domain_defs.select("domain_code", "label"), "domain_code", "left"
    )
    domain_axis = small_positions(present, [F.col("label").asc_nulls_last(), F.col("domain_code")]).select(
        F.lit("domain").alias("axis"), F.col("domain_code").alias("item"), "pos"
    )
    all_int = codes.groupBy("domain_code").agg(F.bool_and(is_int_text("code")).alias("_all_int"))
    keyed = codes.join(all_int, "domain_code").withColumn(
        "_num", F.when(F.col("_all_int"), F.col("code").try_cast("decimal(38,0)"))
    )
    code_axes = small_positions(keyed, [F.col("_num").asc_nulls_last(), F.col("code")], ["domain_code"]).select(
        F.col("domain_code").alias("axis"), F.col("code").alias("item"), "pos"
    )
    return domain_axis.unionByName(code_axes)


def axis_order(studies: DataFrame, facts: DataFrame, domain_defs: DataFrame,
               rollup: DataFrame | None = None) -> DataFrame:
    """Positions on the coverage-matrix axes: 'study' (every study by id),
    'domain' and one axis per domain."""
    return study_axis(studies).unionByName(domain_axes(facts, domain_defs, rollup))


def age_coverage_matrix(studies: DataFrame, facts: DataFrame, domain_defs: DataFrame,
                        variable_dict: DataFrame, qualifier: str = AGE_QUALIFIER,
                        rollup: DataFrame | None = None) -> DataFrame:
    """The age-band heat map of every domain: cross-study cells with totals,
    study counts, shares, labels and axis positions. Labels are joined once,
    to the cells of all studies together."""
    cells = with_share(cross_study_rollup(qualifier_sums(facts, domain_defs, qualifier)))
    cells = _with_labels(cells, variable_dict, "var_code", "domain_code", None, "var_label")
    cells = _with_labels(cells, variable_dict, "qual_code", None, qualifier, "qual_label")
    axes = domain_axes(facts, domain_defs, rollup)
    x = axes.where(F.col("axis") == qualifier).select(F.col("item").alias("qual_code"), F.col("pos").alias("x_pos"))
    y = axes.select(F.col("axis").alias("domain_code"), F.col("item").alias("var_code"), F.col("pos").alias("y_pos"))
    return cells.join(x, "qual_code", "left").join(y, ["domain_code", "var_code"], "left").select(
        "domain_code", "var_code", "var_label", "qual_code", "qual_label",
        "n_obs", "n_subj", "n_studies", "share", "x_pos", "y_pos",
    )


def domain_coverage_matrix(studies: DataFrame, facts: DataFrame, domain_defs: DataFrame) -> DataFrame:
    """The summary heat map: per (study, domain) the largest measures, with
    the study's position on the study axis (every study, by id) and the
    domain's position on the domain axis (by label, then code)."""
    cells = domain_summary(facts)
    y = study_axis(studies).select(F.col("item").alias("study_id"), F.col("pos").alias("y_pos"))
    x = domain_axes(facts, domain_defs).where(F.col("axis") == "domain").select(
        F.col("item").alias("domain_code"), F.col("pos").alias("x_pos")
    )
    return cells.join(x, "domain_code", "left").join(y, "study_id", "left").select(
        "study_id", "domain_code", "n_obs", "n_subj", "x_pos", "y_pos"
    )


def variable_coverage_matrix(studies: DataFrame, facts: DataFrame, domain_defs: DataFrame,
                             variable_dict: DataFrame) -> DataFrame:
    """Each measurement domain's heat map by study and variable: per-study,
    per-variable maxima with the variable's position on its domain's axis and
    the study's position on the study axis."""
    cells = variable_counts(facts, domain_defs, variable_dict)
    y = study_axis(studies).select(F.col("item").alias("study_id"), F.col("pos").alias("y_pos"))
    x = domain_axes(facts, domain_defs).select(
        F.col("axis").alias("domain_code"), F.col("item").alias("var_code"), F.col("pos").alias("x_pos")
    )
    return cells.join(x, ["domain_code", "var_code"], "left").join(y, "study_id", "left").select(
        "domain_code", "study_id", "var_code", "var_label", "n_obs", "n_subj", "x_pos", "y_pos"
    )


def variable_bands(facts: DataFrame, domain_defs: DataFrame, qualifier: str = AGE_QUALIFIER) -> DataFrame:
    """Distinct (study_id, domain_code, var_code, band): the integer codes of
    ``qualifier`` that tag the same facts as a measurement variable."""
    banded = facts.select("study_id", "codes", F.explode(F.filter(
        "codes", lambda c: (c["domain_code"] == qualifier) & is_int_text(c["code"]))).alias("_b"))
    pairs = banded.select("study_id", F.col("_b.code").try_cast("long").alias("band"), F.inline("codes"))
    return pairs.where("band is not null and code is not null").join(
        measurement_domains(domain_defs), "domain_code", "left_semi"
    ).select("study_id", "domain_code", F.col("code").alias("var_code"), "band").distinct()


def longitudinal_coverage(bands: DataFrame) -> DataFrame:
    """How steadily each study followed each variable: its number of bands,
    the first and the last, and the longest run of bands in steps of one (the
    earliest of equally long ones), from :func:`variable_bands`.

    Bands of a run keep the same distance to their rank, so grouping by that
    distance finds the runs. A group is bounded by the qualifier's codes."""
    keys = ["study_id", "domain_code", "var_code"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("band"))
    runs = bands.withColumn("_run", F.col("band") - rank).groupBy(*keys, "_run").agg(
        F.count(F.lit(1)).alias("_n"), F.min("band").alias("_from"), F.max("band").alias("_to"))
    best = runs.groupBy(*keys).agg(
        F.sum("_n").alias("n_bands"), F.min("_from").alias("first_band"), F.max("_to").alias("last_band"),
        F.max(F.struct("_n", (-F.col("_from")).alias("_late"))).alias("_best"))
    return best.select(*keys, "n_bands", "first_band", "last_band", F.col("_best._n").alias("longest_run"),
                       (-F.col("_best._late")).alias("run_start"))


def catalog_totals(facts: DataFrame, studies: DataFrame) -> DataFrame:
    """Total n_obs over facts (each fact once; 0 if none) and the number of
    studies, as one row."""
    n_studies = studies.select(F.count(F.lit(1))).scalar()
    return facts.agg(F.coalesce(F.sum("n_obs"), F.lit(0)).cast("long").alias("n_obs")).select(
        "n_obs", n_studies.alias("n_studies")
    )


# The same results stated as SQL, for DuckDB over the same tables --------------------------------

FACT_CODES_CTE = """fc AS (
  SELECT obs_id, study_id, n_obs, n_subj, unnest(codes, recursive := true) FROM facts
)"""

COUNTS_LONG_SQL = f"""
WITH {FACT_CODES_CTE}
SELECT fc.obs_id, fc.study_id, fc.domain_code, fc.code, d.label AS domain_label, fc.n_obs, fc.n_subj
FROM fc LEFT JOIN domain_defs d ON d.domain_code = fc.domain_code
"""

DOMAIN_SUMMARY_SQL = f"""
WITH {FACT_CODES_CTE}
SELECT study_id, domain_code, max(n_obs) AS n_obs, max(n_subj) AS n_subj
FROM fc GROUP BY study_id, domain_code
"""

CODE_PIVOT_SQL = "SELECT obs_id, study_id, n_obs, n_subj, " + ", ".join(
    f"list_min([c.code FOR c IN codes IF c.domain_code = '{code}']) AS {name}" for name, code in PIVOT_DOMAINS
) + " FROM facts"

VD_CTE = "vd AS (SELECT DISTINCT ON (domain_code, code) domain_code, code, label, category FROM variable_dict)"

VARIABLE_COUNTS_SQL = f"""
WITH {FACT_CODES_CTE}, {VD_CTE}
SELECT fc.study_id, fc.domain_code, fc.code AS var_code, any_value(vd.label) AS var_label,
       max(fc.n_obs) AS n_obs, max(fc.n_subj) AS n_subj
FROM fc JOIN domain_defs d ON d.domain_code = fc.domain_code AND NOT d.is_qualifier
LEFT JOIN vd ON vd.domain_code = fc.domain_code AND vd.code = fc.code
GROUP BY 1, 2, 3
"""

VARIABLE_BY_QUALIFIER_SQL = f"""
WITH {FACT_CODES_CTE}, {VD_CTE},
ages AS (SELECT obs_id, code AS qual_code FROM fc WHERE domain_code = 'AGECAT'),
vars AS (SELECT fc.* FROM fc JOIN domain_defs d ON d.domain_code = fc.domain_code AND NOT d.is_qualifier),
cells AS (
  SELECT v.study_id, v.domain_code, v.code AS var_code, a.qual_code,
         CAST(sum(v.n_obs) AS BIGINT) AS n_obs, CAST(sum(v.n_subj) AS BIGINT) AS n_subj
  FROM vars v JOIN ages a ON a.obs_id = v.obs_id GROUP BY 1, 2, 3, 4
)
SELECT c.study_id, c.domain_code, c.var_code, v1.label AS var_label, c.qual_code, v2.label AS qual_label,
       c.n_obs, c.n_subj
FROM cells c
LEFT JOIN vd v1 ON v1.domain_code = c.domain_code AND v1.code = c.var_code
LEFT JOIN vd v2 ON v2.domain_code = 'AGECAT' AND v2.code = c.qual_code
"""

DOMAIN_TOTALS_SQL = f"""
WITH vc AS ({VARIABLE_COUNTS_SQL}),
t AS (SELECT domain_code, CAST(sum(n_obs) AS BIGINT) AS n_obs FROM vc GROUP BY 1)
SELECT t.domain_code, d.label, t.n_obs,
       CAST(row_number() OVER (ORDER BY d.label ASC NULLS LAST, t.domain_code) - 1 AS INTEGER) AS pos
FROM t LEFT JOIN domain_defs d ON d.domain_code = t.domain_code
"""

CROSS_STUDY_ROLLUP_SQL = f"""
WITH q AS ({VARIABLE_BY_QUALIFIER_SQL})
SELECT domain_code, var_code, qual_code, CAST(sum(n_obs) AS BIGINT) AS n_obs,
       CAST(sum(n_subj) AS BIGINT) AS n_subj, count(DISTINCT study_id) AS n_studies
FROM q GROUP BY 1, 2, 3
"""

COVERAGE_SHARE_SQL = f"""
WITH r AS ({CROSS_STUDY_ROLLUP_SQL})
SELECT domain_code, var_code, qual_code, n_studies,
       n_studies / (max(n_studies) OVER (PARTITION BY domain_code) + 1) AS share
FROM r
"""

MATRIX_EXTENT_SQL = f"""
WITH vc AS ({VARIABLE_COUNTS_SQL})
SELECT domain_code, max(n_obs) AS max_obs, max(n_subj) AS max_subj FROM vc GROUP BY 1
"""

AXIS_ORDER_SQL = f"""
WITH {FACT_CODES_CTE},
codes AS (SELECT DISTINCT domain_code, code FROM fc),
ints AS (SELECT domain_code, bool_and(regexp_full_match(code, '-?[0-9]+')) AS all_int FROM codes GROUP BY 1),
doms AS (SELECT DISTINCT c.domain_code, d.label FROM codes c LEFT JOIN domain_defs d USING (domain_code))
SELECT 'study' AS axis, study_id AS item, CAST(row_number() OVER (ORDER BY study_id) - 1 AS INTEGER) AS pos
FROM studies
UNION ALL
SELECT 'domain', domain_code,
       CAST(row_number() OVER (ORDER BY label ASC NULLS LAST, domain_code) - 1 AS INTEGER) FROM doms
UNION ALL
SELECT c.domain_code, c.code,
       CAST(row_number() OVER (PARTITION BY c.domain_code
            ORDER BY CASE WHEN i.all_int THEN CAST(c.code AS HUGEINT) END ASC NULLS LAST, c.code) - 1 AS INTEGER)
FROM codes c JOIN ints i USING (domain_code)
"""

AGE_COVERAGE_MATRIX_SQL = f"""
WITH r AS ({CROSS_STUDY_ROLLUP_SQL}),
ax AS ({AXIS_ORDER_SQL}),
{VD_CTE}
SELECT r.domain_code, r.var_code, v1.label AS var_label, r.qual_code, v2.label AS qual_label,
       r.n_obs, r.n_subj, r.n_studies,
       r.n_studies / (max(r.n_studies) OVER (PARTITION BY r.domain_code) + 1) AS share,
       x.pos AS x_pos, y.pos AS y_pos
FROM r
LEFT JOIN vd v1 ON v1.domain_code = r.domain_code AND v1.code = r.var_code
LEFT JOIN vd v2 ON v2.domain_code = 'AGECAT' AND v2.code = r.qual_code
LEFT JOIN ax x ON x.axis = 'AGECAT' AND x.item = r.qual_code
LEFT JOIN ax y ON y.axis = r.domain_code AND y.item = r.var_code
"""

CATALOG_TOTALS_SQL = """
SELECT CAST(coalesce((SELECT sum(n_obs) FROM facts), 0) AS BIGINT) AS n_obs,
       (SELECT count(*) FROM studies) AS n_studies
"""

DOMAIN_COVERAGE_MATRIX_SQL = f"""
WITH s AS ({DOMAIN_SUMMARY_SQL}), ax AS ({AXIS_ORDER_SQL})
SELECT s.study_id, s.domain_code, s.n_obs, s.n_subj, x.pos AS x_pos, y.pos AS y_pos
FROM s LEFT JOIN ax x ON x.axis = 'domain' AND x.item = s.domain_code
LEFT JOIN ax y ON y.axis = 'study' AND y.item = s.study_id
"""

VARIABLE_COVERAGE_MATRIX_SQL = f"""
WITH v AS ({VARIABLE_COUNTS_SQL}), ax AS ({AXIS_ORDER_SQL})
SELECT v.domain_code, v.study_id, v.var_code, v.var_label, v.n_obs, v.n_subj, x.pos AS x_pos, y.pos AS y_pos
FROM v LEFT JOIN ax x ON x.axis = v.domain_code AND x.item = v.var_code
LEFT JOIN ax y ON y.axis = 'study' AND y.item = v.study_id
"""

VARIABLE_BY_FAMILY_MEMBER_SQL = VARIABLE_BY_QUALIFIER_SQL.replace("'AGECAT'", "'RELTIVE'")

BANDS_CTE = FACT_CODES_CTE + """,
bands AS (
  SELECT DISTINCT v.study_id, v.domain_code, v.code AS var_code, CAST(a.code AS BIGINT) AS band
  FROM fc v JOIN domain_defs d ON d.domain_code = v.domain_code AND NOT d.is_qualifier
  JOIN fc a ON a.obs_id = v.obs_id AND a.domain_code = 'AGECAT' AND regexp_full_match(a.code, '-?[0-9]+')
  WHERE v.code IS NOT NULL
)"""

LONGITUDINAL_COVERAGE_SQL = f"""
WITH {BANDS_CTE},
starts AS (
  SELECT *, CASE WHEN band = lag(band) OVER w + 1 THEN 0 ELSE 1 END AS is_start FROM bands
  WINDOW w AS (PARTITION BY study_id, domain_code, var_code ORDER BY band)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY study_id, domain_code, var_code ORDER BY band) AS run FROM starts
),
runs AS (SELECT study_id, domain_code, var_code, run, count(*) AS n, min(band) AS b, max(band) AS e
         FROM numbered GROUP BY ALL)
SELECT study_id, domain_code, var_code, CAST(sum(n) AS BIGINT) AS n_bands, min(b) AS first_band, max(e) AS last_band,
       max(n) AS longest_run, arg_min(b, (-n, b)) AS run_start
FROM runs GROUP BY 1, 2, 3
"""
