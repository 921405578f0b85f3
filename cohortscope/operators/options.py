"""Facet options: what each facet offers, in the order it shows them.

* Field facet: the distinct stored values of the field; the label is the
  value; ordered by text (code point).
* Measurement-domain facet: the domain's dictionary entries; the value is
  the code; ordered by label (missing labels last), then code.
* Qualifier facet: its dictionary entries ordered by the code read as an
  integer, codes that are not integers last, then by code text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions import is_int_text
from cohortscope.functions.ordering import with_positions
from cohortscope.operators.dictionary import facet_targets, variables

def option_order() -> list[Column]:
    """Sort keys of options inside a facet (see the module docstring)."""
    return [
        F.col("k_num").asc_nulls_last(),
        F.col("k_text").asc_nulls_last(),
        F.col("value").asc_nulls_last(),
    ]


def option_values(facet_defs: DataFrame, domain_defs: DataFrame, study_values: DataFrame,
                  variable_dict: DataFrame) -> DataFrame:
    """Every (facet, option) with its sort keys, without positions.

    Columns: name, widget, target_kind, is_qualifier, value, label, k_num,
    k_text. Field options come from one aggregation of ``study_values``; the
    facet side is configuration, left to Spark's broadcast size check.
    """
    targets = facet_targets(facet_defs, domain_defs)
    field_facets = targets.where(F.col("target_kind") == "field")
    values = study_values.select("field_name", "value").distinct()
    field_opts = values.join(field_facets, "field_name").select(
        "name", "widget", "target_kind", "is_qualifier", "value",
        F.col("value").alias("label"),
        F.lit(None).cast("long").alias("k_num"),
        F.col("value").alias("k_text"),
    )
    domain_facets = targets.where(F.col("target_kind") == "domain")
    vd = variables(variable_dict).select("domain_code", "code", F.col("label").alias("var_label"))
    code_num = F.when(is_int_text("code"), F.col("code").try_cast("long"))
    domain_opts = vd.join(domain_facets, "domain_code").select(
        "name", "widget", "target_kind", "is_qualifier",
        F.col("code").alias("value"),
        F.col("var_label").alias("label"),
        F.when(F.col("is_qualifier"), code_num).alias("k_num"),
        F.when(F.col("is_qualifier"), F.col("code")).otherwise(F.col("var_label")).alias("k_text"),
    )
    return field_opts.unionByName(domain_opts)


def facet_options(facet_defs: DataFrame, domain_defs: DataFrame, study_values: DataFrame,
                  variable_dict: DataFrame) -> DataFrame:
    """One row per facet and option with its 0-based position ``pos``."""
    opts = option_values(facet_defs, domain_defs, study_values, variable_dict)
    ranked = with_positions(opts, option_order(), partition_by=["name"])
    return ranked.select("name", "value", "label", "pos", "widget", "target_kind", "is_qualifier")


FACET_OPTIONS_SQL = """
WITH t AS (
  SELECT f.name, f.field_name, f.domain_code, coalesce(d.is_qualifier, false) AS q
  FROM facet_defs f LEFT JOIN domain_defs d ON d.domain_code = f.domain_code
  WHERE (f.field_name IS NULL) <> (f.domain_code IS NULL)
), vd AS (SELECT DISTINCT ON (domain_code, code) domain_code, code, label FROM variable_dict),
o AS (
  SELECT t.name, v.value, v.value AS label, NULL::BIGINT AS k_num, v.value AS k_text
  FROM t JOIN (SELECT DISTINCT field_name, value FROM study_values) v ON v.field_name = t.field_name
  UNION ALL
  SELECT t.name, vd.code, vd.label,
         CASE WHEN t.q AND regexp_full_match(vd.code, '-?[0-9]+') THEN TRY_CAST(vd.code AS BIGINT) END,
         CASE WHEN t.q THEN vd.code ELSE vd.label END
  FROM t JOIN vd ON vd.domain_code = t.domain_code
)
SELECT name, value, label,
       CAST(row_number() OVER (PARTITION BY name ORDER BY k_num ASC NULLS LAST, k_text ASC NULLS LAST, value) - 1 AS INTEGER) AS pos
FROM o
"""
