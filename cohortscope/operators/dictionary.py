"""Configuration lookups shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions import default_label


def variables(variable_dict: DataFrame) -> DataFrame:
    """One entry per (domain_code, code); repeated copies collapse."""
    return variable_dict.dropDuplicates(["domain_code", "code"])


def measurement_domains(domain_defs: DataFrame) -> DataFrame:
    """Codes of the non-qualifier domains."""
    return domain_defs.where(~F.col("is_qualifier")).select("domain_code")


def field_labels(field_defs: DataFrame) -> DataFrame:
    """(field_name, label) with the default label where none is set."""
    return field_defs.select(
        "field_name", F.coalesce("label", default_label("field_name")).alias("label")
    )


def facet_targets(facet_defs: DataFrame, domain_defs: DataFrame) -> DataFrame:
    """Facets with exactly one target: a metadata field or a domain.

    Columns: name, label, widget, target_kind ('field' or 'domain'),
    field_name, domain_code, is_qualifier (false for fields).
    """
    single = facet_defs.where(F.col("field_name").isNull() != F.col("domain_code").isNull())
    quals = domain_defs.select("domain_code", F.col("is_qualifier").alias("_q"))
    return (
        single.join(quals, "domain_code", "left")
        .select(
            "name", "label", "widget",
            F.when(F.col("field_name").isNotNull(), F.lit("field")).otherwise(F.lit("domain")).alias("target_kind"),
            "field_name", "domain_code",
            F.coalesce(F.col("_q"), F.lit(False)).alias("is_qualifier"),
        )
    )
