"""Configuration upserts: domains, field settings and facets.

Configuration tables are small; every change is a set operation that
returns the new table (insert what is absent, update by key)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.catalog import Catalog
from cohortscope.operators.study_ingest import type_validate


@dataclass(frozen=True)
class ConfigUpdate:
    """New settings, and what became of each of them: ``changes`` has a row
    per domain, field and facet with kind, name, its settings and change."""

    domain_defs: DataFrame
    field_defs: DataFrame
    facet_defs: DataFrame
    changes: DataFrame


def checked_update(cat: Catalog, domains: DataFrame, fields: DataFrame, facets: DataFrame) -> ConfigUpdate:
    """Apply an update of the configuration as far as the stored values allow.

    Domains and facets are added if their name is free, and existing ones
    stay ('kept'). Settings of existing fields are replaced ('updated'; a null
    setting keeps the stored one) unless a stored value doesn't fit the new
    type, which leaves the field as it is ('refused'). Unknown fields are
    ignored. Names compare exactly. The three updates have the columns of
    domain_defs, field_defs and facet_defs."""
    def grown(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
        free = new.dropDuplicates([key]).join(stored, key, "left_anti").select(*stored.columns)
        return stored.withColumn("change", F.lit("kept")).unionByName(free.withColumn("change", F.lit("added")))

    settings = ["label", "field_type", "big_order", "lil_order"]
    wanted = fields.dropDuplicates(["field_name"])
    unfit = type_validate(cat.study_values, wanted).select("field_name", F.lit(True).alias("_unfit")).distinct()
    news = wanted.join(unfit, "field_name", "left").select(
        "field_name", "_unfit", F.lit(True).alias("_named"), *[F.col(c).alias(f"_{c}") for c in settings])
    applies = F.col("_named").isNotNull() & F.col("_unfit").isNull()
    new_fields = cat.field_defs.join(news, "field_name", "left").select(
        "field_name", *[F.when(applies, F.coalesce(f"_{c}", c)).otherwise(F.col(c)).alias(c) for c in settings],
        F.when(applies, F.lit("updated")).when(F.col("_unfit"), F.lit("refused")).otherwise(F.lit("kept")).alias("change"))
    new_domains, new_facets = grown(cat.domain_defs, domains, "domain_code"), grown(cat.facet_defs, facets, "name")

    text, number = F.lit(None).cast("string"), F.lit(None).cast("int")
    plain = [text.alias("field_type"), number.alias("big_order"), number.alias("lil_order"), "change"]
    changes = (
        new_domains.select(F.lit("domain").alias("kind"), F.col("domain_code").alias("name"), "label", *plain)
        .unionByName(new_fields.select(F.lit("field").alias("kind"), F.col("field_name").alias("name"), *settings, "change"))
        .unionByName(new_facets.select(F.lit("facet").alias("kind"), "name", "label", *plain)))
    return ConfigUpdate(new_domains.drop("change"), new_fields.drop("change"), new_facets.drop("change"), changes)


def insert_domains(domain_defs: DataFrame, new: DataFrame) -> DataFrame:
    """Domains of ``new`` whose code is absent are added; codes are upper
    case; existing domains are kept as they are."""
    cleaned = new.select(F.upper("domain_code").alias("domain_code"), "label", "is_qualifier")
    added = cleaned.join(domain_defs.select("domain_code"), "domain_code", "left_anti").dropDuplicates(
        ["domain_code"]
    )
    return domain_defs.unionByName(added)


def update_fields(field_defs: DataFrame, updates: DataFrame) -> DataFrame:
    """Labels, types and orders of named fields are updated where the update
    gives a value; fields named only in ``updates`` are added."""
    u = updates.select(
        F.upper("field_name").alias("field_name"),
        *[F.col(c).alias(f"_u_{c}") for c in ("label", "field_type", "big_order", "lil_order")],
    ).dropDuplicates(["field_name"])
    merged = field_defs.join(u, "field_name", "full")
    return merged.select(
        "field_name",
        *[F.coalesce(f"_u_{c}", c).alias(c) for c in ("label", "field_type")],
        *[F.coalesce(f"_u_{c}", c, F.lit(-1)).cast("int").alias(c) for c in ("big_order", "lil_order")],
    )


def insert_facets(facet_defs: DataFrame, new: DataFrame, domain_defs: DataFrame, field_labels: DataFrame) -> DataFrame:
    """Facets of ``new`` whose name is absent are added, with the default
    label (the domain's label, else the field's) when none is given."""
    dl = domain_defs.select("domain_code", F.col("label").alias("_dl"))
    fl = field_labels.select("field_name", F.col("label").alias("_fl"))
    added = (
        new.join(facet_defs.select("name"), "name", "left_anti")
        .join(dl, "domain_code", "left")
        .join(fl, "field_name", "left")
        .select("name", F.coalesce("label", "_dl", "_fl").alias("label"), "field_name", "domain_code",
                "widget", "widget_json")
        .dropDuplicates(["name"])
    )
    return facet_defs.unionByName(added)
