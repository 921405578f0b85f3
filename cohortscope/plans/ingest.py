"""Jobs that clean and load uploaded study sheets and count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.catalog import Catalog
from cohortscope.operators import count_ingest as ci
from cohortscope.operators import study_ingest as si
from cohortscope.operators import upkeep as up


def ascii_scrub(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded sheet and count rows with every non-ASCII character deleted."""
    cat = Catalog.open(spark, root)
    return si.ascii_scrub(cat.sheet_rows, cat.count_rows)


def null_markers(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded sheet rows with missing-value markers turned to null."""
    return si.null_markers(Catalog.open(spark, root).sheet_rows)


def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Field settings merged from sheet headers and configuration."""
    cat = Catalog.open(spark, root)
    return si.field_catalog(cat.upload_files, cat.field_defs)


def field_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Fields whose declared '::type' differs between study sheets, with the sheets."""
    return si.field_type_conflicts(Catalog.open(spark, root).upload_files)


def study_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The winning sheet row of each study id, with how many rows carry it."""
    cat = Catalog.open(spark, root)
    return si.study_dedup(cat.upload_files, cat.sheet_rows)


def attr_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Winning sheet rows melted into (study, field, raw value)."""
    cat = Catalog.open(spark, root)
    return si.attr_unpivot(cat.upload_files, cat.sheet_rows)


def numeric_clean(spark: SparkSession, root: str) -> DataFrame:
    """Stored int and float values without thousands separators and as numbers."""
    cat = Catalog.open(spark, root)
    return si.numeric_clean(cat.study_values, cat.field_defs)


def list_split(spark: SparkSession, root: str) -> DataFrame:
    """Raw list cells of every sheet row split into distinct trimmed items."""
    cat = Catalog.open(spark, root)
    return si.list_split(cat.upload_files, cat.sheet_rows, cat.field_defs)


def type_validate(spark: SparkSession, root: str) -> DataFrame:
    """Stored values that do not fit their int or float field."""
    cat = Catalog.open(spark, root)
    return si.type_validate(cat.study_values, cat.field_defs)


def field_retype(spark: SparkSession, root: str) -> DataFrame:
    """Make INTERVENTION_TYPE a list field and re-split its values."""
    return si.field_retype(Catalog.open(spark, root).study_values, "INTERVENTION_TYPE")


def load_study_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, typed key-value metadata from every study sheet."""
    cat = Catalog.open(spark, root)
    return si.load_study_sheets(cat.upload_files, cat.sheet_rows, cat.field_defs)


def file_routing(spark: SparkSession, root: str) -> DataFrame:
    """Each count file's domain and load status from its name."""
    cat = Catalog.open(spark, root)
    return ci.file_routing(cat.upload_files, cat.domain_defs)


def header_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each count file's required columns and qualifier label and code columns."""
    cat = Catalog.open(spark, root)
    return ci.header_profile(cat.upload_files, cat.domain_defs)


def idx_row_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows of loadable count files, accepted or rejected with the reason."""
    cat = Catalog.open(spark, root)
    return ci.idx_row_filter(cat.upload_files, cat.count_rows, cat.domain_defs)


def load_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Facts from every loadable count file, one per accepted row."""
    cat = Catalog.open(spark, root)
    return ci.load_count_files(cat.upload_files, cat.count_rows, cat.domain_defs)


def variable_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The variable dictionary extended with variables accepted count rows introduce."""
    cat = Catalog.open(spark, root)
    return ci.variable_dictionary(cat.variable_dict, cat.upload_files, cat.count_rows, cat.domain_defs)


def qualifier_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Qualifier values extended with those accepted count rows introduce."""
    cat = Catalog.open(spark, root)
    return ci.qualifier_dictionary(cat.variable_dict, cat.upload_files, cat.count_rows, cat.domain_defs)


def register_studies(spark: SparkSession, root: str) -> DataFrame:
    """Studies that uploads mention but the catalogue lacks."""
    return up.register_studies(Catalog.open(spark, root))


def append_study_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Stored metadata merged with every sheet's loaded metadata."""
    return up.append_study_sheets(Catalog.open(spark, root))


def reload_studies_keep_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field settings after replacing all metadata, keeping labels and orders."""
    return up.reloaded_fields(Catalog.open(spark, root))


def facet_carry_over(spark: SparkSession, root: str) -> DataFrame:
    """Which configured facets survive a metadata reload, and why not."""
    return up.facet_carry_over(Catalog.open(spark, root))


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Facts left after deleting the studies marked withdrawn."""
    cat = Catalog.open(spark, root)
    return up.cascade_delete(cat, up.withdrawn_studies(cat.study_values)).facts


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows each catalogue table gains from a combined load of all uploads."""
    return up.load_report(Catalog.open(spark, root))


def unloaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded files that a load leaves out, with the reason and their number of rows."""
    return up.unloaded_files(Catalog.open(spark, root))


def integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of keys, case, references, dictionary codes and facet targets."""
    return up.integrity_check(Catalog.open(spark, root))


def reload_preview(spark: SparkSession, root: str) -> DataFrame:
    """What a fresh load of all sheets would change in the stored metadata, per study and field."""
    return up.reload_preview(Catalog.open(spark, root))


def repeated_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts stored more than once, and what the surplus adds to summed coverage."""
    return up.repeated_facts(Catalog.open(spark, root).facts)


def variable_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Variables that files and dictionary label differently, with each label's rows and files."""
    cat = Catalog.open(spark, root)
    return ci.variable_label_conflicts(cat.variable_dict, cat.upload_files, cat.count_rows, cat.domain_defs)
