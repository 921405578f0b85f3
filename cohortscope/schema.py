"""Schemas of the catalogue tables, configuration and uploaded files."""

from __future__ import annotations

from pyspark.sql import types as T

CODE = T.StructType([T.StructField("domain_code", T.StringType()), T.StructField("code", T.StringType())])
CODES = T.ArrayType(CODE)

TABLES: dict[str, T.StructType] = {
    "domain_defs": T.StructType([
        T.StructField("domain_code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("is_qualifier", T.BooleanType()),
    ]),
    "variable_dict": T.StructType([
        T.StructField("domain_code", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("category", T.StringType()),
    ]),
    "field_defs": T.StructType([
        T.StructField("field_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("field_type", T.StringType()),
        T.StructField("big_order", T.IntegerType()),
        T.StructField("lil_order", T.IntegerType()),
    ]),
    "facet_defs": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("domain_code", T.StringType()),
        T.StructField("widget", T.StringType()),
        T.StructField("widget_json", T.StringType()),
    ]),
    "studies": T.StructType([T.StructField("study_id", T.StringType())]),
    "study_values": T.StructType([
        T.StructField("study_id", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "facts": T.StructType([
        T.StructField("obs_id", T.LongType()),
        T.StructField("study_id", T.StringType()),
        T.StructField("source_domain", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_subj", T.LongType()),
        T.StructField("codes", CODES),
    ]),
    "upload_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "sheet_rows": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "count_rows": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
}
