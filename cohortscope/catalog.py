"""The catalogue: configuration, stored studies and facts, and uploads.

A :class:`Catalog` is a set of lazily read DataFrames, one per table. Nothing
is read until an operator's result is acted on, so Catalyst prunes columns
and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.schema import TABLES
from cohortscope.sources.folders import exists

#: Table of a snapshot that names the folders of earlier snapshots it builds on.
PARTS = "parts"


class Catalog:
    """Named DataFrames for the catalogue tables."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame] | None = None,
                 root: str | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._exists: dict[str, bool] = {}
        self._parts: dict[str, list[str]] | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Catalog":
        """A catalogue stored as ``<root>/<table>.parquet``."""
        return cls(spark, root=root.rstrip("/"))

    def stored(self, name: str) -> bool:
        """True when the table is given or exists under the catalogue root."""
        if name in self._tables:
            return True
        return self.root is not None and bool(self._own(name) or self._earlier(name))

    def _own(self, name: str) -> bool:
        if name not in self._exists:
            self._exists[name] = exists(self.spark, f"{self.root}/{name}.parquet")
        return self._exists[name]

    def _earlier(self, name: str) -> list[str]:
        if self._parts is None:
            self._parts = {}
            if self._own(PARTS):
                for r in self.spark.read.parquet(f"{self.root}/{PARTS}.parquet").collect():
                    self._parts.setdefault(r["table_name"], []).append(r["path"])
        return self._parts.get(name, [])

    def folders(self, name: str) -> list[str]:
        """Where the rows of a stored table lie: in the catalogue's own folder,
        in folders of the snapshots that it extends, or in both."""
        own = f"{self.root}/{name}.parquet"
        earlier = self._earlier(name)
        return earlier + [own] if not earlier or self._own(name) else earlier

    @property
    def code_rollup(self) -> DataFrame | None:
        """The stored (study, domain, code) rollup of the facts, if this
        catalogue snapshot has one; see :func:`cohortscope.operators.coverage.code_rollup`."""
        return self.table("code_rollup") if self.stored("code_rollup") else None

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None and name in TABLES:
                self._tables[name] = self.spark.createDataFrame([], TABLES[name])
            else:
                self._tables[name] = self.spark.read.parquet(*self.folders(name))
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Catalog":
        """A new catalogue with some tables swapped, the rest shared.

        New facts leave a stored rollup of the old ones behind: unless a new
        rollup comes with them, the catalogue has none.
        """
        kept = dict(self._tables)
        stale = "facts" in tables and "code_rollup" not in tables
        if stale:
            kept.pop("code_rollup", None)
        new = Catalog(self.spark, {**kept, **tables}, self.root)
        if "code_rollup" not in tables and (stale or self._exists.get("code_rollup") is False):
            new._exists["code_rollup"] = False
        return new

    domain_defs = property(lambda self: self.table("domain_defs"))
    variable_dict = property(lambda self: self.table("variable_dict"))
    field_defs = property(lambda self: self.table("field_defs"))
    facet_defs = property(lambda self: self.table("facet_defs"))
    studies = property(lambda self: self.table("studies"))
    study_values = property(lambda self: self.table("study_values"))
    facts = property(lambda self: self.table("facts"))
    upload_files = property(lambda self: self.table("upload_files"))
    sheet_rows = property(lambda self: self.table("sheet_rows"))
    count_rows = property(lambda self: self.table("count_rows"))
