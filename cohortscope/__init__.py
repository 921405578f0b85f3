"""cohortscope: a Spark-native catalogue of research studies.

The library loads study metadata sheets and per-domain count files into a
catalogue of Parquet tables, selects cohorts of studies with facets, counts
how many studies each facet option would match, and rolls up data coverage
by study, domain, variable and age band. Every operation is a lazy
DataFrame transformation that Spark plans and distributes.
"""

from cohortscope.catalog import Catalog
from cohortscope.selection import AnyOf, Between, Range

__all__ = ["Catalog", "AnyOf", "Range", "Between"]
