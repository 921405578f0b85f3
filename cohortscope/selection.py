"""Facet selections: small typed values a user passes to cohort operators.

* :class:`AnyOf` - checkbox: any of the listed values (field facets) or codes
  (domain facets).
* :class:`Range` - double slider: a closed numeric range.
* :class:`Between` - discrete slider: two option labels; every option between
  their positions in the facet's order is selected.

A selection names a facet by its ``facet_defs.name``; names that match no
facet are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class AnyOf:
    name: str
    values: tuple[str, ...]

    def __init__(self, name: str, values: Iterable[str]):
        object.__setattr__(self, "name", name)
        object.__setattr__(self, "values", tuple(values))

    @property
    def empty(self) -> bool:
        return not self.values

    def text(self) -> None:
        return None


@dataclass(frozen=True)
class Range:
    name: str
    lo: float
    hi: float

    empty = False

    def text(self) -> str:
        return f"{_num_text(self.lo)} - {_num_text(self.hi)}"


@dataclass(frozen=True)
class Between:
    name: str
    lo: str
    hi: str

    empty = False

    def text(self) -> str:
        return f"{self.lo} - {self.hi}"


Selection = AnyOf | Range | Between

SELECTION_SCHEMA = T.StructType([
    T.StructField("sel_idx", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("vals", T.ArrayType(T.StringType())),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("lo_text", T.StringType()),
    T.StructField("hi_text", T.StringType()),
])


def _num_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def selections_frame(spark: SparkSession, selections: Sequence[Selection],
                     keep_empty: bool = False) -> DataFrame:
    """The selections as a small DataFrame, one row per selection in request
    order. Empty checkbox selections are dropped unless ``keep_empty``."""
    rows = []
    for i, s in enumerate(selections):
        if isinstance(s, AnyOf):
            if s.empty and not keep_empty:
                continue
            rows.append((i, s.name, "any", list(s.values), None, None, None, None))
        elif isinstance(s, Range):
            rows.append((i, s.name, "range", None, float(s.lo), float(s.hi), _num_text(s.lo), _num_text(s.hi)))
        elif isinstance(s, Between):
            rows.append((i, s.name, "between", None, None, None, s.lo, s.hi))
        else:
            raise TypeError(f"not a facet selection: {s!r}")
    return spark.createDataFrame(rows, SELECTION_SCHEMA)
