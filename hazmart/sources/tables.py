"""Reading the raw input tables with their declared schemas.

``Inputs`` is the one object every job receives: it resolves each table name
to a Parquet path under a base folder (or to a table in the session catalog),
checks the file schema against the declaration, and hands out DataFrames.
Small lookup tables can be requested as broadcast-ready lookups; the
broadcast hint is only applied after a bounded row count proves the table is
as small as the declaration promises.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazmart.sources.schemas import INPUT_SCHEMAS, LOOKUP_TABLE_ROW_BOUND, TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """An input table does not have its declared columns and types."""

    def __init__(self, table: str, problems: list[str]):
        self.table = table
        self.problems = problems
        super().__init__(f"table {table!r} does not match its declared schema: " + "; ".join(problems))


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a table's schema and its declaration (nullability ignored)."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        found = have.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found != field.dataType:
            problems.append(
                f"column {field.name} is {found.simpleString()}, declared {field.dataType.simpleString()}"
            )
    return problems


def conform(df: DataFrame, table: str, declared: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and project the declared columns."""
    declared = declared or TABLE_SCHEMAS[table]
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatchError(table, problems)
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one input table by catalog name or from ``<location>/<table>.parquet``.

    ``location`` is either a folder holding one Parquet file or folder per
    table, or a catalog database name prefixed with ``catalog:``. Every read
    checks the schema, as a table may have been rewritten since the last one.
    """
    if location.startswith("catalog:"):
        return conform(spark.table(f"{location[len('catalog:'):]}.{table}"), table)
    return conform(spark.read.parquet(os.path.join(location, f"{table}.parquet")), table)


class Inputs(Mapping):
    """The raw tables of one refresh, read lazily and validated on first use."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = {}
        self._lookups: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise KeyError(table)
        if table not in self._frames:
            if self.location is None:
                raise KeyError(f"no DataFrame given for {table!r} and no input location")
            self._frames[table] = read_table(self.spark, self.location, table)
        return self._frames[table]

    def __iter__(self):
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)

    def lookup(self, table: str) -> DataFrame:
        """A lookup table, broadcast-hinted when its row count is within its bound.

        The check is a ``limit(bound + 1).count()``, so it never scans more
        than the bound. A table over the bound is returned unhinted and the
        join falls back to a shuffle (or an adaptive broadcast at run time).
        """
        if table not in self._lookups:
            df = self[table]
            bound = LOOKUP_TABLE_ROW_BOUND.get(table)
            if bound is not None and df.limit(bound + 1).count() <= bound:
                df = F.broadcast(df)
            self._lookups[table] = df
        return self._lookups[table]

    def with_table(self, table: str, df: DataFrame) -> "Inputs":
        """A copy of these inputs with one table replaced (for example by a filtered slice)."""
        return Inputs(self.spark, self.location, {**self._frames, table: df})

    def register(self, tables: Iterable[str] | None = None, prefix: str = "") -> list[str]:
        """Register tables as temporary views for SQL users of the same session."""
        names = []
        for table in tables or INPUT_SCHEMAS:
            self[table].createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

