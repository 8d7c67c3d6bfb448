"""Declared tables and named views of the store.

A table's columns and types are declared before anything is loaded.  Writing
data that has other columns or types, or NULL in a required column, fails and
leaves the current version in place.  Views are SQL over the tables' current
versions.  ``attach`` makes tables and views readable by name in the session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiolab.sources.store import TableStore

_LENDING = (
    "topic STRING NOT NULL, file_name STRING NOT NULL, sheet_no INT NOT NULL, row_no INT NOT NULL, region STRING, total DOUBLE, "
    "msp_total DOUBLE, il_total DOUBLE, date_rep DATE, okato INT NOT NULL, match_kind STRING"
)
#: The stored tables; required columns are NOT NULL.
TABLES = {
    "app_row": "doc_id BIGINT NOT NULL, date_reg DATE NOT NULL, workers INT NOT NULL, region INT NOT NULL, typeface INT NOT NULL, credits_mass DOUBLE",
    "sors": _LENDING,
    "debt": _LENDING,
    "okato": "line_no INT NOT NULL, okato_code BIGINT NOT NULL, regname STRING NOT NULL",
    "app_cbr": "date_ DATE NOT NULL, keyrate DOUBLE, usd DOUBLE, eur DOUBLE",
}
HEADCOUNT = "SELECT date_reg, region, typeface, sum(workers) AS workers FROM app_row {} GROUP BY date_reg, region, typeface"
#: Views over the tables, by name.
VIEWS = {
    "reduced_app_view": HEADCOUNT.format("WHERE typeface IN (0, 1)"),
    "serv_app_rows_reduced": HEADCOUNT.format(""),
    "regions": "SELECT DISTINCT region FROM app_row",
    "serv_app_rows": "SELECT DISTINCT date_reg, typeface FROM app_row",
    "serv_sors_regs": "SELECT DISTINCT okato FROM sors",
}


class UndeclaredDataError(ValueError):
    """Data whose columns or types differ from the table's declaration."""


@dataclass
class Catalog:
    """Tables with declared schemas, and views over them, in the session's store."""

    spark: SparkSession
    tables: dict[str, str]
    views: dict[str, str]

    def schema(self, name: str) -> StructType:
        """The declared schema of table ``name``."""
        return StructType.fromDDL(self.tables[name])

    def fitted(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` in the declared column order; a NULL in a required column fails the job that reads it."""
        declared = self.schema(name)
        wanted, given = {f.name: f.dataType for f in declared}, {f.name: f.dataType for f in df.schema}
        if wanted != given or len(df.columns) != len(wanted):
            differing = sorted(k for k in wanted.keys() | given.keys() if wanted.get(k) != given.get(k)) or df.columns
            raise UndeclaredDataError(f"{name} is declared otherwise in {', '.join(differing)}")

        def checked(field):
            refused = F.raise_error(F.lit(f"{name}.{field.name} must not be NULL")).cast(field.dataType)
            column = F.col(f"`{field.name}`")
            return column if field.nullable else F.coalesce(column, refused).alias(field.name)

        return df.select(*map(checked, declared))

    def load(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the rows of table ``name`` by ``df``, if they fit its declaration."""
        return TableStore(self.spark).write(self.fitted(df, name), name)

    def attach(self) -> None:
        """Make every table and view readable by its name; tables never loaded are empty."""
        for name in self.tables:
            stored = TableStore(self.spark).read(name)
            (self.spark.createDataFrame([], self.schema(name)) if stored is None else stored).createOrReplaceTempView(name)
        for name, query in self.views.items():
            self.spark.sql(query).createOrReplaceTempView(name)

    def report(self) -> DataFrame:
        """Rows and first and last date of every table and view."""
        parts = []
        for kind, names in (("table", self.tables), ("view", self.views)):
            for name in names:
                df = self.spark.table(name)
                day = next((F.col(f.name) for f in df.schema if f.dataType.typeName() == "date"), F.lit(None).cast("date"))
                counts = df.agg(F.count(F.lit(1)).alias("n_rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
                parts.append(counts.select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "*"))
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole
