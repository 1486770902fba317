"""Load the commerce UTF-8 CSV exports into the warehouse, preserving all source columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyworks.commerce.tables import SHOP_TABLES
from tallyworks.profiling.analyses import control_totals, table_sizes
from tallyworks.sources.csv_export import CsvExport
from tallyworks.sources.tables import Table
from tallyworks.sources.warehouse import load_exports

SHOP_EXPORTS = tuple(CsvExport(table, keep_extra=True) for table in SHOP_TABLES)

# No analysis reads these tables, so they have no declared schema. They are loaded for ad hoc queries.
EXTRA_EXPORTS = tuple(
    CsvExport(Table(name, {}), keep_extra=True) for name in ("sellers", "geolocation")
)


def load_warehouse(
    spark: SparkSession, sources: Mapping[str, str], warehouse: str
) -> DataFrame:
    """Fully refresh the tables in ``sources``, which maps each table name to its CSV files.

    Returns each table's row count and null count, computed from the written data.
    """
    return table_sizes(
        load_exports(spark, SHOP_EXPORTS + EXTRA_EXPORTS, sources, warehouse)
    )


def load_tables_with_inferred_schema(
    spark: SparkSession,
    sources: Mapping[str, str],
    warehouse: str,
    declared_tables: Iterable[Table] = (),
) -> DataFrame:
    """Fully refresh arbitrary tables, with optional partial schemas in ``declared_tables``.

    Declared columns are required and always keep their declared type. Other columns take their
    names from the header and have their types inferred. Returns a control total for every written
    column, for reconciliation against the source.
    """
    tables = {name: Table(name, {}) for name in sources} | {
        table.name: table for table in declared_tables
    }
    exports = [CsvExport(table, keep_extra=True) for table in tables.values()]
    return control_totals(load_exports(spark, exports, sources, warehouse))
