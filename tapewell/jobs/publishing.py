"""Publish tables and views to the warehouse."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tapewell.plans.districts import DISTRICT_TABLE, districts
from tapewell.plans.views import VIEWS
from tapewell.session import run_concurrently
from tapewell.sources.tables import TableFolder
from tapewell.sources.warehouse import Warehouse


def publish_tables(
    tables: Mapping[str, DataFrame], exports: TableFolder, warehouse: Warehouse
) -> dict[str, int]:
    """Overwrite each table's Parquet export, load it into the warehouse, and return the row counts."""

    def publish(name: str) -> int:
        return warehouse.replace_table(name, exports.replace(name, tables[name]))

    return run_concurrently(warehouse.spark, publish, tables)


def publish_districts(warehouse: Warehouse, name: str = DISTRICT_TABLE) -> int:
    """Create or replace the district lookup table."""
    return warehouse.replace_table(name, districts(warehouse.spark))


def publish_views(warehouse: Warehouse, names: Iterable[str] = tuple(VIEWS)) -> None:
    """Create or replace views. This is needed when their queries change, not after a data refresh."""
    for name in names:
        publish_view(warehouse, name)


def publish_view(
    warehouse: Warehouse,
    name: str,
    source_table: str | None = None,
    **table_overrides: str,
) -> None:
    """Create or replace one view, optionally overriding the warehouse tables it reads."""
    if name not in VIEWS:
        raise KeyError(f"unknown view {name!r}; the views are {', '.join(VIEWS)}")
    view = VIEWS[name]
    if unknown_tables := set(table_overrides) - set(view.tables):
        raise KeyError(f"{name} does not read {', '.join(sorted(unknown_tables))}")
    tables = {table: table_overrides.get(table, table) for table in view.tables}
    if source_table:
        tables[view.source_table] = source_table
    warehouse.attach(tables.values())
    warehouse.replace_view(
        name,
        view.sql.format_map(
            {placeholder: warehouse.qualified(t) for placeholder, t in tables.items()}
        ),
    )
