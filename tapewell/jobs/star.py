"""Publish the star schema."""

from pyspark.sql import DataFrame

from tapewell.plans import star_schema
from tapewell.plans.analytics import (
    LEASE_OPERATORS,
    OIL_PRODUCTION,
    OIL_WELLS,
    deduplicated_lease_operators,
)
from tapewell.plans.lease_months import lease_months
from tapewell.session import run_concurrently
from tapewell.sources.scratch import stage
from tapewell.sources.tables import TableFolder
from tapewell.sources.warehouse import Warehouse


def publish_star_schema(
    store: TableFolder, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the fact table and its five dimensions, and return them as read back from the warehouse."""
    shared_inputs = {
        "volumes": star_schema.monthly_volumes(
            lease_months(*map(store.read, OIL_PRODUCTION.inputs))
        ),
        "operators": deduplicated_lease_operators(
            *map(store.read, LEASE_OPERATORS.inputs)
        ),
        "wells": OIL_WELLS.build(store.read),
    }
    volumes_df, operators_df, wells_df = run_concurrently(
        store.spark, lambda name: stage(shared_inputs[name], name), shared_inputs
    ).values()

    def replace_tables(tables: dict[str, DataFrame]) -> None:
        run_concurrently(
            store.spark,
            lambda name: warehouse.replace_table(name, tables[name]),
            tables,
        )

    replace_tables(
        {
            "dim_lease": star_schema.lease_dimension(
                volumes_df, operators_df, wells_df
            ),
            "dim_operator": star_schema.operator_dimension(
                operators_df, store.read("p5_organizations")
            ),
            "dim_well": star_schema.well_dimension(wells_df),
            "dim_month": star_schema.month_dimension(volumes_df),
        }
    )
    leases_df = warehouse.read("dim_lease")
    replace_tables(
        {
            "dim_district": star_schema.district_dimension(leases_df),
            star_schema.FACT_TABLE: star_schema.production_facts(volumes_df, leases_df),
        }
    )
    return {name: warehouse.read(name) for name in star_schema.PRIMARY_KEYS}
