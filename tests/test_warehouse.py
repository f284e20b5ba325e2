import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapewell.jobs.publishing import publish_districts, publish_tables, publish_view
from tapewell.jobs.star import publish_star_schema
from tapewell.plans.star_schema import FACT_TABLE, PRIMARY_KEYS, integrity_report
from tapewell.queries.cross_check import load_sql
from tapewell.sources.files import SharedPath
from tapewell.sources.tables import TableFolder
from tapewell.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.records import table


def new_warehouse(spark, base_dir) -> Warehouse:
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(base_dir / "it's a warehouse")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return new_warehouse(spark, tmp_path)


@pytest.fixture(scope="module")
def awkward_star(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("star")
    write_edge_case_tables(data_dir, seed=5)
    return data_dir, publish_star_schema(
        TableFolder(spark, str(data_dir)), new_warehouse(spark, data_dir)
    )


def test_publish_overwrites_export_and_warehouse_table(spark, tmp_path, warehouse):
    exports = TableFolder(spark, str(tmp_path / "not" / "there" / "yet"))
    assert publish_tables(
        {"wells": table(spark, "wells", {}, {})}, exports, warehouse
    ) == {"wells": 2}
    updated_df = table(spark, "wells", {"well_nbr": "", "latitude": None})
    assert publish_tables({"wells": updated_df}, exports, warehouse) == {"wells": 1}
    assert (
        collect_sorted_rows(exports.read("wells"))
        == collect_sorted_rows(warehouse.read("wells"))
        == collect_sorted_rows(updated_df)
    )


def test_failed_load_preserves_table_and_next_load_can_change_schema(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace_table(
            "numbers", spark.range(9).filter("id < 5 OR raise_error('made-up failure')")
        )
    assert warehouse.is_complete("numbers") and collect_sorted_rows(
        warehouse.read("numbers")
    ) == [(0,), (1,)]

    warehouse.replace_table("numbers", spark.range(1).withColumn("name", F.lit("zero")))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0, "zero")]


def test_load_does_not_overwrite_active_version_after_interruption(
    spark, warehouse, monkeypatch
):
    warehouse.replace_table("numbers", spark.range(1))
    with monkeypatch.context() as skip_marker_write:
        skip_marker_write.setattr(SharedPath, "write_text", lambda *_: None)
        warehouse.replace_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace_table(
            "numbers", spark.range(9).filter("id < 5 OR raise_error('made-up failure')")
        )
    assert warehouse.read("numbers").count() == 2


def test_relative_path_resolves_against_working_directory(spark, tmp_path):
    warehouse = new_warehouse(spark, Path(os.path.relpath(tmp_path)))
    assert warehouse.replace_table("numbers", spark.range(3)) == 3
    assert all(str(tmp_path) in file for file in warehouse.read("numbers").inputFiles())


def test_view_reflects_table_updates_and_supports_source_overrides(
    spark, tmp_path, warehouse
):
    def collect_view_rows(target_warehouse: Warehouse) -> list[tuple]:
        return collect_sorted_rows(
            target_warehouse.read("wells_view"), "api_number", "district_name"
        )

    assert publish_districts(warehouse, "areas") == 14
    warehouse.replace_table("lease_operators", table(spark, "lease_operators"))
    warehouse.replace_table("wells", table(spark, "wells", {"api_number": "first"}))
    publish_view(warehouse, "wells_view", rrc_districts="areas")
    assert collect_view_rows(warehouse) == [("first", "Eastern Permian")]

    warehouse.replace_table("wells", table(spark, "wells", {"api_number": "second"}))
    assert collect_view_rows(warehouse) == [("second", "Eastern Permian")]

    warehouse.replace_table(
        "trial_wells", table(spark, "wells", {"api_number": "third"})
    )
    publish_view(
        warehouse, "wells_view", source_table="trial_wells", rrc_districts="areas"
    )
    assert collect_view_rows(warehouse) == [("third", "Eastern Permian")]

    empty_catalog_warehouse = new_warehouse(spark, tmp_path)
    publish_view(empty_catalog_warehouse, "wells_view", rrc_districts="areas")
    assert collect_view_rows(empty_catalog_warehouse) == [("second", "Eastern Permian")]


def test_unknown_views_and_tables_are_rejected(warehouse):
    with pytest.raises(KeyError, match="unknown view"):
        publish_view(warehouse, "gas_view")
    with pytest.raises(KeyError, match="does not read oil_production"):
        publish_view(warehouse, "wells_view", oil_production="other")


def test_star_schema_has_unique_primary_keys_and_valid_foreign_keys(awkward_star):
    _, star_tables = awkward_star
    assert collect_sorted_rows(integrity_report(star_tables)) == sorted(
        (name, star_tables[name].count(), 0, 0) for name in PRIMARY_KEYS
    )


def test_integrity_report_detects_duplicate_and_dangling_keys(awkward_star):
    _, star_tables = awkward_star
    unknown_month_df = star_tables["dim_month"].filter("report_month IS NULL")
    report_df = integrity_report(
        star_tables | {"dim_month": unknown_month_df.union(unknown_month_df)}
    )
    dated_fact_count = star_tables[FACT_TABLE].filter("month_key > 0").count()
    violations_df = report_df.filter("repeated_keys + dangling_keys > 0")
    assert collect_sorted_rows(violations_df.drop("row_count")) == [
        ("dim_month", 1, 0),
        (FACT_TABLE, 0, dated_fact_count),
    ]


@pytest.mark.parametrize(
    "view, columns",
    [
        ("view_total_by_month_district", "report_month district_code district_name"),
        (
            "view_total_by_lease",
            "lease_id district_code district_name operator_number organization_name county_code county_fips",
        ),
    ],
)
def test_star_schema_aggregates_match_views(awkward_star, view, columns):
    data_dir, star_tables = awkward_star
    joined_df = (
        star_tables[FACT_TABLE]
        .join(star_tables["dim_month"], "month_key")
        .join(star_tables["dim_district"], "district_code")
        .join(
            star_tables["dim_lease"].select("lease_id", "county_code", "county_fips"),
            "lease_id",
        )
        .join(star_tables["dim_operator"], "operator_number", "left")
    )
    totals_df = joined_df.groupBy(columns.split()).agg(
        F.sum("oil_production_bbl").alias("total_oil_production_bbl")
    )
    assert_matches_sql(totals_df, load_sql(view), data_dir)
