"""End-to-end refresh tests on small flat-file tapes: written outputs, rejected tables, and resuming a run."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from tapewell.formats import P4, P5, PRODUCTION
from tapewell.jobs import loads, resumable
from tapewell.jobs.loads import IncompleteScanError, load_tape
from tapewell.jobs.refresh import FULL_REFRESH_OUTPUTS, full_refresh, refresh_tables
from tapewell.jobs.resumable import Status, refresh_data
from tapewell.jobs.site import PipelineContext
from tapewell.plans.analytics import LEASE_OPERATORS
from tapewell.queries.tables import district_lookup
from tapewell.settings import Settings
from tapewell.sources.files import SharedPath
from tapewell.sources.tables import TableFolder
from tests.compare import collect_sorted_rows
from tests.records import record, report, make_valid_tapes, table, tape

OPERATOR_STEPS = ("p4_tape", "p5_tape", "lease_operators")


@pytest.fixture
def site(spark, tmp_path) -> PipelineContext:
    settings = Settings(
        **{name: str(tmp_path / f"{name}.ebc") for name in make_valid_tapes()},
        **{
            f"{name}_dir": str(tmp_path / name)
            for name in ("store", "export", "warehouse")
        },
        database=f"test_{uuid.uuid4().hex}",
    )
    context = PipelineContext(spark, settings)
    deliver(context, **make_valid_tapes())
    return context


def deliver(context: PipelineContext, **tapes: list[bytes]) -> None:
    for name, records in tapes.items():
        Path(getattr(context.settings, name)).write_bytes(b"".join(records))


def list_tables(folder: TableFolder) -> set[str]:
    return {path.stem for path in Path(folder.folder).glob("*.parquet")}


def refresh_and_get_statuses(
    context: PipelineContext, run_id: str, steps=resumable.STEP_NAMES
) -> list[Status]:
    return [outcome.status for outcome in refresh_data(context, run_id, steps).values()]


def test_full_refresh_builds_views_from_flat_files(site, monkeypatch):
    temp_dirs = []
    make_temp_dir = SharedPath.make_temporary_folder
    monkeypatch.setattr(
        SharedPath,
        "make_temporary_folder",
        lambda folder: temp_dirs.append(folder) or make_temp_dir(folder),
    )
    result = full_refresh(site)
    assert temp_dirs and not any(folder.exists() for folder in temp_dirs)
    assert tuple(result.written) == FULL_REFRESH_OUTPUTS
    assert list_tables(site.exports) == {"oil_production", "lease_operators", "wells"}
    violations_df = site.warehouse.read("oil_production_violations_view")
    columns = (
        "lease_id",
        "organization_name",
        "county_fips",
        "cumulative_overproduction_bbl",
    )
    assert collect_sorted_rows(violations_df, *columns) == [
        ("08-000042", "EXAMPLE OIL", "48003", 5)
    ]


def test_full_refresh_stops_writing_at_first_failed_stage(site):
    deliver(site, p4_tape=[record(P4, "01", oil_gas_code="X", district_code="")])
    result = full_refresh(site)
    assert (
        set(result.written) == list_tables(site.store) == set(FULL_REFRESH_OUTPUTS[:5])
    )
    assert {failure.rule_name for failure in result.verdict.hard} == {
        "in_set",
        "not_blank",
    }
    assert not list_tables(site.exports) and not site.spark.catalog.databaseExists(
        site.settings.database
    )


def test_table_is_overwritten_only_when_validation_passes(site):
    refresh_tables(site, [LEASE_OPERATORS])
    deliver(site, p5_tape=[record(P5, "A ", organization_name="RENAMED")])
    refresh_tables(site, [LEASE_OPERATORS])

    deliver(site, p5_tape=[record(P5, "A ", organization_name="TWICE")] * 2)
    result = refresh_tables(site, [LEASE_OPERATORS])
    assert [failure.rule_name for failure in result.verdict.failures] == [
        "repeats",
        "unique",
    ]
    assert (
        collect_sorted_rows(result.held_back["lease_operators"], "organization_name")
        == [("TWICE",)] * 2
    )
    for sink in (site.exports, site.warehouse):
        assert collect_sorted_rows(
            sink.read("lease_operators"), "organization_name"
        ) == [("RENAMED",)]


def test_failed_load_preserves_stored_table_and_returns_rejected_rows(spark, tmp_path):
    store = TableFolder(spark, str(tmp_path))
    assert load_tape(tape(spark, [record(P5, "A ")]), P5, store).written
    failed_load = load_tape(
        tape(spark, [record(P5, "A ", organization_name="\x85")]), P5, store
    )
    assert not failed_load.written
    assert collect_sorted_rows(
        failed_load.tables["p5_organizations"], "organization_name"
    ) == [("",)]
    assert collect_sorted_rows(store.read("p5_organizations"), "organization_name") == [
        ("EXAMPLE OIL",)
    ]


@pytest.mark.parametrize("tape_format", [PRODUCTION, P4], ids=lambda fmt: fmt.name)
def test_load_fails_when_record_count_is_lower_than_file_sizes_imply(
    site, monkeypatch, tape_format
):
    read_tape = loads.read_tape
    monkeypatch.setattr(
        loads, "read_tape", lambda *args: read_tape(*args).filter("ordinal = 0")
    )
    with pytest.raises(IncompleteScanError, match="tallied 1 records"):
        site.tape(tape_format).load(site.store)
    assert not list_tables(site.store)


def test_query_without_output_dir_leaves_no_database(spark, data_root):
    databases = spark.catalog.listDatabases()
    assert district_lookup(spark, str(data_root / "sf0.001")).count() >= 14
    assert spark.catalog.listDatabases() == databases


def test_failure_blocks_only_downstream_steps(site):
    deliver(site, production_tape=[report()])
    site = PipelineContext(
        site.spark,
        replace(site.settings, wells_tape=site.settings.wells_tape + ".absent"),
    )
    outcomes = refresh_data(site, "monday")
    assert {name: outcome.status for name, outcome in outcomes.items()} == {
        "production_tape": Status.REJECTED,
        "p4_tape": Status.WRITTEN,
        "p5_tape": Status.WRITTEN,
        "wells_tape": Status.CRASHED,
        "oil_production": Status.BLOCKED,
        "lease_operators": Status.WRITTEN,
        "wells": Status.BLOCKED,
        "rrc_districts": Status.WRITTEN,
    }
    warehouse_tables = site.spark.catalog.listTables(site.settings.database)
    assert {tbl.name for tbl in warehouse_tables if not tbl.isTemporary} == {
        "lease_operators",
        "rrc_districts",
    }


def test_restart_reuses_completed_steps_and_reruns_incomplete_steps(site):
    assert (
        refresh_and_get_statuses(site, "monday", OPERATOR_STEPS[:2])
        == [Status.WRITTEN] * 2
    )
    deliver(site, p4_tape=[b"no longer a tape"])
    assert refresh_and_get_statuses(site, "monday", OPERATOR_STEPS) == [
        Status.REUSED,
        Status.REUSED,
        Status.WRITTEN,
    ]
    assert (
        refresh_and_get_statuses(site, "monday", OPERATOR_STEPS) == [Status.REUSED] * 3
    )

    Path(site.store.path("p5_organizations"), "_SUCCESS").unlink()
    assert refresh_and_get_statuses(site, "monday", OPERATOR_STEPS) == [
        Status.REUSED,
        Status.WRITTEN,
        Status.WRITTEN,
    ]
    assert refresh_and_get_statuses(site, "tuesday", ["lease_operators"]) == [
        Status.WRITTEN
    ]


def test_step_interrupted_during_write_is_not_marked_complete(site, monkeypatch):
    refresh_and_get_statuses(site, "monday", OPERATOR_STEPS[:2])

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableFolder, "replace", raise_interrupt)
        refresh_data(site, "tuesday", ["p5_tape"])
    assert refresh_and_get_statuses(site, "tuesday", ["lease_operators"]) == [
        Status.BLOCKED
    ]
    assert refresh_and_get_statuses(site, "monday", ["p5_tape"]) == [Status.WRITTEN]


def test_standalone_table_step_requires_complete_stored_inputs(site):
    assert refresh_and_get_statuses(site, "monday", ["lease_operators"]) == [
        Status.BLOCKED
    ]
    site.store.replace_all(
        {name: table(site.spark, name, {}) for name in LEASE_OPERATORS.inputs}
    )
    assert refresh_and_get_statuses(site, "monday", ["lease_operators"]) == [
        Status.WRITTEN
    ]


def test_unknown_steps_are_rejected(site):
    with pytest.raises(KeyError, match="wells_view"):
        refresh_data(site, "monday", ["wells_view"])
