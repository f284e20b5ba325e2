import re

import pytest

from tapewell.cli import main
from tapewell.formats import P5, PRODUCTION
from tapewell.queries import catalog
from tapewell.settings import MissingSettingsError, Settings, environment_variable
from tapewell.sources.tapes import read_tape
from tests.compare import collect_sorted_rows
from tests.records import lease_record, record

ENVIRONMENT = {environment_variable(name): f"/data/{name}" for name in Settings.names()}


def test_settings_load_from_environment_unless_overridden():
    settings = Settings.from_environment(ENVIRONMENT, database="oil", store_dir=None)
    assert (settings.database, settings.store_dir) == ("oil", "/data/store_dir")
    assert settings.tape_path(P5) == "/data/p5_tape"


def test_error_lists_all_missing_settings():
    with pytest.raises(
        MissingSettingsError, match="TAPEWELL_P4_TAPE.*TAPEWELL_DATABASE"
    ):
        Settings.from_environment({"TAPEWELL_PRODUCTION_TAPE": "/data/tape"})


def test_export_dir_must_differ_from_warehouse_dir():
    with pytest.raises(ValueError, match="must differ"):
        Settings.from_environment(ENVIRONMENT, export_dir="/data/warehouse_dir/")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_query_prints_or_saves_result(spark, data_root, tmp_path, capsys):
    command = ["query", "tape_alignment", "--data-dir", str(data_root / "sf0.001")]
    assert main(command) == 0
    assert "wells_tape" in capsys.readouterr().out
    assert main([*command, "--save", str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


@pytest.mark.parametrize(
    "tape, options, exit_code, said",
    [
        (record(P5, "A "), [], 0, "written"),
        (record(P5, "A ", organization_name=""), [], 1, "rejected by a hard check"),
        (record(P5, "A ") + b"cut", [], 1, "crashed"),
        (record(P5, "A ") + b"cut", ["--drop-partial-records"], 0, "written"),
    ],
    ids=["sound", "nameless", "cut off", "cut off and accepted"],
)
def test_refresh_exit_code_reflects_outcome(
    spark, tmp_path, monkeypatch, capsys, tape, options, exit_code, said
):
    for setting in Settings.names():
        monkeypatch.setenv(environment_variable(setting), str(tmp_path / setting))
    (tmp_path / "p5_tape").write_bytes(tape)
    assert (
        main(["refresh", "--run-id", "monday", *options, "--only", "p5_tape"])
        == exit_code
    )
    assert capsys.readouterr().out == f"p5_tape: {said}\n"


def test_repair_writes_readable_tape(spark, tmp_path, capsys):
    records = [lease_record(f"{number:06}") for number in range(9)]
    (tmp_path / "damaged").write_bytes(
        b"".join([*records[:4], records[4][:20] + bytes(200), *records[5:]])
    )
    assert (
        main(
            [
                "repair",
                "production",
                str(tmp_path / "damaged"),
                str(tmp_path / "repaired"),
            ]
        )
        == 0
    )
    assert re.findall(r"\d+", capsys.readouterr().out) == ["306", "628"]
    repaired_df = read_tape(spark, str(tmp_path / "repaired"), PRODUCTION)
    assert collect_sorted_rows(repaired_df) == list(
        enumerate(records[:4] + records[5:])
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "depth_quantiles", "--data-dir", str(tmp_path)])
    assert exc_info.value.code == 1 and "wells_root.parquet" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("full-refresh", "missing settings"),
        ("query no_such_query --data-dir here", "no query is named"),
        ("query view_wells --data-dir here --output-dir there", "writes no outputs"),
        ("publish-views --source-table trial", "needs --only"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
