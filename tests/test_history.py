import shutil
from datetime import date

import pytest

from tapewell.jobs.history import ProductionHistory
from tapewell.sources.tables import TableFolder
from tests.compare import collect_sorted_rows
from tests.records import table

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
EARLIER_ROWS = [
    ("A", JANUARY, 1),
    ("A", FEBRUARY, 2),
    ("A", FEBRUARY, 3),
    ("B", FEBRUARY, 4),
    ("B", None, 5),
]
LATER_ROWS = [("A", FEBRUARY, None), ("A", MARCH, 6), ("A", MARCH, 6)]
MERGED_ROWS = [
    ("A", JANUARY, 1, "earlier"),
    ("A", FEBRUARY, None, "later"),
    ("A", MARCH, 6, "later"),
    ("A", MARCH, 6, "later"),
    ("B", FEBRUARY, 4, "earlier"),
]
COLUMNS = ("lease_nbr", "report_month", "oil_production_bbl")


def create_production_df(spark, rows):
    return table(spark, "oil_production", *[dict(zip(COLUMNS, row)) for row in rows])


@pytest.fixture
def history(spark, tmp_path) -> ProductionHistory:
    production_history = ProductionHistory(TableFolder(spark, str(tmp_path)))
    production_history.start(create_production_df(spark, EARLIER_ROWS), "earlier")
    return production_history


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, history
):
    january_partition = (
        tmp_path / "production_history.parquet" / "report_month=2024-01-01"
    )
    original_files = sorted(january_partition.iterdir())
    for _ in range(2):
        history.merge(create_production_df(spark, LATER_ROWS), "later")
        assert collect_sorted_rows(history.read(), *COLUMNS, "origin") == MERGED_ROWS
    assert sorted(january_partition.iterdir()) == original_files


def test_merge_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, history, monkeypatch
):
    def drop_partition_and_interrupt(*_, **__):
        shutil.rmtree(
            tmp_path / "production_history.parquet" / "report_month=2024-02-01"
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(history, "_write", drop_partition_and_interrupt)
        history.merge(create_production_df(spark, LATER_ROWS), "later")

    restarted_history = ProductionHistory(history.folder)
    restarted_history.merge(create_production_df(spark, LATER_ROWS), "later")
    assert (
        collect_sorted_rows(restarted_history.read(), *COLUMNS, "origin") == MERGED_ROWS
    )
