"""Compare each named query with its reference SQL, where available, on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tapewell.queries import catalog
from tapewell.queries.cross_check import has_sql, load_sql
from tapewell.sources.tables import FIXED_SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.compare import assert_matches_sql
from tests.records import write_table

SORT_KEYS = {
    "view_violations": lambda row: -row.cumulative_overproduction_bbl,
    "view_total_by_lease": lambda row: (row.lease_id, row.district_code),
    "view_total_by_month_district": lambda row: (
        row.report_month or date.min,
        row.district_code,
    ),
    "tape_key_counts": lambda row: (row.tape, -row.record_count),
    "profile_value_counts": lambda row: (row.field_name, row.field_value),
    "profile_p4_filing_years": lambda row: row.effective_year,
}


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir, seed=1)
    for name in FIXED_SCHEMAS:
        write_table(empty_dir, name, [])
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Start the selected comparisons concurrently before their tests, since one small query underutilizes Spark."""

    def compare(name: str, tables: str) -> None:
        result_df = catalog()[name](spark, data_dirs[tables])
        assert_matches_sql(
            result_df, load_sql(name), data_dirs[tables], SORT_KEYS.get(name)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["tables"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in catalog() if has_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
