"""Build the analytics tables from stored decoded tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tapewell.jobs.audited import Audited, audit
from tapewell.plans.analytics import AnalyticsTable
from tapewell.sources.scratch import scratch_scope, stage
from tapewell.sources.tables import TableFolder
from tapewell.validation.gate import validate


def build_table(
    table: AnalyticsTable, source: TableFolder, target: TableFolder
) -> Audited:
    """Build an analytics table and overwrite it in `target`, unless it fails a hard check."""
    with scratch_scope() as keep_scratch:
        result = audit_table(table, source.read).store(target)
        if not result.written:
            keep_scratch()
    return result


def audit_table(
    table: AnalyticsTable, read_input: Callable[[str], DataFrame]
) -> Audited:
    """Build and validate a table, using its weighted plan if it has one, or else staging it so its joins run once."""
    df = table.build(read_input)
    if table.weighted_plan is None:
        return audit({table.name: stage(df, table.name)})
    weighted_df = table.weighted_plan(*map(read_input, table.inputs))
    return Audited(
        {table.name: df}, validate({table.name: weighted_df}, weight="copies")
    )
