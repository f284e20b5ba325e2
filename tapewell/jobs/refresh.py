"""End-to-end refresh from tapes to the warehouse, stopping at the first stage that fails a hard check."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapewell.formats import TAPE_FORMATS
from tapewell.formats.layout import TapeFormat
from tapewell.jobs.builds import audit_table
from tapewell.jobs.loads import output_names
from tapewell.jobs.publishing import publish_districts, publish_tables, publish_views
from tapewell.jobs.site import PipelineContext
from tapewell.plans.analytics import ANALYTICS_TABLES, AnalyticsTable
from tapewell.plans.districts import DISTRICT_TABLE
from tapewell.plans.views import VIEWS
from tapewell.session import run_concurrently
from tapewell.sources.scratch import scratch_scope
from tapewell.validation.gate import Verdict

FULL_REFRESH_OUTPUTS = (
    *(name for tape_format in TAPE_FORMATS for name in output_names(tape_format)),
    *(table.name for table in ANALYTICS_TABLES),
    DISTRICT_TABLE,
    *VIEWS,
)


@dataclass(frozen=True)
class RefreshResult:
    """The outputs a refresh wrote, read back from storage, and those left unwritten because a hard check failed."""

    written: dict[str, DataFrame]
    held_back: dict[str, DataFrame]
    verdict: Verdict

    def rows(self, name: str) -> DataFrame:
        return (self.written | self.held_back)[name]


def full_refresh(context: PipelineContext) -> RefreshResult:
    """Load all four tapes, and publish the analytics tables, the district lookup and the views."""
    result = refresh_tables(context, ANALYTICS_TABLES)
    if not result.verdict.passed:
        return result
    publish_districts(context.warehouse)
    publish_views(context.warehouse)
    published = {
        name: context.warehouse.read(name) for name in (DISTRICT_TABLE, *VIEWS)
    }
    return RefreshResult(result.written | published, {}, result.verdict)


def refresh_tables(
    context: PipelineContext, tables: Sequence[AnalyticsTable]
) -> RefreshResult:
    """Load the tapes required by the given analytics tables, then build, validate and publish those tables.

    The tables are validated as one stage: if any fails, none is published, so a failed check never
    leaves the warehouse with tables from different deliveries.
    """
    load_result = _run_with_scratch_cleanup(
        lambda: load_in_order(context, get_required_tapes(tables))
    )
    if not load_result.verdict.passed:
        unvalidated_tables = {
            table.name: table.build(load_result.rows) for table in tables
        }
        return RefreshResult(
            load_result.written,
            load_result.held_back | unvalidated_tables,
            load_result.verdict,
        )
    return _run_with_scratch_cleanup(
        lambda: _build_and_publish(context, tables, load_result)
    )


def _run_with_scratch_cleanup(run_stage: Callable[[], RefreshResult]) -> RefreshResult:
    """Run a stage and delete its scratch tables, unless unwritten outputs still depend on them."""
    with scratch_scope() as keep_scratch:
        result = run_stage()
        if result.held_back:
            keep_scratch()
    return result


def _build_and_publish(
    context: PipelineContext,
    tables: Sequence[AnalyticsTable],
    load_result: RefreshResult,
) -> RefreshResult:
    audits = run_concurrently(
        context.spark, lambda table: audit_table(table, context.store.read), tables
    ).values()
    built_tables = {
        name: df for audit_result in audits for name, df in audit_result.tables.items()
    }
    verdict = Verdict.of_all(
        [load_result.verdict, *(audit_result.verdict for audit_result in audits)]
    )
    if not verdict.passed:
        return RefreshResult(load_result.written, built_tables, verdict)

    publish_tables(built_tables, context.exports, context.warehouse)
    return RefreshResult(
        load_result.written
        | {name: context.warehouse.read(name) for name in built_tables},
        {},
        verdict,
    )


def load_in_order(
    context: PipelineContext, tape_formats: Sequence[TapeFormat]
) -> RefreshResult:
    """Validate all tapes concurrently, then write the tables of the tapes that precede the first failure."""
    audits = run_concurrently(
        context.spark,
        lambda tape_format: context.tape(tape_format).audit(),
        tape_formats,
    )
    tables_to_write, skipped_tables = {}, {}
    for audit_result in audits.values():
        if audit_result.verdict.passed and not skipped_tables:
            tables_to_write |= audit_result.tables
        else:
            skipped_tables |= audit_result.tables
    verdict = Verdict.of_all(audit_result.verdict for audit_result in audits.values())
    return RefreshResult(
        context.store.replace_all(tables_to_write), skipped_tables, verdict
    )


def get_required_tapes(tables: Sequence[AnalyticsTable]) -> list[TapeFormat]:
    inputs = {name for table in tables for name in table.inputs}
    return [
        tape_format
        for tape_format in TAPE_FORMATS
        if not inputs.isdisjoint(tape_format.tables)
    ]
