"""Resumable routine data refresh. Views are not updated.

Each step invalidates its completion marker before it starts and writes a new one, next to the stored tables,
once all its outputs are written. Rerunning with the same run id skips the steps that have a valid marker.
A failed step blocks only its downstream steps.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from enum import Enum
from functools import partial

from tapewell.formats import TAPE_FORMATS
from tapewell.formats.layout import TapeFormat
from tapewell.jobs.builds import audit_table
from tapewell.jobs.loads import output_names
from tapewell.jobs.publishing import publish_districts, publish_tables
from tapewell.jobs.refresh import get_required_tapes
from tapewell.jobs.site import PipelineContext
from tapewell.plans.analytics import ANALYTICS_TABLES, AnalyticsTable
from tapewell.plans.districts import DISTRICT_TABLE
from tapewell.session import run_concurrently
from tapewell.sources.files import SharedPath
from tapewell.sources.scratch import scratch_scope
from tapewell.validation.gate import ValidationError

log = logging.getLogger(__name__)

_INVALID_MARKER = {"void": True}


class Status(Enum):
    WRITTEN = "written"
    REUSED = "kept from before the stop"
    REJECTED = "rejected by a hard check"
    CRASHED = "crashed"
    BLOCKED = "blocked by an unfinished load"


@dataclass(frozen=True)
class StepResult:
    status: Status
    error: Exception | None = None

    @property
    def is_finished(self) -> bool:
        return self.status in (Status.WRITTEN, Status.REUSED)


@dataclass(frozen=True)
class Step:
    """A unit of work, its upstream dependencies, and the tables it writes to each destination."""

    name: str
    work: Callable[[PipelineContext], object]
    needs: tuple["Step", ...] = ()
    stored: tuple[str, ...] = ()
    exported: tuple[str, ...] = ()
    published: tuple[str, ...] = ()

    def has_all_outputs(self, site: PipelineContext) -> bool:
        destinations = [
            (site.store, self.stored),
            (site.exports, self.exported),
            (site.warehouse, self.published),
        ]
        return all(
            folder.is_complete(name) for folder, names in destinations for name in names
        )

    def receipt(self, site: PipelineContext) -> SharedPath:
        return SharedPath(
            site.spark, f"{site.settings.store_dir}/_receipts/{self.name}.json"
        )


def _make_load_step(tape_format: TapeFormat) -> Step:
    def load(site: PipelineContext) -> None:
        site.tape(tape_format).load(site.store).verdict.raise_if_failed()

    return Step(tape_format.tape_name, load, stored=tuple(output_names(tape_format)))


def _make_table_step(table: AnalyticsTable) -> Step:
    def publish(site: PipelineContext) -> None:
        audit_result = audit_table(table, site.store.read)
        audit_result.verdict.raise_if_failed()
        publish_tables(audit_result.tables, site.exports, site.warehouse)

    load_steps = tuple(map(_make_load_step, get_required_tapes([table])))
    return Step(
        table.name,
        publish,
        needs=load_steps,
        exported=(table.name,),
        published=(table.name,),
    )


LOAD_STEPS = tuple(map(_make_load_step, TAPE_FORMATS))
TABLE_STEPS = (
    *map(_make_table_step, ANALYTICS_TABLES),
    Step(
        DISTRICT_TABLE,
        lambda site: publish_districts(site.warehouse),
        published=(DISTRICT_TABLE,),
    ),
)
STEP_NAMES = tuple(step.name for step in (*LOAD_STEPS, *TABLE_STEPS))


def refresh_data(
    site: PipelineContext, run_id: str, only: Collection[str] = STEP_NAMES
) -> dict[str, StepResult]:
    """Run the load steps and then the table steps, limited to those in `only`, and return each step's result.

    `run_id` identifies the tape delivery, for example by date. A table step that runs without its
    load steps reads their most recently stored outputs.
    """
    if unknown_steps := set(only) - set(STEP_NAMES):
        raise KeyError(
            f"unknown steps {sorted(unknown_steps)}; the steps are {', '.join(STEP_NAMES)}"
        )
    results = {}
    for steps in (LOAD_STEPS, TABLE_STEPS):
        selected_steps = [step for step in steps if step.name in only]
        for step, result in run_concurrently(
            site.spark, partial(_run_step, site, run_id), selected_steps
        ).items():
            log.info("%s: %s", step.name, result.status.value)
            results[step.name] = result
    return results


def _run_step(site: PipelineContext, run_id: str, step: Step) -> StepResult:
    upstream_markers = [
        _read_completion_marker(site, upstream) for upstream in step.needs
    ]
    if _INVALID_MARKER in upstream_markers or not all(
        upstream.has_all_outputs(site) for upstream in step.needs
    ):
        return StepResult(Status.BLOCKED)

    # Each marker embeds its upstream markers, so rerunning a load invalidates the downstream tables.
    fingerprint = {"run_id": run_id, "inputs": upstream_markers}
    if _read_completion_marker(site, step).get(
        "basis"
    ) == fingerprint and step.has_all_outputs(site):
        site.warehouse.attach(step.published)
        return StepResult(Status.REUSED)

    step.receipt(site).write_text(json.dumps(_INVALID_MARKER))
    try:
        with scratch_scope():
            step.work(site)
    except ValidationError as error:
        return StepResult(Status.REJECTED, error)
    except Exception as error:
        log.exception("%s crashed; steps that do not need it go on", step.name)
        return StepResult(Status.CRASHED, error)
    step.receipt(site).write_text(
        json.dumps({"basis": fingerprint, "version": uuid.uuid4().hex})
    )
    return StepResult(Status.WRITTEN)


def _read_completion_marker(site: PipelineContext, step: Step) -> dict:
    """Return the step's marker, an empty dict if it never ran, or `_INVALID_MARKER` if partially written."""
    text = step.receipt(site).read_text()
    try:
        return {} if text is None else json.loads(text)
    except json.JSONDecodeError:
        return _INVALID_MARKER
