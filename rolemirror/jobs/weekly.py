"""Weekly sync job: reads six CSV extracts and writes three tables and eight reports.

Each step ends with a single commit that records both its table changes and its completion. An
interrupted run resumes after the last completed step if its input files and config are unchanged.
Otherwise it restarts from the first step, so earlier runs never affect the result.

Steps are pipelined: each needs only the tables staged by the previous step, so later steps are
computed while earlier ones are still being validated, reported and committed in order.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rolemirror.config import DEFAULTS, SyncConfig
from rolemirror.jobs import reports
from rolemirror.jobs.inputs import resolve_extract_paths, open_extracts, read_extracts
from rolemirror.jobs.tables import (
    TABLE_SCHEMAS,
    check_tables,
    open_tables,
    build_source_tables,
)
from rolemirror.operators.keyed import update_columns
from rolemirror.operators.rows import row_counts
from rolemirror.plans.access import AccessDiff
from rolemirror.plans.directory import directory_entries
from rolemirror.plans.identity import search_unmatched
from rolemirror.plans.name_search import NameSearch
from rolemirror.plans.provisioning import missing_delegates
from rolemirror.plans.sync_audits import revocation_totals
from rolemirror.runtime.session import run_concurrently, run_pipelined, map_concurrently
from rolemirror.runtime.workspace import temporary_workspace
from rolemirror.sources.layouts import EXTRACTS
from rolemirror.sources.tables import Tables

logger = logging.getLogger(__name__)

# Steps in execution order, with the extracts each requires. The first step requires all of them to
# be readable, so that a bad record fails the run before anything is modified.
_STEP_INPUTS = {
    "load_source": tuple(EXTRACTS),
    "match_directory": ("staff_directory",),
    "search_names": ("target_accounts",),
    "apply_matches": ("target_accounts",),
    "compare": ("target_accounts", "target_assignments", "target_profiles"),
}
STEPS = tuple(_STEP_INPUTS)
STATUS_FILE = "STATUS.json"


class RevocationError(RuntimeError):
    """Raised when a run would revoke more access than ``max_revoked_share`` allows."""


def run_weekly_sync(
    spark: SparkSession,
    week_dir: str,
    directory_file: str,
    output_dir: str,
    config: SyncConfig = DEFAULTS,
    *,
    file_names: Mapping[str, str] | None = None,
    stop_after: str = STEPS[-1],
    single_part: bool = False,
) -> dict[str, int]:
    """Run the weekly sync, or resume an interrupted run.

    Args:
        spark: The Spark session.
        week_dir: Folder with the week's five extracts, each a file or a folder of part files.
        directory_file: Path to the staff directory extract.
        output_dir: Output folder for ``tables`` and ``reports``.
        config: Sync settings, including each extract's encoding.
        file_names: Paths relative to ``week_dir`` for extracts not named ``<extract>.csv``.
        stop_after: The last of ``STEPS`` to run. Stop after ``search_names`` to review the
            candidate matches before they are applied.
        single_part: Write each report as a single file.

    Returns:
        The match counts and the number of findings from the delegate and username checks.

    Raises:
        ExtractError: If a file, column or record can't be read. Raised before anything is modified.
        RevocationError: If too many assignments would be deleted, e.g. due to a truncated extract.
            No upload is written, and rerunning with a higher limit resumes at the failed step.
    """
    paths = resolve_extract_paths(week_dir, directory_file, file_names)
    attempt = _WeeklyRun(spark, paths, output_dir, config, single_part)
    with temporary_workspace(spark):
        return attempt.run(stop_after)


def count_output_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored row counts of the three tables and eight reports."""
    store = open_tables(spark, output_dir)
    folder = reports.open_reports(spark, output_dir)
    outputs = {name: store.read(name) for name in TABLE_SCHEMAS}
    outputs |= map_concurrently(
        spark, partial(reports.read_report, folder), reports.HEADERS
    )
    return row_counts(outputs, "output_name")


@dataclass(frozen=True)
class _StepResult:
    """A step's output ``tables``, their validation ``check``, and pre-commit ``reports``."""

    tables: Tables = field(default_factory=dict)
    check: Callable[[Tables], None] | None = None
    reports: Sequence[Callable[[], None]] = ()


class _WeeklyRun:
    """A single run attempt. Step methods only return their results and apply no changes."""

    def __init__(
        self,
        spark: SparkSession,
        paths: dict[str, str],
        output_dir: str,
        config: SyncConfig,
        single_part: bool,
    ) -> None:
        self._spark = spark
        self._config = config
        self._files = open_extracts(spark, paths, config)
        self._store = open_tables(spark, output_dir)
        self._reports = reports.open_reports(spark, output_dir, single_part)
        self._extracts: Tables = {}
        self._drafted: dict[str, DataFrame] = {}
        self._checks: dict[str, int] = {}
        inputs = [extract.files for extract in self._files.values()]
        fingerprint_config = replace(
            config, max_revoked_share=DEFAULTS.max_revoked_share
        )
        self._run_id = hashlib.sha256(
            repr((inputs, fingerprint_config)).encode()
        ).hexdigest()

    def run(self, stop_after: str) -> dict[str, int]:
        steps = STEPS[self._resume() : STEPS.index(stop_after) + 1]
        if steps:
            required_files = {
                name: self._files[name] for step in steps for name in _STEP_INPUTS[step]
            }
            self._extracts = read_extracts(self._spark, required_files, self._config)
            self._write_status(finished=False)
        run_pipelined(self._spark, map(self._prepare, steps))
        self._write_status(finished=stop_after == STEPS[-1])
        return self._checks

    def _prepare(self, step: str) -> Callable[[], None]:
        """Compute a step and stage its tables; return a callback that reports and commits it."""
        handlers = {
            "load_source": self._load_source,
            "match_directory": self._match_directory,
            "search_names": self._search_names,
            "apply_matches": self._apply_matches,
            "compare": self._compare,
        }
        result = handlers[step]()
        tables = self._store.draft(result.tables)
        self._drafted.update(tables)

        def commit_step() -> None:
            run_concurrently(self._spark, *result.reports)
            progress = {"run": self._run_id, "step": step, "checks": self._checks}
            self._store.commit(tables, progress=progress, check=result.check)
            logger.info("finished the step %s", step)

        return commit_step

    def _table(self, name: str) -> DataFrame:
        """Return the latest version of a table, whether staged or committed."""
        return self._drafted[name] if name in self._drafted else self._store.read(name)

    def _resume(self) -> int:
        """Restore an interrupted attempt of the same run and return the number of steps to skip."""
        progress = self._store.progress
        if progress.get("run") != self._run_id or progress["step"] == STEPS[-1]:
            return 0
        n_completed = STEPS.index(progress["step"]) + 1
        if "search_names" in STEPS[:n_completed]:
            if not all(map(self._reports.is_finished, reports.SEARCH_REPORTS)):
                return 0
            self._checks = progress["checks"]
        return n_completed

    def _write_status(self, finished: bool) -> None:
        """Write the status file. Until ``finished`` is true, some reports may be last week's."""
        status = {"run": self._run_id, "finished": finished, "checks": self._checks}
        self._reports.write_note(STATUS_FILE, json.dumps(status, indent=2) + "\n")

    def _reporting(self, build_reports: Callable[[], Tables]) -> Callable[[], None]:
        """Return a callback that builds and writes reports. Building may itself run Spark jobs."""
        return lambda: reports.write_reports(self._reports, build_reports())

    @cached_property
    def _search(self) -> NameSearch:
        users = self._table("users")
        accounts = self._extracts["target_accounts"]
        return search_unmatched(users, accounts, self._config, reuse=True)

    def _load_source(self) -> _StepResult:
        return _StepResult(
            build_source_tables(self._extracts["source_centres"], self._config),
            check_tables,
        )

    def _match_directory(self) -> _StepResult:
        entries = directory_entries(self._extracts["staff_directory"])
        return _StepResult(
            {"users": update_columns(self._table("users"), entries, ["user_id"])}
        )

    def _search_names(self) -> _StepResult:
        users, search = self._table("users"), self._search

        def count_findings() -> None:
            missing_delegates_df = missing_delegates(
                self._extracts["target_accounts"], self._config
            )
            delegate_counts = row_counts(
                {"missing_delegates": missing_delegates_df}, "check"
            )
            match_counts = search.checked_summary().unpivot(
                [], None, "check", "row_count"
            )
            self._checks = dict(match_counts.unionByName(delegate_counts).collect())
            logger.info("checks: %s", self._checks)

        write_search_reports = self._reporting(
            partial(reports.search_reports, users, search)
        )
        return _StepResult(reports=[write_search_reports, count_findings])

    def _apply_matches(self) -> _StepResult:
        matches = self._search.resolved_people()
        return _StepResult(
            {"users": update_columns(self._table("users"), matches, ["user_id"])}
        )

    def _compare(self) -> _StepResult:
        cc_users = self._table("cc_users")
        users = self._table("users")
        diff = AccessDiff(cc_users, users, self._extracts, self._config).materialized()
        _check_revocation_limit(diff)
        builders = (
            reports.wanted_reports,
            reports.addition_reports,
            reports.other_change_reports,
        )
        writers = [self._reporting(partial(builder, diff)) for builder in builders]
        return _StepResult(
            reports=[*writers, partial(reports.write_upload_order, self._reports)]
        )


def _check_revocation_limit(diff: AccessDiff) -> None:
    """Raise ``RevocationError`` if the share of revoked assignments exceeds the limit.

    A file truncated at a record boundary is still well-formed, so it can only be detected by the
    deletions it would cause.
    """
    limit = diff.config.max_revoked_share
    if limit < 1:
        n_managed, n_revoked = revocation_totals(diff).first()
        if n_managed and n_revoked / n_managed > limit:
            raise RevocationError(
                f"{n_revoked} of {n_managed} managed assignments would be deleted, "
                f"but max_revoked_share is {limit}; is an extract incomplete?"
            )
