"""Validate a week's extracts and report every record that a sync would reject.

A sync fails on unreadable records and reports only the first few. This job lists all of them, so a
delivery can be fixed in one pass, and also reports values that parse but are corrupted. It writes
only under ``<output>/verification``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rolemirror.config import DEFAULTS, SyncConfig
from rolemirror.jobs.inputs import resolve_extract_paths, open_extracts, parse_extracts
from rolemirror.operators.rows import row_counts, union_labelled
from rolemirror.plans.damage import damaged_values
from rolemirror.runtime.workspace import temporary_workspace
from rolemirror.sources.extracts import ExtractError, ParsedExtract, require_readable
from rolemirror.sources.file_encodings import file_encodings, require_no_mixed_encodings
from rolemirror.sources.reports import ReportFolder

UNREADABLE_REPORT = "unreadable_records"
DAMAGE_REPORT = "damaged_values"
ENCODING_REPORT = "file_encodings"


def unreadable_records(extracts: Mapping[str, ParsedExtract]) -> DataFrame:
    """Return ``extract_name``, ``file``, ``record_no``, ``line`` and ``fault`` per bad record."""
    return union_labelled(
        {name: extract.faults() for name, extract in extracts.items()}, "extract_name"
    )


def write_unreadable_report(
    spark: SparkSession, extracts: Mapping[str, ParsedExtract], output_dir: str
) -> str:
    """Overwrite the CSV report of unreadable records and return its path."""
    folder = _reports(spark, output_dir)
    folder.write(UNREADABLE_REPORT, unreadable_records(extracts))
    return folder.path(UNREADABLE_REPORT)


def verify_extracts(
    spark: SparkSession,
    week_dir: str,
    directory_file: str,
    output_dir: str,
    config: SyncConfig = DEFAULTS,
    *,
    file_names: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Report a week's unreadable records; if there are none, return each extract's record count.

    Extracts are located and read the same way as in ``run_weekly_sync``. Two more reports are
    written: ``damaged_values`` lists corrupted values in readable records, which don't fail a sync,
    and ``file_encodings`` shows whether declaring a different encoding would fix a file.

    Raises:
        ExtractError: If a file or column is missing. Also raised after the reports are written if
            any record is unreadable, or if ``refuse_mixed_encodings`` is set and a file has mixed
            encodings.
    """
    files = open_extracts(
        spark, resolve_extract_paths(week_dir, directory_file, file_names), config
    )
    with temporary_workspace(spark):
        parsed = parse_extracts(spark, files, config)
        report_path = write_unreadable_report(spark, parsed, output_dir)
        extract_dfs = {name: extract.rows() for name, extract in parsed.items()}
        _reports(spark, output_dir).write(DAMAGE_REPORT, damaged_values(extract_dfs))
        _reports(spark, output_dir).write(ENCODING_REPORT, file_encodings(files))
        try:
            require_readable(parsed.values())
        except ExtractError as error:
            raise ExtractError(f"{error}\nAll are listed in {report_path}") from None
        if config.refuse_mixed_encodings:
            require_no_mixed_encodings(files)
        return dict(row_counts(extract_dfs, "extract_name").collect())


def _reports(spark: SparkSession, output_dir: str) -> ReportFolder:
    return ReportFolder(spark, posixpath.join(output_dir, "verification"))
