"""End-to-end tests of the weekly sync against hand-computed results. All people are fictional."""

from __future__ import annotations

import csv
import json
from dataclasses import replace

import pytest

from rolemirror import cli
from rolemirror.config import CFO, CONTROLLER, DEFAULTS
from rolemirror.jobs import reports
from rolemirror.jobs.audit import AUDITS
from rolemirror.jobs.tables import TABLE_SCHEMAS, import_tables, open_tables
from rolemirror.jobs.verification import verify_extracts
from rolemirror.jobs.weekly import (
    STEPS,
    RevocationError,
    count_output_rows,
    run_weekly_sync,
)
from rolemirror.sources.dataset import Dataset
from rolemirror.sources.extracts import Extract, ExtractError
from rolemirror.sources.layouts import EXTRACTS
from rolemirror.sources.tables import TableStore
from tests.support import to_multiset, read_csv_parts

INPUTS = {
    "source_centres": """cost_centre_code,name,entity,controllers,cfos
123,Research,FR,"Ada Stone (id1), Ben Van Dyke-ext (id2)",Cleo Marsh (id3)
AB12,Sales,DE,Ada Stone (id1),Dev Rao (id4)
0123,Research bis,FR,Ada Stone (id1),Ada B Stone (id1)
123456789012,Legal,US,Eli Fox (id5),Cleo Marsh (id3)""",
    "staff_directory": """user_id,hr_id,lastname,firstname,email
id1,H1,Stone,Ada,ada@x.example
id1,H1,Stone,Ada,stale@x.example
id3,H3,Marsh,Cleo,cleo@x.example
id9,H9,Park,Ivy,ivy@x.example""",
    "target_accounts": """username,email,last_name,employee_id,role,user_status,delegate_username
ada@x.example_SP,ada@x.example,Stone,id1,Manager,Open,
ada@x.example_CONT,ada@x.example,Stone,id1,Controller,Open,ada@x.example_SP
ben.vandyke@x.example_SP,ben.vandyke@x.example,Van Dyke,id2,Manager,,
cleo@x.example_CFO,cleo@x.example,Marsh,id3,CFO,Open,
dev.rao@x.example_SP,dev.rao@x.example,Rao,E4,Manager,Closed,
eli.fox@x.example_SP,eli.fox@x.example,Fox,E5,Manager,Open,
eli.foxley@x.example,eli.foxley@x.example,Foxley,E6,Manager,Open,""",
    "target_centres": """cost_centre,cost_centre_code
"Research, shared",0000000123""",
    "target_assignments": """cost_centre,cost_centre_code,username,role,cost_centre_status
Research,0000000123,ada@x.example_CONT,Controller,Active
Research,0000000123,cleo@x.example_CFO,CFO,Active
Sales,AB12,dev.rao@x.example_CFO,CFO,Active
Sales,AB12,ada@x.example_SP,Manager,Active""",
    "target_profiles": """username,email,display_name
ada@x.example_SP,ada@x.example,Ada Stone
ada@x.example_CONT,ada@x.example,Ada Stone (Controller)
ben.vandyke@x.example_SP,ben.vandyke@x.example,Ben Van Dyke""",
}

EXPECTED = {
    "cost_centres": """cost_centre_code,name
0000000123,Research
AB12,Sales
123456789012,Legal""",
    "users": """user_id,fullname,lastname,email,hr_id
id1,Ada B Stone,Stone,ada@x.example,H1
id2,Ben Van Dyke-ext,Van Dyke,ben.vandyke@x.example,id2
id3,Cleo Marsh,Marsh,cleo@x.example,H3
id4,Dev Rao,,,
id5,Eli Fox,Foxley,eli.foxley@x.example,E6""",
    "unmatched_people": """code,user_fullname
id2,Ben Van Dyke-ext
id4,Dev Rao
id5,Eli Fox""",
    "name_match_candidates": """user_id,name_pattern,username
id2,Ben.VanDyke,ben.vandyke@x.example_SP
id5,Eli.Fox,eli.fox@x.example_SP
id5,Eli.Fox,eli.foxley@x.example""",
    "resolved_assignments": """cost_centre_code,user_id,role
0000000123,id1,controller
0000000123,id2,controller
AB12,id1,controller
123456789012,id5,controller
0000000123,id3,cfo
0000000123,id1,cfo
123456789012,id3,cfo""",
    "unresolved_assignments": """cost_centre_code,user_id,role
AB12,id4,cfo""",
    "accounts_to_create": """role,username
controller,ben.vandyke@x.example_CONT
controller,eli.foxley@x.example_CONT
cfo,ada@x.example_CFO""",
    "assignments_to_add": """cost_centre_code,username
0000000123,ben.vandyke@x.example_CONT
AB12,ada@x.example_CONT
123456789012,eli.foxley@x.example_CONT
0000000123,ada@x.example_CFO
123456789012,cleo@x.example_CFO""",
    "account_upload": """Modification Type,Username,Role Name,Display Name,Cost Centre Access
A,ben.vandyke@x.example_CONT,Controller,Ben Van Dyke (Controller),Associate
A,ada@x.example_CFO,CFO,Ada Stone (CFO),Associate
A,ada@x.example_CFO,CFO,Ada Stone (Controller) (CFO),Associate""",
    "assignments_to_delete": """role,cc_username
CFO,AB12_dev.rao@x.example_CFO
Manager,AB12_ada@x.example_SP""",
}
EXPECTED_CHECKS = {
    "unmatched": 3,
    "candidate_pairs": 3,
    "matched_people": 2,
    "remaining": 1,
    "missing_delegates": 1,
    "unexpected_usernames": 1,
}


class WeeklyRunPaths:
    """Input and output paths for a weekly sync run, with helpers to run and inspect it."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output = base_dir / "output"
        self.arguments = [
            str(base_dir),
            str(base_dir / "staff_directory.csv"),
            str(self.output),
        ]
        for name, text in INPUTS.items():
            self.deliver(name, text)

    def deliver(self, name, text):
        """Write an extract with its full column layout, leaving unspecified columns empty."""
        layout = EXTRACTS[name]
        columns = {header: column for column, header in layout.columns.items()}
        headers = range(13) if name == "staff_directory" else list(columns)
        rows = csv.DictReader(text.splitlines())
        with (self.folder / f"{name}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(file, delimiter=layout.separator)
            writer.writerow(headers)
            writer.writerows(
                [row.get(columns.get(header)) for header in headers] for row in rows
            )

    def damage(self, name, old_bytes, new_bytes):
        path = self.folder / f"{name}.csv"
        path.write_bytes(path.read_bytes().replace(old_bytes, new_bytes))

    def files(self):
        return {
            path: path.read_bytes() for path in self.output.rglob("*") if path.is_file()
        }

    def run(self, config=DEFAULTS, **options):
        return run_weekly_sync(self.spark, *self.arguments, config, **options)

    def stored(self, name, *columns):
        if name in TABLE_SCHEMAS:
            return to_multiset(
                open_tables(self.spark, str(self.output)).read(name).fillna(""),
                *columns,
            )
        header, records = read_csv_parts(self.output / "reports" / name)
        assert header == list(reports.HEADERS[name].values())
        assert all(len(record) == len(header) for record in records)
        return to_multiset(
            [record[header.index(column)] for column in columns] for record in records
        )

    def status(self):
        return json.loads((self.output / "reports" / "STATUS.json").read_text())

    def commits(self):
        return len(list((self.output / "tables" / "commits").glob("*.json")))

    def assert_as_expected(self):
        for name, text in EXPECTED.items():
            columns, *rows = csv.reader(text.splitlines())
            assert self.stored(name, *columns) == to_multiset(rows), name
        assert (self.status()["finished"], self.status()["checks"]) == (
            True,
            EXPECTED_CHECKS,
        )


@pytest.fixture
def week(spark, tmp_path):
    return WeeklyRunPaths(spark, tmp_path)


def test_sync_overwrites_existing_tables_and_is_idempotent(spark, week, awkward_dir):
    import_tables(
        open_tables(spark, str(week.output)), Dataset(spark, str(awkward_dir))
    )
    for _ in range(2):
        assert week.run() == EXPECTED_CHECKS
        week.assert_as_expected()
    counts = dict(count_output_rows(spark, str(week.output)).collect())
    assert counts == {"cc_users": 8} | {
        name: text.count("\n") for name, text in EXPECTED.items()
    }
    upload_order = (week.output / "reports" / reports.UPLOAD_ORDER_FILE).read_text()
    assert upload_order.index("account_upload") < upload_order.index(
        "assignments_to_add"
    )


def test_sync_commits_each_step_exactly_once_despite_crashes(week, monkeypatch):
    original_commit = TableStore.commit
    pending_crashes = set(STEPS)

    def crash_once_per_step(store, tables, progress, check):
        def crash(_tables):
            pending_crashes.remove(progress["step"])
            raise InterruptedError

        should_crash = progress["step"] in pending_crashes
        original_commit(
            store, tables, progress=progress, check=crash if should_crash else check
        )

    monkeypatch.setattr(TableStore, "commit", crash_once_per_step)
    for _ in STEPS:
        with pytest.raises(InterruptedError):
            week.run()
        assert not week.status()["finished"]
    week.run()
    week.assert_as_expected()
    assert week.commits() == len(STEPS)


def test_interrupted_sync_restarts_when_input_changes(week):
    week.deliver("source_centres", "cost_centre_code,cfos\n9,Ivy Park (id9)")
    week.run(stop_after="search_names")
    week.deliver("source_centres", INPUTS["source_centres"])
    week.run()
    week.assert_as_expected()


def test_interrupted_sync_restarts_when_report_is_incomplete(week):
    week.run(stop_after="apply_matches")
    for file in (week.output / "reports" / "name_match_candidates").iterdir():
        file.unlink()
    week.run()
    week.assert_as_expected()


def test_resumed_sync_parses_only_extracts_for_remaining_steps(week, monkeypatch):
    week.run(stop_after="apply_matches")
    original_parse, parsed = Extract.parse, []

    def spy_parse(extract, *options):
        parsed.append(extract.files[0].name)
        return original_parse(extract, *options)

    monkeypatch.setattr(Extract, "parse", spy_parse)
    week.run()
    week.assert_as_expected()
    assert sorted(parsed) == [
        f"target_{n}.csv" for n in ("accounts", "assignments", "profiles")
    ]


def test_short_record_fails_sync_unless_padding_is_enabled(week, capsys):
    with (week.folder / "target_centres.csv").open("a") as file:
        file.write("Sales|AB12\n")
    assert cli.main(["sync", *week.arguments]) == 1
    assert "target_centres.csv, record 2: 2 fields" in capsys.readouterr().err
    assert not week.output.exists()
    week.run(replace(DEFAULTS, pad_short_records=True), stop_after="load_source")
    assert week.commits() == 1


def test_unreadable_records_fail_sync_before_any_write_until_fixed(week):
    week.run()
    files_before = week.files()
    week.damage("staff_directory", b"Marsh", "Märsh".encode("latin-1"))
    week.damage("target_profiles", b"\nada@x.example_SP", b'\n"ada@x.example_SP')
    week.damage("target_profiles", b"\nben", b'\n"ben')
    error_regex = (
        r"(?s)directory.csv, record 3: bytes that.*profiles.csv, record 1: text follows"
    )
    with pytest.raises(ExtractError, match=error_regex):
        week.run()
    assert week.files() == files_before

    week.deliver("target_profiles", INPUTS["target_profiles"])
    latin1_config = replace(DEFAULTS, encodings={"staff_directory": "ISO-8859-1"})
    week.run(latin1_config, stop_after="match_directory")
    assert ("id3", "Märsh") in week.stored("users", "user_id", "lastname")


def test_cli_reports_all_unreadable_records(week, capsys):
    week.damage("target_accounts", b"Open", b"Op\xe9n")
    for command in (
        ["sync", *week.arguments],
        ["audit", *week.arguments[:2], "x", week.output],
    ):
        assert cli.main([*map(str, command)]) == 1
        assert "target_accounts.csv, record 1: bytes that" in capsys.readouterr().err
        assert not week.output.exists()

    week.damage("target_assignments", b"Sales,", b"")
    assert cli.main(["verify", *week.arguments]) == 1
    assert "and 2 more unreadable records" in capsys.readouterr().err
    assert [path.name for path in week.output.iterdir()] == ["verification"]
    report_dir = week.output / "verification" / "unreadable_records"
    header, records = read_csv_parts(report_dir)
    assert header == ["extract_name", "file", "record_no", "line", "fault"]
    assert all(file.endswith(f"/{name}.csv") for name, file, *_ in records)
    assert sorted((name, int(record_no)) for name, _, record_no, *_ in records) == [
        *(("target_accounts", record_no) for record_no in (1, 2, 4, 6, 7)),
        *(("target_assignments", record_no) for record_no in (3, 4)),
    ]

    week.deliver("target_assignments", INPUTS["target_assignments"])
    assert (
        cli.main(["verify", *week.arguments, "--encoding", "target_accounts=cp1252"])
        == 0
    )
    expected_counts = {name: text.count("\n") for name, text in INPUTS.items()}
    assert json.loads(capsys.readouterr().out) == expected_counts
    assert read_csv_parts(report_dir) == (header, [])


def test_verify_reports_double_encoded_values_without_failing(week):
    # Simulate mojibake: a fictional name decoded with the wrong encoding and saved again.
    week.damage("staff_directory", b"cleo@", "clÃ©o@".encode())
    assert cli.main(["verify", *week.arguments]) == 0
    _, records = read_csv_parts(week.output / "verification" / "damaged_values")
    assert records == [
        [
            "staff_directory",
            "3",
            "email",
            "clÃ©o@x.example",
            "double_encoded",
            "cléo@x.example",
        ]
    ]


def test_mixed_encodings_are_reported_and_rejected_when_configured(spark, week):
    # Simulate mixed encodings: one staff directory record in UTF-8 and another in ISO-8859-1.
    week.damage("staff_directory", b"cleo@", "cléo@".encode())
    week.damage("staff_directory", b"Park", "Pärk".encode("latin-1"))
    latin1_config = replace(DEFAULTS, encodings={"staff_directory": "latin-1"})
    strict_config = replace(latin1_config, refuse_mixed_encodings=True)
    with pytest.raises(ExtractError, match="staff_directory.csv .* mixes encodings"):
        week.run(strict_config)
    assert not week.output.exists()

    with pytest.raises(ExtractError, match="mixes encodings"):
        verify_extracts(spark, *week.arguments, strict_config)
    _, records = read_csv_parts(week.output / "verification" / "file_encodings")
    assert sorted(record[0] for record in records) == sorted(EXTRACTS)
    assert [
        "staff_directory",
        "staff_directory.csv",
        "5",
        "1",
        "1",
        "latin-1",
        "mixed",
    ] in records


def test_sync_rejects_encoding_for_unknown_extract(week):
    with pytest.raises(ExtractError, match="declared for staff"):
        week.run(replace(DEFAULTS, encodings={"staff": "ISO-8859-1"}))


def test_audit_trail_links_each_decision_to_source_records(spark, week):
    result_path = str(week.output)
    extract_args = [str(week.folder), "--directory-file", week.arguments[1]]
    assert (
        cli.main(["query", "sync_audit_trail", *extract_args, "--save", result_path])
        == 0
    )
    assert to_multiset(spark.read.parquet(result_path)) == to_multiset(
        [
            ("0000000123", "ada@x.example_CONT", "keep", 1, 1, "id1", "directory", 1),
            ("0000000123", "cleo@x.example_CFO", "keep", 2, 1, "id3", "directory", 3),
            ("0000000123", "ada@x.example_CFO", "add", None, 3, "id1", "directory", 1),
            (
                "0000000123",
                "ben.vandyke@x.example_CONT",
                "add",
                None,
                1,
                "id2",
                "name",
                3,
            ),
            ("AB12", "ada@x.example_CONT", "add", None, 2, "id1", "directory", 1),
            ("AB12", "dev.rao@x.example_CFO", "delete", 3, 2, None, None, None),
            ("AB12", "ada@x.example_SP", "delete", 4, 2, None, None, None),
            (
                "123456789012",
                "eli.foxley@x.example_CONT",
                "add",
                None,
                4,
                "id5",
                "name",
                7,
            ),
            (
                "123456789012",
                "cleo@x.example_CFO",
                "add",
                None,
                4,
                "id3",
                "directory",
                3,
            ),
        ]
    )


def test_sync_aborts_before_uploads_when_revocations_exceed_threshold(week, capsys):
    # One of the target's three managed assignments would be revoked, but its user is unresolved.
    with pytest.raises(RevocationError, match="1 of 3 managed"):
        week.run(replace(DEFAULTS, max_revoked_share=0.3))
    assert not week.status()["finished"]
    assert not list((week.output / "reports").glob("a*"))
    week.run(replace(DEFAULTS, max_revoked_share=1 / 3))
    week.assert_as_expected()
    assert week.commits() == len(STEPS)

    config_path = week.folder / "settings.json"
    config_path.write_text('{"max_revoked_share": 0, "hold_unresolved": true}')
    assert cli.main(["sync", *week.arguments, "--config", str(config_path)]) == 0
    week.deliver("source_centres", "\n".join(INPUTS["source_centres"].splitlines()[:2]))
    assert cli.main(["sync", *week.arguments, "--config", str(config_path)]) == 1
    assert "is an extract incomplete?" in capsys.readouterr().err


def test_sync_completes_with_no_name_matches(week):
    week.deliver("target_accounts", "")
    assert week.run()["remaining"] == 3
    assert not week.stored("name_match_candidates", "user_id")


def test_sync_applies_strict_config_and_custom_role_labels(week):
    config = replace(
        DEFAULTS,
        roles=(replace(CONTROLLER, target_label="Group Controller"), CFO),
        unique_matches_only=True,
        one_per_username=True,
        managed_roles_only=True,
        hold_unresolved=True,
    )
    week.run(config)
    assert week.stored("unresolved_assignments", "user_id") == to_multiset(
        [["id4"], ["id5"]]
    )
    assert week.stored("account_upload", "Role Name", "Display Name") == to_multiset(
        [("Group Controller", "Ben Van Dyke (Controller)"), ("CFO", "Ada Stone (CFO)")]
    )
    assert not week.stored("assignments_to_delete", "username")


def test_cli_reports_missing_file_and_accepts_file_name_override(week, capsys):
    (week.folder / "target_profiles.csv").rename(week.folder / "User details.csv")
    assert cli.main(["sync", *week.arguments]) == 1
    assert "target_profiles.csv is missing" in capsys.readouterr().err
    assert not week.output.exists()

    options = ["--file", "target_profiles=User details.csv", "--single-part"]
    assert cli.main(["sync", *week.arguments, *options]) == 0
    assert json.loads(capsys.readouterr().out) == EXPECTED_CHECKS
    week.assert_as_expected()


def test_cli_query_writes_matching_csv_and_parquet(spark, awkward_dir, tmp_path):
    options = ["--output-dir", str(tmp_path), "--save", str(tmp_path / "result")]
    assert cli.main(["query", "unmatched_people", str(awkward_dir), *options]) == 0
    _, records = read_csv_parts(tmp_path / "reports" / "unmatched_people")
    assert to_multiset(records) == to_multiset(
        spark.read.parquet(str(tmp_path / "result")).fillna("")
    )


def test_cli_runs_parameterized_queries_on_extracts(spark, week, capsys):
    def run_query(name, *options):
        extract_args = [str(week.folder), "--directory-file", week.arguments[1]]
        result_path = str(week.output / name)
        assert (
            cli.main(["query", name, *extract_args, "--save", result_path, *options])
            == 0
        )
        return spark.read.parquet(result_path)

    matches_df = run_query("search_text_columns", "--set", "regex=^FOX")
    assert to_multiset(matches_df, "line_no", "last_name") == to_multiset(
        [(6, "Fox"), (7, "Foxley")]
    )
    assert to_multiset(run_query("upload_preflight")) == to_multiset(
        [
            ("AB12", "ada@x.example_CONT", True, False),
            ("123456789012", "cleo@x.example_CFO", True, False),
            ("123456789012", "eli.foxley@x.example_CONT", True, True),
        ]
    )
    assert (
        cli.main(["query", "first_rows", str(week.folder), "--set", "count=few"]) == 1
    )
    assert "count" in capsys.readouterr().err


def test_audit_reports_on_extracts_without_writing_sync_output(week, capsys):
    def run_audit(regex, *options):
        return cli.main(
            ["audit", *week.arguments[:2], regex, str(week.output), *options]
        )

    def read_report(name):
        return sorted(
            ",".join(record)
            for record in read_csv_parts(week.output / "audit" / name)[1]
        )

    assert run_audit("(unclosed") == 1
    assert "invalid search expression" in capsys.readouterr().err
    assert not week.output.exists()

    assert run_audit("van d", "--report", "search_text_columns") == 0
    assert [path.name for path in (week.output / "audit").iterdir()] == [
        "search_text_columns"
    ]
    assert [record[:6] for record in read_report("search_text_columns")] == ["3,ben."]

    assert run_audit("nobody") == 0
    assert [path.name for path in week.output.iterdir()] == ["audit"]
    assert {name for name in AUDITS if not read_report(name)} == {
        *("missing_supervisors", "closed_user_assignments", "shared_emails"),
        *("near_miss_assignments", "search_text_columns"),
    }
    assert read_report("key_violations") == [
        "directory_hr_id,H1,,,2",
        "source_code,0000000123,,,2",
    ]
    assert read_report("missing_delegates") == [
        "4,cleo@x.example_CFO,cleo@x.example,CFO,Open"
    ]
    assert read_report("still_unmatched") == ["id4,Dev Rao,,,"]
    assert read_report("uncovered_centres") == ["AB12,cfo,1,1"]
    assert "AB12,ada@x.example_CONT,true,false" in read_report("upload_preflight")
    assert {"mentions,9", "name_match_candidates,3"} <= set(
        read_report("stage_row_counts")
    )
