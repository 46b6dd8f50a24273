"""Generate a small dataset made up mostly of edge cases.

All data is synthetic, and much of it is deliberately corrupted.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from rolemirror.sources.layouts import INBOX_KINDS

_NAMES = [
    ("Ada", "Stone"),
    ("Ada", "Stone"),
    ("Ada", "Stoner"),
    ("Adda", "Stonne"),
    ("Ben", "van der Dyke"),
    ("Benn", "Vanderdyke"),
    ("Al", "Wu"),
    ("A", "B"),
    ("J. R.", "O'Moss"),
    ("Éva", "Šárka"),
    ("Eva", "Sarka"),
    ("Иван", "Петров"),
    ("Ma*x", "[Lee]+"),
    ("Back\\E", "100%_sure"),
    ("7", "11"),
    ("Two\nLines", 'Quo"te'),
    ("𠮷田", "太郎😀"),
    ("Cher", ""),
    ("", ""),
    ("Kim-ext", "Park-EXT"),
]
_CODES = [
    "7",
    "007",
    "0000000007",
    " 7",
    "7\n",
    "٧",
    "ab1",
    "AB1",
    "A_B",
    "A",
    "123456789012",
    "",
]
_ROLES = {
    "Manager": "_SP",
    "Controller": "_CONT",
    "CFO": "_CFO",
    "manager": "_sp",
    "Viewer": "",
}
_STATUSES = ["Open", "Open", "Closed", "Closed", "closed", None]
_TEXTS = [
    "Sales",
    "sales",
    " a,b ",
    'the "B" team',
    "cr\rlf\nboth\r\n",
    "NA",
    "#1",
    "\\",
    "",
    None,
]
_MALFORMED_ENTRIES = [
    "",
    " ",
    "TBD",
    "Stone",
    "()",
    ")x(",
    "Open (u1",
    "(u2)",
    "A ((u3))",
    "A (acting) (u4)",
]
_WEEKS = [date(2025, 1, 6) + timedelta(weeks=week) for week in (0, 1, 2, 5, 6)]


class _RowFactory:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.people = range(2 * len(_NAMES))

    def smudged(self, value: str) -> str | None:
        return self.pick([value] * 12 + [None, "", value.upper(), f"{value} "])

    def code(self) -> str | None:
        return self.pick([*_CODES, None, *map(str, range(20, 32))])

    def name(self, person: int) -> tuple[str, str]:
        return _NAMES[person % len(_NAMES)]

    def email(self, person: int) -> str:
        first, last = self.name(person)
        separator = ".._\n"[person % 4] if person % 7 else ""
        return f"{first}{separator}{last}{person // 30 or ''}@x.example".replace(
            " ", ""
        ).lower()

    def username(self) -> str | None:
        suffix = self.pick(["_SP", "_CONT", "_CFO"])
        return self.smudged(self.email(self.pick(self.people)) + suffix)

    def people_list(self) -> str | None:
        def make_entry() -> str:
            person = self.pick(self.people)
            space = self.pick(["", " ", "\t", "\xa0", "\u3000"])
            name = self.pick([" ", " ", "  "]).join(self.name(person)) + self.pick(
                ["", "", "-ext"]
            )
            return self.pick(
                [f"{space}{name}{space}(u{person}){space}"] * 3
                + [self.pick(_MALFORMED_ENTRIES)]
            )

        return ",".join(
            make_entry() for _ in range(self.pick([0, 1, 1, 2, 4]))
        ) or self.pick([None, ""])

    def source_line(self) -> dict:
        return {
            "cost_centre_code": self.code(),
            "name": self.pick(_TEXTS),
            "entity": self.pick(["FR", "fr", "DE", None]),
            "controllers": self.people_list(),
            "cfos": self.people_list(),
        }

    def staff_row(self) -> dict:
        person = self.pick(self.people)
        first, last = self.name(person)
        values = {
            "hr_id": f"h{person}",
            "user_id": f"u{person - self.pick([0, 0, 0, 1])}",
        }
        values |= {"firstname": first, "lastname": last, "email": self.email(person)}
        values |= {
            f"n{level}_hr_id": f"h{self.pick(self.people)}" for level in (1, 2, 3)
        }
        return {name: self.smudged(value) for name, value in values.items()}

    def account(self) -> dict:
        person = self.pick(self.people)
        role = self.pick([*_ROLES, "Manager", "Manager"])
        first, last = self.name(person)
        values = {
            "username": self.email(person) + _ROLES[role],
            "email": self.email(person),
            "first_name": first,
            "last_name": last,
            "display_name": f"{first} {last}",
            "employee_id": self.pick(
                [f"u{person}", f"h{person}", "0", f"{first}-{last}"]
            ),
            "role": role,
        }
        return {name: self.smudged(value) for name, value in values.items()} | {
            "user_status": self.pick(_STATUSES),
            "delegate_username": self.pick(
                [None, self.username(), f"{self.email(person)}_SP"]
            ),
            "primary_supervisor_username": self.username(),
            "user_title": self.pick(_TEXTS),
            "signature_authority": self.pick(["7 500,00", "007", None]),
        }

    def grant(self) -> dict:
        return {
            "cost_centre": self.pick(_TEXTS),
            "cost_centre_code": self.code(),
            "username": self.username(),
            "role": self.pick([*_ROLES, None]),
        }

    def review(self, review_id: int) -> dict:
        person = self.pick(self.people)
        return self.account() | {
            "review_id": review_id,
            "reviewed_at": datetime(2024, 12, 30) + timedelta(days=self.pick(range(4))),
            "user_id": self.smudged(f"u{person}"),
            "fullname": self.smudged(" ".join(self.name(person))),
            "username": self.pick(["a_SP", "b_SP", None]),
            "confirmed": self.pick([True, True, False, None]),
        }

    def archived_line(self) -> dict:
        week = self.pick(_WEEKS)
        delay = timedelta(
            hours=self.pick([-1, 5, 48, 400]), microseconds=self.pick([0, 1])
        )
        received_at = datetime(week.year, week.month, week.day) + delay
        return self.source_line() | {"week_date": week, "received_at": received_at}

    def file_text(self, kind: str) -> str | None:
        layout = INBOX_KINDS.get(kind, INBOX_KINDS["source"])
        columns = [
            *layout.columns.items(),
            *[("extra", "")] * (8 if kind == "directory" else 0),
        ]
        self.random.shuffle(columns)
        columns = self.pick(
            [columns, columns, columns[1:], [*columns, ("name", columns[0][1])]]
        )
        row_builders = {
            "directory": self.staff_row,
            "accounts": self.account,
            "centres": self.grant,
        }
        records: list[Sequence] = [[header for _, header in columns]]
        for _ in range(self.pick([0, 3, 8])):
            row = row_builders.get(kind, self.source_line)()
            fields = [row.get(name) for name, _ in columns]
            records.append(
                self.pick([fields] * 6 + [fields[1:], [*fields, ""], [], [""], [" "]])
            )
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = self.pick(["\n", "\r\n"])

        def format_record(record: Sequence) -> str:
            buffer = io.StringIO()
            csv.writer(buffer, delimiter=layout.separator, quoting=quoting).writerow(
                record
            )
            return buffer.getvalue().removesuffix("\r\n")

        prefix = self.pick(["", "\ufeff", line_end])
        suffix = self.pick(["", line_end])
        content = prefix + line_end.join(map(format_record, records)) + suffix
        return self.pick([content] * 8 + [None, prefix + suffix])

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Duplicate some rows, then assign unique random line numbers unrelated to row order."""
        rows = rows + self.random.sample(rows, len(rows) // 10)
        line_numbers = self.random.sample(range(-5, 3 * len(rows)), len(rows))
        return [row | {"line_no": line_no} for row, line_no in zip(rows, line_numbers)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    archive = factory.numbered([factory.archived_line() for _ in range(300)])
    kinds = [factory.pick([*INBOX_KINDS, "source", "Source"]) for _ in range(60)]
    codes = dict.fromkeys(filter(None, (factory.code() for _ in range(20))))
    return {
        "source_centres": factory.numbered([factory.source_line() for _ in range(50)]),
        "staff_directory": factory.numbered([factory.staff_row() for _ in range(30)]),
        "target_accounts": factory.numbered([factory.account() for _ in range(90)]),
        "target_profiles": factory.numbered([factory.account() for _ in range(70)]),
        "target_centres": factory.numbered([factory.grant() for _ in range(25)]),
        "target_assignments": factory.numbered([factory.grant() for _ in range(600)]),
        "source_archive": archive + archive[::7],
        "match_reviews": [factory.review(review_id) for review_id in range(150)],
        "stored_centres": [(code, factory.pick(_TEXTS)) for code in codes],
        "stored_users": [
            factory.staff_row()
            | {"user_id": f"u{person}", "fullname": " ".join(factory.name(person))}
            for person in range(10, 50)
        ],
        "stored_assignments": [
            (
                factory.code() or "7",
                factory.smudged(f"u{factory.pick(range(55))}"),
                role,
            )
            for role in ["controller", "cfo"] * 60
        ],
        "inbox_files": [
            (file_id, f"{file_id}.csv", kind, factory.file_text(kind))
            for file_id, kind in enumerate(kinds)
        ],
    }
