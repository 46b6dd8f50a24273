"""Test reading extracts, parsing inbox files and writing reports. All data is synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from rolemirror.runtime import filesystem
from rolemirror.runtime.session import session_settings
from rolemirror.sources import inbox
from rolemirror.sources.dataset import SCHEMAS
from rolemirror.sources.extracts import ExtractError, open_extract
from rolemirror.sources.layouts import INBOX_KINDS, Layout, normalize_headers
from rolemirror.sources.reports import ReportFolder, write_csv
from tests.awkward import make_edge_case_tables
from tests.support import to_multiset, create_df, read_csv_parts

EDGE_CASE_VALUES = [
    "007",
    "NA",
    " a ",
    "a,b",
    'q"q',
    '"',
    "\\",
    "#",
    "l\nf",
    "c\rr",
    "\r\n\n",
    "é😀",
    None,
]
EDGE_CASE_VALUES += [',\0"']
TWO_COLUMN_LAYOUT = Layout({"a": "First", "b": "[Se.cond] é"})
HEADER = "First,[Se.cond] é"


@pytest.fixture(params=[1, 3, 24], ids="splits={}".format)
def read(request, spark):
    """Return a function that reads an extract in file order using about `request.param` splits."""

    def read_records(path, layout=TWO_COLUMN_LAYOUT, **options):
        settings = {
            "spark.sql.files.minPartitionNum": str(request.param),
            "spark.sql.files.openCostInBytes": "1",
        }
        with session_settings(spark, settings):
            rows = open_extract(spark, str(path), layout).read(**options)
        rows = sorted(rows.collect())
        assert [row.line_no for row in rows] == list(range(1, len(rows) + 1))
        return [row[1:] for row in rows]

    return read_records


def write_file(path, records, line_end="\r\n", prefix=""):
    with path.open("w", encoding="utf-8", newline="") as file:
        file.write(prefix)
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
            records
        )
    return path


@pytest.mark.parametrize(("line_end", "opening"), [("\r\n", "\ufeff"), ("\n", "\n")])
def test_read_preserves_values_and_order(read, tmp_path, line_end, opening):
    choice = random.Random(8).choice
    records = [
        (choice(EDGE_CASE_VALUES), choice([*EDGE_CASE_VALUES, "long\n" * 150]))
        for _ in range(60)
    ]
    path = write_file(
        tmp_path / "week [1].csv", [HEADER.split(","), *records], line_end, opening
    )
    assert read(path) == records


def test_part_files_are_ordered_by_name_regardless_of_size(read, tmp_path):
    part_sizes = {"a 1+1.csv": 2, "b%20é.csv": 40, "c.csv": 0, "d.csv": 9}
    records = {
        name: [(name, str(i)) for i in range(size)] for name, size in part_sizes.items()
    }
    for name in part_sizes:
        write_file(tmp_path / name, [HEADER.split(","), *records[name]])
    assert read(tmp_path) == [record for name in part_sizes for record in records[name]]


def test_resolves_columns_by_position_or_loose_header_match(read, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text("x|USER NAME|user_name||x\n1|2|3|4|5", encoding="utf-8")
    layout = Layout({"name": "User Name", "last": 4}, separator="|", loose_headers=True)
    assert read(path, layout) == [("2", "5")]


def test_parses_irregular_quotes_and_line_endings_like_stdlib_reader(read, tmp_path):
    choice = random.Random(3).choice
    fields = [
        "",
        "x",
        '5" disks',
        'a""b"',
        '""',
        '"a"b"',
        '"\n"',
        '",""\r\n\n,"',
        '"\n"""',
        ' "',
    ]
    line_ends = ["\n", "\r\n", "\n\r\n\n"]
    texts = [
        f'{HEADER}\n5" disks,a\nb,c',
        f'{HEADER}\n5" disks,a\nb,3" disks\n',
        f"{HEADER}\nid1,ada@x\r\nid2,bo@x\r\n",
        f"{HEADER}\r\nid1,ada@x\nid2,bo@x\n",
        HEADER
        + "".join(
            f"{choice(line_ends)}{choice(fields)},{choice(fields)}" for _ in range(80)
        ),
    ]
    expected = []
    for part_index, text in enumerate(texts):
        (tmp_path / f"{part_index}.csv").write_bytes(text.encode())
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected.append(
            [tuple(value or None for value in record) for record in records]
        )
    assert read(tmp_path) == sum(expected, [])
    assert read(tmp_path / "2.csv") == expected[2]


def test_reads_long_multiline_header(read, tmp_path):
    extra_columns = [f"column\n{i}" for i in range(8000)]
    path = write_file(
        tmp_path / "wide.csv",
        [[*extra_columns, *HEADER.split(",")], [*extra_columns, "1", "2"]],
    )
    assert read(path) == [("1", "2")]


def test_pads_short_records_when_enabled(read, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text(f'{HEADER}\n1\n2,\n"3\n"', encoding="utf-8")
    expected = [("1", None, True), ("2", None, False), ("3\n", None, True)]
    assert read(path, pad_short_records=True) == expected


@pytest.mark.parametrize("record", ["1", '1,"2\n\n",3', '"1,2\n3,4'])
def test_malformed_record_error_includes_file_and_record_number(read, tmp_path, record):
    path = tmp_path / "bad.csv"
    path.write_text(f'{HEADER}\n"a\nb",c\n\n{record}\nd,e\n', encoding="utf-8")
    with pytest.raises(ExtractError, match="bad.csv, record 2: "):
        read(path)


def test_rejects_part_file_with_mismatched_header(read, tmp_path):
    write_file(tmp_path / "a.csv", [HEADER.split(","), ["1", "2"]])
    write_file(tmp_path / "swapped.csv", [HEADER.split(",")[::-1], ["2", "1"]])
    with pytest.raises(ExtractError, match="swapped.csv.*another header"):
        read(tmp_path)


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(ExtractError, match="absent.csv is missing"):
        open_extract(spark, str(tmp_path / "absent.csv"), TWO_COLUMN_LAYOUT)
    path = write_file(tmp_path / "short.csv", [["[Se.cond] é"]])
    with pytest.raises(ExtractError, match=r"lacks the columns a \('First'\)"):
        open_extract(spark, str(path), TWO_COLUMN_LAYOUT)


def test_normalizes_headers_to_snake_case(spark):
    df = create_df(spark, "a, b", []).toDF("Employee ID", "ROLE")
    assert normalize_headers(df).columns == ["employee_id", "role"]


def test_written_bytes_match_stdlib_writer(spark, tmp_path):
    records = [
        (first, second)
        for first in [*EDGE_CASE_VALUES, ""]
        for second in EDGE_CASE_VALUES
    ]
    write_csv(
        create_df(spark, "a, b", records).coalesce(1), str(tmp_path), HEADER.split(",")
    )
    expected = io.StringIO()
    csv.writer(expected).writerows([HEADER.split(","), *records])
    (part,) = tmp_path.glob("part-*")
    assert part.read_bytes() == expected.getvalue().encode()


def test_in_memory_table_writes_header_to_every_part_without_renaming(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(filesystem, "rename")
    records = [[str(i)] for i in range(8)]
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "4"}):
        write_csv(create_df(spark, "a", records), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 4
    assert read_csv_parts(tmp_path) == (["a"], records)


@pytest.mark.parametrize("records", [[], [["1"], ["2"]]])
def test_single_part_writes_one_file_with_fixed_name(spark, tmp_path, records):
    for _ in range(2):
        write_csv(create_df(spark, "a", records), str(tmp_path), single_part=True)
    assert [part.name for part in tmp_path.glob("part-*")] == ["part-00000.csv"]
    assert read_csv_parts(tmp_path) == (["a"], records)


def test_multipart_report_round_trips_and_empty_report_overwrites_it(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path))
    df = create_df(spark, "a", [[v] for v in EDGE_CASE_VALUES])
    folder.write("r", df.repartition(20))
    assert to_multiset(folder.read("r", {"a": "a"})) == to_multiset(df)
    folder.write("r", df.limit(0))
    assert read_csv_parts(tmp_path / "r") == (["a"], [])


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(create_df(spark, "a", []), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_reading_incomplete_report_raises(spark, tmp_path):
    (tmp_path / "r").mkdir()
    write_file(tmp_path / "r" / "part-00000000.csv", [["a"], ["1"]])
    with pytest.raises(FileNotFoundError):
        ReportFolder(spark, str(tmp_path)).read("r", {"a": "a"})


def test_inbox_parsing_matches_stdlib_reader(spark):
    files = make_edge_case_tables(seed=2)["inbox_files"]
    expected = []
    for file_id, _, kind, text in files:
        if kind not in INBOX_KINDS:
            expected.append((file_id, None, "unknown_kind", None))
            continue
        layout = INBOX_KINDS[kind]
        lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        header, *records = list(
            filter(None, csv.reader(lines, delimiter=layout.separator))
        ) or [[]]
        positions = layout.positions(header).values()
        if None in positions:
            expected.append(
                (file_id, None, "missing_columns" if header else "empty", None)
            )
            continue
        for record_no, record in enumerate(records, start=1):
            if len(record) == len(header):
                values = tuple(record[position] or None for position in positions)
                expected.append((file_id, record_no, None, values))
            else:
                expected.append((file_id, record_no, "wrong_field_count", None))

    parsed_df = inbox.parse_files(create_df(spark, SCHEMAS["inbox_files"], files))
    rows = parsed_df.filter("record_no IS NOT NULL OR reason IS NOT NULL").collect()
    actual = [
        (r.file_id, r.record_no, r.reason, r.values and tuple(r.values)) for r in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_large_fields_unbalanced_quotes_and_bare_cr_do_not_affect_other_files(spark):
    large_field = 'x"\n' * 100_000
    texts = [
        f'{HEADER}\n1,"{large_field.replace(chr(34), 2 * chr(34))}"',
        f'{HEADER}\n5" disk,a\rb\r\ntoo,many,fields\n',
        f'{HEADER}\n"never closed,1\n',
    ]
    files_df = create_df(
        spark, SCHEMAS["inbox_files"], [(i, "f", "k", t) for i, t in enumerate(texts)]
    )
    parsed_df = inbox.parse_files(files_df, {"k": TWO_COLUMN_LAYOUT})
    accepted_df = inbox.get_accepted_records(parsed_df, "k", TWO_COLUMN_LAYOUT).filter(
        "file_id < 2"
    )
    assert to_multiset(accepted_df) == to_multiset(
        [(0, 1, "1", large_field), (1, 1, '5" disk', "a\rb")]
    )
    assert to_multiset(
        inbox.get_rejects(parsed_df), "file_id", "record"
    ) == to_multiset([(1, "too,many,fields")])
