"""Test the damaged values audit with synthetic, deliberately corrupted values."""

from __future__ import annotations

import random

from rolemirror.queries.audits import damaged_values
from tests.support import to_multiset, get_final_plan, run_sql_file, write_dataset


def write_email_dataset(dataset_dir, emails):
    rows = [
        {"line_no": line_no, "email": email} for line_no, email in enumerate(emails)
    ]
    return write_dataset(dataset_dir, {"staff_directory": rows})


def misread(text: str) -> str:
    """Decode UTF-8 as cp1252 (mojibake). As on Windows, undefined bytes become control codes."""
    return "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in text.encode()
    )


def test_detects_each_damage_type_and_suggests_repair(spark, tmp_path):
    valid = [None, "", "rené@x", "São Paulo", "Ñu €5", "Иван@x", "a b\tc", "😀"]
    damaged = {
        "ren\ufffd@x": ("lost_character", None),
        misread("ren\ufffd@x"): ("lost_character", None),
        "renÃ©@x": ("double_encoded", "rené@x"),
        "Émile".encode().decode("latin-1"): ("double_encoded", "Émile"),
        misread("\ufeffada@x\xa0"): ("double_encoded", "ada@x"),
        "ada\u200b@x ": ("invisible_character", "ada@x"),
        "ada\0@x": ("invisible_character", "ada@x"),
        "\xa0ada @x\r\n": ("outer_space", "ada @x"),
        " ": ("outer_space", ""),
    }
    result_df = damaged_values(
        spark, str(write_email_dataset(tmp_path, [*valid, *damaged]))
    )
    assert to_multiset(result_df, "value", "damage", "repaired") == to_multiset(
        (v, *damaged[v]) for v in damaged
    )
    assert to_multiset(result_df) == run_sql_file(tmp_path, "damaged_values")
    assert "Exchange" not in get_final_plan(result_df)


def test_repairs_mojibake_in_any_unicode_script(spark, tmp_path):
    rng = random.Random(3)
    letters = [char for char in map(chr, range(0x80, 0x20100)) if char.isalpha()]
    originals = ["".join(rng.choices(letters, k=4)) + "@x" for _ in range(500)]
    result_df = damaged_values(
        spark, str(write_email_dataset(tmp_path, map(misread, originals)))
    )
    assert to_multiset(result_df, "line_no", "repaired") == to_multiset(
        enumerate(originals)
    )
    assert to_multiset(result_df) == run_sql_file(tmp_path, "damaged_values")
