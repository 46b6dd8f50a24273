from __future__ import annotations

import json

import pytest
import regex
from pyspark.sql.functions import col

from rolemirror.config import DEFAULTS, Role, SyncConfig
from rolemirror.functions import people, text
from rolemirror.functions.csv_text import format_csv_record
from rolemirror.plans.roster import explode_people
from tests.support import to_multiset, create_df

VALUE_COLUMN = "value"


def assert_maps(spark, expression, cases):
    df = create_df(spark, VALUE_COLUMN, [(value,) for value in cases])
    assert dict(df.select(VALUE_COLUMN, expression).collect()) == cases


def test_only_short_ascii_numbers_are_padded(spark):
    unchanged = ["A42", "-42", "4.2", " 42", "42\n", "٤٢", "123456789012", "", None]
    cases = {"42": "0000000042", "0042": "0000000042"} | {
        code: code for code in unchanged
    }
    assert_maps(spark, text.pad_code(col(VALUE_COLUMN), 10), cases)


def test_white_space_matches_unicode_property():
    characters = "".join(map(chr, range(0x4000)))
    assert list(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", characters)


def test_case_folding_is_position_independent_and_preserves_length(spark):
    assert_maps(
        spark,
        text.fold_case(VALUE_COLUMN),
        {"ΟΔΟΣ": "οδοσ", "İPEK": "ipek", "Šá": "šá"},
    )


def test_normalize_letters_strips_accents_and_non_letters(spark):
    assert_maps(
        spark,
        text.normalize_letters(VALUE_COLUMN),
        {"Éva O'Šar-2": "evaosar", "12": None},
    )


def test_builds_email_name_pattern(spark):
    cases = {
        "Ada Stone-ext": "Ada.Stone",
        "Ada Stone-ext-ext": "Ada.Stone-ext",
        "Ada Stone-EXT": "Ada.Stone-EXT",
        "Ben Van  Dyke": "Ben.VanDyke",
        "Ada -ext": "Ada.",
        "Cher": None,
        "": None,
    }
    assert_maps(spark, people.build_email_name_pattern(VALUE_COLUMN, DEFAULTS), cases)


def test_extracts_surname(spark):
    cases = {
        "Ben Van Dyke-ext": "Dyke",
        "Ada Stone -ext": "Stone",
        "Cher": "Cher",
        "": "",
    }
    assert_maps(spark, people.extract_surname(VALUE_COLUMN, DEFAULTS), cases)


def test_builds_username_with_role_suffix(spark):
    rows = [("a@x", "controller"), ("a@x", "cfo"), ("a@x", "auditor"), (None, "cfo")]
    usernames_df = create_df(spark, "email, role", rows).select(
        people.build_role_username(DEFAULTS)
    )
    assert [name for (name,) in usernames_df.collect()] == [
        "a@x_CONT",
        "a@x_CFO",
        "a@x_auditor",
        None,
    ]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ("A B (x1) ,C D(x2)", [(0, "x1", "A B"), (1, "x2", "C D")]),
        ("Stone, Ada (x1)", [(0, None, None), (1, "x1", "Ada")]),
        (",\xa0A\t( x1 ),", [(1, " x1 ", "A")]),
        ("(x1), A ((x2))", [(0, "x1", ""), (1, "(x2", "A")]),
        ("A (), ) (x1)", [(0, None, None), (1, None, None)]),
        (None, []),
    ],
)
def test_explode_people_parses_list_entries(spark, cell, expected):
    entries_df = explode_people(create_df(spark, VALUE_COLUMN, [(cell,)]), VALUE_COLUMN)
    assert to_multiset(entries_df, "list_pos", "user_id", "fullname") == to_multiset(
        expected
    )


def test_fields_are_quoted_only_where_needed(spark):
    cases = {
        " a ": " a ",
        "#": "#",
        "a,b": '"a,b"',
        '"': '""""',
        "\r": '"\r"',
        None: '""',
    }
    assert_maps(spark, format_csv_record([VALUE_COLUMN]), cases)
    assert_maps(
        spark,
        format_csv_record([VALUE_COLUMN, VALUE_COLUMN], "|"),
        {None: "|", ",": ",|,", "|": '"|"|"|"'},
    )


def test_config_from_json_uses_defaults_for_omitted_settings():
    role = {
        "name": "owner",
        "source_column": "cfos",
        "target_label": "Owner",
        "username_suffix": "_OWN",
        "display_suffix": " (Owner)",
    }
    settings = {"roles": [role], "upload_constants": {"login_type": "SSO"}}
    config = SyncConfig.from_json(json.dumps(settings))
    assert config.roles == (Role(**role),)
    assert config.upload_constants == DEFAULTS.upload_constants | {"login_type": "SSO"}
    assert config.code_width == DEFAULTS.code_width
