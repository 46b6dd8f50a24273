"""Detect values that were corrupted upstream.

Strict decoding catches a file that was saved in the wrong encoding. It can't catch one that was
*opened* in the wrong encoding and saved again, since the resulting mojibake is valid UTF-8. Such
values no longer match in joins, and neither do values that contain invisible characters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, when

from rolemirror.operators.rows import union_labelled
from rolemirror.sources.encodings import Encoding

# Columns the sync uses to match cost centres, people and accounts.
MATCHED_COLUMNS = {
    "source_centres": ["cost_centre_code", "controllers", "cfos"],
    "staff_directory": ["hr_id", "user_id", "email"],
    "target_accounts": ["username", "email", "first_name", "last_name", "employee_id"],
    "target_centres": ["cost_centre_code"],
    "target_assignments": ["cost_centre_code", "username"],
    "target_profiles": ["username", "email"],
}

# Non-whitespace control characters, the soft hyphen, and zero-width characters.
_INVISIBLE_CHAR_REGEX = r"[\x00-\x08\x0E-\x1F\x7F-\x9F\xAD\x{200B}-\x{200F}\x{202A}-\x{202E}\x{2060}\x{FEFF}]"
# Whitespace, including non-breaking and wide spaces.
_WHITESPACE_REGEX = r"[\t-\r \xA0\x{2000}-\x{200A}\x{202F}\x{3000}]"
_OUTER_WHITESPACE_REGEX = (
    rf"\A{_WHITESPACE_REGEX}+|(?<!{_WHITESPACE_REGEX}){_WHITESPACE_REGEX}++\z"
)


def damaged_values(
    extracts: Mapping[str, DataFrame], misread_as: Encoding = Encoding("windows-1252")
) -> DataFrame:
    """Return each corrupted value in ``MATCHED_COLUMNS``, along with its ``repaired`` form.

    ``damage`` is the first of these that applies:

    - ``lost_character``: contains U+FFFD, inserted by a lenient decoder. This can't be repaired.
    - ``double_encoded``: UTF-8 text that was decoded using the ``misread_as`` encoding.
    - ``invisible_character``: contains a control or zero-width character.
    - ``outer_space``: has leading or trailing whitespace.

    Each extract is scanned once, with no shuffle. Nulls are never reported.
    """
    unpivoted = {
        name: extracts[name].unpivot("line_no", columns, "column_name", "value")
        for name, columns in MATCHED_COLUMNS.items()
    }
    value, decoded, visible, repaired = map(
        col, ("value", "decoded", "visible", "repaired")
    )
    damage_type = (
        when(decoded.contains("\ufffd"), "lost_character")
        .when(decoded != value, "double_encoded")
        .when(visible != decoded, "invisible_character")
        .when(repaired != visible, "outer_space")
    )
    return (
        union_labelled(unpivoted, "extract_name")
        .filter(value.rlike(r"[^ -~]|\A | \z"))
        .withColumn("decoded", coalesce(misread_as.reread_as_utf8(value), value))
        .withColumn("visible", regexp_replace(decoded, _INVISIBLE_CHAR_REGEX, ""))
        .withColumn("repaired", regexp_replace(visible, _OUTER_WHITESPACE_REGEX, ""))
        .withColumn("damage", damage_type)
        .filter("damage IS NOT NULL")
        .withColumn("repaired", expr("if(damage = 'lost_character', NULL, repaired)"))
        .select("extract_name", "line_no", "column_name", "value", "damage", "repaired")
    )
