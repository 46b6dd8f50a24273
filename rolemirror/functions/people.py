"""Column expressions for person names, usernames and account statuses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    get,
    instr,
    lit,
    lower,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

from rolemirror.config import Role, SyncConfig
from rolemirror.functions.text import remove_suffix, concat_or_null, strip_white_space


def extract_person_id(entry: Column) -> Column:
    """Extract the id between the first ``(`` and first ``)`` of ``Name (id)``; null if absent."""
    open_pos = instr(entry, "(")
    close_pos = instr(entry, ")")
    length = close_pos - open_pos - 1
    return when((open_pos > 0) & (length > 0), substring(entry, open_pos + 1, length))


def extract_person_name(entry: Column) -> Column:
    """Extract the name from ``Name (id)``, stripping surrounding whitespace."""
    return strip_white_space(substring_index(entry, "(", 1))


def build_email_name_pattern(fullname: Column | str, config: SyncConfig) -> Column:
    """Spell a name as emails do: ``Ben Van Dyke-ext`` gives ``Ben.VanDyke``.

    A name of one word gives null, as it is too weak to search for.
    """
    parts = split(remove_suffix(fullname, config.contractor_suffix), " ", 2)
    return concat_or_null(".", get(parts, 0), replace(get(parts, 1), lit(" ")))


def extract_surname(fullname: Column | str, config: SyncConfig) -> Column:
    """Return the last word of a name, without the contractor suffix."""
    return substring_index(
        rtrim(remove_suffix(fullname, config.contractor_suffix)), " ", -1
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove spaces, so that ``Van Dyke`` matches ``Vandyke``."""
    return replace(lower(name), lit(" "))


def lookup_role_value(
    config: SyncConfig, get_value: Callable[[Role], str | int]
) -> Column:
    """Map the ``role`` column through ``get_value``, returning null for unmanaged roles."""
    entries = [
        lit(item) for role in config.roles for item in (role.name, get_value(role))
    ]
    return create_map(*entries)[col("role")]


def target_label(config: SyncConfig) -> Column:
    """Map the ``role`` column to its label in the target application."""
    return lookup_role_value(config, lambda role: role.target_label)


def build_role_username(config: SyncConfig) -> Column:
    """Build a username from ``email`` and the role's suffix (``_<role>`` for unmanaged roles)."""
    suffix = lookup_role_value(config, lambda role: role.username_suffix)
    return concat("email", coalesce(suffix, concat(lit("_"), "role")))


def has_managed_role(config: SyncConfig) -> Column:
    """Test whether a target row's ``role`` is managed by the sync."""
    role = col("role")
    return role.isNotNull() & role.isin(
        [managed_role.target_label for managed_role in config.roles]
    )


def is_account_open(config: SyncConfig) -> Column:
    """Test whether ``user_status`` is not closed; a null status counts as open."""
    return ~col("user_status").eqNullSafe(config.closed_status)


def has_main_suffix(config: SyncConfig) -> Column:
    """Test whether ``username`` ends with the main account suffix; false if it is null."""
    username = col("username")
    return username.isNotNull() & username.endswith(config.main_suffix)
