"""Sync configuration: source and target application conventions, and run options."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class Role:
    """A managed role and its identifiers in the source and target applications."""

    name: str
    source_column: str
    target_label: str
    username_suffix: str
    display_suffix: str


# The managed roles, with the suffixes that the target expects on usernames and display names.
CONTROLLER = Role("controller", "controllers", "Controller", "_CONT", " (Controller)")
CFO = Role("cfo", "cfos", "CFO", "_CFO", " (CFO)")

# The fixed values that the target requires in every record of an account upload.
UPLOAD_CONSTANTS = {
    "modification_type": "A",
    "broadcast": "Email",
    "notification": "Email",
    "login_type": "Both",
    "cost_centre_access": "Associate",
    "business_unit_access": "ALL",
    "site_access": "ALL",
}


@dataclass(frozen=True)
class SyncConfig:
    """Configuration for a sync run.

    Attributes:
        roles: The managed roles. If a person's name has conflicting spellings, the one from the
            later role takes precedence.
        code_width: Width to which numeric cost-centre codes are zero-padded.
        contractor_suffix: Suffix that the source appends to contractor names.
        main_role: Target role of a person's main account.
        main_suffix: Suffix appended to the email to form a main account's username.
        closed_status: Target status of a deactivated account.
        upload_constants: Constant column values for the account upload.
        unique_matches_only: Leave a person unresolved if their name matches multiple emails,
            instead of using the last matching account in the file.
        one_per_username: Create each missing account from the first open profile only, instead of
            from every profile with the same email.
        managed_roles_only: Never delete target assignments for unmanaged roles.
        hold_unresolved: Keep the existing assignments for a cost centre and role if the intended
            assignee has no email.
        max_revoked_share: Abort a weekly run before its uploads if they would delete more than this
            fraction of the target's managed assignments. A value of 1 disables the check.
        pad_short_records: Pad short CSV records with nulls instead of failing.
        encodings: Encodings of non-UTF-8 extracts, keyed by extract name.
        refuse_mixed_encodings: Fail if a file with a single-byte encoding also contains UTF-8
            lines, instead of decoding them with the declared encoding.
    """

    roles: tuple[Role, ...] = (CONTROLLER, CFO)
    code_width: int = 10
    contractor_suffix: str = "-ext"
    main_role: str = "Manager"
    main_suffix: str = "_SP"
    closed_status: str = "Closed"
    upload_constants: Mapping[str, str] = field(default_factory=UPLOAD_CONSTANTS.copy)
    unique_matches_only: bool = False
    one_per_username: bool = False
    managed_roles_only: bool = False
    hold_unresolved: bool = False
    max_revoked_share: float = 1.0
    pad_short_records: bool = False
    encodings: Mapping[str, str] = field(default_factory=dict)
    refuse_mixed_encodings: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.max_revoked_share <= 1:
            raise ValueError("max_revoked_share must be from 0 to 1")

    @classmethod
    def from_json(cls, text: str) -> SyncConfig:
        """Parse a config from a JSON object, using defaults for omitted keys."""
        values = json.loads(text)
        if "roles" in values:
            values["roles"] = tuple(Role(**role) for role in values["roles"])
        values["upload_constants"] = UPLOAD_CONSTANTS | values.get(
            "upload_constants", {}
        )
        return cls(**values)

    def to_json(self) -> str:
        """Serialize the config to the format accepted by ``from_json``."""
        return json.dumps(asdict(self))


DEFAULTS = SyncConfig()
