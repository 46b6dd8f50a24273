"""Default license notice templates for ``license_scan``."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's standard wording, with required key phrases enclosed in square brackets."""

    label: str
    text: str


# Phrases that identify a license family.
FAMILY_TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# Standard notices and opening text of common public licenses.
TEMPLATES = (
    *FAMILY_TEMPLATES,
    LicenseTemplate(
        "agpl", "under the terms of the GNU [Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate("cc-by-nc", "Licensed under [CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "under a [Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "Licensed under [CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "under a [Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2.0", "under the GNU [General Public License, version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    LicenseTemplate("gpl-3.0", "under the GNU [General Public License, version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenseTemplate("mit", "under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] "
        "of this software and associated documentation files",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("mpl", "subject to the terms of the [Mozilla Public License]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
