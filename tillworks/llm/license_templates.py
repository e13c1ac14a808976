"""Default templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Key phrases in ``[brackets]`` are required; the surrounding words may vary."""

    label: str
    text: str


# Phrases that are sufficient on their own to identify a license.
BASE_PHRASES = (
    Template("mit", "[under the mit license]"),
    Template("apache-2", "[apache license version 2]"),
    Template("cc-by-nc", "[cc by nc]"),
)

CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Excerpts from public license texts and their officially recommended notices.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), [to deal in the Software without restriction]',
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template("gpl-2", "[GNU General Public License], [version 2]"),
    Template("gpl-3", "[GNU General Public License], [version 3]"),
    Template("lgpl-2.1", "[GNU Lesser General Public License], [version 2.1]"),
    Template("lgpl-3", "[GNU Lesser General Public License], [version 3]"),
    Template("agpl-3", "[GNU Affero General Public License]"),
    Template(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template(
        "lgpl-2.1",
        "[GNU Lesser General Public License] as published by the Free Software Foundation; either [version 2.1]",
    ),
    Template(
        "lgpl-3",
        "[GNU Lesser General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "epl-2", "made available under the terms of the [Eclipse Public License] [2.0]"
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose] with or without fee "
        "is hereby granted",
    ),
    Template("gfdl", "under the terms of the [GNU Free Documentation License]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software released into the public domain]",
    ),
    Template("cc0", "[CC0 1.0]"),
    *(Template("cc-by", f"[CC BY {version}]") for version in CC_VERSIONS),
    *(
        Template("cc-by", f"[Creative Commons Attribution {version}]")
        for version in CC_VERSIONS
    ),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivs]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)

# License URLs and their labels. Web pages often include only the link.
LINK_LABELS = {
    "creativecommons.org/publicdomain/zero": "cc0",
    **{
        f"creativecommons.org/licenses/by/{version}": "cc-by" for version in CC_VERSIONS
    },
    "creativecommons.org/licenses/by-sa": "cc-by-sa",
    "creativecommons.org/licenses/by-nd": "cc-by-nd",
    "creativecommons.org/licenses/by-nc": "cc-by-nc",
    "opensource.org/licenses/MIT": "mit",
    "gnu.org/licenses/gpl-3.0": "gpl-3",
    "mozilla.org/MPL/2.0": "mpl-2",
}

# SPDX identifiers and their labels.
SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
    "MPL-2.0": "mpl-2",
    "EPL-2.0": "epl-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "Unlicense": "unlicense",
}

TEMPLATES = (
    *BASE_PHRASES,
    *NOTICES,
    *(Template(label, f"[{url}]") for url, label in LINK_LABELS.items()),
    *(
        Template(label, f"[SPDX-License-Identifier: {identifier}]")
        for identifier, label in SPDX_LABELS.items()
    ),
)
