"""Default templates for license detection: one-line notices, standard headers and short full texts."""

from __future__ import annotations

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = PERMISSIVE, SHARE_ALIKE, RESTRICTED = (
    "permissive",
    "share-alike",
    "restricted",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """One text variant of a license.

    ``license`` is the SPDX identifier, without a version if the text specifies none. ``terms`` is one of
    ``LICENSE_CATEGORIES``.
    """

    license: str
    terms: str
    text: str


# Creative Commons licenses: the category and names of each variant, and the label of each version.
_CC_VARIANTS = {
    "BY": (PERMISSIVE, "Attribution"),
    "BY-SA": (SHARE_ALIKE, "Attribution-ShareAlike"),
    "BY-NC": (RESTRICTED, "Attribution-NonCommercial"),
    "BY-ND": (RESTRICTED, "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC-SA": (RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (
        RESTRICTED,
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
}
_CC_VERSIONS = {
    "": "",
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
# GNU licenses: the full name of each, and the date in each version's title.
_GNU_VARIANTS = {
    "GPL": (
        "General Public License",
        {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"},
    ),
    "LGPL": (
        "Lesser General Public License",
        {"2": "June 1991", "2.1": "February 1999", "3": "29 June 2007"},
    ),
    "AGPL": ("Affero General Public License", {"3": "19 November 2007"}),
    "GFDL": (
        "Free Documentation License",
        {"1.2": "November 2002", "1.3": "3 November 2008"},
    ),
}


def _format_spdx_id(family: str, version: str) -> str:
    return f"{family}-{float(version)}" if version else family


# Maps each SPDX identifier to its category, followed by the titles used in license notices.
_LICENSES = {
    "MIT": (PERMISSIVE, "the MIT License"),
    "ISC": (PERMISSIVE, "the ISC License"),
    "Apache": (PERMISSIVE, "the Apache License"),
    "Apache-2.0": (
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ),
    "BSD": (PERMISSIVE, "the BSD License"),
    "BSD-2-Clause": (PERMISSIVE, "the BSD 2-Clause License"),
    "BSD-3-Clause": (PERMISSIVE, "the BSD 3-Clause License"),
    "CC0-1.0": (PERMISSIVE, "CC0 1.0 Universal"),
    "MPL": (SHARE_ALIKE, "the Mozilla Public License"),
    "MPL-1.1": (SHARE_ALIKE, "the Mozilla Public License, version 1.1"),
    "MPL-2.0": (SHARE_ALIKE, "the Mozilla Public License, version 2.0"),
    **{
        _format_spdx_id(family, version): (
            SHARE_ALIKE,
            f"the GNU {name}" + (version and f", version {version}"),
        )
        for family, (name, dates) in _GNU_VARIANTS.items()
        for version in ("", *dates)
    },
    **{
        _format_spdx_id(f"CC-{variant}", version): (
            category,
            f"CC {variant} {version}",
            *(
                f"a Creative Commons {name} {version} {version_label} License"
                for name in names
                if version
            ),
            *(
                f"{article} Creative Commons {name} {version or 'License'}"
                for name in names
                for article in ("a", "the")
            ),
        )
        for variant, (category, *names) in _CC_VARIANTS.items()
        for version, version_label in _CC_VERSIONS.items()
    },
    ALL_RIGHTS_RESERVED: (RESTRICTED,),
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Verbatim license texts, as published by their stewards.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:"""
_MIT = f"""{_MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_2_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3_CLAUSES = f"""{_BSD_2_CLAUSES}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} as published by the Free Software Foundation"""
_GNU_HEADER = (
    _GNU_GRANT
    + ", either version {} of the License, or (at\nyour option) any later version."
)

_LICENSE_TEXTS = (
    ("MIT", _MIT),
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    *(
        (spdx_id, re.sub(r"[0-9]\.", bullet, clauses))
        for spdx_id, clauses in (
            ("BSD-2-Clause", _BSD_2_CLAUSES),
            ("BSD-3-Clause", _BSD_3_CLAUSES),
        )
        for bullet in (r"\g<0>", "*")
    ),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal"),
    ("MPL-1.1", "Mozilla Public License Version 1.1\n\n1. Definitions"),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n\n1. Definitions"),
    ("MPL-2.0", _MPL_HEADER),
    *((family, _GNU_GRANT.format(name)) for family, (name, _) in _GNU_VARIANTS.items()),
    *(
        (_format_spdx_id(family, version), text)
        for family, (name, dates) in _GNU_VARIANTS.items()
        for version, date in dates.items()
        for text in (
            _GNU_HEADER.format(name, version),
            f"GNU {name}, Version {version}, {date}",
        )
    ),
    ("LGPL-2.0", _GNU_HEADER.format("Library General Public License", "2")),
    ("LGPL-2.0", "GNU Library General Public License, Version 2, June 1991"),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSES),
    *(
        (spdx_id, f"{prefix} {title}.")
        for spdx_id, (_, *titles) in _LICENSES.items()
        for title in titles
        for prefix in _NOTICE_PREFIXES
    ),
)

COMMON_LICENSES = tuple(
    LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], text)
    for spdx_id, text in _LICENSE_TEXTS
)
