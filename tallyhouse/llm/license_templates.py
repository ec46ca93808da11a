"""Text templates for common licences and licence notices, labelled with SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. A licence can have multiple templates."""

    license: str
    category: str
    text: str


# Maps synonyms and spelling variants found in notices to their canonical form.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "v": "version",
}

# The names that follow "Licensed under" in a one-line notice.
_NOTICE_NAMES = {
    ("MIT", PERMISSIVE): ["the MIT License"],
    ("Apache-2.0", PERMISSIVE): [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ],
    ("BSD-2-Clause", PERMISSIVE): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", PERMISSIVE): ["the BSD 3-Clause License"],
    ("ISC", PERMISSIVE): ["the ISC License"],
    ("CC0-1.0", PERMISSIVE): ["CC0 1.0 Universal"],
    ("CC-BY-4.0", PERMISSIVE): [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    ("CC-BY-SA-4.0", COPYLEFT): [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    ("MPL-2.0", COPYLEFT): ["the Mozilla Public License, version 2.0"],
    ("GPL-2.0", COPYLEFT): ["the GNU General Public License, version 2"],
    ("GPL-3.0", COPYLEFT): ["the GNU General Public License, version 3"],
    ("LGPL-3.0", COPYLEFT): ["the GNU Lesser General Public License, version 3"],
    ("AGPL-3.0", COPYLEFT): ["the GNU Affero General Public License, version 3"],
    ("CC-BY-NC-4.0", RESTRICTED): [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    ("CC-BY-NC-SA-4.0", RESTRICTED): [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    ("CC-BY-NC-ND-4.0", RESTRICTED): [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    ("CC-BY-ND-4.0", RESTRICTED): [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
}

# Licence grant clauses and standard file headers.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

UNLICENSE_TEXT = (
    "This is free and unencumbered software released into the public domain."
)

COMMON_LICENSES = (
    *(
        LicenseTemplate(*license_info, f"Licensed under {name}")
        for license_info, names in _NOTICE_NAMES.items()
        for name in names
    ),
    LicenseTemplate("MIT", PERMISSIVE, MIT_TEXT),
    LicenseTemplate("ISC", PERMISSIVE, ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, APACHE_HEADER),
    LicenseTemplate("Unlicense", PERMISSIVE, UNLICENSE_TEXT),
    LicenseTemplate("MPL-2.0", COPYLEFT, MPL_HEADER),
    LicenseTemplate("GPL-2.0", COPYLEFT, GNU_HEADER.format(name="General", version=2)),
    LicenseTemplate("GPL-3.0", COPYLEFT, GNU_HEADER.format(name="General", version=3)),
    LicenseTemplate(
        "LGPL-3.0", COPYLEFT, GNU_HEADER.format(name="Lesser General", version=3)
    ),
    LicenseTemplate(
        "AGPL-3.0", COPYLEFT, GNU_HEADER.format(name="Affero General", version=3)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    ),
)
