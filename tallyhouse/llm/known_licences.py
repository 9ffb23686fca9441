"""Common licence texts and notices, keyed by SPDX identifier.

Long licences are represented only by their standard notices. To match their full texts, add the
output of `licences.read_licence_folder`.
"""

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The published wording of short licences and of standard notices.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

TEXTS = {
    "MIT": [MIT, f"MIT License\n{MIT}", f"The MIT License (MIT)\n{MIT}"],
    "ISC": [ISC, f"ISC License\n{ISC}"],
    "BSD-2-Clause": [
        title + BSD_CONDITIONS + BSD_DISCLAIMER
        for title in ("", "BSD 2-Clause License")
    ],
    "BSD-3-Clause": [
        title + BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER
        for title in ("", "BSD 3-Clause License")
    ],
    "Apache-2.0": [APACHE_GRANT, APACHE_GRANT + APACHE_DISCLAIMER],
    "MPL-2.0": [MPL_NOTICE],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}

# Aliases used in one-line notices, in addition to the SPDX identifiers.
NAMES = {
    "MIT": [],
    "ISC": [],
    "BSD-2-Clause": ["2-Clause BSD"],
    "BSD-3-Clause": ["3-Clause BSD"],
    "Apache-2.0": ["Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
GNU_LICENCES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}
# Templates for one-line notices, formatted with a licence name.
NOTICES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Licensed under the {} License.",
    "Released under {}.",
    "Released under the {}.",
    "Released under the {} License.",
    "Distributed under the {}.",
    "Distributed under the {} License.",
    "This work is licensed under {}.",
    "This work is licensed under the {}.",
    "This work is licensed under the {} License.",
    "This work is licensed under a {} License.",
    "This project is licensed under the {}.",
    "This project is licensed under the {} License.",
]


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return `(licence, text)` rows for the built-in texts and every notice/name combination."""
    rows = [(licence, text) for licence, texts in TEXTS.items() for text in texts]
    for (family, (name, versions)), work in product(
        GNU_LICENCES.items(), ("program", "library")
    ):
        for version in versions:
            grant = GNU_GRANT.format(work=work, name=name, version=version)
            rows.append((f"{family}-{version}-or-later", grant))
    for licence, names in _iter_licence_names():
        rows.append((licence, f"SPDX-License-Identifier: {licence}"))
        rows += [
            (licence, notice.format(name))
            for notice in NOTICES
            for name in (licence, *names)
        ]
    rows_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in rows]
    )
    entries = from_json(lit(rows_json), "array<struct<licence: string, text: string>>")
    return spark.range(1, numPartitions=1).select(inline(entries))


def _iter_licence_names() -> Iterator[tuple[str, list[str]]]:
    yield from NAMES.items()
    for family, (name, versions) in GNU_LICENCES.items():
        for version, scope in product(versions, ("", "-only", "-or-later")):
            suffix = version + scope
            yield f"{family}-{suffix}", [f"{name} {suffix}", f"GNU {family} {suffix}"]
    for terms, full_terms in CREATIVE_COMMONS.items():
        for version, edition in CREATIVE_COMMONS_VERSIONS.items():
            name = f"Creative Commons {full_terms} {version}"
            yield f"CC-{terms}-{version}", [name, f"{name} {edition}"]
