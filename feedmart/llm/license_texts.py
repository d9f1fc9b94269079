"""Built-in license texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

# Published texts of short licenses and standard headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted"""

ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in all
copies."""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

AGPL_OPENING = """The GNU Affero General Public License is a free, copyleft license for software and
other kinds of works, specifically designed to ensure cooperation with the community in the case of
network server software."""

CC_OPENING = """By exercising the Licensed Rights (defined below), You accept and agree to be bound
by the terms and conditions of this Creative Commons {} 4.0 International Public License ("Public
License"). To the extent this Public License may be interpreted as a contract, You are granted the
Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor
grants You such rights in consideration of benefits the Licensor receives from making the Licensed
Material available under these terms and conditions."""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": f"{ISC_GRANT}, {ISC_CONDITION}\n\n{ISC_DISCLAIMER}",
    "0BSD": f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n\n{BSD_ENDORSEMENT}\n\n{BSD_DISCLAIMER}",
    "Apache-2.0": APACHE_HEADER,
    "GPL-2.0": GPL_HEADER.format(version=2),
    "GPL-3.0": GPL_HEADER.format(version=3),
    "AGPL-3.0": GPL_HEADER.format(version=3).replace("GNU", "GNU Affero"),
    "LGPL-3.0": GPL_HEADER.format(version=3).replace("GNU", "GNU Lesser"),
    "MPL-2.0": MPL_HEADER,
}

# Paragraphs that name their license and so identify it regardless of the surrounding text.
IDENTIFYING_PARAGRAPHS = {
    "Apache-2.0": [
        APACHE_HEADER.rsplit("\n\n", num_dropped)[0] for num_dropped in (1, 2)
    ],
    "AGPL-3.0": [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        AGPL_OPENING,
    ],
    "CC-BY-4.0": [CC_OPENING.format("Attribution")],
    "CC-BY-SA-4.0": [CC_OPENING.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": [CC_OPENING.format("Attribution-NonCommercial")],
    "CC-BY-NC-SA-4.0": [CC_OPENING.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-ND-4.0": [CC_OPENING.format("Attribution-NoDerivatives")],
}

# Copies often end at this marker, omitting the appendix on how to apply the license.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
CLOSING_LINES = {
    "Unlicense": "For more information, please refer to <https://unlicense.org/>"
}

# Maps each SPDX identifier to its license category, followed by the aliases used in notices.
LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "0BSD": ("permissive", "BSD Zero Clause"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "Simplified BSD", "2-Clause BSD"),
    "BSD-3-Clause": ("permissive", "New BSD", "3-Clause BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive", "MIT License (MIT)"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GPLv2",
        "GNU GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GPLv3",
        "GNU GPLv3",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": ("restricted",),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
}

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_ARTICLES = ("", "the", "a")


def known_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license_id, terms, text)`` for notices and for titled and untitled full texts."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for license_id, (terms, *aliases) in LICENSES.items():
        names = [license_id, *aliases]
        names += [f"{name} License" for name in names if "license" not in name.lower()]
        names = [f"{article} {name}" for article in NOTICE_ARTICLES for name in names]
        texts = [f"SPDX-License-Identifier: {license_id}"]
        for subject in NOTICE_SUBJECTS:
            texts += [
                f"{subject} {verb} under {name}"
                for verb in NOTICE_VERBS
                for name in names
            ]
        if license_id in FULL_TEXTS:
            texts += [f"{title}\n\n{FULL_TEXTS[license_id]}" for title in ("", *names)]
        texts += [
            *IDENTIFYING_PARAGRAPHS.get(license_id, ()),
            *_load_full_text_variants(license_id),
        ]
        yield from ((license_id, terms, text) for text in texts)


def _load_full_text_variants(license_id: str) -> Iterator[str]:
    """Yield the bundled license text, if any, and a variant for each common ending."""
    file = resources.files(__package__) / f"license_files/{license_id}.txt"
    if not file.is_file():
        return
    text = file.read_text(encoding="utf-8")
    yield text
    body, end_marker, _ = text.partition(END_OF_TERMS)
    if end_marker:
        yield from (body, body + end_marker)
    if license_id in CLOSING_LINES:
        yield f"{text}\n{CLOSING_LINES[license_id]}"
