"""Built-in catalogue of public licence texts and notices, keyed by SPDX identifier."""

from importlib.resources import files

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""
_MIT = """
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
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""
_APACHE_HEADER_REST = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_FURTHER_READING = "For more information, please refer to"

# Full texts of short licences, and the source file header notices of longer ones.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GPL_HEADER.format(2),
    "GPL-3.0-or-later": _GPL_HEADER.format(3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LicenseRef-all-rights-reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def load_full_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for the licences in `legal/` and the full Apache file header.

    Appendices, such as instructions for applying the terms, are often omitted, so each text is
    also listed without them. A GNU licence text alone grants no later version, so it is `-only`.
    """
    entries = [("Apache-2.0", TEXTS["Apache-2.0"] + _APACHE_HEADER_REST)]
    for file in files(__package__).joinpath("legal").iterdir():
        full_text = file.read_text(encoding="utf-8")
        terms, end_marker, _ = full_text.partition(_END_OF_TERMS)
        variants = {
            full_text,
            terms,
            terms + end_marker,
            full_text.partition(_FURTHER_READING)[0],
        }
        entries += [(file.name.removesuffix(".txt"), variant) for variant in variants]
    return sorted(entries)


def _creative_commons_names(terms: str) -> list[str]:
    name = f"Creative Commons {terms} 4.0 International License"
    return [name, f"a {name}"]


# Licence aliases used in titles and one-line notices, in addition to the SPDX identifiers.
NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": _creative_commons_names("Attribution"),
    "CC-BY-NC-4.0": _creative_commons_names("Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons_names("Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_names("Attribution-ShareAlike"),
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}

# A one-line notice is one phrase from each of these lists, followed by a licence's name.
NOTICE_PHRASES = (
    ["", "This work is", "This file is", "This project is", "This software is"],
    ["licensed under", "released under", "distributed under", "available under"],
    ["", "the", "the terms of the"],
)
NOTICE_LABELS = ["SPDX-License-Identifier:", "License:"]

# Spelling variants and their canonical forms, applied after stripping whitespace and punctuation.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}
