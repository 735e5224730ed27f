"""License text templates used for detection, identified by SPDX ID where one exists."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's `text` and the distinguishing keywords (`key`) that a match must contain.

    For licenses that are often truncated, `opening` is a prefix sufficient to identify the license.
    """

    license: str
    text: str
    key: str = ""
    opening: str = ""


# License names used in one-line notices, as (SPDX ID, name, required keywords).
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General Public 2"),
    ("GPL-2.0", "the GPL version 2", "GPL 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General Public 3"),
    ("GPL-3.0", "the GPL version 3", "GPL 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC 0"),
)

# Creative Commons license elements, and their valid combinations and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# Official license texts and file headers. Each opening is followed by the rest of its text.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_MIT_REST = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_ISC_REST = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_REST = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{0} Public License as published by the Free Software Foundation, either version {1} of the License,
or (at your option) any later version.
"""
_GNU_REST = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}
Public License for more details. You should have received a copy of the GNU {0} Public License along
with this program. If not, see <https://www.gnu.org/licenses/>.
"""
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_UNLICENSE_REST = """
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means. In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE. For more information, please refer to <https://unlicense.org/>
"""


def _full_text_template(
    spdx_id: str, opening: str, rest: str, keywords: str
) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, opening + rest, keywords, opening)


def _generate_cc_names():
    for code in _CC_LICENSES:
        element_names = " ".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version in _CC_VERSIONS:
            short_name = f"CC {code} {version}"
            long_name = f"Commons {element_names} {version}"
            yield f"CC-{code}-{version}", short_name, short_name
            yield f"CC-{code}-{version}", f"a Creative {long_name} License", long_name


TEMPLATES = (
    _full_text_template("MIT", _MIT, _MIT_REST, "sublicense"),
    _full_text_template("ISC", _ISC, _ISC_REST, "fee appear"),
    _full_text_template("BSD-2-Clause", _BSD, _BSD_REST, "binary"),
    _full_text_template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, _BSD_REST, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    _full_text_template("Unlicense", _UNLICENSE, _UNLICENSE_REST, "unencumbered"),
    LicenseTemplate(
        "All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
    *(
        _full_text_template(
            spdx_id, _GNU.format(*parts), _GNU_REST.format(*parts), " ".join(parts)
        )
        for spdx_id, *parts in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(spdx_id, f"Licensed under {name}", keywords)
        for spdx_id, name, keywords in (*_LICENSE_NAMES, *_generate_cc_names())
    ),
)
