"""Default phrases and templates for the license scan."""

# Phrases that label a document when their words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# SPDX identifiers of common public licenses. The label is the lowercased identifier.
_SPDX_IDS = """
    0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD BSD-2-Clause BSD-3-Clause BSL-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2
    GFDL-1.3 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-1.1 MPL-2.0 ODbL-1.0 OFL-1.1 Unlicense Zlib
""".split()

# Creative Commons condition codes beyond plain attribution, mapped to their full names.
_CREATIVE_COMMONS_CONDITIONS = {
    "nc": ["NonCommercial"],
    "nc-nd": ["NonCommercial-NoDerivatives", "NonCommercial-NoDerivs"],
    "nc-sa": ["NonCommercial-ShareAlike"],
    "nd": ["NoDerivatives", "NoDerivs"],
    "sa": ["ShareAlike"],
}

# License names as they appear in license declarations, keyed by label.
_LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "artistic": ["The Artistic License"],
    "bsd-2-clause": ["BSD 2-Clause License"],
    "bsd-3-clause": ["BSD 3-Clause License"],
    "bsl-1.0": ["Boost Software License"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "cc0-1.0": ["CC0 1.0"],
    "epl": ["Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2.0": ["GNU General Public License, version 2"],
    "gpl-3.0": ["GNU General Public License, version 3"],
    "isc": ["ISC License"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License"],
    "mpl-2.0": ["Mozilla Public License, version 2.0"],
    "odbl": ["Open Database License"],
}

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,

and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

# Standard notices keyed by label, without addresses or version clauses. Each first paragraph is also a template.
NOTICES = {
    "apache-2.0": _APACHE,
    "bsd": _BSD,
    "gpl": _GPL,
    "isc": _ISC,
    "mit": _MIT,
    "mpl-2.0": _MPL,
    "unlicense": _UNLICENSE,
}

TEMPLATES = (
    *(
        (spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDS
    ),
    *((f"cc-by-{code}", f"CC BY-{code}") for code in _CREATIVE_COMMONS_CONDITIONS),
    *(
        (f"cc-by-{code}", f"Creative Commons Attribution-{wording}")
        for code, wordings in _CREATIVE_COMMONS_CONDITIONS.items()
        for wording in wordings
    ),
    *((label, name) for label, names in _LICENSE_NAMES.items() for name in names),
    *(
        (label, notice.split("\n\n")[0])
        for label, notice in NOTICES.items()
        if "\n\n" in notice
    ),
    *NOTICES.items(),
)
