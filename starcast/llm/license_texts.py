"""Public licences and standard notices by SPDX identifier. Short ones are stored as text, long ones as digests."""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_FULL_TEXTS = {
    "MIT": _MIT,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
}

# Output of `licenses.build_catalogue` for the published plain texts, as {(identifier, prefix): {length: digest}}.
# A second entry covers the terms alone, without the appendix on how to apply them.
_LONG_TEXTS = {
    ("Apache-2.0", "apache license version 2 0 january 2004 "): {
        9860: "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
        8844: "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe",
    },
    ("Artistic-1.0-Perl", "the artistic license preamble the intent"): {
        5796: "4834e699353522cfb463bd8b374752ecf02156bb3f5dfb53d0edb502a112a651",
    },
    ("BSD-3-Clause", "redistribution and use in source and bin"): {
        1355: "d0a339eb5454123c6a1f2696aace557e0561866f3fe33b93ffad58ecfcab7060",
    },
    ("CC0-1.0", "creative commons legal code cc0 1 0 univ"): {
        6675: "3633a2c2b2f80628a6560179a9e8d291edd1e4f2cdc17231f3e839a9bba62ddd",
    },
    ("GFDL-1.2-only", "gnu free documentation license version 1"): {
        19539: "9052931302c5d70673b1528e04d697d358165dbf8aa89a10b2951d199d6bbf63",
    },
    ("GFDL-1.3-only", "gnu free documentation license version 1"): {
        21969: "26e634f962eeea2918b0df668d2376688e76988021c3ce3dda556c010844ddaf",
    },
    ("GPL-1.0-only", "gnu general public license version 1 feb"): {
        11724: "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b",
        9376: "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    },
    ("GPL-2.0-only", "gnu general public license version 2 jun"): {
        17072: "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
        14440: "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    },
    ("GPL-3.0-only", "gnu general public license version 3 29 "): {
        33326: "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
        30890: "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    },
    ("LGPL-2.0-only", "gnu library general public license versi"): {
        24067: "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f",
        22216: "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e",
    },
    ("LGPL-2.1-only", "gnu lesser general public license versio"): {
        25152: "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
        23302: "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    },
    ("LGPL-3.0-only", "gnu lesser general public license versio"): {
        7064: "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    },
    ("MPL-1.1", "mozilla public license version 1 1 defin"): {
        22403: "a1ea0c4b634aa7b4256d56525c941092a1facf7d3e96c4ecb68ba71bc6744f7d",
    },
    ("MPL-2.0", "mozilla public license version 2 0 defin"): {
        14299: "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b",
    },
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

# The first paragraph of each standard file header, plus the "All rights reserved" notice.
_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_HEADER.format("General", 2),
    "GPL-3.0-or-later": _GNU_HEADER.format("General", 3),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero General", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Aliases for each licence identifier, as used in titles and one-line notices.
_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
}

_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed")
_ARTICLES = ("", "the", "a")


def known_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for full licence texts, file headers and one-line notices."""
    texts = [*_FULL_TEXTS.items(), *_HEADERS.items()]
    for license_id, body in _FULL_TEXTS.items():
        texts += [
            (license_id, f"{article} {name}\n\n{body}")
            for name in _NAMES[license_id]
            for article in ("", "The")
        ]
    for license_id in _NAMES | _HEADERS:
        texts.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    for license_id, names in _NAMES.items():
        texts += [
            (license_id, f"{subject} {verb} under {article} {name}.")
            for subject in _NOTICE_SUBJECTS
            for verb in _NOTICE_VERBS
            for article in _ARTICLES
            for name in [license_id, *names]
        ]
    return texts


def known_digests() -> list[tuple[str, int, str, str]]:
    """Return (identifier, length, prefix, digest) for each long licence text."""
    return [
        (license_id, length, prefix, digest)
        for (license_id, prefix), digests in _LONG_TEXTS.items()
        for length, digest in digests.items()
    ]
