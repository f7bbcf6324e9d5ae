"""Standard license texts and notices, labelled by SPDX identifier where one exists.

A template is a full license text, a single sentence, or a distinctive phrase. A license may have
multiple templates.
"""

# Every notice contains at least one of these. A space matches any whitespace or punctuation.
LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "permission",
    "public domain",
    "cc by",
    "cc0",
    "gpl",
)

# Equivalent spellings, and stop words that are ignored when matching notices.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
}
STOP_WORDS = frozenset("a an the of terms version v international unported".split())

# Words that negate a notice, and qualifiers that, like numbers, indicate a different license.
NEGATIONS = frozenset("not no non never nor neither without formerly".split())
QUALIFIERS = frozenset(
    "lesser library affero commercial nc nd sa sharealike noderivatives".split()
)

_GNU = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_GNU_NOTICES = (
    "under the {title}, version {version}",
    "under the {title} as published by the Free Software Foundation, either version {version}",
    "under the {name} version {version}",
    "under the GNU {name} version {version}",
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Paragraphs of the short permissive licenses, which files usually include in full.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
"""
_JSON_CONDITION = """
The Software shall be used for Good, not Evil.
"""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_GRANT = """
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

LICENSE_TEXTS = {
    "MIT": _MIT_GRANT + _MIT_DISCLAIMER,
    "JSON": _MIT_GRANT + _JSON_CONDITION + _MIT_DISCLAIMER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
}

TEMPLATES = (
    *LICENSE_TEXTS.items(),
    ("all-rights-reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    ("ISC", "under the ISC License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "under the CC0 1.0 Universal"),
    *(
        (f"{name}-{version}", notice.format(name=name, title=title, version=version))
        for name, (title, versions) in _GNU.items()
        for version in versions
        for notice in _GNU_NOTICES
    ),
    *((name, f"under the {title}") for name, (title, _) in _GNU.items()),
    *(
        (f"CC-{code}-{version}", notice)
        for code, title in _CREATIVE_COMMONS.items()
        for version in ("4.0", "3.0")
        for notice in (
            f"under CC {code} {version}",
            f"Creative Commons {title} {version} License",
        )
    ),
)
