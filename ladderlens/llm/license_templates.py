"""License templates that `licenses` matches files against, by SPDX identifier."""

from __future__ import annotations

import re
from pathlib import Path
from typing import NamedTuple

PROPRIETARY = "LicenseRef-Proprietary"


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A passage can match only if it contains every required phrase in ``naming``."""

    license: str
    wording: str
    naming: tuple[str, ...] = ()


# License titles used in one-line notices. Brackets mark the required phrases that distinguish similar licenses.
_LICENSE_TITLES = {
    "0BSD": ("the [BSD Zero Clause] License",),
    "AGPL-3.0": (
        "the GNU [Affero] General Public License, version [3]",
        "the GNU [AGPL v3]",
    ),
    "Apache-2.0": ("the [Apache] License, Version [2.0]", "the [Apache 2.0] License"),
    "BSD-2-Clause": ("the [BSD] [2-Clause] License",),
    "BSD-3-Clause": ("the [BSD] [3-Clause] License",),
    "BSL-1.0": ("the [Boost Software] License, Version 1.0",),
    "BUSL-1.1": ("the [Business Source] License 1.1",),
    "CC-BY-4.0": (
        "[CC BY 4.0]",
        "the Creative Commons [Attribution 4.0] International License",
    ),
    "CC-BY-NC-4.0": (
        "[CC BY-NC 4.0]",
        "the Creative Commons [Attribution-NonCommercial 4.0] International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "[CC BY-NC-ND 4.0]",
        "the Creative Commons [Attribution-NonCommercial-NoDerivatives 4.0]",
    ),
    "CC-BY-NC-SA-4.0": (
        "[CC BY-NC-SA 4.0]",
        "the Creative Commons [Attribution-NonCommercial-ShareAlike 4.0]",
    ),
    "CC-BY-ND-4.0": (
        "[CC BY-ND 4.0]",
        "the Creative Commons [Attribution-NoDerivatives 4.0] International License",
    ),
    "CC-BY-SA-4.0": (
        "[CC BY-SA 4.0]",
        "the Creative Commons [Attribution-ShareAlike 4.0] International License",
    ),
    "CC0-1.0": ("the [CC0] 1.0 Universal Public Domain Dedication", "[CC0]"),
    "EPL-1.0": ("the [Eclipse Public License, version 1.0]",),
    "EPL-2.0": ("the [Eclipse Public License, version 2.0]",),
    "Elastic-2.0": ("the [Elastic License 2.0]",),
    "GPL-2.0": ("the [GNU General] Public License, version [2]", "the GNU [GPL v2]"),
    "GPL-3.0": ("the [GNU General] Public License, version [3]", "the GNU [GPL v3]"),
    "ISC": ("the [ISC] License",),
    "LGPL-2.1": (
        "the GNU [Lesser] General Public License, version [2.1]",
        "the GNU [LGPL v2.1]",
    ),
    "LGPL-3.0": (
        "the GNU [Lesser] General Public License, version [3]",
        "the GNU [LGPL v3]",
    ),
    "MIT": ("the [MIT] License",),
    "MPL-2.0": ("the [Mozilla Public] License, version [2.0]", "the [MPL 2.0]"),
    "SSPL-1.0": ("the [Server Side Public] License, version 1",),
    "Unlicense": ("the [Unlicense]",),
    "Zlib": ("the [zlib License]",),
}
_REQUIRED_PHRASE_PATTERN = re.compile(r"\[(.*?)\]")

# License grants and standard headers, as published by the license stewards.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)
# GNU headers appear both with and without this suffix.
_GNU_HEADER_SUFFIX = (
    " See the GNU {0} Public License for more details. You should have received a copy of the GNU {0} Public "
    "License along with this program."
)
_GNU_VERSIONS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_BSD_HEADER = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
    '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
_LICENSE_HEADERS = {
    **{
        spdx_id: _GNU_HEADER.format(*version)
        for spdx_id, version in _GNU_VERSIONS.items()
    },
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0. "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_HEADER.format(""),
    "BSD-3-Clause": _BSD_HEADER.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."
    ),
    PROPRIETARY: "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means."
    ),
}

# Full license texts. Older GPL, LGPL and MPL versions are included so they are not misclassified as newer ones.
_LICENSE_TEXTS = {
    path.stem: " ".join(path.read_text(encoding="utf-8").split())
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
}
# Licenses that differ from a base license in a few clauses, as (variant, base) -> regex substitutions on the base text.
# The generated texts are for matching only and are not official copies.
_VARIANTS = {
    ("AGPL-3.0", "GPL-3.0"): {
        "(?i)GNU General Public": "GNU Affero General Public",
        "29 June 2007": "19 November 2007",
        "other kinds of works(?=. The licenses)": (
            "other kinds of works, specifically designed to ensure cooperation with the community in the case of "
            "network server software"
        ),
        "We, the Free Software Foundation, use .*? your programs, too.": "",
        "To protect your rights, we need .*?(?= The precise terms)": (
            "Developers that use our General Public Licenses protect your rights with two steps: (1) assert "
            "copyright on the software, and (2) offer you this License which gives you legal permission to copy, "
            "distribute and/or modify the software. A secondary benefit of defending all users' freedom is that "
            "improvements made in alternate versions of the program, if they receive widespread use, become "
            "available for other developers to incorporate. Many developers of free software are heartened and "
            "encouraged by the resulting cooperation. However, in the case of software used on network servers, "
            "this result may fail to come about. The GNU General Public License permits making a modified version "
            "and letting the public access it on a server without ever releasing its source code to the public. "
            "The GNU Affero General Public License is designed specifically to ensure that, in such cases, the "
            "modified source code becomes available to the community. It requires the operator of a network server "
            "to provide the source code of the modified version running there to the users of that server. "
            "Therefore, public use of a modified version, on a publicly accessible server, gives the public access "
            "to the source code of the modified version. An older license, called the Affero General Public License "
            "and published by Affero, was designed to accomplish similar goals. This is a different license, not a "
            "version of the Affero GPL, but Affero has released a new version of the Affero GPL which permits "
            "relicensing under this license."
        ),
        "13. Use with the GNU .*?(?= 14. Revised)": (
            "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other "
            "provision of this License, if you modify the Program, your modified version must prominently offer all "
            "users interacting with it remotely through a computer network (if your version supports such "
            "interaction) an opportunity to receive the Corresponding Source of your version by providing access to "
            "the Corresponding Source from a network server at no charge, through some standard or customary means "
            "of facilitating copying of software. This Corresponding Source shall include the Corresponding Source "
            "for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to "
            "the following paragraph. Notwithstanding any other provision of this License, you have permission to "
            "link or combine any covered work with a work licensed under version 3 of the GNU General Public "
            "License into a single combined work, and to convey the resulting work. The terms of this License will "
            "continue to apply to the part which is the covered work, but the work with which it is combined will "
            "remain governed by version 3 of the GNU General Public License."
        ),
        "If the program does terminal interaction.*?(?= You should also get)": (
            "If your software can interact with users remotely through a computer network, you should also make "
            "sure that it provides a way for users to get its source. For example, if your program is a web "
            'application, its interface could display a "Source" link that leads users to an archive of the code. '
            "There are many ways you could offer source, and different solutions will be better for different "
            "programs; see section 13 for the specific requirements."
        ),
        r"GNU GPL, see (\S+).*": r"GNU AGPL, see \1",
    },
    ("CC-BY-NC-4.0", "CC-BY-4.0"): {
        "Attribution 4.0": "Attribution-NonCommercial 4.0",
        "(?=Share means)": (
            "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary "
            "compensation. For purposes of this Public License, the exchange of the Licensed Material for other "
            "material subject to Copyright and Similar Rights by digital file-sharing or similar means is "
            "NonCommercial provided there is no payment of monetary compensation in connection with the exchange. "
        ),
        "(in whole or in part|contents of the database)(?=;)|reproduce, and Share Adapted Material": (
            r"\g<0> for NonCommercial purposes only"
        ),
        "collect such royalties": (
            r"\g<0>, including when the Licensed Material is used other than for NonCommercial purposes"
        ),
    },
    ("CC-BY-ND-4.0", "CC-BY-4.0"): {
        "Attribution 4.0": "Attribution-NoDerivatives 4.0",
        r"(Adapter's License means|4. If You Share Adapted) .*? Public License.| \(including in modified form\)": "",
        "produce, reproduce, and Share Adapted": "produce and reproduce, but not Share, Adapted",
        "(?=2. You may satisfy)": (
            "For the avoidance of doubt, You do not have permission under this Public License to Share Adapted "
            "Material. "
        ),
        "contents of the database(?=;)": r"\g<0>, provided You do not Share Adapted Material",
    },
}


def _apply_substitutions(text: str, substitutions: dict[str, str]) -> str:
    for pattern, replacement in substitutions.items():
        text = re.sub(pattern, replacement, text)
    return text


def _build_one_line_template(spdx_id: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(
        spdx_id,
        _REQUIRED_PHRASE_PATTERN.sub(r"\1", text),
        tuple(_REQUIRED_PHRASE_PATTERN.findall(text)),
    )


def _build_header_template(spdx_id: str, text: str) -> LicenseTemplate:
    """Build a header template that requires the license name, if the header includes it.

    Headers in the same license family differ in little else.
    """
    phrases = (
        _REQUIRED_PHRASE_PATTERN.findall(_LICENSE_TITLES[spdx_id][0])
        if spdx_id in _LICENSE_TITLES
        else ["rights reserved"]
    )
    return LicenseTemplate(
        spdx_id, text, tuple(phrase for phrase in phrases if phrase in text)
    )


TEMPLATES = (
    *(
        _build_one_line_template(spdx_id, f"Licensed under {title}")
        for spdx_id, titles in _LICENSE_TITLES.items()
        for title in titles
    ),
    *(
        _build_one_line_template(spdx_id, f"SPDX-License-Identifier: [{spdx_id}]")
        for spdx_id in _LICENSE_TITLES
    ),
    *(
        _build_one_line_template(
            spdx_id, f"SPDX-License-Identifier: [{spdx_id}]-{suffix}"
        )
        for spdx_id in _GNU_VERSIONS
        for suffix in ("only", "or-later")
    ),
    *(
        _build_header_template(spdx_id, text)
        for spdx_id, text in _LICENSE_HEADERS.items()
    ),
    *(
        _build_header_template(
            spdx_id, _LICENSE_HEADERS[spdx_id] + _GNU_HEADER_SUFFIX.format(family)
        )
        for spdx_id, (family, _) in _GNU_VERSIONS.items()
    ),
    *(LicenseTemplate(spdx_id, text) for spdx_id, text in _LICENSE_TEXTS.items()),
    *(
        LicenseTemplate(
            spdx_id, _apply_substitutions(_LICENSE_TEXTS[base_id], substitutions)
        )
        for (spdx_id, base_id), substitutions in _VARIANTS.items()
    ),
    # LGPL-3.0 only adds permissions to GPL-3.0, so the two often share a file.
    LicenseTemplate(
        "LGPL-3.0", f"{_LICENSE_TEXTS['LGPL-3.0']} {_LICENSE_TEXTS['GPL-3.0']}"
    ),
)
