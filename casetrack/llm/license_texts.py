"""Published text of common licenses and notices, written in the `templates` markup syntax."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern whose form is a short `phrase`, a grant `notice` or the license `text`."""

    label: str
    form: str
    markup: str


PHRASES = (
    Template("mit", "phrase", "under the MIT License"),
    Template("apache-2", "phrase", "Apache License, Version 2"),
    Template("cc-by-nc", "phrase", "CC BY-NC"),
)

_GRANT_CLAUSE = """
    {licensed|licenced|released|distributed|available|published|modify it}
    under [the terms [and conditions] of] [the|a|an]"""
_LICENSE = "{license|licence}"
_GNU_VERSION = (
    "[as published by the Free Software Foundation] [either] {version %s|v%s}"
)
_CC_VERSION = "{1|2|3|4}.{0|5}"

# Maps each license label to its SPDX identifier and the name variants used in notices.
_LICENSE_NAMES = {
    "mit": ("MIT", f"{{MIT|Expat}} {_LICENSE}"),
    "apache-2": (
        "Apache-2.0",
        f"Apache [Software] [{_LICENSE}] {{[version] 2|v2}}[.0]",
    ),
    "bsd-2-clause": ("BSD-2-Clause", "{BSD 2-Clause|2-Clause BSD|Simplified BSD}"),
    "bsd-3-clause": (
        "BSD-3-Clause",
        "{BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD}",
    ),
    "isc": ("ISC", f"ISC {_LICENSE}"),
    "mpl-2": ("MPL-2.0", f"{{Mozilla Public {_LICENSE}|MPL}} [version|v] 2[.0]"),
    "gpl-2": (
        "GPL-2.0",
        f"[GNU] {{{{General Public {_LICENSE}|GPL}} {_GNU_VERSION % (2, 2)}|GPL-2|GPLv2}}",
    ),
    "gpl-3": (
        "GPL-3.0",
        f"[GNU] {{{{General Public {_LICENSE}|GPL}} {_GNU_VERSION % (3, 3)}|GPL-3|GPLv3}}",
    ),
    "lgpl": (
        "LGPL",
        f"[GNU] {{{{Lesser|Library}} General Public {_LICENSE}|LGPL|LGPLv2|LGPLv3}}",
    ),
    "agpl": ("AGPL", f"[GNU] {{Affero General Public {_LICENSE}|AGPL|AGPLv3}}"),
    "cc0": ("CC0-1.0", "{CC0|Creative Commons Zero}"),
    "cc-by": (
        f"CC-BY-{_CC_VERSION}",
        f"{{CC BY|Creative Commons Attribution}} {{{_CC_VERSION}|{_LICENSE}}}",
    ),
    "cc-by-sa": (
        "CC-BY-SA",
        "{CC BY-SA|Creative Commons Attribution-{ShareAlike|Share Alike}}",
    ),
    "cc-by-nd": (
        "CC-BY-ND",
        "{CC BY-ND|Creative Commons Attribution-{NoDerivatives|NoDerivs}}",
    ),
    "cc-by-nc": (
        "CC-BY-NC",
        "{CC BY-NC|Creative Commons Attribution-{NonCommercial|Non-Commercial}}",
    ),
}

NOTICES = (
    *(
        Template(
            label,
            "notice",
            f"{{SPDX-License-Identifier: {spdx}|{_GRANT_CLAUSE} {names}}}",
        )
        for label, (spdx, names) in _LICENSE_NAMES.items()
    ),
    Template(
        "all-rights-reserved", "notice", "[Copyright <holder:12>] All rights reserved"
    ),
    Template(
        "apache-2",
        "notice",
        """Licensed {under|to <recipient:45> under} the Apache License, Version 2.0 (the "License");
        you may not use this <kind of work:3> except in compliance with the License.
        [You may obtain a copy of the License at]""",
    ),
    Template(
        "mpl-2",
        "notice",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        [If a copy of the MPL was not distributed with this file, You can obtain one at]""",
    ),
)

_COPYRIGHT = "[Copyright <year and holder:20>]"
_BSD = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <bullet:1> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <bullet:1> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
    %s
    THIS SOFTWARE IS PROVIDED BY <holder:12> "AS IS" AND ANY {{EXPRESS|EXPRESSED}} OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_NO_ENDORSEMENT = """
    <bullet:1> Neither the name of <holder:12> nor the names of {its|their} contributors may be used
    to endorse or promote products derived from this software without specific prior written
    permission."""
_WARRANTY_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {NONINFRINGEMENT|NON-INFRINGEMENT}."""

FULL_TEXTS = (
    Template("bsd-2-clause", "text", _BSD % ""),
    Template("bsd-3-clause", "text", _BSD % _NO_ENDORSEMENT),
    Template(
        "mit",
        "text",
        f"""[[The] MIT License] {_COPYRIGHT}
        Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12>
        (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject
        to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall
        be included in all copies or substantial portions of the Software. {_WARRANTY_DISCLAIMER}""",
    ),
    Template(
        "isc",
        "text",
        f"""[ISC License] {_COPYRIGHT}
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND <holder:8> {{DISCLAIMS|DISCLAIM}} ALL WARRANTIES WITH
        REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    ),
    Template(
        "unlicense",
        "text",
        """This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
        either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means.""",
    ),
)

LICENSES = (*PHRASES, *NOTICES, *FULL_TEXTS)
