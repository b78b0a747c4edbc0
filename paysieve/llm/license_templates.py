"""Text templates for common licenses: one-line declarations and official license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text used to detect a license.

    :param license: SPDX identifier of the license, or another name.
    :param text: Template text; case, punctuation and line breaks are ignored.
    :param required: Keywords in the text that distinguish this license from similar ones; each must be aligned in a phrase.
    """

    license: str
    text: str
    required: str = ""


# (SPDX identifier, name used in declarations, required keywords from that name)
LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Zlib", "the zlib License", "zlib"),
    ("Unlicense", "the Unlicense", "Unlicense"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSL-1.0", "the Boost Software License, Version 1.0", "Boost"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("EPL-2.0", "the Eclipse Public License, Version 2.0", "Eclipse 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("GFDL-1.3", "the GNU Free Documentation License, version 1.3", "Documentation 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
)

# Short and long names of the Creative Commons licenses.
CREATIVE_COMMONS_VARIANTS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

BSD_TWO_CLAUSE_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD_CLAUSE_TEXT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

UNLICENSE_TEXT = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{verb} under {name}", required)
        for spdx_id, name, required in LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(
            f"CC-{short}-4.0", f"Licensed under CC {short} 4.0", f"CC {short} 4"
        )
        for short, _ in CREATIVE_COMMONS_VARIANTS
    ),
    *(
        LicenseTemplate(f"CC-{short}-4.0", f"Creative Commons {long} 4.0", f"{long} 4")
        for short, long in CREATIVE_COMMONS_VARIANTS
    ),
    LicenseTemplate("All-rights-reserved", "All rights reserved"),
    LicenseTemplate("MIT", MIT),
    LicenseTemplate("ISC", ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", BSD_TWO_CLAUSE_TEXT),
    LicenseTemplate(
        "BSD-3-Clause", BSD_TWO_CLAUSE_TEXT + BSD_THIRD_CLAUSE_TEXT, "endorse"
    ),
    LicenseTemplate("Apache-2.0", APACHE_NOTICE, "Apache"),
    LicenseTemplate("MPL-2.0", MOZILLA_NOTICE, "Mozilla"),
    LicenseTemplate("GPL-2.0", GNU_NOTICE.format(kind="", version="2"), "2"),
    LicenseTemplate("GPL-3.0", GNU_NOTICE.format(kind="", version="3"), "3"),
    LicenseTemplate(
        "LGPL-2.1", GNU_NOTICE.format(kind="Lesser", version="2.1"), "Lesser 2"
    ),
    LicenseTemplate(
        "LGPL-3.0", GNU_NOTICE.format(kind="Lesser", version="3"), "Lesser 3"
    ),
    LicenseTemplate(
        "AGPL-3.0", GNU_NOTICE.format(kind="Affero", version="3"), "Affero 3"
    ),
    LicenseTemplate("Unlicense", UNLICENSE_TEXT, "unencumbered"),
)
