"""Default reference licenses for license scanning, keyed by SPDX identifier.

The full texts of long licenses are stored in ``license_files``. The AGPL, the Unlicense and the
Creative Commons licenses other than CC0 have no full text there, so only their notices are matched.
"""

from importlib.resources import files
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    stack,
    struct,
)

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

# The full texts of short licenses, and the standard file headers of long ones.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.""",
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
}

# Aliases used in titles and notices, in addition to the SPDX identifiers.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause",),
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "GPL-3.0-or-later": (
        "GNU General Public License, version 3 or later",
        "GPLv3 or later",
    ),
    "ISC": (),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}

# Phrases that precede the license name in a one-sentence notice.
NOTICE_PREFIXES = (
    *(
        f"{subject}{verb} under"
        for subject in ("", "This work is ", "This project is ", "This software is ")
        for verb in ("licensed", "released", "distributed")
    ),
    "License:",
    "SPDX-License-Identifier:",
)

ALL_RIGHTS_RESERVED = "All rights reserved."
NO_LICENSE = "LicenseRef-All-Rights-Reserved"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for titled and untitled license texts and common notices."""
    license_structs = (
        struct(
            lit(spdx_id).alias("license"),
            lit([spdx_id, *names]).alias("names"),
            lit(LICENSE_TEXTS.get(spdx_id)).cast("string").alias("body"),
        )
        for spdx_id, names in LICENSE_NAMES.items()
    )
    license_files = (files(__package__) / "license_files").iterdir()
    full_texts = [
        (file.name.removesuffix(".txt"), file.read_text("utf-8"))
        for file in license_files
    ]
    full_texts.append((NO_LICENSE, ALL_RIGHTS_RESERVED))
    single_row_df = spark.range(1, numPartitions=1)
    title = concat_ws(" ", "article", "name", "suffix")
    text_variants = array(
        *(concat_ws(" ", lit(prefix), title) for prefix in NOTICE_PREFIXES),
        *(
            concat(heading, lit(f"\n{rights_notice}\n"), "body")
            for heading in (lit(""), title)
            for rights_notice in ("", ALL_RIGHTS_RESERVED)
        ),
    )
    return (
        single_row_df.select(inline(array(*license_structs)))
        .withColumn("name", explode("names"))
        .withColumn("article", explode(lit(["", "a", "the"])))
        .withColumn("suffix", explode(lit(["", "License"])))
        .select("license", explode(array_compact(text_variants)).alias("text"))
        .union(
            single_row_df.select(
                stack(lit(len(full_texts)), *map(lit, chain(*full_texts)))
            )
        )
    )
