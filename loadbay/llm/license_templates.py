"""Templates for detecting common licenses, keyed by SPDX identifier.

The templates cover standard headers and the opening text of each license. To match against full
license texts, pass a table of them to the scan instead.
"""

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed."""

_LICENSE_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The Software is provided "as is", without warranty of any kind.
        """,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "as is" basis,
        without warranties or conditions of any kind, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. The software is provided "as is" and the author disclaims all
        warranties with regard to this software.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-Proprietary": "All rights reserved.",
}

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version. This program is distributed in the hope that it will be
    useful, but without any warranty. See the {name} for more details."""
_GNU_FAMILY = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CREATIVE_COMMONS_TERMS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return a DataFrame of ``license`` and ``text``, with one row per template variant."""
    licenses, texts = zip(*_iter_templates())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def _iter_templates() -> Iterator[tuple[str, str]]:
    yield from _LICENSE_TEXTS.items()
    names = dict(_LICENSE_NAMES)
    for family, (name, versions) in _GNU_FAMILY.items():
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            names[spdx_id] = f"the {name}, version {version}"
            yield spdx_id, _GNU_HEADER.format(name=name, version=version)
    for terms, version in product(_CREATIVE_COMMONS_TERMS, ["3.0", "4.0"]):
        names[f"CC-{terms}-{version}"] = f"CC {terms} {version}"
    for spdx_id, name in names.items():
        yield spdx_id, f"Licensed under {name}"
        yield spdx_id, f"Released under {name}"
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
