"""Text templates for detecting common licences, keyed by SPDX identifier."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from nichemap.sources.tables import create_local_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNRECOGNISED = "NOASSERTION"


def _gnu_names(variant: str, abbreviation: str, version: str) -> list[str]:
    return [
        f"GNU {variant}General Public License, version {version}",
        f"{abbreviation}, version {version}",
        f"{abbreviation} v{version}",
        f"{abbreviation}v{version}",
    ]


# Creative Commons Attribution variants, mapping each abbreviated suffix to its full form.
_CC_VARIANTS = {
    "": "",
    "-NC": "-NonCommercial",
    "-NC-ND": "-NonCommercial-NoDerivatives",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-ND": "-NoDerivatives",
    "-SA": "-ShareAlike",
}

# Names used for each licence in licence notices.
_LICENSE_NAMES = {
    "AGPL-3.0": _gnu_names("Affero ", "AGPL", "3"),
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BUSL-1.1": ["Business Source License 1.1"],
    **{
        f"CC-BY{suffix}-4.0": [
            f"CC BY{suffix} 4.0",
            f"Creative Commons Attribution{full_suffix} 4.0",
        ]
        for suffix, full_suffix in _CC_VARIANTS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Elastic-2.0": ["Elastic License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": _gnu_names("", "GPL", "2"),
    "GPL-3.0": _gnu_names("", "GPL", "3"),
    "ISC": ["ISC License"],
    "LGPL-2.1": _gnu_names("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_names("Lesser ", "LGPL", "3"),
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "SSPL-1.0": ["Server Side Public License, version 1"],
    "Unlicense": ["Unlicense"],
}
_NOTICE_TEMPLATES = [
    "{}",
    "Released under the {}.",
    "This work is licensed under {}.",
    "Licensed under the terms of the {}.",
    "Distributed under the terms of the {}.",
]

# Generic phrases that indicate a licence without identifying it.
_LICENSING_PHRASES = [
    "licensed under",
    "licenced under",
    "released under license",
    "distributed under license",
    "distributed under terms",
    "available under license",
    "governed by license",
    "subject to license terms",
    "proprietary and confidential",
    "SPDX-License-Identifier",
]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {}General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_CC_TITLE = "Creative Commons Attribution{} 4.0 International Public License"

# Standard headers, titles and grant clauses from the licence texts.
_LICENSE_PASSAGES = {
    "AGPL-3.0": [
        _GNU_HEADER.format("Affero ", 3),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [_BSD_TERMS],
    "BSD-3-Clause": [
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission."""
    ],
    **{
        f"CC-BY{suffix}-4.0": [_CC_TITLE.format(full_suffix)]
        for suffix, full_suffix in _CC_VARIANTS.items()
    },
    "GPL-2.0": [
        _GNU_HEADER.format("", 2),
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_HEADER.format("", 3),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    ],
    "LGPL-2.1": [
        _GNU_HEADER.format("Lesser ", 2.1),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_HEADER.format("Lesser ", 3),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:"""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
    UNRECOGNISED: _LICENSING_PHRASES,
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license``, ``text`` and ``name``.

    Append rows to detect additional licences.
    """
    templates = [
        (spdx, text, None)
        for spdx, texts in _LICENSE_PASSAGES.items()
        for text in texts
    ]
    for path in resources.files(__package__).joinpath("license_texts").iterdir():
        templates.append(
            (path.name.removesuffix(".txt"), path.read_text(encoding="utf-8"), None)
        )
    for spdx, names in _LICENSE_NAMES.items():
        templates.append(
            (spdx, f"SPDX-License-Identifier: {spdx}", f"Identifier: {spdx}")
        )
        templates += [
            (spdx, notice.format(name), name)
            for name in names
            for notice in _NOTICE_TEMPLATES
        ]
    return create_local_df(spark, templates, "license string, text string, name string")
