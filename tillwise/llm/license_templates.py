"""Text templates for common licenses and license notices, keyed by SPDX identifier."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A reference text that identifies a license."""

    license: str
    text: str


# Names used for each license in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons versions, and the abbreviation and full name of each set of conditions.
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

# Grant text for short licenses; titles and standard headers for long ones.
_LICENSE_TEXTS = {
    "AGPL-3.0": [
        _GNU_NOTICE.format("Affero General", "3"),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": [_BSD_TWO_CLAUSES],
    "BSD-3-Clause": [f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-2.0": [
        _GNU_NOTICE.format("General", "2"),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_NOTICE.format("General", "3"),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies."""
    ],
    "LGPL-2.1": [
        _GNU_NOTICE.format("Lesser General", "2.1"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_NOTICE.format("Lesser General", "3"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software."""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at"""
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}


def _build_standard_templates() -> tuple[LicenseTemplate, ...]:
    names = _LICENSE_NAMES | {
        f"CC-{abbreviation}-{version}": [
            f"CC {abbreviation} {version}",
            f"a Creative Commons {full_name} {version}",
            f"the Creative Commons {full_name} {version}",
        ]
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    }
    notices = [
        LicenseTemplate(spdx_id, f"{prefix} {name}")
        for spdx_id in names
        for name in names[spdx_id]
        for prefix in ("under", "under the terms of")
    ]
    tags = [
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in names
    ]
    texts = [
        LicenseTemplate(spdx_id, text)
        for spdx_id in _LICENSE_TEXTS
        for text in _LICENSE_TEXTS[spdx_id]
    ]
    return (*notices, *tags, *texts)


STANDARD_TEMPLATES = _build_standard_templates()
