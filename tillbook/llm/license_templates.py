"""Default templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a license. ``license`` is its SPDX identifier, and ``form`` identifies the variant."""

    license: str
    form: str
    text: str


# Commonly cited license names, keyed by SPDX identifier.
_TITLES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
}

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Grant clauses and standard file headers, quoted from the published licenses.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_GRANT.format("General", "2"),
    "GPL-3.0": _GNU_GRANT.format("General", "3"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to this work",
}


def _creative_commons_title(combination: str) -> str:
    return f"Creative Commons {'-'.join(_CC_CONDITIONS[code] for code in combination.split('-'))} 4.0 International"


TEMPLATES = (
    LicenseTemplate("LicenseRef-all-rights-reserved", "notice", "All rights reserved"),
    *(
        LicenseTemplate(spdx_id, "notice", f"under the {title}")
        for spdx_id, title in _TITLES.items()
    ),
    *(
        LicenseTemplate(f"CC-{codes}-4.0", "notice", f"CC {codes} 4.0")
        for codes in _CC_COMBINATIONS
    ),
    *(
        LicenseTemplate(f"CC-{codes}-4.0", "title", _creative_commons_title(codes))
        for codes in _CC_COMBINATIONS
    ),
    *(
        LicenseTemplate(spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _GRANTS
    ),
    *(LicenseTemplate(spdx_id, "grant", text) for spdx_id, text in _GRANTS.items()),
)
