"""License names and standard notices used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license.

    Names must match word for word; notices may be edited or truncated. ``keyword`` must appear in the matched
    span, which distinguishes nearly identical notices. Base templates are also counted separately.
    """

    label: str
    text: str
    is_notice: bool = False
    is_base: bool = False
    keyword: str = ""


def _build_gnu_notice(label: str, name: str) -> LicenseTemplate:
    text = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    return LicenseTemplate(label, text, is_notice=True, keyword=name)


BASE_LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Additional license names and SPDX identifiers.
OTHER_LICENSE_NAMES = {
    "affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
    "bsd license": "bsd",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "creative commons attribution 4.0": "cc-by",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "spdx-license-identifier: agpl": "agpl",
    "spdx-license-identifier: apache": "apache",
    "spdx-license-identifier: bsd": "bsd",
    "spdx-license-identifier: gpl": "gpl",
    "spdx-license-identifier: lgpl": "lgpl",
    "spdx-license-identifier: mit": "mit",
    "spdx-license-identifier: mpl": "mpl",
}

# Grant clauses excerpted from the published license texts and headers.
LICENSE_NOTICES = {
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary"
    ),
}

TEMPLATES = (
    *(
        LicenseTemplate(label, name, is_base=True)
        for name, label in BASE_LICENSE_NAMES.items()
    ),
    *(LicenseTemplate(label, name) for name, label in OTHER_LICENSE_NAMES.items()),
    *(
        LicenseTemplate(label, text, is_notice=True)
        for label, text in LICENSE_NOTICES.items()
    ),
    _build_gnu_notice("agpl", "GNU Affero General Public License"),
    _build_gnu_notice("gpl", "GNU General Public License"),
    _build_gnu_notice("lgpl", "GNU Lesser General Public License"),
)
