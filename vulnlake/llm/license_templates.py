"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference text that identifies a licence.

    Attributes:
        label: The licence's short name.
        text: The reference text. A match may differ from it slightly.
        key_phrases: Phrases from ``text`` that must appear verbatim and in order. By default, the
            entire text is required.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of four licence families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# The titles and opening sentences of widely used public licences.
_OPENING_TEMPLATES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Boost Software License, Version 1.0",
        ("Boost Software License", "1.0"),
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            text,
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for text in (
            f"GNU General Public License, version {version}",
            "GNU General Public License as published by the Free Software Foundation, either "
            f"version {version} of the License",
        )
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge", "any person obtaining"),
    ),
    LicenseTemplate(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

# The texts of the short public licences, and the standard headers of the long ones.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors 'as is' and any express "
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed."
)
_BSD_PHRASES = (
    "source and binary forms",
    "source code must retain",
    "binary form must reproduce",
)
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_FULL_TEXT_TEMPLATES = (
    LicenseTemplate(
        "bsd-2-clause",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        (
            *_BSD_PHRASES,
            "with the distribution. This software is provided",
            "are disclaimed",
        ),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        (
            *_BSD_PHRASES,
            "to endorse or promote",
            "prior written permission",
            "are disclaimed",
        ),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the 'Software'), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        (
            "free of charge",
            "without restriction",
            "sublicense",
            "shall be included in all copies",
        ),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies. The software is provided 'as is' and the author "
        "disclaims all warranties with regard to this software including all implied warranties of "
        "merchantability and fitness.",
        (
            "with or without fee",
            "appear in all copies",
            "all warranties with regard to",
        ),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the 'License'); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "Version 2.0", "except in compliance with the License"),
    ),
    *(
        LicenseTemplate(
            f"{label}-or-later",
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {title} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.",
            (title, f"version {version}", "any later version"),
        )
        for label, title, version in _GNU_LICENSES
    ),
)

# The SPDX identifiers of those licences and a few more.
_SPDX_IDENTIFIERS = (
    *(
        "0BSD",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSL-1.0",
        "CC0-1.0",
        "EPL-2.0",
    ),
    *("ISC", "MIT", "MPL-2.0", "Unlicense", "Zlib"),
    *(
        label + suffix
        for label, _, _ in _GNU_LICENSES
        for suffix in ("", "-only", "-or-later")
    ),
)

NOTICE_TEMPLATES = (
    *_OPENING_TEMPLATES,
    *_FULL_TEXT_TEMPLATES,
    *(
        LicenseTemplate(spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
)
