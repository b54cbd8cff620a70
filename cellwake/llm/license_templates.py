"""License notice templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. Templates in a ``family`` differ by a few words, so only the best matches count."""

    license: str
    family: str
    text: str


# Creative Commons license elements: abbreviation to full name.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses as (SPDX identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Standard one-line notices and the opening words of the full license texts, labeled by SPDX identifier.
COMMON_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved."),
    LicenseTemplate(
        "Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate("MIT", "MIT", "Released under the MIT License."),
    LicenseTemplate("MIT", "MIT", "Licensed under the MIT License."),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        LicenseTemplate(f"CC-{abbrev}-4.0", "CC", f"Licensed under CC {abbrev} 4.0.")
        for abbrev in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        LicenseTemplate(
            f"CC-{abbrev}-4.0",
            "CC",
            f"licensed under a Creative Commons {name} 4.0 International License.",
        )
        for abbrev, name in _CREATIVE_COMMONS_LICENSES.items()
    ),
    *(
        LicenseTemplate(
            spdx, "GNU", f"licensed under the GNU {name}, version {version}."
        )
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            spdx,
            "GNU",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
            f"Software Foundation, either version {version} of the License",
        )
        for spdx, name, version in _GNU_LICENSES
    ),
)
