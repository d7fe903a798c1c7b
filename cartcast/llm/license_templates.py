"""Default templates for license detection: public license texts and their standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. Words in braces distinguish it from similar licenses and must all match."""

    license: str
    text: str


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""

# Operative paragraphs of permissive licenses and standard headers, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
    """,
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS
    + """
        Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote}
        products derived from this software without specific prior written permission.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "Apache-2.0": """
        Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL
        was not distributed with this file, You can obtain one at
    """,
    "Unlicense": "This is free and {unencumbered} software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "{All rights reserved}",
}

# GNU licenses: SPDX identifier -> (words before "Public License", version).
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Creative Commons licenses: short name -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear after "licensed under" in a one-line notice.
_LICENSE_NAMES = {
    "MIT": "the {MIT} License",
    "Apache-2.0": "the {Apache} License, Version {2.0}",
    "BSD-2-Clause": "the {BSD 2}-Clause License",
    "BSD-3-Clause": "the {BSD 3}-Clause License",
    "ISC": "the {ISC} License",
    "MPL-2.0": "the {Mozilla} Public License, Version {2.0}",
    "CC0-1.0": "{CC0} 1.0",
}


def default_templates() -> list[LicenseTemplate]:
    """Return templates for the texts, one-line notices and SPDX tags of common software and content licenses."""
    texts, names = list(_LICENSE_TEXTS.items()), list(_LICENSE_NAMES.items())
    for license_id, (variant, version) in _GNU_LICENSES.items():
        name = f"the {{GNU {variant}}} Public License"
        names.append((license_id, f"{name}, version {{{version}}}"))
        header = f"""
            is free software: you can redistribute it and/or modify it under the terms of {name} as published by the
            Free Software Foundation, either version {{{version}}} of the License
        """
        texts.append((license_id, header))
    for short_name, full_name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            names.append(
                (f"CC-{short_name}-{version}", f"{{CC {short_name} {version}}}")
            )
            names.append(
                (
                    f"CC-{short_name}-{version}",
                    f"a Creative Commons {{{full_name} {version}}}",
                )
            )
    texts += [
        (license_id, f"{verb} under {name}")
        for license_id, name in names
        for verb in ("licensed", "released")
    ]
    texts += [
        (license_id, f"{{SPDX-License-Identifier: {license_id}}}")
        for license_id in dict(names)
    ]
    return [LicenseTemplate(license_id, text) for license_id, text in texts]
