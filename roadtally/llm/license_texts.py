"""Text templates for common licenses and license notices, by SPDX identifier.

Words in braces distinguish a license from similar ones and are required for a match.
"""

from __future__ import annotations

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without {fee} is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to {endorse} or promote products derived from this software without specific prior written
permission."""

APACHE_HEADER = """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at"""

MPL_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License,
v. {2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at"""

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the %s
as published by the Free Software Foundation, either version {%s} of the License"""

UNLICENSE = (
    """This is free and {unencumbered} software released into the public domain."""
)

# GNU licenses as (SPDX identifier, name, version).
GNU_LICENSES = (
    ("GPL-2.0", "{GNU} General Public License", "2"),
    ("GPL-3.0", "{GNU} General Public License", "3"),
    ("LGPL-2.1", "{GNU Lesser} General Public License", "2.1"),
    ("LGPL-3.0", "{GNU Lesser} General Public License", "3"),
    ("AGPL-3.0", "{GNU Affero} General Public License", "3"),
)

# Creative Commons licenses (abbreviation to full name) and their widely used versions.
CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", MIT),
    ("MIT", "under the {MIT License}"),
    ("ISC", ISC),
    ("ISC", "under the {ISC License}"),
    ("BSD-2-Clause", BSD_2_CLAUSE),
    ("BSD-2-Clause", "under the {BSD 2-Clause} License"),
    ("BSD-3-Clause", f"{BSD_2_CLAUSE} {BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", "under the {BSD 3-Clause} License"),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", "under the {Apache} License, Version {2.0}"),
    ("MPL-2.0", MPL_HEADER),
    ("MPL-2.0", "under the {Mozilla} Public License, Version {2.0}"),
    ("Unlicense", UNLICENSE),
    ("CC0-1.0", "{CC0 1.0}"),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *((spdx, GNU_HEADER % (name, version)) for spdx, name, version in GNU_LICENSES),
    *(
        (spdx, f"under the {name}, version {{{version}}}")
        for spdx, name, version in GNU_LICENSES
    ),
    *(
        (f"CC-{short_name}-{version}", f"{{{name} {version}}}")
        for short_name, full_name in CREATIVE_COMMONS_LICENSES.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in CREATIVE_COMMONS_VERSIONS
    ),
)
