"""Templates for standard licence notices, labelled by SPDX identifier.

These are the notices and short licence texts that licence stewards publish for reuse. Pass custom templates to
``scan_licenses`` to match other licences or the full text of long ones.

Square brackets mark required terms: the name, version or clause that distinguishes a licence from similar ones. A
passage matches a template only if it contains all of its required terms.
"""

_GNU_HEADER_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {name}] as "
    "published by the Free Software Foundation, either [version {version}] of the License, or (at your option) any "
    "later version."
)
# The name, version and date in the title of each GNU licence.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation License", "1.3", "3 November 2008"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote] "
    "products derived from this software without specific prior written permission."
)
_BSD_ADVERTISING = (
    "[All advertising materials] mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed."
)

_LICENSE_TEXTS = {
    "MIT": [
        "Permission [is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software."
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software [for any purpose with or without fee] is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"],
    "BSD-4-Clause": [
        f"{_BSD_CONDITIONS} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ],
    "Apache-2.0": [
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "[Apache License Version 2.0], January 2004",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ],
    "MPL-1.1": [
        'The contents of this file are subject to the [Mozilla Public License Version 1.1] (the "License")'
    ],
    "Unlicense": [
        "This is [free and unencumbered] software released into the public domain."
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights to "
        "this work.",
        "Creative Commons Legal Code. [CC0 1.0] Universal",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    **{
        spdx: [
            _GNU_HEADER_TEMPLATE.format(name=name, version=version),
            f"[GNU {name} Version {version}, {date}]",
        ]
        for spdx, (name, version, date) in _GNU_LICENSES.items()
    },
}

# Licence names used in one-line notices, and the prefixes that precede them.
_LICENSE_NAMES = {
    "MIT": ["the [MIT License]"],
    "MIT-0": ["the [MIT No Attribution] License"],
    "ISC": ["the [ISC License]"],
    **{f"BSD-{n}-Clause": [f"the [BSD {n}-Clause License]"] for n in (2, 3, 4)},
    **{
        f"Apache-{version}": [
            f"the [Apache] License, Version [{version}]",
            f"the [Apache License {version}]",
        ]
        for version in ("1.0", "1.1", "2.0")
    },
    **{
        f"MPL-{version}": [f"the [Mozilla] Public License, version [{version}]"]
        for version in ("1.1", "2.0")
    },
    **{
        f"EPL-{version}": [f"the [Eclipse] Public License, version [{version}]"]
        for version in ("1.0", "2.0")
    },
    "CC0-1.0": ["[CC0 1.0]"],
    **{
        spdx: [f"the [GNU {name}], version [{version}]"]
        for spdx, (name, version, _) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": [
            f"[CC {code} {version}]",
            f"a Creative [Commons {name} {version}] {scope} License",
        ]
        for code, name in _CREATIVE_COMMONS.items()
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
    },
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

TEMPLATES: list[tuple[str, str]] = [
    *((spdx, text) for spdx, texts in _LICENSE_TEXTS.items() for text in texts),
    *(
        (spdx, f"{prefix} {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        (spdx, f"SPDX-License-[Identifier: {spdx}]")
        for spdx in (*_LICENSE_NAMES, "Unlicense")
    ),
]
