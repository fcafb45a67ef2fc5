"""Notice templates for common public licenses, each paired with its SPDX identifier.

A license has several templates: the phrases used to refer to it and the commonly copied excerpts
of its text. Matching ignores case and punctuation.
"""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_TEMPLATES = (
    "{name}, version {version}",
    "{name} v{version}",
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version.",
)

# Creative Commons license conditions as (abbreviation, full name), and the license versions.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_OTHER_NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("ISC", "the ISC License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MIT", "the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

_TEXT_NOTICES = (
    *_OTHER_NOTICES,
    *(
        (spdx_id, template.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for template in _GNU_TEMPLATES
    ),
    *(
        (f"CC-{code}-{version}", f"{name} {version}")
        for code, conditions in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for name in (f"CC {code}", f"Creative Commons {conditions}")
    ),
)

NOTICES: tuple[tuple[str, str], ...] = (
    *_TEXT_NOTICES,
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_TEXT_NOTICES)
    ),
)
