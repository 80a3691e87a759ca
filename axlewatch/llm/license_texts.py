"""Templates of common license notices, keyed by SPDX identifier.

Templates come from the official license texts, their recommended notices and common one-line statements.
Matching ignores case and punctuation. Names and years are omitted because sequence alignment skips over them.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_TEMPLATES = (
    "Licensed under the {name}, version {version}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version.""",
)

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_TEMPLATES = (
    "Licensed under CC {code} 4.0.",
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

LICENSE_TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS,),
    "BSD-3-Clause": (f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}",),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "LicenseRef-all-rights-reserved": ("All rights reserved.",),
    **{
        spdx_id: tuple(
            template.format(name=name, version=version) for template in _GNU_TEMPLATES
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": tuple(
            template.format(code=code, name=name)
            for template in _CREATIVE_COMMONS_TEMPLATES
        )
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
    },
}

# Keywords that distinguish licenses. A template containing one matches only if that keyword also matches.
LICENSE_KEYWORDS = """apache gnu lesser affero mit mozilla cc cc0 nc nd sa
    attribution noncommercial noderivatives sharealike 1 2 3 4"""
