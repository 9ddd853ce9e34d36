"""Statements by which texts commonly declare their license.

Words in braces tell a license from its relatives: its name, version and conditions. A text has
to hold them all, and those of one pair of braces without other words between them.
"""

_APACHE = "Licensed under the {Apache} License, Version {2.0}"
_GPL = "This work is licensed under the {GNU %s}, version {%s}"
_GPL_SHORT = "Licensed under the {GNU %s} version {%s}"
_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s} "
    "as published by the Free Software Foundation"
)
_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
_GNU_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("1.0", "3.0")}

# Conditions of the Creative Commons licenses, as they are written out.
_CC = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "BY-NC": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Non-Commercial-No Derivative Works"),
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_SPDX = (
    "0BSD AFL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 CC0-1.0 CDDL-1.0 CDDL-1.1 "
    "EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 ISC MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL OFL-1.1 PostgreSQL Python-2.0 Unlicense WTFPL Zlib"
).split()


def _gnu_texts(kind: str, version: str) -> tuple[str, ...]:
    """Phrasings of one version; a version x.0 is also written x."""
    written = [version, version.removesuffix(".0")] if version.endswith(".0") else [version]
    return (
        *(form % (_GNU[kind], v) for form in (_GPL, _GPL_SHORT) for v in written),
        *(f"Licensed under the {{{kind}{gap}{v}}}" for v in written for gap in ("v", " v", " ", " version ")),
        f"{{SPDX-License-Identifier: {kind}-{version}}}",
    )


def _gnu_later_texts(kind: str, version: str) -> tuple[str, ...]:
    short = version.removesuffix(".0")
    return (
        f"{{SPDX-License-Identifier: {kind}-{version}-or-later}}",
        f"Licensed under the {{GNU {_GNU[kind]} version {short} or later}}",
        f"the {{GNU {_GNU[kind]}}} as published by the Free Software Foundation, either {{version {short}}} of the License, or (at your option) {{any later version}}",
    )


def _cc_texts(kind: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under {{CC {kind} {version}}}",
        *(f"This work is licensed under a {{Creative Commons {name} {version}}} {scope} License" for name in _CC[kind] for scope in ("International", "Unported")),
        f"{{SPDX-License-Identifier: CC-{kind}-{version}}}",
    )


TEMPLATES: dict[str, str | tuple[str, ...]] = {
    **{name: f"{{SPDX-License-Identifier: {name}}}" for name in _SPDX},
    **{f"{kind}-{version}": _gnu_texts(kind, version) for kind, versions in _GNU_VERSIONS.items() for version in versions},
    **{f"{kind}-{version}-or-later": _gnu_later_texts(kind, version) for kind, versions in _GNU_VERSIONS.items() for version in versions},
    **{f"{kind} notice": _GPL_NOTICE % name for kind, name in _GNU.items()},
    **{f"CC-{kind}-{version}": _cc_texts(kind, version) for kind in _CC for version in _CC_VERSIONS},
    "Apache-2.0": (_APACHE, "{SPDX-License-Identifier: Apache-2.0}"),
    "Apache-2.0 notice": (
        _APACHE + ' (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    **{
        f"BSD-{n}-Clause": (f"Licensed under the {{BSD {n}-Clause}} License", f"{{SPDX-License-Identifier: BSD-{n}-Clause}}")
        for n in (2, 3, 4)
    },
    "BSD notice": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "CC0-1.0": (
        "Licensed under {CC0 1.0}",
        "This work is licensed under a {Creative Commons Zero v1.0} Universal License",
        "This work is dedicated to the public domain under {CC0 1.0}",
        "{SPDX-License-Identifier: CC0-1.0}",
    ),
    "ISC": ("Released under the {ISC} License", "Licensed under the {ISC} License", "{SPDX-License-Identifier: ISC}"),
    "ISC notice": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "MIT": ("Released under the {MIT} License", "Licensed under the {MIT} License", "{SPDX-License-Identifier: MIT}"),
    "MIT notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "MPL-2.0": (
        "Licensed under the {Mozilla Public} License {2.0}",
        "Licensed under the {Mozilla Public} License, version {2.0}",
        "{SPDX-License-Identifier: MPL-2.0}",
    ),
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}",
}
