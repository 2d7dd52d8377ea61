"""Text templates for common licenses and license notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text variant of a `license`. Words in braces are required to match, to distinguish it from similar licenses."""

    license: str
    text: str


def _notice_templates(spdx_id: str, *names: str) -> list[Template]:
    return [
        Template(spdx_id, f"{verb} under {name}")
        for name in names
        for verb in ("Licensed", "Released")
    ]


def _gnu_templates(spdx_id: str, name: str, version: str) -> list[Template]:
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{{GNU {name} License}} as published by the Free Software Foundation, either {{version {version}}} of the "
        "License, or (at your option) any later version."
    )
    return [
        Template(spdx_id, header),
        *_notice_templates(
            spdx_id, f"the {{GNU {name}}} License, version {{{version}}}"
        ),
    ]


def _creative_commons_templates(code: str, name: str) -> list[Template]:
    full_name = f"a {{Creative Commons {name} 4.0}} International License"
    return _notice_templates(f"CC-{code}-4.0", f"{{CC {code} 4.0}}", full_name)


_MIT = """
Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, {sublicense}, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
{Redistribution} and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must {reproduce} the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} products
derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""
_UNLICENSE = """
This is free and {unencumbered} software released into the {public domain}. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    Template("MIT", _MIT),
    *_notice_templates("MIT", "the {MIT} License"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    Template("Apache-2.0", _APACHE),
    *_notice_templates("Apache-2.0", "the {Apache} License, Version {2.0}"),
    Template("MPL-2.0", _MOZILLA),
    Template("Unlicense", _UNLICENSE),
    *_gnu_templates("GPL-2.0", "General Public", "2"),
    *_gnu_templates("GPL-3.0", "General Public", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General Public", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General Public", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General Public", "3"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    *_notice_templates("CC0-1.0", "{CC0} 1.0"),
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
)
