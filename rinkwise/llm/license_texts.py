"""Standard notices and headers of common licenses.

The words in braces tell a license from its relatives, by name, version or clause:
each group must stand in a text as it does here, whatever else has changed.
"""

from __future__ import annotations

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
_MIT_REST = """, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The {above copyright notice and this permission notice} shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. {Redistributions of source code} must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. {Redistributions in binary form} must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_3 = """3. {Neither the name} of the copyright holder nor the names of its contributors may be used to {endorse or
promote} products derived from this software without specific prior written permission. """
_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu(name: str, version: str, what: str) -> tuple[str, ...]:
    """The header that the license asks for, its first sentence alone, and short forms."""
    short = {"General": "GPL", "Lesser General": "LGPL", "Affero General": "AGPL"}[name]
    full = f"GNU {name} Public License"
    first = f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the {{{full}}} as
        published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any
        later version."""
    rest = f"""This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {full} for more details. You
        should have received a copy of the {full} along with this {what}. If not, see <https://www.gnu.org/licenses/>."""
    return (
        f"{first} {rest}",
        first,
        f"under the terms of the {{{full} version {version}}} as published by the Free Software Foundation",
        f"This work is licensed under the {{{full}, version {version}}}.",
        f"Licensed under the {{{full} v{version}}}",
        f"Licensed under the {{{short} v{version}}}",
        f"Licensed under the {{{short}v{version}}}",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    kinds = {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    return {
        f"CC-{code}-{version}": (
            f"This work is licensed under a {{Creative Commons {name} {version}}} {where} License.",
            f"Licensed under {{CC {code} {version}}}.",
            f"Licensed under {{CC-{code}-{version}}}.",
        )
        for code, name in kinds.items()
        for version, where in (("4.0", "International"), ("3.0", "Unported"))
    }


#: Notices by SPDX identifier, or by a plain name where there is none.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (_MIT_GRANT + _MIT_REST, "Released under the {MIT} License."),
    "MIT-grant": (_MIT_GRANT,),
    "BSD-2-Clause": (_BSD_2 + _BSD_REST, "Licensed under the {BSD 2-Clause} License."),
    "BSD-3-Clause": (_BSD_2 + _BSD_3 + _BSD_REST, "Licensed under the {BSD 3-Clause} License."),
    "BSD": ("Released under the {BSD} License.", "governed by a {BSD-style} license that can be found in the LICENSE file"),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, {provided that the above copyright notice} and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
        OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
        "Released under the {ISC} License.",
    ),
    "Apache-2.0": (
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License 2.0}.",
        "Licensed under the {Apache 2.0} License.",
    ),
    "GPL-2.0": _gnu("General", "2", "program"),
    "GPL-3.0": _gnu("General", "3", "program"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General", "3", "library"),
    "AGPL-3.0": _gnu("Affero General", "3", "program"),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "Licensed under the {Mozilla Public License 2.0}.",
        "Licensed under the {Mozilla Public License, version 2.0}.",
    ),
    "EPL-2.0": (
        """This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0}
        which is available at https://www.eclipse.org/legal/epl-2.0/""",
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v. 2.0}",
    ),
    "BSL-1.0": ("Distributed under the {Boost Software License, Version 1.0}.",),
    "Zlib": (
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
        for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: 1. The {origin of this software must not be misrepresented}; you must not claim that you wrote
        the original software. If you use this software in a product, an acknowledgment in the product documentation would
        be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software. 3. This notice may not be removed or altered from any source
        distribution.""",
    ),
    "Unlicense": (
        """This is free and unencumbered software released into the {public domain}. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    ),
    "CC0-1.0": (
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work under the {Creative Commons Zero} license""",
        "Licensed under {CC0 1.0} Universal.",
    ),
    **_creative_commons(),
    "all-rights-reserved": ("{All rights reserved}.",),
}
