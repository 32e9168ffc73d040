"""Well-known licence texts and the notices that stand for them.

The files in ``texts`` are whole licences as their authors publish them.
"""

from importlib.resources import files

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

_WHOLE = {
    "Apache-2.0": "Apache-2.0",
    "Artistic-1.0": "Artistic",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1.0": "GPL-1",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.0": "LGPL-2",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3.0": "LGPL-3",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}
_END = "END OF TERMS AND CONDITIONS"


def _text(name: str) -> str:
    return (files(__package__) / "texts" / f"{name}.txt").read_text("utf-8")


def _whole_licences() -> dict[str, str]:
    """The licences of ``texts``, also without the advice that follows their terms, and in
    one line, where copyright lines can't be told from the rest."""
    found = {}
    for licence, name in _WHOLE.items():
        found[licence] = text = _text(name)
        terms, end, _advice = text.partition(_END)
        if end:
            found |= {f"{licence} without advice": terms + end, f"{licence} terms": terms}
    return found | {f"{name} in one line": " ".join(text.split()) for name, text in found.items()}


def _bsd_licences() -> dict[str, str]:
    """The BSD licences of the university and of any holder, with two and three clauses."""
    regents = _text("BSD")
    found = {"BSD-3-Clause of the university": regents}
    for holder in ("HOLDER", "OWNER"):
        text = regents.replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", f"COPYRIGHT {holder} OR")
        text = text.replace("name of the University", "name of the copyright holder")
        clause = text[text.index("3. Neither") : text.index("THIS SOFTWARE")]
        found |= {f"BSD-3-Clause ({holder.lower()})": text, f"BSD-2-Clause ({holder.lower()})": text.replace(clause, "")}
    return found | {f"{name} without reservation": text.replace("All rights reserved.", "") for name, text in found.items()}


def _by_identifier(variants: dict[str, str]) -> dict[str, list[str]]:
    """The texts of each licence; a variant's name begins with the licence's identifier."""
    found: dict[str, list[str]] = {}
    for name, text in variants.items():
        found.setdefault(name.split()[0], []).append(text)
    return found


_VARIANTS = _whole_licences() | _bsd_licences() | {
    "MIT": _PERMISSION,
    "MIT with title": "MIT License\n\n" + _PERMISSION,
    "MIT notice": "Released under the MIT License.",
    "ISC": _ISC,
    "ISC with title": "ISC License\n\n" + _ISC,
    "Apache-2.0 file notice": _APACHE_NOTICE,
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
}
LICENCES = _by_identifier(_VARIANTS)
