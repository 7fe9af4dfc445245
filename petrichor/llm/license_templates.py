"""Built-in licence templates: key phrases, one-line notices and the full text of short licences.

The template text is taken from the public licences themselves.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence template markup and the label assigned to texts that contain a match."""

    name: str
    label: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>> {text} <<endOptional>>"


def _one_of(*choices: str) -> str:
    return f'<<var;name="choice";match="{"|".join(choices)}">>'


_NAME = '<<var;name="holder";match=".+">>'
_BULLET = '<<var;name="bullet";match=".{0,1}">>'
_LICENSE = _one_of("License", "Licence")
_LICENSED_UNDER = f"""{_one_of("licensed", "licenced", "released", "distributed", "available", "published")}
    under {_optional("the terms of")} {_optional(_one_of("the", "a", "an"))}"""


def _version(number: str) -> str:
    return _one_of(f"Version {number}", f"v{number}", f"v. {number}", number)


def _gnu_notices(label: str, title: str, versions: tuple[str, ...]) -> list[Template]:
    """Build the one-line notice and recommended header templates for each licence version."""
    templates = []
    for version in versions:
        versioned_label = f"{label}-{float(version)}"
        notice = f"{_LICENSED_UNDER} GNU {title} Public {_LICENSE}, {_version(version)}"
        header = f"""is free software: you can redistribute it and/or modify it under the terms of
            the GNU {title} Public {_LICENSE} as published by the Free Software Foundation,
            {_optional("either")} version {version} {_optional("of the License")}
            {_optional("or (at your option) any later version")}"""
        templates.append(Template(f"{versioned_label} notice", versioned_label, notice))
        templates.append(Template(f"{versioned_label} header", versioned_label, header))
    return templates


def _creative_commons(code: str, terms: str) -> Template:
    title = _one_of(f"CC {code}", f"Creative Commons {terms}")
    version = _one_of("1.0", "2.0", "2.5", "3.0", "4.0")
    return Template(
        f"cc-{code} notice", f"cc-{code}", f"{title} {_optional(_LICENSE)} {version}"
    )


_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name="work";match=".+">> (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
    FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and
    this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
    IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
    OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

_BSD_NO_ENDORSEMENT = f"""{_BULLET} Neither the {_one_of("name", "names")} of {_NAME} may be used
    to endorse or promote products derived from this software without specific prior written
    permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_NAME} "AS IS" AND ANY
    {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL {_NAME} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = f"""Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    <<var;name="work";match=".{{1,5}}">> except in compliance with the License.
    {_optional('You may obtain a copy of the License at <<var;name="address";match=".+">>')}
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied."""

KEY_PHRASES = (
    Template("cc by", "cc-by", "CC BY"),
    Template("general public license", "gpl", "General Public License"),
    Template("all rights reserved", "reserved", "All rights reserved"),
)

TEMPLATES = (
    *KEY_PHRASES,
    Template("mit text", "mit", _MIT),
    Template("mit notice", "mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("isc text", "isc", _ISC),
    Template("isc notice", "isc", f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    Template(
        "bsd-2-clause text", "bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"
    ),
    Template(
        "bsd-3-clause text",
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("apache-2.0 header", "apache-2.0", _APACHE_HEADER),
    Template(
        "apache-2.0 notice",
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {_optional('Software')} {_optional(_LICENSE)}, {_version('2.0')}",
    ),
    Template(
        "mpl-2.0 notice",
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public {_LICENSE}, {_version('2.0')}",
    ),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0 notice",
        "cc0",
        f"{_LICENSED_UNDER} {_one_of('CC0', 'Creative Commons Zero')}",
    ),
    *_gnu_notices("gpl", "General", ("2", "3")),
    *_gnu_notices("lgpl", "Lesser General", ("2.1", "3")),
    *_gnu_notices("agpl", "Affero General", ("3",)),
    _creative_commons("by", "Attribution"),
    _creative_commons("by-sa", "Attribution-ShareAlike"),
    _creative_commons("by-nd", "Attribution-NoDerivatives"),
    _creative_commons("by-nc", "Attribution-NonCommercial"),
    _creative_commons("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
