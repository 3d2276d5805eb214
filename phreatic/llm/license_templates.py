"""Templates for license detection: license names, standard notices, grant clauses and full texts.

Templates use the markup from the SPDX matching guidelines; see :mod:`phreatic.llm.licenses`.
"""

from __future__ import annotations

# Unversioned names of four license families, keyed by label.
LICENSE_NAMES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

# "Copyright" only starts a notice if it is within 200 characters (about two lines) of the rest of the notice.
_COPYRIGHT = (
    '<<beginOptional>>Copyright <<var;name="holder";match=".{1,200}">><<endOptional>>'
)
_LICENSED_UNDER = (
    '<<var;name="verb";match="licen[sc]ed|released|distributed|available|published">> under '
    "<<beginOptional>>the terms of<<endOptional>>"
)
_CC_VERSION = (
    '<<beginOptional>><<var;name="version";match="[1-4] [05]">><<endOptional>>'
)
_VERSION = (
    "<<beginOptional>>as published by the Free Software Foundation; <<beginOptional>>either<<endOptional>>"
    '<<endOptional>> <<var;name="version";match="(version |v ?){number}">>'
    "<<beginOptional>>of the License<<endOptional>>"
    "<<beginOptional>>, or <<beginOptional>>(at your option)<<endOptional>> any later version<<endOptional>>"
)

# Standard notices and grant clauses as published by the license stewards, keyed by label.
LICENSE_NOTICES = {
    "agpl-3.0": "GNU Affero General Public License" + _VERSION.format(number="3( 0)?"),
    "all-rights-reserved": f"{_COPYRIGHT} All rights reserved.",
    "apache-2.0": f"""
        <<beginOptional>>{_LICENSED_UNDER} the<<endOptional>> Apache License, <<beginOptional>>Version<<endOptional>> 2.0
        <<beginOptional>>(the "License"); you may not use this file except in compliance with the License.
        <<endOptional>>""",
    "bsd": f"""
        {_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: <<var;name="bullet";match="1|a|">>
        Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.""",
    "cc-by-nc": f"CC BY-NC {_CC_VERSION}",
    "cc-by-nd": f"CC BY<<beginOptional>>-NC<<endOptional>>-ND {_CC_VERSION}",
    "cc-by-sa": f"CC BY<<beginOptional>>-NC<<endOptional>>-SA {_CC_VERSION}",
    "cc0-1.0": "CC0 1.0 <<beginOptional>>Universal<<endOptional>>",
    "gpl-2.0": "GNU General Public License" + _VERSION.format(number="2( 0)?"),
    "gpl-3.0": "GNU General Public License" + _VERSION.format(number="3( 0)?"),
    "isc": f"""
        {_COPYRIGHT} Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above copyright notice
        and this permission notice appear in all copies.""",
    "lgpl": 'GNU <<var;name="kind";match="lesser|library">> General Public License',
    "mit-grant": f"""
        {_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";match=".+">>, to deal in the <<var;name="noun";match="software|materials">> without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies""",
    "mit-notice": f"{_LICENSED_UNDER} the MIT License",
    "mpl-2.0": 'Mozilla Public License, <<var;name="version";match="(version |v ?)?2 0">>',
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

_BSD_OPENING = f"""
    {LICENSE_NOTICES["bsd"]} <<var;name="bullet2";match="2|b|">> Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY <<var;name="provider";match=".+">> "AS IS" AND ANY
    <<var;name="express";match="express|expressed">> OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
    <<var;name="liable";match=".+">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
    DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
    EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Full texts of short licenses, keyed by label.
LICENSE_TEXTS = {
    "bsd-2-clause": _BSD_OPENING + _BSD_DISCLAIMER,
    "bsd-3-clause": f"""
        {_BSD_OPENING} <<var;name="bullet3";match="3|c|">> Neither the <<var;name="noun";match="names?">> of
        <<var;name="endorser";match=".+">> may be used to endorse or promote products derived from this software
        without specific prior written permission. {_BSD_DISCLAIMER}""",
    "mit-text": f"""
        {LICENSE_NOTICES["mit-grant"]} of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        <<var;name="spelling";match="non ?infringement">>. IN NO EVENT SHALL <<var;name="liable";match=".+">> BE
        LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
        FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

LICENSE_TEMPLATES = LICENSE_NAMES | LICENSE_NOTICES | LICENSE_TEXTS
