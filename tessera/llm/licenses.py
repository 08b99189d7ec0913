"""License notices found by template markup.

A template is the wording of a notice with two kinds of markup:
``<<optional>> ... <<end>>`` encloses words that may be left out, and
``<<any N>>`` stands for up to N words of free text, such as a name.  All
other words are mandatory and must match exactly, in order.  Each template is
compiled into an automaton over words; a text is accepted where the automaton
reaches its end.

Case (A-Z), spacing and ASCII punctuation never matter.  Null and empty texts
have no words and score 0.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import ASCII_LOWER, read, text_bytes

#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the <<optional>>"Software"<<end>><<optional>>"Materials"<<end>>), to deal '
    "in the <<any 1>> without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the <<any 1>>"
)
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
BSD_CONDITIONS = (
    ": <<optional>>1<<end>> Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. <<optional>>2<<end>> Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. "
)
BSD_NAMES = (
    "<<optional>>3<<end>> Neither the name of <<any 12>> nor the names of <<any 4>> contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY <<any 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED '
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL <<any 12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
    "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF "
    "THE POSSIBILITY OF SUCH DAMAGE"
)
ISC_OPENING = (
    "Permission to use, copy, modify, <<optional>>and<<end>><<optional>>/or<<end>> distribute this software for any "
    "purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
    "appear in all copies"
)

#: Label and wording of common notices.  The openings and short references have
#: labels of their own, as further conditions may follow them.
TEMPLATES = [
    ("mit-opening", MIT_OPENING),
    (
        "mit-text",
        MIT_OPENING + ", and to permit persons to whom the <<any 1>> <<optional>>is<<end>><<optional>>are<<end>> furnished "
        "to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "<<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of the "
        '<<any 1>>. THE <<any 1>> <<optional>>IS<<end>><<optional>>ARE<<end>> PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE <<any 1>> OR "
        "THE USE OR OTHER DEALINGS IN THE <<any 1>>",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 <<optional>>(the License)<<end>>"),
    (
        "apache-2.0-header",
        "Licensed under the Apache License, Version 2.0 <<optional>>(the License)<<end>>; you may not use this file except "
        "in compliance with the License. You may obtain a copy of the License at <<any 10>> Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License",
    ),
    (
        "gpl-notice",
        "licensed under the <<optional>>terms of the<<end>> <<optional>>GNU<<end>> <<optional>>Lesser<<end>> "
        "General Public License <<optional>>as published by the Free Software Foundation<<end>> "
        "<<optional>>either<<end>> version <<any 1>>",
    ),
    (
        "gpl-header",
        "redistribute it and/or modify it under the terms of the GNU <<optional>>Lesser<<end>><<optional>>Library<<end>>"
        "<<optional>>Affero<<end>> General Public License <<optional>>version<<end>> <<any 2>> as published by the Free "
        "Software Foundation<<optional>>; either<<end>> <<optional>>version<<end>> <<any 2>> <<optional>>of the License"
        "<<end>><<optional>>, or (at your option) any later version<<end>>. <<any 8>> distributed in the hope that it will "
        "be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        "PARTICULAR PURPOSE. See the GNU <<optional>>Lesser<<end>><<optional>>Library<<end>><<optional>>Affero<<end>> "
        "General Public License for more details",
    ),
    (
        "gpl-grant",
        "redistribute it and/or modify it under the terms of the GNU <<optional>>Lesser<<end>><<optional>>Library<<end>>"
        "<<optional>>Affero<<end>> General Public License <<optional>>version<<end>> <<any 2>> as published by the Free "
        "Software Foundation",
    ),
    ("bsd-opening", BSD_OPENING),
    ("bsd-2-clause", BSD_OPENING + BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_OPENING + BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("cc-by-nc", "Licensed under <<optional>>a<<end>> <<optional>>Creative Commons<<end>> CC BY-NC <<any 2>>"),
    ("cc-by", "Licensed under <<optional>>a<<end>> Creative Commons Attribution <<any 2>> License"),
    ("isc-opening", ISC_OPENING),
    (
        "isc",
        ISC_OPENING + '. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
        "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 12>> BE LIABLE "
        "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
        "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE",
    ),
]
MARKUP = re.compile(r"<<(optional|end|any \d+)>>")
#: Everything that is neither a letter, a digit nor outside ASCII becomes a space.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_words(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(ASCII_LOWER).translate(WORD_BYTES).split()


class Automaton:
    """A template as bit sets: bit i stands for having read i words of its longest form.

    ``reads[w]`` has the states that word w may leave, ``free`` those that
    any word may leave, and ``skips`` pairs each state with a later one that
    can be reached without reading.
    """

    def __init__(self, template: str):
        self.reads: dict[bytes, int] = {}
        self.free = 0
        self.skips: list[tuple[int, int]] = []
        self.start: list[bytes] = []
        size, opened, fixed = 0, 0, True
        for part in re.split(r"(<<.*?>>)", template):
            if mark := MARKUP.fullmatch(part):
                fixed = False
                if mark[1] == "optional":
                    opened = size
                elif mark[1] == "end":
                    self.skips.append((opened, size))
                else:
                    for _ in range(int(mark[1].split()[1])):
                        self.free |= 1 << size
                        self.skips.append((size, size + 1))
                        size += 1
                continue
            for word in license_words(part.encode()):
                self.reads[word] = self.reads.get(word, 0) | 1 << size
                size += 1
                if fixed:
                    self.start.append(word)
        if not self.start:
            raise ValueError("a template must begin with a mandatory word")
        self.skips.sort()
        self.end = 1 << size

    def match(self, words: list[bytes], at: int) -> int:
        """Words accepted from position ``at`` on, the longest way; 0 if none."""
        states, longest = 1, 0
        for k in range(at, len(words)):
            states = (states & (self.free | self.reads.get(words[k], 0))) << 1
            for a, b in self.skips:
                if states >> a & 1:
                    states |= 1 << b
            if not states:
                break
            if states & self.end:
                longest = k + 1 - at
        return longest


@cache
def compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, bytes, Automaton]]:
    machines = [(label, Automaton(text)) for label, text in templates]
    return [(label, b" " + b" ".join(m.start) + b" ", m) for label, m in machines]


def places(line: bytes, phrase: bytes) -> list[int]:
    """Word positions where the phrase stands in the text's words, joined and enclosed by spaces."""
    found, at, counted, words = [], line.find(phrase), 0, 0
    while at >= 0:
        words += line.count(b" ", counted, at)
        counted = at
        found.append(words)
        at = line.find(phrase, at + 1)
    return found


def scan_text(data: bytes | None, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]) -> tuple:
    words = license_words(data)
    line = b" " + b" ".join(words) + b" "
    base, labels, covered = [], set(), []
    for phrase, label in phrases.items():
        if at := places(line, b" %s " % phrase.encode()):
            base += at
            labels.add(label)
            covered += [(a, a + len(phrase.split())) for a in at]
    base_labels = ",".join(sorted(labels))
    for label, start, machine in compiled(templates):
        for at in places(line, start):
            if n := machine.match(words, at):
                labels.add(label)
                covered.append((at, at + n))
    reached = inside = 0
    for a, b in sorted(covered):
        inside += max(0, b - max(a, reached))
        reached = max(reached, b)
    edges = (min(base), max(base)) if base else (None, None)
    return len(words), len(base), *edges, base_labels, ",".join(sorted(labels)), inside / max(1, len(words))


def license_scan(
    text: str = "text", phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES
) -> Column:
    """A struct per text: phrase places, labels, and the share of its words that are license wording."""
    frozen = tuple(templates)

    def run(texts: pa.Array) -> pa.Array:
        rows = [scan_text(t, phrases, frozen) for t in texts.to_pylist()]
        columns = list(zip(*rows)) if rows else [[]] * 7
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = [c.split()[0] for c in SCAN.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return F.arrow_udf(run, SCAN).asNondeterministic()(text_bytes(text))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return read(spark, folder, "documents").select("doc_id", license_scan().alias("found")).select("doc_id", "found.*")
