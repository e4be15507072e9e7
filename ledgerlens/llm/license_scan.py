"""Finding license notices in documents.

Templates and documents are read as sequences of words. Winnowing keeps the three-word
sequence with the smallest hash of each short window, so a copied passage of four words
or more has a fingerprint in common with its template. An inverted index of the templates'
fingerprints picks candidates and where they start. A banded alignment then tells which
words of the template the document really has, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.common import corpus_table

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so")
_APACHE = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
           "compliance with the License. You may obtain a copy of the License at")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met")
_BSD_CLAUSES = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
                "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
                "this list of conditions and the following disclaimer in the documentation and/or other materials "
                "provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission. ")
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.")
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    """The one-line forms and headers of a GNU license."""
    name = f"GNU {kind}General Public License"
    header = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
              f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
              "any later version.")
    return (f"This work is licensed under the {name}, version {version}.", f"Licensed under the {name} v{version}.", header,
            f"{header} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
            f"even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more "
            "details.",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} "
            f"version {version} as published by the Free Software Foundation.")


#: Creative Commons conditions by their short form.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"),
        "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}

#: Notices by license: the one-line forms, the headers that projects paste and whole short
#: licenses, and what often stands alone of them.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT,
        _MIT + ", subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT "
        "WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS "
        "FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
        "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        _APACHE,
        _APACHE + " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
        "ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."),
    **{name: _gnu(*form) for name, form in _GNU.items()},
    # The start that all BSD licenses share does not tell which one it is.
    "BSD": ("Released under the BSD License.", _BSD),
    "BSD-2-Clause": ("Released under the 2-Clause BSD License.", _BSD + _BSD_CLAUSES + _BSD_WARRANTY),
    "BSD-3-Clause": ("Released under the 3-Clause BSD License.", _BSD + _BSD_CLAUSES + _BSD_NAMES + _BSD_WARRANTY),
    "ISC": (
        "Released under the ISC License.",
        _ISC,
        _ISC + " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
        "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
        "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "MPL-2.0": (_MPL, _MPL + " If a copy of the MPL was not distributed with this file, You can obtain one at "
                "https://mozilla.org/MPL/2.0/."),
    **{f"CC-{short}-{version}": (
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {conditions} {version} {scope} License.")
       for short, conditions in _COMMONS.items() for version, scope in _COMMONS_VERSIONS.items()},
    "Proprietary": (
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without permission.",),
}
#: Phrases that tell a license from its relatives. A notice must have those of its template
#: word for word.
DISTINCTIVE: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    **{name: (f"GNU {kind}General Public License", f"version {version}", f"version {version} of", f"v{version}")
       for name, (kind, version) in _GNU.items()},
    "BSD": ("the BSD License",),
    "BSD-2-Clause": ("2-Clause BSD",),
    "BSD-3-Clause": ("3-Clause BSD", "endorse or promote products"),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
    **{f"CC-{short}-{version}": (f"CC {short} {version}", f"Commons {conditions} {version}")
       for short, conditions in _COMMONS.items() for version in _COMMONS_VERSIONS},
    "Proprietary": ("All rights reserved",),
}
GRAM = 3
WINDOW = 2
#: Words that an alignment may shift by, and the share of a template that must be there.
BAND = 8
LEAST_COVERAGE = 0.8
_WORD = re.compile("[A-Za-z0-9]+")


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest hash of each window (the last one of equals)."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(hashes[::-1].argmin())]) if len(hashes) else np.array([], int)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(1))


def align(template: list[int], words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The largest number of template words that ``words`` has in the same order within
    ``band`` of the diagonal ``shift``, and the first and last of those words' positions."""
    # best[offset]: matches, minus the first position (ties: the shorter span), last position.
    best = {}
    for i, word in enumerate(template):
        row = {}
        for d in range(-band, band + 1):
            at = i + shift + d
            options = [best[d]] if d in best else []  # the diagonal before, without a match
            if d + 1 in best:
                options.append(best[d + 1])  # a template word that the document lacks
            if d - 1 in row:
                options.append(row[d - 1])  # an extra word in the document
            value = max(options, default=(0, 0, 0))
            if 0 <= at < len(words) and words[at] == word:
                before = best.get(d, (0, 0, 0))
                value = max(value, (before[0] + 1, before[1] if before[0] else -at, at))
            row[d] = value
        best = row
    matched, first, last = max(best.values(), default=(0, 0, 0))
    return matched, -first, last


def contains(words: list[int], phrase: list[int]) -> bool:
    """Whether the words of ``phrase`` stand side by side in ``words``."""
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class Scanner:
    """An inverted index of template fingerprints, and the search in one text."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]]):
        self.names, self.words, self.phrases, self.vocabulary = [], [], [], {}
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for name, texts in templates.items():
            for text in texts:
                self.names.append(name)
                self.words.append([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in _WORD.findall(text.lower())])
                phrases = [[self.vocabulary.get(w, -1) for w in _WORD.findall(p.lower())] for p in DISTINCTIVE.get(name, ())]
                self.phrases.append([p for p in phrases if contains(self.words[-1], p)])
        for t, words in enumerate(self.words):
            hashes = self.grams(np.array(words))
            for at in winnow(hashes):
                self.index[int(hashes[at])].append((t, int(at)))
        self.known = np.array(sorted(self.index), "int64")
        # Windows of a document may pass over the only sequence of a template this short.
        self.short = np.array([int(self.grams(np.array(w))[0]) for w in self.words if len(w) == GRAM], "int64")

    def grams(self, words: np.ndarray) -> np.ndarray:
        """Hashes of ``GRAM`` words in a row; those with an unknown word get the largest."""
        if len(words) < GRAM:
            return np.array([], "int64")
        parts = [words[i:len(words) - GRAM + 1 + i].astype("int64") for i in range(GRAM)]
        code = sum(p * 1_000_003 ** i for i, p in enumerate(parts))
        mixed = (code * 0x2545F4914F6CDD1D) >> 2 & (2 ** 61 - 1)
        return np.where(np.minimum.reduce(parts) < 0, 2 ** 62, mixed)

    def scan(self, text: str) -> list[tuple[str, float, int, int, int]]:
        """``(license, coverage, matched words, start, end)`` of each notice in the text;
        where notices overlap, the one with most matched words stays."""
        found = _WORD.findall(text)
        words = np.fromiter(map(self.vocabulary.get, " ".join(found).lower().split(), repeat(-1)), "int64", len(found))
        if (words >= 0).sum() < GRAM:
            return []
        hashes = self.grams(words)
        if hashes.min() == 2 ** 62:
            return []
        picked = winnow(hashes)
        picked = np.union1d(picked[np.isin(hashes[picked], self.known)], np.flatnonzero(np.isin(hashes, self.short)))
        tried, hits = set(), []
        for at in picked:
            for t, place in self.index[int(hashes[at])]:
                shift = int(at) - place
                if not any((t, shift + d) in tried for d in range(-BAND // 2, BAND // 2 + 1)):
                    tried.add((t, shift))
                    template = self.words[t]
                    # No alignment can match more words than the template's that are there.
                    near = words[max(0, shift - BAND):max(0, shift + len(template) + BAND)]
                    if np.isin(near, template).sum() < LEAST_COVERAGE * len(template):
                        continue
                    matched, first, last = align(template, words, shift)
                    coverage = matched / len(template)
                    if coverage >= LEAST_COVERAGE and all(contains(words[first:last + 1].tolist(), p) for p in self.phrases[t]):
                        hits.append((matched, coverage, -first, last, self.names[t]))
        kept: list[tuple] = []
        for hit in sorted(hits, reverse=True):
            if all(hit[3] < -k[2] or -hit[2] > k[3] for k in kept):
                kept.append(hit)
        if not kept:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        return sorted(((name, coverage, matched, spans[-first][0], spans[last][1])
                       for matched, coverage, first, last, name in kept), key=lambda h: h[3])


def scan_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per notice found: ``key``, ``license``, ``coverage`` of its template,
    ``matched_words`` and the ``start`` and ``end`` characters of the span.

    Null and empty texts have no notices; repeated rows report theirs each.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates)
        for batch in batches:
            rows = [(k, *hit) for k, t in zip(batch[key], batch[text]) if t for hit in scanner.scan(t)]
            yield pd.DataFrame(rows, columns=[key, "license", "coverage", "matched_words", "start", "end"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(
        scan, f"`{key}` {kind}, license string, coverage double, matched_words int, start long, end long")


def scan_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All license notices in the documents."""
    return scan_licenses(corpus_table(spark, source_dir, "documents"))
