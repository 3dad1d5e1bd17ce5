"""Which licences a text names or contains.

Passages that share wording with a full licence text or a standard file header
are compared with it as a whole by the cosine of sparse TF-IDF vectors, and the
best of overlapping matches counts.  Other lines that speak of a licence are compared
with the sentences that usually name one.  SPDX identifiers are taken as written.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files

#: GNU licences: name, version, and name in full.
GNU = (
    ("GPL-2.0", "2", "General"),
    ("GPL-3.0", "3", "General"),
    ("LGPL-2.0", "2", "Library General"),
    ("LGPL-2.1", "2.1", "Lesser General"),
    ("LGPL-3.0", "3", "Lesser General"),
    ("AGPL-3.0", "3", "Affero General"),
)
#: Notices that stand at the top of source files.
HEADERS = (
    *(
        (
            name,
            "is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{kind} Public License as published by the Free Software Foundation; either version {version} of the License, "
            "or (at your option) any later version",
        )
        for name, version, kind in GNU
    ),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Sentences by which texts usually name a licence.
SENTENCES = (
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}") for name, version, kind in GNU),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("ISC", "Released under the ISC License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Lines are compared with sentences if they have one of these words.
NOTICE = r"(?i)\b(?:licen[cs]e[ds]?|permission|redistribution|creative commons|public domain)\b"
#: Least cosine of a line with a sentence, and of a passage with a licence text or header.
LEAST_COSINE, LEAST_PASSAGE_COSINE = 0.6, 0.8
#: Words in a row that a passage shares with a template, and words at most between two such places.
SHARED_WORDS, GAP = 5, 30
#: Words that tell licences of alike wording apart: a notice has those of its template, and no other of the second kind.
NAMES = {"apache", "bsd", "cc", "cc0", "isc", "mit", "mozilla"}
KINDS = {"affero", "lesser", "library", "by-nc", "by-sa", "by-nd", "by-nc-sa", "by-nc-nd"}
#: Only licences with a clause on the use of names have this word, which tells BSD-3-Clause from BSD-2-Clause.
CLAUSE = "endorse"

_NOTICE = re.compile(NOTICE)
_WORD = re.compile(r"[^\W_]+(?:[.-]+[^\W_]+)*")
_ID = r"\(*\s*[A-Za-z0-9][\w.+-]*\s*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:\s*({_ID}(?:\s*\b(?:AND|OR|WITH)\b\s*{_ID})*)", re.IGNORECASE)


def words_of(text: str) -> list[str]:
    """Lower-case words; versions like 2.0 and v2 are written 2."""
    return [re.sub(r"^v?(\d+)(?:\.0)?$", r"\1", word) for word in _WORD.findall(text.lower())]


def licence_texts() -> list[tuple[str, str]]:
    """Full licence texts by name, those included that differ from a stored one by little more than names."""
    folder = files("roadpulse.llm") / "licence_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    affero = re.sub(r"(?i)\bGNU(\s+)General", r"GNU\1Affero General", texts["GPL-3.0"])
    texts["AGPL-3.0"] = affero
    texts["CC-BY-4.0"] = re.sub("(?i)-?ShareAlike", "", texts["CC-BY-SA-4.0"])
    texts["CC-BY-NC-4.0"] = re.sub("(?i)ShareAlike", "NonCommercial", texts["CC-BY-SA-4.0"])
    return sorted(texts.items())


def spdx_names(expression: str) -> set[str]:
    """Licences of an SPDX expression, without exceptions and without ``-only`` and ``-or-later``."""
    plain = re.sub(r"(?i)\bWITH\b\s*[\w.+-]+", " ", expression)
    names = {name for name in re.findall(r"[\w.+-]+", plain) if name.upper() not in ("AND", "OR", "NONE", "NOASSERTION")}
    return {re.sub(r"(?:-only|-or-later|\+)$", "", name) for name in names}


class LicenceNotices:
    """Finds the licences of texts; ``of`` remembers nothing between texts but lines."""

    def __init__(self) -> None:
        full = [(name, words_of(text)) for name, text in licence_texts()]
        headers = [(name, words_of(text)) for name, text in HEADERS]
        sentences = [(name, words_of(text)) for name, text in SENTENCES]
        every = full + headers + sentences
        seen = Counter(word for _, words in every for word in set(words))
        self.size, self.seen = len(every), seen
        self.passages = [(name, self.vector(words), set()) for name, words in full]
        self.passages += [(name, self.vector(words), self.telling(words)) for name, words in headers]
        self.sentences = [(name, self.vector(words), self.telling(words)) for name, words in sentences]
        self.shared: dict[tuple[str, ...], set[int]] = {}
        for number, (_, words) in enumerate(full + headers):
            for run in zip(*(words[k:] for k in range(SHARED_WORDS)), strict=False):
                self.shared.setdefault(run, set()).add(number)
        self.lines: dict[str, str | None] = {}

    def vector(self, words: list[str]) -> dict[str, float]:
        """TF-IDF weights, scaled to unit length."""
        weights = {word: n * (math.log((1 + self.size) / (1 + self.seen[word])) + 1) for word, n in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {word: w / length for word, w in weights.items()}

    @staticmethod
    def telling(words: list[str]) -> set[str]:
        return {word for word in words if word in NAMES or word in KINDS or word[0].isdigit()}

    def cosine(self, own: dict[str, float], template: tuple[str, dict[str, float], set[str]]) -> float:
        """Cosine with a template; 0 if a word is missing or present that makes it another licence."""
        _, weights, telling = template
        if (CLAUSE in own) != (CLAUSE in weights):
            return 0.0
        if telling and not (telling <= own.keys() and KINDS & own.keys() <= telling):
            return 0.0
        return sum(w * weights.get(word, 0.0) for word, w in own.items())

    def whole_passages(self, words: list[str]) -> list[tuple[int, int, str]]:
        """Start, end and licence of the passages that are licence texts or headers."""
        runs: dict[int, list[list[int]]] = {}
        for at, run in enumerate(zip(*(words[k:] for k in range(SHARED_WORDS)), strict=False)):
            for number in self.shared.get(run, ()):
                own = runs.setdefault(number, [])
                if own and at - own[-1][1] <= GAP:
                    own[-1][1] = at + SHARED_WORDS
                else:
                    own.append([at, at + SHARED_WORDS])
        vectors: dict[tuple[int, int], dict[str, float]] = {}
        matches = []
        for number, places in runs.items():
            for start, end in places:
                if (start, end) not in vectors:
                    vectors[start, end] = self.vector(words[start:end])
                cosine = self.cosine(vectors[start, end], self.passages[number])
                if cosine >= LEAST_PASSAGE_COSINE:
                    matches.append((cosine * (end - start), start, end, self.passages[number][0]))
        best: list[tuple[int, int, str]] = []
        for _, start, end, name in sorted(matches, reverse=True):
            # Neighbours may share a few words of their disclaimers.
            if all(2 * (min(end, e) - max(start, s)) < min(end - start, e - s) for s, e, _ in best):
                best.append((start, end, name))
        return best

    def sentence(self, line: str) -> str | None:
        """The licence that a line names."""
        if line not in self.lines:
            if len(self.lines) > 100_000:
                self.lines.clear()
            own = self.vector(words_of(line))
            cosine, at = max((self.cosine(own, template), -at) for at, template in enumerate(self.sentences))
            self.lines[line] = self.sentences[-at][0] if cosine >= LEAST_COSINE else None
        return self.lines[line]

    def of(self, text: str) -> list[str]:
        """Names of all licences found in a text, sorted."""
        found: set[str] = set()
        lines, starts, words = [], [], []
        for line in re.split(r"[\r\n]+", text):
            identifiers = _SPDX.search(line)
            if identifiers:
                found |= spdx_names(identifiers[1])
                continue
            lines.append(line)
            starts.append(len(words))
            words += words_of(line)
        starts.append(len(words))
        passages = self.whole_passages(words)
        found |= {name for _, _, name in passages}
        for at, line in enumerate(lines):
            if _NOTICE.search(line) and all(starts[at + 1] <= s or starts[at] >= e for s, e, _ in passages):
                # A sentence may run on to the next line.
                name = self.sentence(line) or self.sentence(" ".join(lines[at : at + 2]))
                found |= {name} if name else set()
        return sorted(found)
