"""Licence scans: known sentences first, then rules on their order.

Sentences are normalised and looked up among the sentences of known licence
texts and notices.  The identifiers found in a document form a sequence, in
which each licence's rule asks for its sentences in their order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Names by which notices call a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT licence", "MIT"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License",
                     "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License",
                     "Creative Commons Attribution-NoDerivatives 4.0 International Public License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero v1.0 Universal"),
    "Unlicense": ("Unlicense",),
}
#: How notices refer to a licence by name.
NOTICES = ("Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Distributed under the {}",
           "Available under the {}", "This work is licensed under {}", "This work is licensed under the {}", "This work is licensed under a {}",
           "This project is licensed under the {}", "This software is released under the {}", "This software is licensed under the {}",
           "This file is licensed under the {}", "SPDX-License-Identifier: {}", "License: {}",
           'By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this {} ("Public License")')
#: Sentences of licence texts, by identifier; {} stands for a name of up to ``MAX_NAME`` words.
SENTENCES = {
    "apache-may-not-use": "you may not use this file except in compliance with the License",
    "apache-obtain-copy": "You may obtain a copy of the License at",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
                    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
                 "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                  "in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software "
                   "without specific prior written permission",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "cc0-waived": "To the extent possible under law, {} has waived all copyright and related or neighboring rights to {}",
    "cc0-dedicated": "To the extent possible under law, {} have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-purpose": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator "
                   'and subsequent owner(s) (each and all, an "owner") of an original work of authorship and/or a database (each, a "Work")',
}
#: Other wordings of these sentences.
WORDINGS = {
    "isc-grant": (SENTENCES["isc-grant"].replace("and/or", "and"),),
    "bsd-endorse": (SENTENCES["bsd-endorse"].replace("the names of its", "the names of"), SENTENCES["bsd-endorse"].replace("the name of", "the names of"),
                    "The name of {} may not be used to endorse or promote products derived from this software without specific prior written permission"),
}
#: The licences and versions that the headers of the GNU licences name, by identifier.
GNU = {"gpl2-free": ("GNU General Public License", 2), "gpl3-free": ("GNU General Public License", 3),
       "lgpl3-free": ("GNU Lesser General Public License", 3), "agpl3-free": ("GNU Affero General Public License", 3)}
GNU_HEADERS = tuple(f"{work}you can redistribute it and/or modify it under the terms of the {terms}"
                    for work in ("", "This program is free software: ", "This library is free software: ")
                    for terms in ("{0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version",
                                  "{0} as published by the Free Software Foundation, version {1} of the License", "{0} as published by the Free Software Foundation, version {1}",
                                  "{0} version {1} as published by the Free Software Foundation"))
MAX_NAME = 16
#: Sentences that a licence's text has in this order; the rules with most sentences are tried first.
RULES = (
    ("Apache-2.0", ("apache-may-not-use", "apache-as-is")), ("Apache-2.0", ("apache-may-not-use", "apache-obtain-copy")),
    ("MIT", ("mit-grant", "mit-notice")), ("MIT", ("mit-grant",)), ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")), ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0", ("gpl3-free",)), ("GPL-2.0", ("gpl2-free",)),
    ("LGPL-3.0", ("lgpl3-free",)), ("LGPL-3.0", ("lgpl3-title",)), ("AGPL-3.0", ("agpl3-free",)),
    ("CC0-1.0", ("cc0-waived",)), ("CC0-1.0", ("cc0-dedicated",)), ("CC0-1.0", ("cc0-purpose",)),
    ("MPL-2.0", ("mpl-form",)), ("Unlicense", ("unlicense-free",)),
)

_BREAK = re.compile(r"[.;:!?]+(?:\s|$)|\n")
_WORD = re.compile(r"[^\W_]+")


def normalise(sentence: str) -> str:
    return " ".join(_WORD.findall(sentence.lower()))


class SentenceRules:
    """Finds known sentences in texts, also across line breaks, and applies the rules to them."""

    def __init__(self) -> None:
        known = {identifier: (text, *WORDINGS.get(identifier, ())) for identifier, text in SENTENCES.items()}
        known |= {identifier: tuple(header.format(*names) for header in GNU_HEADERS) for identifier, names in GNU.items()}
        known |= {f"notice:{licence}": tuple(notice.format(name) for notice in NOTICES for name in names) for licence, names in NAMES.items()}
        self.known: dict[str, str] = {}
        #: What a known sentence begins with where punctuation or a line break may cut it.
        self.begun: set[str] = set()
        #: Sentences with names: what comes before the first name, the whole as a pattern, the most words, the identifier.
        self.named: list[tuple[str, re.Pattern[str], int, str]] = []
        for identifier, texts in known.items():
            for text in texts:
                parts = [normalise(part) for part in text.split("{}")]
                words = parts[0].split()
                self.begun.update(" ".join(words[:n]) for n in range(1, len(words)))
                if len(parts) == 1:
                    self.known[parts[0]] = identifier
                else:
                    self.begun.add(parts[0])
                    pattern = rf"(?: \w+){{1,{MAX_NAME}}}?".join(f" {part}" if part else "" for part in parts)
                    self.named.append((f"{parts[0]} ", re.compile(pattern[1:]), len(normalise(text).split()) + MAX_NAME * (len(parts) - 1), identifier))
        self.first = {sentence.split()[0] for sentence in (*self.known, *self.begun)}
        self.rules = sorted([*RULES, *((licence, (f"notice:{licence}",)) for licence in NAMES)], key=lambda rule: -len(rule[1]))

    def _identifier(self, words: str) -> str | None:
        """The known sentence that ``words`` are."""
        return self.known.get(words) or next((name for start, whole, _, name in self.named if words.startswith(start) and whole.fullmatch(words)), None)

    def _begins(self, words: str) -> bool:
        """Whether a known sentence can begin with ``words``."""
        return words in self.begun or any(words.startswith(start) and words.count(" ") < most for start, _, most, _ in self.named)

    def sentences(self, text: str) -> list[str]:
        """Identifiers of the known sentences in their order."""
        found: list[str] = []
        begun: list[str] = []
        for fragment in _BREAK.split(text):
            word = _WORD.search(fragment)
            if word is None or not begun and word[0].lower() not in self.first:
                continue
            own = normalise(fragment)
            wholes = [*(f"{start} {own}" for start in begun), own]
            identifier = next(filter(None, map(self._identifier, wholes)), None)
            if identifier:
                found.append(identifier)
            begun = [] if identifier else [whole for whole in wholes if self._begins(whole)]
        return found

    def licences(self, identifiers: list[str]) -> list[str]:
        """Licences whose rules hold; each sentence serves the first rule that needs it."""
        found, left = [], list(identifiers)
        for licence, wanted in self.rules:
            while True:
                places, at = [], 0
                for identifier in wanted:
                    if identifier not in left[at:]:
                        break
                    at = left.index(identifier, at) + 1
                    places.append(at - 1)
                if len(places) < len(wanted):
                    break
                found.append(licence)
                left = [x for i, x in enumerate(left) if i not in places]
        return sorted(set(found))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, ``sentences`` (identifiers in order) and ``licenses`` (sorted) of every row; both empty where none is known."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = SentenceRules()
        for batch in batches:
            found = [rules.sentences(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.string())),
                                              pa.array([rules.licences(x) if x else [] for x in found], pa.list_(pa.string()))], ["doc_id", "sentences", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, sentences array<string>, licenses array<string>")
