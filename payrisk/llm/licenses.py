"""Find licence wording by template-markup matching.

A template is written as its wording with marked regions: `[...]` is optional text and `{n}`
stands for up to n words that may be replaced, such as a holder's name. Each template is
compiled into a token automaton that accepts a stretch of a text only if all mandatory words
stand there, in order, with nothing but marked regions between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Plain phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The wording that the two- and three-clause BSD licences share, before and after the third clause.
_BSD_TERMS = """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met [1] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this
list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"""
_BSD_DISCLAIMER = """this software is provided by {8} as is and any express or implied warranties including but not limited to the
implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {8} be liable for
any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of
this software even if advised of the possibility of such damage"""


def _gnu(name: str, version: str, dated: str) -> list[str]:
    """The notices of a GNU licence in common use, and the title of its full text."""
    later = "[or at your option any later version]"
    terms = f"it and or modify it under the terms of the gnu {name} license"
    return [
        f"redistribute {terms} as published by the free software foundation [either] version {version} [of the license] {later}",
        f"redistribute {terms} version {version} [of the license] as published by the free software foundation {later}",
        f"gnu {name} license version {version} {dated}",
    ]


#: Templates by label: notices, titles of long licences, and the full wording of short ones.
TEMPLATES = {
    "agpl-3.0": _gnu("affero general public", "3", "19 november 2007"),
    "apache-2.0": ["licensed under the apache license version 2 0", "apache license version 2 0 january 2004"],
    "bsd-2-clause": [f"{_BSD_TERMS} {_BSD_DISCLAIMER}"],
    "bsd-3-clause": [
        f"""{_BSD_TERMS} [3] neither the name of {{8}} nor the names of {{8}} may be used to endorse or promote
        products derived from this software without specific prior written permission {_BSD_DISCLAIMER}"""
    ],
    "cc-by": ["licensed under [a] [the] creative commons attribution [{2}] [international] license", "creative commons attribution 4 0 international public license"],
    "cc-by-nc": [
        "licensed under [a] [creative commons] cc by nc [{2}]",
        "licensed under [a] [the] creative commons attribution noncommercial [{2}] [international] license",
        "creative commons attribution noncommercial 4 0 international public license",
    ],
    "cc-by-sa": [
        "licensed under [a] [creative commons] cc by sa [{2}]",
        "licensed under [a] [the] creative commons attribution sharealike [{2}] [international] license",
        "creative commons attribution sharealike 4 0 international public license",
    ],
    "gpl-2.0": [
        "licensed under the [terms of the] gnu general public license [as published by the free software foundation] version 2 [or any later version]",
        *_gnu("general public", "2", "june 1991"),
    ],
    "gpl-3.0": [
        "licensed under the [terms of the] gnu general public license [as published by the free software foundation] version 3 [or any later version]",
        *_gnu("general public", "3", "29 june 2007"),
    ],
    "lgpl-2.1": _gnu("lesser general public", "2 1", "february 1999"),
    "lgpl-3.0": _gnu("lesser general public", "3", "29 june 2007"),
    "mpl-2.0": [
        "subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at",
        "mozilla public license version 2 0 1 definitions",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all
        copies or substantial portions of the software the software is provided as is without warranty of any kind
        express or implied including but not limited to the warranties of merchantability fitness for a particular
        purpose and noninfringement in no event shall {8} be liable for any claim damages or other liability whether
        in an action of contract tort or otherwise arising from out of or in connection with the software or the use
        or other dealings in the software""",
    ],
    "isc": [
        """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies the software
        is provided as is and {8} disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall {8} be liable for any special direct indirect or
        consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an
        action of contract negligence or other tortious action arising out of or in connection with the use or
        performance of this software"""
    ],
}

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def to_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of ASCII letters and digits and of all non-ASCII signs."""
    return (text or "").encode().translate(_TO_WORDS).split()


class TokenAutomaton:
    """One compiled template. States are numbered; `steps[s]` maps a word to the next state."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.any: dict[int, int] = {}  # a replaceable word
        self.skips: dict[int, set[int]] = {}  # moves that read no word
        opened: list[int] = []
        lead: list[bytes] | None = []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.steps) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.skips.setdefault(opened.pop(), set()).add(here)
            elif part[0] == "{":
                for i in range(int(part[1:-1])):
                    self.any[here + i] = here + i + 1
                    self.skips.setdefault(here + i, set()).add(here + int(part[1:-1]))
                    self.steps.append({})
            else:
                self.steps[here][part.encode()] = here + 1
                self.steps.append({})
                if lead is not None:
                    lead.append(part.encode())
                    continue
            if lead:
                self.lead, lead = b" " + b" ".join(lead) + b" ", None
        if lead:
            self.lead = b" " + b" ".join(lead) + b" "
        if not hasattr(self, "lead"):
            raise ValueError("a template has to begin with mandatory words")

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest accepted stretch from `start`, or None."""
        states, end = self._reach({0}), None
        for at in range(start, len(words) + 1):
            if len(self.steps) - 1 in states:
                end = at
            if at == len(words) or not states:
                break
            states = self._reach({self.steps[s][words[at]] for s in states if words[at] in self.steps[s]} | {self.any[s] for s in states if s in self.any})
        return end


@lru_cache(maxsize=4)
def _compiled(phrases: tuple, templates: tuple) -> list[tuple[str, bool, bytes, TokenAutomaton]]:
    every = [(label, True, text) for text, label in phrases] + [(label, False, t) for label, texts in templates for t in texts]
    return [(label, plain, a.lead, a) for label, plain, text in every for a in [TokenAutomaton(text)]]


def find_wording(words: list[bytes], compiled: list[tuple[str, bool, bytes, TokenAutomaton]]) -> list[dict]:
    """All places of phrases and accepted templates in a list of words."""
    line, found = b" " + b" ".join(words) + b" ", []
    for label, plain, lead, automaton in compiled:
        at, seen, word = line.find(lead), 0, 0
        while at >= 0:
            word += line.count(b" ", seen, at)
            seen = at
            if (end := automaton.match(words, word)) is not None:
                found.append({"label": label, "phrase": plain, "start": word, "end": end})
            at = line.find(lead, at + 1)
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and templates in every whole text.

    Returns one row per input row: the key, `n_words`, `covered` (words inside any match) and
    `matches`: label, whether it is a plain phrase, first word and the word after the last, for
    every place. Null and empty texts have no words; repeated rows are each scanned; other
    columns are not read; an empty table gives no rows.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    wanted = tuple(phrases.items()), tuple((label, tuple(texts)) for label, texts in templates.items())
    match = pa.struct({"label": pa.string(), "phrase": pa.bool_(), "start": pa.int64(), "end": pa.int64()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = _compiled(*wanted)
        for batch in batches:
            sizes, covered, found = [], [], []
            for value in batch.column("text"):
                words = to_words(value.as_py())
                places = find_wording(words, compiled)
                inside = np.zeros(len(words) if places else 0, bool)
                for m in places:
                    inside[m["start"] : m["end"]] = True
                sizes.append(len(words))
                covered.append(int(inside.sum()))
                found.append(places)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), pa.array(covered, pa.int64()), pa.array(found, pa.list_(match))], names=[key, "n_words", "covered", "matches"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_words long, covered long, matches array<struct<label:string,phrase:boolean,start:long,end:long>>")
