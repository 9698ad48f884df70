"""License statements found by templates with optional and replaceable regions.

A template is plain wording in which ``[words]`` may be left out and ``{}`` stands for one or
more words of any kind, up to the wording that follows. Everything else must occur exactly,
word after word. Each template, a plain license name too, compiles into an automaton over
word hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revscope.llm.storage import slices
from revscope.llm.wordhash import PUNCTUATION, word_hashes

#: License names, and the labels that their places give.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_WARRANTY = ("express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a"
             " particular purpose are disclaimed")
_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that the following"
        " conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the"
        " following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and"
        " the following disclaimer in the documentation and or other materials provided with the distribution {clause} this software is"
        f" provided by {{}} as is and any {_WARRANTY} in no event shall {{}} be liable for any direct indirect incidental special"
        " exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data"
        " or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort"
        " including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of"
        " such damage")
#: Complete statements: label and template.
STATEMENTS = [
    ("apache-2.0", "apache license version 2 0"),
    ("bsd-2-clause", _BSD.replace("{clause} ", "")),
    ("bsd-3-clause", _BSD.replace("{clause}", "[3] neither the name of {} nor the names of its contributors may be used to endorse or promote"
                                  " products derived from this software without specific prior written permission")),
    ("cc-by", "cc by [nc] [nd] [sa] [1] [2] [3] [4] 0"),
    ("cc-by", "cc by [nc] [nd] [sa] 2 5"),
    ("cc-by", "creative commons attribution [noncommercial] [non commercial] [noderivatives] [noderivs] [no derivatives] [sharealike] [share alike]"
              " [1] [2] [3] [4] [0] [5] [international] [unported] [generic] [public] license"),
    ("gpl-versioned", "gnu [lesser] [affero] general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-versioned", "gnu [lesser] [affero] general public license [as published by the free software foundation] [either] version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"
            " the above copyright notice and this permission notice appear in all copies the software is provided as is and {} disclaims all"
            " warranties with regard to this software including all implied warranties of merchantability and fitness in no event shall {}"
            " be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data"
            " or profits whether in an action of contract negligence or other tortious action arising out of or in connection with the use"
            " or performance of this software"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
                 " the software to deal in the software without restriction including without limitation the rights to use copy modify merge"
                 " publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to"
                 " do so subject to the following conditions the above copyright notice and this permission notice [including the next paragraph]"
                 " shall be included in all copies or substantial portions of the software the software is provided as is without warranty of"
                 " any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose"
                 " and noninfringement in no event shall {} be liable for any claim damages or other liability whether in an action of contract"
                 " tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"),
    ("mpl-2.0", "mozilla public license [v] [version] 2 0"),
    ("reserved", "all rights reserved"),
]
SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
          " labels string, score double")


def _hashes(text: str) -> list[int]:
    return word_hashes(pa.array([text]), PUNCTUATION)[0].tolist()


class Automaton:
    """The wording of one template as states 0 to ``end``, each waiting for a word.

    ``words`` has each state's word hash, or None in a region of any words, which a text may
    stay in. ``skips`` leads over a region that may be left out.
    """

    def __init__(self, template: str):
        self.words: list[int | None] = []
        self.skips: dict[int, int] = {}
        for part in re.findall(r"\[[^]]*\]|\{\}|[^\s\[\]{}]+", template):
            known = [None] if part == "{}" else _hashes(part)
            if part[0] == "[":
                self.skips[len(self.words)] = len(self.words) + len(known)
            self.words += known
        self.end = len(self.words)
        self.start = self._reach({0})
        self.regions = {k for k, word in enumerate(self.words) if word is None}
        # states that only wait for the end of a region, and the words that change anything there
        self.waiting = self.regions | self._reach({k + 1 for k in self.regions})
        self.events = np.array(sorted({self.words[k] for k in self.waiting | self.start if k < self.end} - {None}), np.uint64)

    def _reach(self, states: set[int]) -> set[int]:
        found, new = set(), list(states)
        while new:
            state = new.pop()
            if state not in found:
                found.add(state)
                if state in self.skips:
                    new.append(self.skips[state])
        return found

    def read(self, states: set[int], word: int) -> set[int]:
        """The states after one more word."""
        stays = states & self.regions
        return self._reach(stays | {s + 1 for s in states if s in stays or s < self.end and self.words[s] == word})

    def begins(self, words: list[int]) -> bool:
        """True if the words begin with a text of the template."""
        states = self.start
        for word in words:
            if self.end in states or not states:
                break
            states = self.read(states, word)
        return self.end in states

    def within(self, words: np.ndarray) -> bool:
        """True if a text of the template stands anywhere in the words.

        All its possible beginnings are followed at once, in one pass. Words that neither
        begin the template nor end a region are passed over.
        """
        events, at, states = np.flatnonzero(np.isin(words, self.events)), 0, set()
        while at < len(words):
            if states <= self.waiting:
                after = np.searchsorted(events, at)
                if after == len(events):
                    return False
                if events[after] > at:  # the words passed over fill the regions
                    stays = states & self.regions
                    states = self._reach(stays | {s + 1 for s in stays})
                    at = int(events[after])
            states = self.read(states | self.start, int(words[at]))
            if self.end in states:
                return True
            at += 1
        return False


def find_licenses(docs: DataFrame) -> DataFrame:
    """Find license names and complete license statements in every whole text.

    Reads ``doc_id`` and ``text``; words are runs of ASCII letters, digits and
    non-ASCII characters, A-Z lower-cased. Returns per row: ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``, the number and the outermost starts of the places
    where a license name stands (null without one); ``base_labels`` of those names;
    ``labels``, which adds the statements'; and ``score``: 1 with a complete statement,
    0.5 with a name alone, else 0. Null and empty texts have no words and no labels, and
    repeated rows one result each.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [(Automaton(t), label) for t, label in NAMES.items()]
        statements = [(Automaton(t), label) for label, t in STATEMENTS]
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"], PUNCTUATION)
            size = len(batch)
            base: list[set[str]] = [set() for _ in range(size)]
            more: list[set[str]] = [set() for _ in range(size)]
            places: list[list[int]] = [[] for _ in range(size)]
            for name, label in names:
                starts = np.flatnonzero(words == np.uint64(name.words[0]))
                rows = np.searchsorted(bounds, starts, "right") - 1
                for at, row in zip(starts.tolist(), rows.tolist(), strict=True):
                    if name.begins(words[at : min(at + name.end, bounds[row + 1])].tolist()):
                        base[row].add(label)
                        places[row].append(at - int(bounds[row]))
            for statement, label in statements:
                starts = np.flatnonzero(words == np.uint64(statement.words[0]))
                rows, first = np.unique(np.searchsorted(bounds, starts, "right") - 1, return_index=True)
                for row, at in zip(rows.tolist(), starts[first].tolist(), strict=True):
                    if label not in more[row] and statement.within(words[at : bounds[row + 1]]):
                        more[row].add(label)
            join = [",".join(sorted(x)) for x in base]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                pa.array(join, pa.string()), pa.array([",".join(sorted(b | m)) for b, m in zip(base, more, strict=True)], pa.string()),
                pa.array([1.0 if m else 0.5 if b else 0.0 for b, m in zip(base, more, strict=True)], pa.float64()),
            ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
