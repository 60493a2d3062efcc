"""License notices found by matching template markup.

A template is the wording of a notice with markup: ``[[...]]`` encloses words that may be missing,
``<<...|...>>`` encloses wordings of which one must stand there, and ``{{n}}`` stands for up to n
words of any kind, such as names and years. ``{{!word}}`` at the end forbids a word right after the
notice. A template is compiled into an automaton over words, which accepts a text only where all
other words stand exactly as written. Short phrases without markup are counted besides.

Labels tell apart how much of a licence a text holds: ``mit-text`` is the whole licence from its
first terms to its last, ``mit`` a notice that places something under it, and ``mit-mention`` its
name alone, reported where neither of the others is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kibble.sources.tables import read_table

#: Phrases that count as a mention, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

MENTION = "-mention"
#: Names of licences with their versions, by label.
NAMES = {
    "apache-2.0": "<<apache license [[version]] <<2|v2>> [[0]]|apache 2 0>>",
    "mit": "mit <<license|licence|licensed>>",
    "isc": "isc <<license|licence|licensed>>",
    "bsd-2-clause": "<<bsd 2 clause|<<2|two>> clause bsd|simplified bsd|freebsd license>>",
    "bsd-3-clause": "<<bsd 3 clause|<<3|three>> clause bsd|<<new|modified|revised>> bsd>>",
    "mpl-1.1": "<<mozilla public license|mpl>> [[version]] [[v]] <<1|v1>> 1",
    "mpl-2.0": "<<mozilla public license|mpl>> [[version]] [[v]] <<2|v2>> 0",
    "cc0-1.0": "<<cc0 [[1 0]]|creative commons zero>>",
}
#: Notices that do not just name the licence after "under".
NOTICES = {
    "mpl-1.1": "subject to the mozilla public license version 1.1",
    "mpl-2.0": "subject to the terms of the mozilla public license [[version]] [[v]] 2.0",
    "copyright-notice": "copyright [[c]] {{12}} all rights reserved",
}
UNDER = "under [[<<a|an|the>>]] [[<<terms|terms and conditions|conditions>> of [[the]]]]"

for _short, _name, _versions in (
    ("gpl", "general public license", ("1", "2", "3")),
    ("lgpl", "<<lesser|library>> general public license", ("2", "2.1", "3")),
    ("agpl", "affero general public license", ("3",)),
):
    _any = f"<<gnu {_name} [[{_short}]]|[[gnu]] {_short}>>"
    for _version in _versions:
        _major, _, _minor = _version.partition(".")
        _rest = _minor or "[[0]]"
        _number = f"<<version {_major}|v{_major}|v {_major}>> {_rest}"
        NAMES[f"{_short}-{_major}.{_minor or 0}"] = (
            f"<<{_any} [[as published by the free software foundation [[inc]]]] [[either]] {_number}|{_number} of the {_any}"
            f"|gnu {_name} {_major} {_minor or 0}|[[gnu]] {_short} {_major} {_rest}|{_short}v{_major} {_rest}>>{' {{!1}}' if _version == '2' else ''}"
        )

for _kind in ("by", "by nc", "by nc nd", "by nc sa", "by nd", "by sa"):
    _long = _kind.replace("by", "attribution").replace("nc", "<<noncommercial|non commercial>>").replace("nd", "<<noderivatives|noderivs|no derivatives|no derivs>>").replace("sa", "<<sharealike|share alike>>")
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"cc-{_kind.replace(' ', '-')}-{_version}"] = f"<<[[creative commons]] cc {_kind}|creative commons {_long}>> [[license]] [[version]] [[v]] {_version}"

_AS_IS = (
    "this software is provided by {{20}} as is and any express or implied warranties including but not limited to the implied warranties of merchantability"
    " and fitness for a particular purpose are disclaimed in no event shall {{20}} be liable for any direct indirect incidental special exemplary or consequential damages"
    " including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability"
    " whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)
_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    " [[<<1|a>>]] redistributions of source code must retain the [[above]] copyright notice this list of conditions and the following disclaimer"
    " [[<<2|b>>]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
    " in the documentation and or other materials provided with the distribution"
)
_NO_ENDORSEMENT = (
    " [[<<3|c>>]] <<neither the <<name|names>> [[of]] {{20}} nor the names of <<its|their|any|the>> [[other]] contributors may|the <<name|names>> of {{20}} may not>>"
    " be used to endorse or promote products derived from this software without [[specific]] prior written permission "
)
#: Licences in full, by label.
TEXTS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files [[the software]]"
    " to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
    " and to permit persons to whom the software is furnished to do so subject to the following conditions"
    " the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the software"
    " the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"
    " in no event shall {{20}} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software"
    " or the use or other dealings in the software",
    "isc": "permission to use copy modify <<and|and or>> distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies"
    " the software is provided as is and {{20}} <<disclaims|disclaim>> all warranties with regard to this software including all implied warranties of merchantability and fitness"
    " in no event shall {{20}} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits"
    " whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software",
    "bsd-2-clause": f"{_BSD} {_AS_IS}",
    "bsd-3-clause": f"{_BSD} {_NO_ENDORSEMENT} {_AS_IS}",
    "bsd-4-clause": f"{_BSD} [[3]] all advertising materials mentioning features or use of this software must display the following acknowledgement"
    f" this product includes software developed by {{{{20}}}} {_NO_ENDORSEMENT.replace('<<3|c>>', '4')} {_AS_IS}",
} | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("kibble.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}

TEMPLATES = (
    {name + MENTION: wording for name, wording in NAMES.items()}
    | {name: f"<<{UNDER} {wording}{'|' + NOTICES[name] if name in NOTICES else ''}>>" for name, wording in NAMES.items()}
    | {name: wording for name, wording in NOTICES.items() if name not in NAMES}
    | {f"{name}-text": wording for name, wording in TEXTS.items()}
)

#: Bytes that belong to words as they are; A-Z become lower case and all others separate words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Typographic quotes, dashes and signs, which belong to words elsewhere but not in notices.
_MARKS = re.compile("[\u00a0\u00a9\u00ab\u00bb\u2010-\u201f\u2022]")


def words_of(text: str) -> list[bytes]:
    """Words of letters, digits and characters beyond ASCII, in lower case (A-Z only)."""
    return text.encode().translate(_WORDS).split()


@dataclass
class Automaton:
    """Steps of a template: a word to match, a number of free words, or None where only jumps lead on."""

    steps: list[bytes | int | None] = field(default_factory=list)
    jumps: dict[int, list[int]] = field(default_factory=dict)
    #: Words of which every match holds at least one, as long as possible, and words that may not follow a match.
    anchors: set[bytes] = field(default_factory=set)
    barred: set[bytes] = field(default_factory=set)

    @classmethod
    def compile(cls, template: str) -> Automaton:
        own = cls()
        groups: list[tuple[int, list[int]]] = []  # where each open group begins, and where its wordings end
        anchors: list[list[set[bytes]]] = [[set()]]  # of each wording in each open group

        def offer(words: set[bytes]) -> None:
            if words and min(map(len, words)) > min(map(len, anchors[-1][-1]), default=0):
                anchors[-1][-1] = words

        for part in re.findall(r"\[\[|\]\]|<<|>>|\||\{\{!?\w+\}\}|(?:(?!\[\[|\]\]|<<|>>|\||\{\{).)+", template, re.DOTALL):
            here = len(own.steps)
            if part in ("[[", "<<"):
                groups.append((here, []))
                anchors.append([set()])
                own.steps.append(None)
                own.jumps[here] = [here + 1]
            elif part == "|":
                groups[-1][1].append(here)
                anchors[-1].append(set())
                own.steps.append(None)
                own.jumps[groups[-1][0]].append(here + 1)
            elif part in ("]]", ">>"):
                start, ends = groups.pop()
                own.jumps |= {end: [here] for end in ends}
                inner = anchors.pop()
                if part == "]]":
                    own.jumps[start].append(here)
                elif all(inner):
                    offer(set().union(*inner))
            elif part.startswith("{{!"):
                own.barred.add(part[3:-2].encode())
            elif part.startswith("{{"):
                own.steps.append(int(part[2:-2]))
            else:
                own.steps.extend(words_of(part))
                offer({max(words_of(part), key=len, default=b"")} - {b""})
        own.anchors = anchors[0][0]
        return own

    def _reach(self, states: set[tuple[int, int]]) -> set[tuple[int, int]]:
        """Add the states that follow without a word: along jumps and out of free words."""
        waiting = list(states)
        while waiting:
            at, _ = waiting.pop()
            onward = list(self.jumps.get(at, ()))
            if at < len(self.steps) and isinstance(self.steps[at], int):
                onward.append(at + 1)
            for state in ((n, 0) for n in onward):
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording stands at ``start``."""
        states = self._reach({(0, 0)})
        for at in range(start, len(words) + 1):
            if any(step == len(self.steps) for step, _ in states) and (at == len(words) or words[at] not in self.barred):
                return True
            if at == len(words) or not states:
                return False
            after = set()
            for step, used in states:
                wanted = self.steps[step] if step < len(self.steps) else None
                if isinstance(wanted, int):
                    if used < wanted:
                        after.add((step, used + 1))
                elif wanted == words[at]:
                    after.add((step + 1, 0))
            states = self._reach(after)
        return False

    def openings(self) -> set[bytes]:
        """Words that a match can begin with."""
        return {self.steps[at] for at, _ in self._reach({(0, 0)}) if at < len(self.steps)} - {None}


class Scanner:
    """Phrases and compiled templates; ``scan`` reports what a text holds."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(words_of(p), label) for p, label in phrases.items()]
        self.automata = {label: Automaton.compile(t) for label, t in templates.items()}
        self.openings: dict[bytes, list[str]] = {}
        for label, automaton in self.automata.items():
            for word in automaton.openings():
                self.openings.setdefault(word, []).append(label)

    def scan(self, text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
        """Words, places of phrases, the first and last of those, labels of phrases, all labels, and a score.

        The score is 1 where a whole notice is accepted, 0.5 for phrases and mentions alone, and else 0.
        """
        words = words_of(text)
        held = set(words)
        places, base, labels = [], set(), set()
        for phrase, label in self.phrases:
            if held.issuperset(phrase):
                for at in _places(words, phrase[0]):
                    if words[at : at + len(phrase)] == phrase:
                        places.append(at)
                        base.add(label)
        plain = _MARKS.sub(" ", text)
        notice = words if plain == text else words_of(plain)
        held = held if notice is words else set(notice)
        for word in held & self.openings.keys():
            likely = {n for n in self.openings[word] if not held.isdisjoint(self.automata[n].anchors)} - labels
            for at in _places(notice, word) if likely else ():
                labels |= {n for n in likely - labels if self.automata[n].accepts(notice, at)}
        labels -= {n.removesuffix("-text") + MENTION for n in labels}
        first, last = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if any(not n.endswith(MENTION) for n in labels) else 0.5 if base or labels else 0.0


def _places(words: list[bytes], word: bytes) -> Iterator[int]:
    at = -1
    try:
        while True:
            at = words.index(word, at + 1)
            yield at
    except ValueError:
        return


def scan_licences(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``docs`` without its text, and what :meth:`Scanner.scan` finds in each; NULL is read as the empty text."""
    keep = [c for c in docs.columns if c != text_col]
    narrow = docs.select(*keep, text_col)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in narrow.schema.fields[:-1])
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for batch in batches:
            if batch.num_rows:
                found = zip(*[scanner.scan(t.as_py() or "") for t in batch.column(batch.num_columns - 1)])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(c, k) for c, k in zip(found, kinds)]], [*keep, *names])

    return narrow.mapInArrow(run, f"{schema}n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def licences_job(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licences(read_table(spark, base, "documents").select("doc_id", "text"))
