"""Short license notices in texts, also when they are slightly misspelt.

A notice may differ from its known wording by a few characters.  A wording with
at most k edits is cut into k + 1 pieces: any place that matches it holds at
least one piece unchanged.  One automaton finds all pieces of all notices, and
only around them does the regex library look for the whole notice with a
bounded number of errors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.benchmark_overlap import WORD_BYTES, words_of
from sluice.llm.shared import id_and_text

#: Names of licenses and their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: More names, and sentences that open license texts, with their labels.
LICENSE_WORDINGS = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "mit licence": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
}

#: One edit is allowed for so many characters of a notice, so very short names must be exact.
CHARS_PER_EDIT = 12

PLACE = "struct<notice:string,label:string,edits:int,first_word:int,n_words:int,start:int,end:int>"
PLACE_TYPE = pa.list_(pa.struct([(name, pa.string()) for name in ("notice", "label")] + [
    (name, pa.int32()) for name in ("edits", "first_word", "n_words", "start", "end")]))


@dataclass(frozen=True)
class Notice:
    """A wording, how many edits it may have, and where its pieces start."""

    wording: str
    label: str
    edits: int

    def pieces(self) -> list[tuple[int, str]]:
        bounds = [len(self.wording) * n // (self.edits + 1) for n in range(self.edits + 2)]
        return [(start, self.wording[start:end]) for start, end in zip(bounds, bounds[1:])]


@lru_cache(maxsize=None)
def seeds(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """All pieces of all notices; built once in each Python process."""
    found: dict[str, list[tuple[Notice, int]]] = {}
    for notice in notices:
        for start, piece in notice.pieces():
            found.setdefault(piece, []).append((notice, start + len(piece) - 1))
    machine = ahocorasick.Automaton()
    for piece, origins in found.items():
        machine.add_word(piece, origins)
    machine.make_automaton()
    return machine


@lru_cache(maxsize=10_000)
def closest(notice: Notice, passage: str) -> tuple[int, int, int] | None:
    """Start, end and edits of the whole words in ``passage`` that are closest to the notice, if close enough."""
    wording = f"(?b)(?<= )(?:{regex.escape(notice.wording, literal_spaces=True)}){{e<={notice.edits}}}(?= )"
    match = regex.search(wording, passage)
    return match and (*match.span(), sum(match.fuzzy_counts))


def find_notices(words: str, notices: tuple[Notice, ...]) -> list[tuple[int, int, int, Notice]]:
    """Start, end, edits and notice of every place in ``words``, which has one blank around each word.

    Where places of one notice overlap, the closest counts; exact ones always do.
    """
    starts = {(end - offset, notice) for end, origins in seeds(notices).iter(words) for notice, offset in origins}
    found: dict[Notice, list[tuple[int, int, int]]] = {}
    for start, notice in sorted(starts, key=lambda candidate: candidate[0]):
        first = max(0, start - notice.edits - 1)
        match = closest(notice, words[first:start + len(notice.wording) + notice.edits + 1])
        if match is None:
            continue
        place = (first + match[0], first + match[1], match[2])
        places = found.setdefault(notice, [])
        if place in places[-2:]:
            continue
        if places and place[0] < places[-1][1] and (place[2] or places[-1][2]):
            if place[2] >= places[-1][2]:
                continue
            places.pop()
        places.append(place)
    return sorted(((*place, notice) for notice, places in found.items() for place in places),
                  key=lambda place: (place[0], place[1], place[3].wording))


def scan(text: bytes, notices: tuple[Notice, ...]) -> tuple[int, list[dict]]:
    """The number of words of a text, and the notices in it with their places in words and characters."""
    words = words_of(text)
    padded = f" {b' '.join(words).decode('latin-1')} "
    found = find_notices(padded, notices) if words else []
    if not found:
        return len(words), []
    blanks = np.flatnonzero(np.frombuffer(padded.encode("latin-1"), np.uint8) == 0x20)
    in_word = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 0x20
    edges = np.diff(np.concatenate([[0], in_word, [0]]).astype(np.int8))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    starts, ends = characters[np.flatnonzero(edges == 1)], characters[np.flatnonzero(edges == -1)]
    first = np.searchsorted(blanks, [start for start, *_ in found]) - 1
    past = np.searchsorted(blanks, [end for _, end, *_ in found])
    return len(words), [
        {"notice": notice.wording, "label": notice.label, "edits": edits, "first_word": int(a), "n_words": int(b - a),
         "start": int(starts[a]), "end": int(ends[b - 1])}
        for (_, _, edits, notice), a, b in zip(found, first, past)]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    wordings: dict[str, str] = LICENSE_NAMES | LICENSE_WORDINGS,
                    chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Return for every row ``id``, ``n_words`` and ``notices``, the places of license notices in order.

    Texts are compared as words in which A-Z are lower-cased; digits, letters
    and all characters beyond ASCII belong to words.  ``wordings`` gives the
    words of each notice, in that form, and its label.  A place has the number
    of ``edits``, its first word and number of words, and its start and end in
    characters of the original text.  A null or empty text has no words.
    """
    notices = tuple(Notice(wording, label, len(wording) // chars_per_edit)
                    for wording, label in wordings.items())
    texts = id_and_text(docs, id_col, text_col)

    def run(batches):
        for batch in batches:
            counts, places = zip(*(scan(text.as_py(), notices) for text in batch.column("text").cast(pa.binary())))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(places, PLACE_TYPE)],
                                             ["id", "n_words", "notices"])

    return texts.mapInArrow(
        run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, notices array<{PLACE}>")
