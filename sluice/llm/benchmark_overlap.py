"""Passages of test questions and answers inside training documents.

Every run of ten consecutive words of a benchmark item is a pattern; an item
with fewer words is one pattern.  One Aho-Corasick automaton holds all of them
and reads each normalised document once.  Hits are mapped back to offsets in
the original text.
"""

from __future__ import annotations

import uuid

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import id_and_text, named

WINDOW_WORDS = 10

#: Every Python process holds the automaton, which takes some 450 bytes for each byte of benchmark text: a
#: benchmark of 4 MB needs about 1.8 GB.  Larger ones are refused unless the caller raises this bound.
MAX_BENCHMARK_BYTES = 4_000_000

#: Words are runs of digits, letters a-z and all characters beyond ASCII; every other byte becomes a blank.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
                   for b in range(256))

_automata: dict[str, ahocorasick.Automaton] = {}


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def windows(items: list[tuple[str, bytes]], size: int = WINDOW_WORDS) -> dict[bytes, set[str]]:
    """Each window of ``size`` words, with the items it occurs in."""
    found: dict[bytes, set[str]] = {}
    for item, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(b" ".join(words[start:start + size]), set()).add(item)
    return found


def automaton(patterns: dict[bytes, set[str]]) -> ahocorasick.Automaton:
    """The patterns, blanks around them, as one automaton over bytes."""
    machine = ahocorasick.Automaton()
    for pattern, items in patterns.items():
        machine.add_word(f" {pattern.decode('latin-1')} ", (pattern.count(b" ") + 1, items))
    machine.make_automaton()
    return machine


def automaton_of(name: str, patterns: Broadcast) -> ahocorasick.Automaton:
    """The automaton of a broadcast set of patterns; built once in each Python process, which holds only the last one."""
    if name not in _automata:
        _automata.clear()
        _automata[name] = automaton(patterns.value)
    return _automata[name]


def scan(machine: ahocorasick.Automaton, text: bytes) -> tuple[int, list[dict], list[str]]:
    """The number of words, the runs of hit words and the items that a text contains."""
    words = words_of(text)
    if not words or not len(machine):
        return len(words), [], []
    padded = f" {b' '.join(words).decode('latin-1')} "
    matches = list(machine.iter(padded))
    if not matches:
        return len(words), [], []
    blanks = np.flatnonzero(np.frombuffer(padded.encode("latin-1"), np.uint8) == 0x20)
    last = np.searchsorted(blanks, [end for end, _ in matches])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [size for _, (size, _) in matches], 1)
    np.add.at(change, last, -1)
    edges = np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8))
    first_words, past_words = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)

    in_word = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 0x20
    word_edges = np.diff(np.concatenate([[0], in_word, [0]]).astype(np.int8))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    starts = characters[np.flatnonzero(word_edges == 1)]
    ends = characters[np.flatnonzero(word_edges == -1)]
    runs = [{"first_word": int(a), "n_words": int(b - a), "start": int(starts[a]), "end": int(ends[b - 1])}
            for a, b in zip(first_words, past_words)]
    return len(words), runs, sorted(set().union(*(items for _, (_, items) in matches)))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      max_benchmark_bytes: int = MAX_BENCHMARK_BYTES) -> DataFrame:
    """Return for every row ``id``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the runs of words that lie in any occurrence of a benchmark
    window: their first word and number of words, and their start and end in
    characters of the original text.  ``items`` are the ids, as sorted strings,
    of the items with occurring windows.

    Null texts have no words.  Items without an id or without words match
    nothing, and repeated items count once.  A benchmark larger than
    ``max_benchmark_bytes`` raises an error, since every process keeps a copy.
    """
    items = benchmark.select(named(item_col).cast("string").alias("item"), named(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {max_benchmark_bytes} fit in each process")
    patterns = docs.sparkSession.sparkContext.broadcast(
        windows([(row.item, row.text.encode()) for row in items.collect()]))
    texts = id_and_text(docs, id_col, text_col)
    kind = "array<struct<first_word:int,n_words:int,start:int,end:int>>"
    arrow_kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("first_word", "n_words", "start", "end")]))

    name = uuid.uuid4().hex

    def run(batches):
        machine = automaton_of(name, patterns)
        for batch in batches:
            counts, hits, items = zip(*(scan(machine, text.as_py()) for text in batch.column("text").cast(pa.binary())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(hits, arrow_kind),
                 pa.array(items, pa.list_(pa.string()))], ["id", "n_words", "hits", "items"])

    return texts.mapInArrow(
        run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, hits {kind}, items array<string>")
