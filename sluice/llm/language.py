"""Language of a text by cross-parsing entropy.

For each language, a suffix automaton holds all substrings of some labelled
text.  A document is parsed greedily into the longest phrases that occur there.
The more a text resembles the labelled one, the longer its phrases, so the
language with the fewest phrases, relative to the size of its sample, wins.

The automata are flattened into one table, and many stretches of text walk
through it side by side in numpy.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.near_copies import blocks
from sluice.llm.shared import id_and_text, named

UNDETERMINED = "und"

#: Characters of labelled text for each language, and the most that one document gives.
SAMPLE_CHARS, SAMPLE_CHARS_PER_DOC = 40_000, 500

#: Letters with a symbol of their own.  The rarer ones of the samples share some more symbols by their code
#: points, so that scripts with thousands of letters keep their patterns; other letters count as unknown.
SYMBOLS, SHARED_SYMBOLS = 186, 64

#: Texts are walked in stretches of this many letters; each one starts a new phrase.
STRETCH = 512


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = state
    return moves


def letters_of(text: str) -> np.ndarray:
    """Code points of the lower-cased text."""
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


class CrossParser:
    """Counts the phrases of texts against one sample of text for each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        seen = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        #: Symbol 0 is an unknown letter and 1 stands for everything that is no letter.
        self.symbols = np.zeros(0x110000, np.int32)
        self.symbols[[c for c in range(0x110000) if not chr(c).isalpha()]] = 1
        for rank, (letter, _) in enumerate(sorted(seen.items(), key=lambda item: (-item[1], item[0]))):
            self.symbols[ord(letter)] = 2 + (rank if rank < SYMBOLS else SYMBOLS + ord(letter) % SHARED_SYMBOLS)
        self.width = int(self.symbols.max()) + 1

        rows, self.roots, sizes = [], [], []
        for language in self.languages:
            text = self.encode(samples[language])
            moves, root = suffix_automaton(text.tolist()), sum(map(len, rows))
            table = np.full((len(moves), self.width), -1, np.int64)
            for state, targets in enumerate(moves):
                table[state, list(targets)] = list(targets.values())
            start = np.where(table[0] >= 0, table[0], 0)
            ends = table < 0
            table = (np.where(ends, start, table) + root) * 2 + ends
            rows.append(table.astype(np.int32))
            self.roots.append(root)
            sizes.append(max(len(text), 2))
        #: For each state and symbol: the next state, doubled, plus 1 where a new phrase starts.
        self.table = np.concatenate(rows).reshape(-1)
        self.cost = np.log2(sizes)

    def encode(self, text: str) -> np.ndarray:
        """Symbols of the letters, with one separator for each run of other characters."""
        symbols = self.symbols[letters_of(text)]
        return symbols[(symbols != 1) | np.concatenate([[True], symbols[:-1] != 1])] if len(symbols) else symbols

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text by language, weighted with the size of the samples."""
        encoded = [self.encode(text) for text in texts]
        sizes = np.array([len(symbols) for symbols in encoded], np.int64)
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), stretches)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = (np.cumsum(sizes) - sizes)[owner] + nth * STRETCH
        length = np.minimum(sizes[owner] - nth * STRETCH, STRETCH)
        order = np.argsort(-length, kind="stable")
        start, length, owner = start[order], length[order], owner[order]
        symbols = np.concatenate([*encoded, np.empty(0, np.int32)])

        state = np.repeat(np.array(self.roots, np.int64)[:, None], len(start), axis=1)
        count = np.ones(state.shape, np.int64)
        for step in range(int(length.max(initial=0))):
            active = int(np.searchsorted(-length, -step))
            moved = self.table[state[:, :active] * self.width + symbols[start[:active] + step]]
            state[:, :active] = moved >> 1
            count[:, :active] += moved & 1
        return np.stack([np.bincount(owner, row, len(texts)) for row in count], axis=1) * self.cost


@lru_cache(maxsize=2)
def parser_of(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser for these samples; built once in each Python process."""
    return CrossParser(dict(samples))


def sample_texts(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A bounded sample of text for each value of ``lang``.

    A hash of the id picks the documents, and the place in each from which its
    share is taken, so that common headers do not fill the sample.
    """
    wanted = 3 * sample_chars // SAMPLE_CHARS_PER_DOC
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, wanted / n))])
    picked = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")])
    texts: dict[str, list[str]] = {}
    places = F.greatest(F.length("text") - SAMPLE_CHARS_PER_DOC, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("id", F.lit("place")), places) + 1).cast("int")
    for row in picked.select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS_PER_DOC)).alias("text")).distinct().sort(
            F.xxhash64("text"), "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(own)[:sample_chars] for lang, own in texts.items()}


def identify(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang", sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """Return ``id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``labelled`` gives the text to learn from; rows without a language or text
    are skipped.  At most ``sample_chars`` characters of each language are
    used.  The score is the runner-up's share of the phrases of the best two
    languages: 0.5 for a tie, which the first language in code-point order
    wins, and 1 where only one language is known.

    Null texts, texts without a letter, and all texts when nothing was learned,
    get ``und`` and a score of 0.
    """
    known = labelled.select(named(id_col).alias("id"), named(text_col).alias("text"),
                            named(lang_col).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    samples = docs.sparkSession.sparkContext.broadcast(sample_texts(known, sample_chars))
    texts = id_and_text(docs, id_col, text_col)

    def run(batches):
        parser = parser_of(tuple(samples.value.items())) if samples.value else None
        for batch in batches:
            for ids, block in blocks(batch.column("id"), batch.column("text")):
                best, score = [UNDETERMINED] * len(block), np.zeros(len(block))
                lettered = [n for n, text in enumerate(block) if parser and any(map(str.isalpha, text))]
                if lettered:
                    phrases = parser.phrases([block[n] for n in lettered])
                    first = phrases.argmin(axis=1)
                    ranked = np.sort(phrases, axis=1)
                    score[lettered] = ranked[:, 1] / ranked[:, :2].sum(axis=1) if phrases.shape[1] > 1 else 1.0
                    for n, language in zip(lettered, first):
                        best[n] = parser.languages[language]
                yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.string()), pa.array(score)],
                                                 ["id", "lang_pred", "score"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double")
