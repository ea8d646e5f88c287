"""Byte-level BPE: texts to token ids and back to the very same bytes.

The tiktoken library does the merging, from a rank file given by path.  The
driver reads that file once and broadcasts the ranks (a vocabulary has a fixed
size), so that executors need no copy of it.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import id_and_text

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A blank before a visible character always starts a new match of the split
#: pattern: letters, digits and symbols never run on into a blank, and a longer
#: run of blanks gives up its last one.  Texts may be cut there.
SAFE_CUT = re.compile(r"[ \n](?=\S)")

#: Texts longer than this are encoded piece by piece.
PIECE_CHARS = 50_000

_encodings: dict[str, tiktoken.Encoding] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(name: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The encoding of ``ranks``, built once in each Python process."""
    if name not in _encodings:
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


def pieces(text: str, size: int = PIECE_CHARS):
    """Cut a long text where the split pattern starts a new match anyway."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(bpe: tiktoken.Encoding, text: str, size: int = PIECE_CHARS) -> list[int]:
    """The tokens of ``text``, equal to those of one call for the whole text."""
    if len(text) <= size:
        return bpe.encode_ordinary(text)
    return [token for piece in pieces(text, size) for token in bpe.encode_ordinary(piece)]


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id`` and ``tokens`` (array of int) for every row.

    Strings that look like special tokens are ordinary text.  A null or empty
    text gives an empty array.
    """
    texts = id_and_text(docs, id_col, text_col)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        bpe = encoding(rank_file, ranks.value)
        for batch in batches:
            tokens = [np.array(encode_text(bpe, text.as_py()), np.int32) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, tokens)])
            flat = pa.array(np.concatenate([*tokens, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                                             ["id", "tokens"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``content``, the bytes that ``tokens`` stand for.

    They stay bytes, because a single token may end inside a character.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    encoded = encoded.select("id", F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens"))

    def run(batches):
        bpe = encoding(rank_file, ranks.value)
        for batch in batches:
            lists = batch.column("tokens")
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            content = [bpe.decode_bytes(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())],
                                             ["id", "tokens", "content"])

    return encoded.mapInArrow(
        run, f"id {encoded.schema['id'].dataType.simpleString()}, tokens array<int>, content binary")
