"""SentencePiece encoding through a table of distinct marked words.

SentencePiece replaces spaces by a marker and builds pieces inside the marked
text.  When no piece of a model continues past a marker that follows other
characters, every marked word is segmented on its own.  Each distinct word is
then segmented once per task, and its ids are put back at every place where it
stands.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
_MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
_CROSSES = re.compile(f"[^{MARKER}]{MARKER}")
TABLE_WORDS = 400_000
TEXTS_AT_ONCE = 200


class _WordTable(dict):
    """Row number of each distinct marked word; ids of row n lie between two offsets."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.processor = processor
        self.ids = array("i")
        self.ends = array("q", [0])

    def __missing__(self, word: str) -> int:
        # The library adds the first marker itself.
        plain = word[1:]
        self.ids.extend(self.processor.encode(plain) if plain else [self.processor.piece_to_id(MARKER)])
        self.ends.append(len(self.ids))
        self[word] = row = len(self)
        return row


class PieceEncoder:
    """Encodes texts exactly as the library does, with an end id and no sampling."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.by_word = not any(_CROSSES.search(p) for p in pieces)
        self.table = _WordTable(self.processor)

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        end = np.array([self.processor.eos_id()], dtype=np.int32)
        if not self.by_word:
            return [np.append(np.array(self.processor.encode(t), dtype=np.int32), end) for t in texts]
        if len(self.table) > TABLE_WORDS:
            self.table = _WordTable(self.processor)
        words = [_MARKED_WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        rows = [np.fromiter(map(self.table.__getitem__, w), np.int64, len(w)) for w in words]
        ids, ends = np.array(self.table.ids, dtype=np.int32), np.array(self.table.ends)
        out = []
        for row in rows:
            starts, lengths = ends[row], ends[row + 1] - ends[row]
            before = np.cumsum(lengths) - lengths
            at = np.repeat(starts - before, lengths) + np.arange(lengths.sum())
            out.append(np.append(ids[at], end))
        return out


def encoded_and_decoded(text: str, model: bytes) -> Column:
    """Struct of ``ids`` (array of int, ending with the end id) and ``decoded`` text.

    ``model`` is the content of a SentencePiece model file.  A null text counts as
    empty: its only id is the end id.  Texts of any length are encoded whole.
    """
    @F.pandas_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for texts in (b[i:i + TEXTS_AT_ONCE] for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            ids = encoder.encode_batch([t or "" for t in texts])
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.processor.decode(i.tolist()) for i in ids]})
    return code(F.col(text))
