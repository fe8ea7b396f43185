"""SentencePiece encoding and decoding of whole texts.

In the supported models no piece holds a white space marker after another character. A text can then
be cut before each run of markers, and its ids are the ids of these marked words in a row. Each task
keeps a table of the distinct marked words it has met, has the library segment each of them once, and
looks the ids up by position. Texts never leave their rows, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollcall.llm.hashing import text_slices

MARKER = "▁"
#: The table of marked words starts anew beyond this many, which bounds a task's memory.
TABLE_WORDS = 500_000

_MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")


class PieceEncoder:
    """Encodes texts as the model does, with the end id after each, by a table of marked words."""

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        self.table: dict[str, bytes] = {}
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.vocab_size()))
        spaces_kept = self.processor.encode("a  b ", out_type=str) == [f"{MARKER}a", MARKER, f"{MARKER}b", MARKER]
        if any(MARKER in p.lstrip(MARKER) for p in pieces) or not spaces_kept:
            raise ValueError("the model's pieces may cross white space, or it changes white space")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        # the model puts one marker before a text that isn't empty and takes spaces for markers
        words = [_MARKED_WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        new = list({w for text in words for w in text if w not in self.table})
        if len(self.table) + len(new) > TABLE_WORDS:
            self.table.clear()
            new = list({w for text in words for w in text})
        # the library adds the first marker itself, but not to an empty text
        for word, ids in zip(new, self.processor.encode([w[1:] for w in new])):
            self.table[word] = np.array(ids or [self.processor.piece_to_id(MARKER)], np.int32).tobytes()
        end = np.array([self.processor.eos_id()], np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.table.__getitem__, text)) + end, np.int32) for text in words]


def _model(frame: DataFrame, model_path: str) -> Broadcast:
    """The model file (a vocabulary, under a megabyte) on its way to all tasks."""
    return frame.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def encode(documents: DataFrame, model_path: str, output: str = "ids") -> DataFrame:
    """The documents with the ids of their whole ``text``, end id included, in column ``output``.

    Null and empty texts have the end id alone. An existing column named ``output`` is replaced.
    """
    model = _model(documents, model_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model.value)
        for texts in batches:
            found = [row for part in text_slices(texts) for row in encoder.encode(part.to_pylist())]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*found, np.zeros(0, np.int32)]))

    return documents.withColumn(output, ids("text"))


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """The rows with the text that the model decodes from column ``ids``, in column ``output``.

    Null and empty lists decode to an empty text. An existing column named ``output`` is replaced.
    """
    model = _model(encoded, model_path)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for lists in batches:
            yield pa.array([processor.decode(row.values.to_pylist()) if row.is_valid and len(row.values) else "" for row in lists], pa.string())

    return encoded.withColumn(output, texts(ids))
