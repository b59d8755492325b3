"""SentencePiece vocabularies as numpy tables, and the pre-tokens that pieces never cross."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ledgerloom.llm.textbatches import text_buffers

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class Pieces:
    """The ordinary pieces of a model: their bytes (with plain spaces), ids and scores.

    ``byte_ids`` are the ids that spell a byte of a character without a piece.
    ``size`` counts all ids, control symbols included.
    """

    text: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    size: int

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        byte_ids = np.zeros(256, np.int64)
        for i in every:
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
        ids = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        text = [model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in ids]
        return cls(text, np.array(ids), np.array([model.get_score(i) for i in ids]), byte_ids, len(every))

    def lone_bytes(self) -> np.ndarray:
        """ASCII bytes, such as the line break, that no piece joins to anything."""
        joined = {b for t in self.text if len(t) > 1 for b in t}
        return np.array([b < 128 and b not in joined for b in range(256)])


def normalised(texts: pa.Array) -> pa.Array:
    """Texts as the model sees them: one space in front, the mark for a space as a space."""
    texts = pc.replace_substring(texts.cast(pa.large_string()), pattern=SPACE_MARK, replacement=" ")
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    return pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_join_element_wise(space, texts, nothing), nothing)


def pre_tokens(texts: pa.Array, lone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of :func:`normalised` texts, the edges of their pre-tokens, and the first of each text.

    A pre-token is a run of spaces and what follows up to the next space, or one lone byte.
    """
    data, offsets = text_buffers(texts)
    space, alone = data == 0x20, lone[data]
    begins = alone | space
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= alone[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return data, np.append(starts, len(data)), np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` to ``starts[i] + lengths[i]`` of all rows, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
