"""SentencePiece tokenizer with the vocabulary metadata needed to splice tokenized chunks."""

from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class SentencePieceTokenizer:
    """A lossless SentencePiece tokenizer that uses byte fallback for out-of-vocabulary characters.

    The model is read at construction and serialized with the object, so executors do not need the file.
    """

    def __init__(self, model_file: str):
        self._model = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        probe = "Ａ  ﬁ\té \U0010fffd "
        if processor.decode(processor.encode(probe)) != probe:
            raise ValueError(
                f"{model_file} normalises or drops characters, so its pieces have no offsets."
            )
        pieces = processor.id_to_piece(list(range(len(processor))))
        byte_values = {
            piece_id: int(piece[1:-1], 16)
            for piece_id, piece in enumerate(pieces)
            if processor.is_byte(piece_id)
        }
        text_pieces = [
            piece
            for piece_id, piece in enumerate(pieces)
            if piece_id not in byte_values
        ]

        self._inner_pairs = {
            left + right for piece in text_pieces for left, right in pairwise(piece)
        }
        # For byte-fallback pieces, a UTF-8 leading byte has length 1 and continuation bytes have length 0.
        self._lengths = np.array([len(piece) for piece in pieces])
        self._lengths[list(byte_values)] = [
            value & 0xC0 != 0x80 for value in byte_values.values()
        ]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def encode(self, text: str | bytes) -> list[int]:
        """Encode a text as token ids, without BOS or EOS tokens."""
        return self._processor.encode(text)

    def offsets(self, text: str) -> np.ndarray:
        """Return each token's start offset in code points. The model's dummy prefix space is at offset -1."""
        lengths = self._lengths[self.encode(text)]
        return len(text) - np.cumsum(lengths[::-1])[::-1]

    def never_joins(self, pair: str) -> bool:
        """Return True if no vocabulary piece contains this pair of adjacent characters."""
        return pair.replace(" ", SPACE_MARK) not in self._inner_pairs
