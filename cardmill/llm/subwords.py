"""Subword tokenizer for the language model: byte-level BPE with added BOS and EOS token ids."""

import re
from base64 import b64decode
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding

# Byte-level BPE pre-tokenization. A space can only start a pre-token, so no pre-token spans two words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+| ?[^\S ]+"
)
# Longer words are encoded in segments of this many characters, since BPE merging can take quadratic time.
_MAX_SEGMENT_LENGTH = 1024
_LONG_WORD = re.compile(f" [^ ]{{{_MAX_SEGMENT_LENGTH},}}")


class SubwordTokenizer:
    """A tokenizer backed by a tiktoken rank file, which is read at construction and serialized with the object."""

    def __init__(self, rank_file: str):
        entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {b64decode(token): int(rank) for token, rank in entries}
        self.begin = max(self._ranks.values()) + 1
        self.end = self.begin + 1
        if self.end >= 1 << 16:
            raise ValueError("Subword ids must fit into 16 bits.")
        self.starts_word = np.zeros(len(self), bool)
        self.starts_word[
            [rank for token, rank in self._ranks.items() if token.startswith(b" ")]
        ] = True

    def __len__(self) -> int:
        return self.end + 1

    def encode(self, text: bytes) -> bytes:
        """Encode a text as packed token ids, after ASCII-lowercasing each word and prefixing it with one space."""
        normalized = b" ".join([b"", *text.lower().split()]).decode(errors="replace")
        split_offsets = (
            offset
            for word in _LONG_WORD.finditer(normalized)
            for offset in range(*word.span(), _MAX_SEGMENT_LENGTH)
        )
        segments = (
            normalized[start:end]
            for start, end in pairwise([0, *split_offsets, len(normalized)])
            if start < end
        )
        encoded = (
            self._encoding.encode_to_numpy(segment, disallowed_special=())
            for segment in segments
        )
        return b"".join(map(pack_ids, encoded))

    def encode_all(self, texts: Sequence[bytes]) -> pa.BinaryArray:
        """Encode a batch of texts with the same output as `encode`, tokenizing each distinct word only once."""
        words = pc.ascii_split_whitespace(
            pc.ascii_lower(pa.array(texts, pa.binary()).view(pa.string()))
        )
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.frombuffer(self.encode(b" ".join(distinct_words)), "<u2")
        starts = np.append(np.flatnonzero(self.starts_word[ids]), len(ids))
        # Leading or trailing whitespace produces an empty word, which has no token ids.
        offsets = (
            starts[np.append(0, np.cumsum(distinct_words.astype(bool)))].astype(
                np.int32
            )
            * ids.itemsize
        )
        encoded_words = pa.Array.from_buffers(
            pa.binary(),
            len(distinct_words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, encoded_words.take(dict_encoded.indices)
            ),
            b"",
        )

    @cached_property
    def _encoding(self) -> Encoding:
        return Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def pack_ids(ids: Sequence[int] | np.ndarray) -> bytes:
    """Pack token ids as little-endian unsigned 16-bit integers."""
    return np.asarray(ids, "<u2").tobytes()
