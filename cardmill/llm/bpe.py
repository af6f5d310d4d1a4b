"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the tokenizers library.

A word's symbols form a doubly linked list, and a priority queue holds candidate merges of adjacent symbols, lowest
rank first. Entries invalidated by a merge are deleted lazily: they stay in the queue and are skipped when popped.
Encoding a word of n bytes is therefore O(n log n), and each task encodes a distinct word only once.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardmill.llm.texts import WordCache, map_texts

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_SYMBOL_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)
# Default split pattern of the ByteLevel pre-tokenizer, used when the tokenizer file does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Printable Latin text is normalised and split identically across Unicode versions and regex engines.
_NON_LATIN = re.compile("[^\t\n\r -~¡-ſ]")
# The last whitespace character before a visible ASCII character always starts a new word.
_BEFORE_LAST_WHITESPACE = re.compile(rb"(?=\s[!-~])")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids` (packed little-endian uint32, as in training shards).

    If `decode` is set, a `decoded` column is appended, which avoids a separate `decode_documents` pass. No tokens are
    added, and there is no truncation or padding. Special tokens in the text are mapped to their ids. Null or empty
    text yields no tokens. Every input row produces one output row, including duplicates and rows with a null id.
    """
    codec = BytePairCodec(tokenizer_path)

    def encode_batch(texts: list[bytes]) -> Iterator[list]:
        packed = list(map(codec.encode, texts))
        yield [len(ids) // 4 for ids in packed]
        yield packed
        if decode:
            yield codec.decode(packed)

    return map_texts(
        docs,
        encode_batch,
        "n_tokens long, ids binary" + (", decoded string" if decode else ""),
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` and return `doc_id` and `text`. Null `ids` decode to empty text, and unknown ids are skipped."""
    codec = BytePairCodec(tokenizer_path)
    return map_texts(
        encoded,
        lambda packed: [codec.decode(packed)],
        "text string",
        text=F.coalesce("ids", F.lit(b"")),
    )


class BytePairCodec:
    """Byte-level BPE encoder and decoder, with support for an optional end-of-word suffix."""

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        model = spec["model"]
        self._cutter = _PreTokenizer(spec)
        if (
            model["type"] != "BPE"
            or model["dropout"]
            or model["continuing_subword_prefix"]
            or model["ignore_merges"]
        ):
            raise ValueError(f"{tokenizer_path} does not hold a plain BPE model.")
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        symbols = sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)
        self._inner = [vocab[chr(symbol)] for symbol in symbols]
        self._final = [vocab[chr(symbol) + word_suffix] for symbol in symbols]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        # A queue entry is one integer: the rank in the high bits, the left symbol's position in the low bits.
        self._priority = {
            merge[:2]: rank << 32 for rank, merge in enumerate(self._merges)
        }

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = {
            content.encode(): _pack_ids([token_id])
            for content, token_id in added_tokens.items()
        }
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._around_special = re.compile(
            b"(%s)" % b"|".join(longest_first or [b"(?!)"])
        )

        # Without a decoder, vocabulary tokens are emitted verbatim and separated by spaces.
        self._separator, to_bytes = (
            (b"", _token_to_bytes) if spec["decoder"] else (b" ", str.encode)
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | added_tokens).items()
        }
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._runs, self._words = WordCache(self._encode_run), WordCache(self.merge)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        split = (
            _BEFORE_LAST_WHITESPACE.split if self._cutter.keeps_blanks else bytes.split
        )
        parts = self._around_special.split(text)
        parts[1::2] = map(self._special.get, parts[1::2])
        parts[::2] = (
            b"".join(map(self._runs.__getitem__, split(part))) for part in parts[::2]
        )
        return b"".join(parts)

    def decode(self, packed: list[bytes]) -> list[str]:
        """Decode each sequence of packed token ids by joining its vocabulary strings."""
        ids = np.frombuffer(b"".join(packed), "<u4")
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        unknown_indices = np.flatnonzero(ids >= len(self._strings))
        strings = self._strings.take(np.delete(ids, unknown_indices))
        tokens = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), strings
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def merge(self, word: bytes) -> bytes:
        """Apply BPE merges to one word and return its packed ids. Merges of equal rank apply left to right."""
        get_priority = self._priority.get
        merges = self._merges
        # The trailing None is a sentinel for both ends of the list: it follows the last symbol and is also index -1.
        symbols = [
            *map(self._inner.__getitem__, word[:-1]),
            self._final[word[-1]],
            None,
        ]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        queue = [
            rank | pos
            for pos, rank in enumerate(map(get_priority, pairwise(symbols)))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left, right, merged = merges[entry >> 32]
            pos = entry & 0xFFFFFFFF
            if symbols[pos] != left or symbols[right_pos := next_pos[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, None
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := get_priority((merged, symbols[successor]))) is not None:
                heappush(queue, rank | pos)
            if (rank := get_priority((symbols[prev_pos[pos]], merged))) is not None:
                heappush(queue, rank | prev_pos[pos])
        return _pack_ids([symbol for symbol in symbols if symbol is not None])

    def _encode_run(self, chunk: bytes) -> bytes:
        """Encode a whitespace-delimited chunk, such as a word with its punctuation, as packed token ids."""
        return b"".join(
            map(
                self._words.__getitem__,
                self._cutter.words(chunk.decode(errors="replace")),
            )
        )


class _PreTokenizer:
    """Normalises text and splits it into words for BPE, as configured in a tokenizer file.

    Results for non-Latin text depend on Unicode tables, so that text is delegated to the tokenizers library.
    """

    def __init__(self, spec: dict):
        normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
        *splits, byte_level = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
        if byte_level["type"] != "ByteLevel" or byte_level["add_prefix_space"]:
            raise ValueError(
                "Only byte-level vocabularies that add no prefix space are supported."
            )
        empty_vocab_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))
        self._pattern = regex.compile(
            splits[0]["pattern"]["Regex"] if splits else _BYTE_LEVEL_PATTERN
        )
        self._lowers = any(step["type"] == "Lowercase" for step in normalizers)
        self.keeps_blanks = not splits
        probe = "It's  a\tCAFÉ, 12½ ŉ\n"
        drops_whitespace = self._by_library(probe) == [
            word for chunk in probe.split() for word in self._by_library(chunk)
        ]
        if (
            self.words(probe) != self._by_library(probe)
            or drops_whitespace == self.keeps_blanks
        ):
            raise ValueError(
                "The tokenizer normalises or cuts words in a way that is not supported."
            )

    def words(self, text: str) -> list[bytes]:
        """Normalise the text and split it into UTF-8 encoded words."""
        if _NON_LATIN.search(text):
            return self._by_library(text)
        return list(
            map(
                str.encode,
                self._pattern.findall(text.lower() if self._lowers else text),
            )
        )

    def _by_library(self, text: str) -> list[bytes]:
        if (normalizer := self._library.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            _token_to_bytes(word)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
