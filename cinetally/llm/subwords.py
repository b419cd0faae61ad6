"""Subword tokenization with a byte-level BPE vocabulary in the JSON format of the `tokenizers` library.

Token ids match `Tokenizer.from_file(path).encode(text, add_special_tokens=False)`. Encoding is about ten times
faster because each distinct word in a batch is encoded only once, using tiktoken's merge loop.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from cinetally.llm.arrays import Ragged

# Larger batches have a smaller fraction of distinct words to encode.
BATCH_BYTES = 16 << 20

# Byte-level BPE pre-tokenization pattern. Long whitespace runs are matched in fixed-size chunks to avoid
# overflowing the regex engine's stack.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{128}(?=\s\s))*\s+(?!\S)|\s+"""
# Bytes that vocabulary files store without remapping.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, plus special token ids. Shipped in the task closure, so executors need no file."""

    tokens: list[bytes]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a vocabulary file; by default `byte_bpe_50k.json` in the folder that `TOKENIZER_DIR` names."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, 256))
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens_by_id = {
            n: token.translate(byte_decoder).encode("latin-1")
            for token, n in config["model"]["vocab"].items()
        }
        tokens_by_id |= {n: token.encode() for token, n in special_ids.items()}
        return cls([tokens_by_id[n] for n in range(len(tokens_by_id))], special_ids)

    @property
    def id_type(self) -> str:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return "<u2" if len(self.tokens) <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        data, bounds = Ragged.of_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = Ragged(data, word_bounds).to_binary().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return Ragged(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)].astype(
                np.int64
            ),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode adjacent words in one call where BPE cannot merge across them, then split the ids by byte length."""
        data, bounds = Ragged.of_bytes(words)
        spans = pairwise([0, *bounds[~_find_word_boundaries(data)[bounds]].tolist()])
        encode = self._merger.encode_to_numpy
        ids = np.concatenate(
            [encode(str(data[a:b], "utf-8"), allowed_special="all") for a, b in spans]
        )
        id_bounds = np.searchsorted(
            np.cumsum(self._token_lengths[ids]), bounds, "right"
        )
        return pa.ListArray.from_arrays(
            id_bounds.astype(np.int32), ids.astype(self.id_type)
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_ids = set(self.special_ids.values())
        ranks = {
            token: n for n, token in enumerate(self.tokens) if n not in special_ids
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special_ids,
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.tokens])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end offset, marking boundaries no pre-token can span.

    A boundary lies before a space that follows a visible ASCII character or one from U+00C0 to U+07FF.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary[:-1] &= data == 0x20
    return is_boundary
