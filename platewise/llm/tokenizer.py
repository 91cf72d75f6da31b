"""Load tokenizers from vocabulary files. Files are read on the driver and their bytes are sent to the executors."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20
END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization pattern for byte-level BPE. The group keeps the common cases out of the backtracking matcher.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# The tokenizer libraries use memory or stack in proportion to their input, so very long texts are split into passages.
MAX_PASSAGE_CHARS = 1 << 18
_UP_TO_LAST_WORD = re.compile(r".*\S(?= \S)", re.DOTALL)


class Codec(NamedTuple):
    """A loaded tokenizer. Special token strings in the input are encoded as ordinary text."""

    encode_passage: Callable[[str], Sequence[int]]
    decode: Callable[[list[int]], str]
    size: int
    end_id: int
    # Some tokenizers add a prefix space to their input.
    adds_space: bool = False

    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids and append the end-of-text id."""
        ids = [
            np.asarray(self.encode_passage(passage), self.dtype())
            for passage in self._passages(text)
        ]
        return np.concatenate([*ids, np.array([self.end_id], self.dtype())])

    def _passages(self, text: str) -> Iterator[str]:
        """Split text into passages, before a single space between words if possible so that no token is split."""
        start = 0
        while len(text) - start > MAX_PASSAGE_CHARS:
            match = _UP_TO_LAST_WORD.match(text, start, start + MAX_PASSAGE_CHARS)
            if self.adds_space and not match:
                break
            stop = match.end() if match else start + MAX_PASSAGE_CHARS
            yield text[start:stop]
            start = stop + self.adds_space
        yield text[start:]


def _load_tiktoken(content: bytes) -> Codec:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    end_id = max(ranks.values()) + 1
    return Codec(
        partial(encoding.encode_to_numpy, disallowed_special=()),
        encoding.decode,
        end_id + 1,
        end_id,
    )


def _load_tokenizers_json(content: bytes) -> Codec:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if (end_id := tokenizer.token_to_id(END_OF_TEXT)) is None:
        raise ValueError(f"the vocabulary has no token {END_OF_TEXT}")

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return Codec(encode, tokenizer.decode, tokenizer.get_vocab_size(), end_id)


def _load_sentencepiece(content: bytes) -> Codec:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return Codec(
        processor.encode,
        processor.decode,
        processor.vocab_size(),
        processor.eos_id(),
        adds_space=True,
    )


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizers_json,
    ".model": _load_sentencepiece,
}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tiktoken rank file, a ``tokenizers`` JSON file or a SentencePiece model."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Read a local vocabulary file, defaulting to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if file.suffix not in _LOADERS or file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{file} is not a {', '.join(_LOADERS)} file of at most {MAX_VOCABULARY_BYTES} bytes"
            )
        return cls(file.suffix, file.read_bytes())

    def load(self) -> Codec:
        return _LOADERS[self.kind](self.content)
