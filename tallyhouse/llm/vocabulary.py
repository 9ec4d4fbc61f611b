"""Vocabularies of public tokenizers, read from their files' bytes.

The bytes travel with a job to its tasks, so no executor needs the file.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import sentencepiece
import tiktoken

# How byte-level BPE vocabularies of this family split a text before encoding.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Bytes that byte-level JSON vocabularies write as the character of the same number.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """One file of ``folder``, which defaults to the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_of_character() -> dict[str, int]:
    """All other bytes are written as the characters from U+0100 on, in order."""
    others = [b for b in range(256) if b not in set(PLAIN_BYTES)]
    return {chr(b): b for b in PLAIN_BYTES} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    if not vocabulary.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    model, byte_of = json.loads(vocabulary)["model"], _byte_of_character()
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}


@lru_cache(maxsize=4)
def byte_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from ranks or from a JSON vocabulary whose ids follow the order of its merges."""
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=_ranks(vocabulary), special_tokens={})


@lru_cache(maxsize=4)
def byte_tokens(vocabulary: bytes) -> list[bytes]:
    """The bytes of every id; ids that the vocabulary leaves out have none."""
    ranks = _ranks(vocabulary)
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


@lru_cache(maxsize=4)
def piece_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=4)
def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every piece: U+2581 stands for a space, ``<0x0A>`` for one byte; control pieces have none."""
    pieces = piece_model(model)

    def content(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace("▁", " ").encode()

    return [content(i) for i in range(pieces.get_piece_size())]
