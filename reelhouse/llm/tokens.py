"""Token ids of a public byte-level BPE vocabulary, given as a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Such files write visible Latin-1 bytes as themselves and the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@cache
def _content(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def special_tokens(path: str) -> dict[str, int]:
    """Whole strings with an id of their own, such as the end-of-text marker."""
    return {t["content"]: t["id"] for t in _content(path).get("added_tokens", [])}


@cache
def vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes to id, without the special tokens; ids are in the order of the merges."""
    content, special = _content(path), special_tokens(path)
    byte = _byte_of_character()
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=vocabulary(path), special_tokens=special_tokens(path))


def token_ids(texts: list[str | None], path: str) -> list[np.ndarray]:
    """Each text's ids; a special token's string gets that token's id, null is empty."""
    encode = encoding(path).encode
    return [np.array(encode(text, allowed_special="all") if text else [], dtype=np.uint32) for text in texts]
