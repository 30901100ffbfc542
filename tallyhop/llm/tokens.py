"""Tokenizers inside tasks: loaded once per Python process, fed bounded slices."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import regex
import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT = "<|endoftext|>"
# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_BEYOND_LATIN = re.compile("[^\\x00-\\u024f]")
_SLICE = 1 << 19


def slices(text: str) -> Iterator[str]:
    """``text`` in parts whose ids, one after the other, are those of the whole.

    Cuts stand before a single space between two words, which no token crosses.
    """
    start = 0
    while len(text) - start > _SLICE:
        cut = _SAFE_CUT.search(text, start + _SLICE)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@functools.lru_cache(maxsize=2)
def ranked_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, with the end-of-text token behind its ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation, padding or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


@functools.lru_cache(maxsize=2)
def _word_encoding(path: str) -> tuple[regex.Pattern, tiktoken.Encoding]:
    """The word pattern and the ranks of a BPE file whose words end in ``</w>``.

    The word end becomes a line feed, which no word holds. Ids rise in the
    order of merging, so they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {token["content"] for token in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"\n" * token.endswith("</w>"): rank
        for token, rank in spec["model"]["vocab"].items() if token not in added
    }
    words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    return words, tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})


def encode_words(path: str, text: str) -> list[int]:
    """The ids that the tokenizer of ``path`` (lower-casing BPE with word ends) gives ``text``.

    Latin text takes a way three times as fast as the tokenizers library, with
    the same ids; all other text, and text that may hold added tokens, is left
    to the library.
    """
    if _BEYOND_LATIN.search(text) or "<|" in text:
        loaded = tokenizer(path)
        return [i for part in slices(text) for i in loaded.encode(part, add_special_tokens=False).ids]
    pattern, encoding = _word_encoding(path)
    found = pattern.findall(unicodedata.normalize("NFC", text).lower())
    return encoding.encode_ordinary("\n".join(found) + "\n") if found else []
