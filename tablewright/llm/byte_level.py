"""Quick byte-pair encoding over bytes: the ids of texts, and the bytes that ids stand for.

The tokenizers library takes most of its time for objects that nobody reads here. Texts
are therefore encoded by tiktoken with the vocabulary and pattern of the same file, which
gives the same ids in a third of the time or less. The two libraries know different versions of
Unicode, so a text with a character outside its settled part goes through tokenizers.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cache

import numpy as np

#: The mark for the end of a word in a vocabulary, and the byte that stands for it here.
WORD_END, _END = "</w>", b"\0"
#: How a file describes texts in lower case that are cut into words without white space.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERED = {"normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "Split", "pattern": {"Regex": _WORDS}, "behavior": "Removed", "invert": True},
                                                                    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""


@cache
def byte_of_character() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, those from U+0100 on for the remaining bytes in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def _settings(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@cache
def token_bytes(path: str) -> list[bytes]:
    """What each id of the tokenizers file stands for, with a zero byte at the end of words if the
    vocabulary marks it; nothing for special tokens."""
    given = _settings(path)
    end = given["model"]["end_of_word_suffix"]
    vocabulary, byte, special = given["model"]["vocab"], byte_of_character(), {t["id"] for t in given["added_tokens"]}
    out = [b""] * (1 + max([*vocabulary.values(), *special]))
    for token, i in vocabulary.items():
        if i not in special:
            ends = bool(end) and token.endswith(end)
            out[i] = bytes(map(byte.__getitem__, token[: -len(end)] if ends else token)) + _END * ends
    return out


@cache
def _settled() -> re.Pattern:
    """Texts of characters that have kept their category since Unicode 3.2."""
    old, ranges = unicodedata.ucd_3_2_0, []
    for c in range(0x20, 0x10000):
        kind = unicodedata.category(chr(c))
        if kind[0] != "C" and kind == old.category(chr(c)):
            if ranges and ranges[-1][1] == c - 1:
                ranges[-1][1] = c
            else:
                ranges.append([c, c])
    return re.compile("[\t\n\r" + "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in ranges) + "]*")


def _load(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole = Tokenizer.from_file(path)
    whole.no_truncation()
    whole.no_padding()
    return whole


class ByteLevelEncoder:
    """Encodes as the tokenizers file in `path` does, without special tokens around a text.

    Strings of special tokens inside a text become their ids, or plain text if `special` is false."""

    pattern = _PATTERN

    def __init__(self, path: str, special: bool = True):
        import tiktoken

        self.whole = _load(path)
        self.whole.encode_special_tokens = not special
        names = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}
        self.special = {*names} if special else set()
        ranks = {b: i for i, b in enumerate(token_bytes(path)) if b}
        self.quick = tiktoken.Encoding(os.path.basename(path), pat_str=self.pattern, mergeable_ranks=ranks, special_tokens=names)
        self.settled = _settled().fullmatch

    def by_library(self, text: str) -> np.ndarray:
        return np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        if self.settled(text):
            return self.quick.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())
        return self.by_library(text)


class LoweredWordEncoder(ByteLevelEncoder):
    """The same for files that lower texts, drop white space and mark the ends of words.

    A zero byte stands for the mark. In such a vocabulary, the last character of a word joins its
    mark before anything else, as those pairs have the smallest ids after the single bytes."""

    pattern = r"[^\x00]+\x00"

    def __init__(self, path: str):
        import regex

        super().__init__(path)
        self.words = regex.compile(_WORDS).findall

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        # a capital sigma is lowered by its place in a word here, but not in the library
        if "\u03a3" in text or any(s in text for s in self.special) or not (self.settled(text) and unicodedata.is_normalized("NFC", text)):
            return self.by_library(text)
        found = self.words(text.lower())
        return self.quick.encode_to_numpy("\0".join([*found, ""]), allowed_special=set(), disallowed_special=())


class LibraryEncoder(ByteLevelEncoder):
    """The same for any other tokenizers file, by the library alone."""

    def __init__(self, path: str):
        self.whole = _load(path)

    def __call__(self, text: str | None) -> np.ndarray:
        return self.by_library(text or "")


def encoder_of(path: str) -> ByteLevelEncoder:
    """The quickest encoder that gives the same ids as the library for the file in `path`."""
    given = _settings(path)
    model, cuts = given["model"], given["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not any(model[k] for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback")) and all(t["special"] and not t["normalized"] for t in given["added_tokens"])
    if plain and model["end_of_word_suffix"] == WORD_END and all(given[k] == v for k, v in _LOWERED.items()):
        return LoweredWordEncoder(path)
    if plain and not model["end_of_word_suffix"] and given["normalizer"] is None and cuts.get("type") == "ByteLevel" and cuts["use_regex"] and not cuts["add_prefix_space"]:
        return ByteLevelEncoder(path)
    return LibraryEncoder(path)
