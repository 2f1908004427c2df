"""Byte-level BPE tokens from a ``tokenizers`` JSON file.

The file is read once, where the job starts, and sent to the workers as text,
so executors need no copy of it.  Ids are those of the ``tokenizers`` library;
where its two-step work (split the text, then merge bytes) can be done by a
faster library with the same result, that is used.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: How the byte-level scheme splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for text that is all ASCII.  Compiled with re.ASCII, as \s would else include U+001C to U+001F.
SPLIT_ASCII = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
#: Libraries know different Unicode versions.  Outside these long-settled ranges a new letter
#: may be a symbol to one of them, so such texts go through ``tokenizers`` alone.
UNSETTLED = re.compile(r"[^\u0000-\u052f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf\u3041-\u3096"
                       r"\u30a1-\u30fa\u4e00-\u9fef\uac00-\ud7a3]")


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, checked to be of the kind that this module handles."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    splitter = spec["pre_tokenizer"] or {}
    plain = not any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word"))
    if (spec["model"]["type"], splitter.get("type"), splitter.get("add_prefix_space"), spec["normalizer"], plain) \
            != ("BPE", "ByteLevel", False, None, True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return content


def default_tokenizer() -> str:
    """The 50,257-token byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids and token counts of texts, as the ``tokenizers`` library gives them.

    It takes half a second to make and some 100 MB, so a task makes one and lets it go.
    With ``special`` false, the strings of special tokens are plain text.
    """

    def __init__(self, content: str, special: bool = True):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        self.library = Tokenizer.from_str(content)
        self.library.encode_special_tokens = not special
        self._allowed = "all" if special else set()
        spec, byte = json.loads(content), _byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in spec["model"]["vocab"].items()
                 if token not in added}
        self.fast = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self._special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self._split, self._split_ascii = regex.compile(SPLIT), re.compile(SPLIT_ASCII, re.ASCII)

    def ids(self, text: str) -> np.ndarray:
        """Token ids; a special token's string within the text is that token."""
        if UNSETTLED.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=()).astype(np.uint32, copy=False)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id; a special token's string in UTF-8."""
        return [self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]

    def pieces(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, in order, and how many special tokens stand between them."""
        parts = self._special.split(text)
        pieces: list[str] = []
        for part in parts:
            if part.isascii():
                pieces += self._split_ascii.findall(part)
            elif UNSETTLED.search(part):
                pieces += [part[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(part)]
            else:
                pieces += self._split.findall(part)
        return pieces, len(parts) - 1

    def count_each(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each pre-token."""
        return [len(e) for e in self.library.encode_batch_fast(pieces, add_special_tokens=False)]
