"""Token ids of whole texts, as the tokenizers library gives them."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

#: The split pattern that byte-level tokenizer files imply when they name none.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def token_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default that in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Where token ids follow the order of merges, tiktoken computes the same ids
    from the same vocabulary in a third of the time; any other file is left to
    the tokenizers library, and so are texts that tiktoken refuses, such as
    those with a million blanks in a row.  Special strings inside a text become
    their token, as the library does by default.
    """

    def __init__(self, path: str):
        self.path, self.fast, self.library = path, None, None
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = {k: v for k, v in vocab.items() if k not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ordered = [plain.get(a + b) for a, b in merges] == list(range(256, 256 + len(merges)))
        split = spec["pre_tokenizer"] or {}
        known = ("type", "ByteLevel"), ("use_regex", True), ("add_prefix_space", False)
        if ordered and spec["normalizer"] is None and all(split.get(k) == v for k, v in known):
            import tiktoken

            ranks = {bytes(letters[c] for c in token): i for token, i in plain.items()}
            self.fast = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str):
        """The ids of a text without begin or end."""
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern matcher gives up on very long white space
                pass
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.path)
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The ids of ``text`` (none if it is missing), then ``end``."""
        return np.append(np.asarray(self.ids(text) if text else (), dtype="<u4"), np.uint32(end))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a Python worker, kept between the tasks it runs."""
    return Encoder(path)
