"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re

import numpy as np

_LEAD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"


class ByteTokenizer:
    """The ids that the ``tokenizers`` library gives for a byte-level BPE
    file, without added special tokens, at several times its speed.

    Runs of white space need a look-ahead in the split pattern, which is
    slow; texts without such runs use a pattern that has none.  Texts that
    spell out a special token go through the file's own tokenizer.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Byte-level files write each byte as one printable character: itself
        # where it is printable, else the next free one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._path, self._own = path, None
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._single = tiktoken.Encoding("single", pat_str=_LEAD + r"\s", mergeable_ranks=ranks, special_tokens={})
        self._runs = tiktoken.Encoding("runs", pat_str=_LEAD + r"\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self._special and self._special.search(text):
            if self._own is None:
                from tokenizers import Tokenizer

                self._own = Tokenizer.from_file(self._path)
            return np.array(self._own.encode(text, add_special_tokens=False).ids, np.uint32)
        return (self._runs if re.search(r"\s\s", text) else self._single).encode_to_numpy(text)
