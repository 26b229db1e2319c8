"""Token ids of whole texts, as the tokenizers library gives them, without special tokens added.

For byte-level vocabularies, the ranks are taken from the tokenizer file and
run by tiktoken's encoder: the ids are the same, in a fifth of the time.  Any
other tokenizer file is run by the tokenizers library itself, and so are texts
that tiktoken can't split, such as those with a million spaces in a row.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .byte_bpe import PATTERN, slices


def _byte_signs() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.encoding = None
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if (split.get("type"), split.get("use_regex"), split.get("add_prefix_space"), spec["normalizer"], model.get("ignore_merges")) \
                == ("ByteLevel", True, False, None, False) and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            signs = _byte_signs()
            ranks = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
            self.encoding = tiktoken.Encoding("ids", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
            self.size = self.encoding.n_vocab
        else:
            self.size = self.library.get_vocab_size()

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _by_library(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def _part(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space is too long for its pattern search
            return self._by_library(text)

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit integers."""
        if not self.encoding:
            return self._by_library(text)
        parts = [self._part(part) for part in slices(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)
