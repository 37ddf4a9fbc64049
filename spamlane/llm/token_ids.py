"""Token ids of whole documents for the packing operators, by the byte-level BPE of a ``tokenizers`` JSON file."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken

from spamlane.llm.bpe import WHITE, byte_characters

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space that is encoded apart: the split pattern would search back over all of it.
LONG_SPACE = re.compile(f"[{WHITE}]{{10000,}}")


@functools.lru_cache(maxsize=2)
def encoding(spec: str) -> tiktoken.Encoding:
    """The vocabulary of ``spec`` (the file's contents), whose ids must rise with the merge order."""
    parsed, to_byte = json.loads(spec), byte_characters()
    vocab = parsed["model"]["vocab"]
    added = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow its merges")
    ranks = {bytes(to_byte[c] for c in s): i for s, i in vocab.items() if s not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def text_ids(text: str, known: tiktoken.Encoding, special: bool = True) -> np.ndarray:
    """The ids of a text; with ``special``, strings of added tokens become their ids.

    Of white space before a visible character, the last character is a word of its own or starts the next one;
    all before it is one word.
    """
    encode = functools.partial(known.encode_to_numpy, allowed_special="all" if special else set(), disallowed_special=())
    parts, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        parts.append(encode(text[at : space.start()]))
        parts.append(np.array(known._encode_single_piece(text[space.start() : end]), np.uint32))
        at = end
    return np.concatenate([*parts, encode(text[at:])])


def document_ids(text: str | None, spec: str, end_id: int) -> np.ndarray:
    """The ids of one document and ``end_id`` after them."""
    return np.append(text_ids(text or "", encoding(spec)), end_id).astype("<u4")
