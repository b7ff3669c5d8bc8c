"""Token ids of many texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How byte-level BPE cuts a text into units before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Every white-space character, in the notation of Arrow's expressions.
_SPACE = r"[\t-\r\x{85}\p{Z}]"
_UNEVEN = rf"{_SPACE}{_SPACE}|^{_SPACE}|{_SPACE}$"


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Encodes columns of texts as the tokenizer file does, each distinct word once per column.

    White space that stands alone always starts a new unit, so such texts are
    cut before each space and newline, and the ids of their words are put
    together again.  Texts with other white space are encoded whole.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        spec = json.loads(vocabulary)
        special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.marks = "|".join(re.escape(x) for x in special) or "$^"
        self.newline = ranks[b"\n"]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text; null counts as empty, special tokens only count where the text has them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.or_(pc.match_substring_regex(texts, _UNEVEN), pc.match_substring_regex(texts, self.marks)).to_numpy(zero_copy_only=False)
        out: list = [None] * len(texts)
        for i in np.flatnonzero(whole).tolist():
            out[i] = np.array(self.bpe.encode(texts[i].as_py(), allowed_special="all"), dtype="<u4")
        even = np.flatnonzero(~whole).tolist()
        if even:
            for i, ids in zip(even, self._by_word(texts.take(pa.array(even))), strict=True):
                out[i] = ids
        return out

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        # A newline before each text makes its first word one that starts a line; that id is dropped at the end.
        texts = pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in ("\n", pc.replace_substring(texts, "\n", " \n"), "")))
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids, starts, sizes = self._of_words(coded.dictionary)
        at = coded.indices.to_numpy()
        size = sizes[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(starts[at] - ends[:-1], size) + np.arange(ends[-1])]
        cuts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        return [flat[i + 1 : j] for i, j in zip(cuts[:-1], cuts[1:])]

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, and where each word's ids start and how many they are."""
        opens = pc.starts_with(words, "\n")
        first, inner = words.filter(opens).to_pylist(), words.filter(pc.invert(opens)).to_pylist()
        lines = np.array(self.bpe.encode_ordinary("".join(first)), dtype="<u4")
        spaced = np.array(self.bpe.encode_ordinary("\n " + "\n ".join(inner)) if inner else [], dtype="<u4")
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        opens = opens.to_numpy(zero_copy_only=False)
        for own, ids, skip, base in ((opens, lines, 0, 0), (~opens, spaced, 1, len(lines))):
            cuts = np.flatnonzero(ids == self.newline)
            starts[own] = base + cuts + skip
            sizes[own] = np.diff(np.append(cuts, len(ids))) - skip
        return np.concatenate([lines, spaced]), starts, sizes
