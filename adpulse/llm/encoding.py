"""Encoding many texts with a ``tokenizers`` vocabulary.

Byte-level BPE cuts a text into words before it merges anything, so a word gets
the same ids wherever it stands. Words repeat far more than texts do: texts are
cut at spaces and line ends in Arrow, each new piece is encoded once by the
library, and whole texts are put together from the pieces' ids.
"""

from __future__ import annotations

import functools
import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CUT = "\x1f"
MAX_PIECES = 600_000
JOINED = 64
# White space beside a space or line end: such runs are merged across the cuts made here.
_UNEVEN = r"[ \n][\t-\r \x{85}\pZ]|[\t-\r\x{85}\pZ][ \n]|" + CUT


class TextEncoder:
    """Ids of whole texts by the tokenizer file at ``path``, without special tokens.

    Strings that spell a special token are encoded as ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.pieces: dict[str, bytes] = {}
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.by_piece = (
            before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
            and not parts["normalizer"] and all(x["special"] for x in parts["added_tokens"]))

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of pieces that are a space and letters, encoded many in one call."""
        out: list[bytes] = []
        lines = ["".join(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]
        for e in self.tokenizer.encode_batch(lines, add_special_tokens=False):
            ids, word = np.array(e.ids, "<u4").tobytes(), np.array(e.word_ids)
            cuts = [0, *(4 * (np.flatnonzero(word[1:] != word[:-1]) + 1)).tolist(), len(ids)]
            out += [ids[a:b] for a, b in pairwise(cuts)]
        return out if len(out) == len(words) else self._whole(words)

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        words = [p for p in new if p[:1] == " " and p[1:].isalpha()]
        known = dict(zip(words, self._words(words), strict=True))
        rest = [p for p in new if p not in known]
        return known | dict(zip(rest, self._whole(rest), strict=True))

    def _by_piece(self, texts: pa.Array) -> list[bytes]:
        cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{CUT} "), "\n", f"{CUT}\n{CUT}")
        cut = pc.replace_substring_regex(cut, rf"(\pL)([.,])({CUT}|$)", rf"\1{CUT}\2\3")
        lists = pc.split_pattern(cut, CUT)
        pieces = lists.values.dictionary_encode()
        names = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.pieces
        new = self._learn([p for p in names if p not in known])
        ids = pa.array([known[p] if p in known else new[p] for p in names], pa.large_binary()).take(pieces.indices)
        if len(known) < MAX_PIECES:
            known.update(new)
        at = np.frombuffer(ids.buffers()[1], np.int64)[lists.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in pairwise(at)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_piece:
            return self._whole(texts.to_pylist())
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        whole = iter(self._whole(texts.filter(uneven).to_pylist()))
        even = texts.filter(pc.invert(uneven))
        parts = iter(self._by_piece(even)) if len(even) else iter(())
        return [next(whole if odd else parts) for odd in uneven.to_pylist()]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept by a Python worker from task to task."""
    return TextEncoder(path)
