"""Conversations as token ids for training chat models.

A turn becomes: turn id, role, text id, text, end id. The three reserved ids lie
above the vocabulary, so no text can produce them. Roles and texts are encoded each
by itself, then spliced between the reserved ids. The loss mask covers exactly the
assistant's text; it comes from the segments' lengths by prefix sums.

The ids can also be shown as text, where the reserved ones have names such as
``<|turn|>``. So a name that occurs within a role or text gets a backslash before
it, and one more if backslashes stand there already. Taking one away restores the
text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

NAMES = ("<|turn|>", "<|text|>", "<|end|>")
LEARNED_ROLE = "assistant"
_PLAIN, _ESCAPED = (re.compile(rf"\\{n}(?:{'|'.join(map(re.escape, NAMES))})") for n in ("*", "+"))
FORMATTED = "conv_id long, turns long, ids array<int>, loss array<byte>"


def escape(text: str) -> str:
    """``text`` with a backslash before each name of a reserved id and the backslashes before it."""
    return _PLAIN.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][1:], text)


class ChatFormat:
    """Formats turns with the tokenizer file at ``path`` and reads them back."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.turn, self.text, self.end = range(size := self.tokenizer.get_vocab_size(), size + len(NAMES))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([escape(t) for t in texts], add_special_tokens=False)]

    def assemble(self, roles: list[str], role_ids: list[list[int]], text_ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and loss mask of a conversation from its encoded segments."""
        segments = [part for role, text in zip(role_ids, text_ids, strict=True)
                    for part in ([self.turn], role, [self.text], text, [self.end])]
        ends = np.cumsum([len(s) for s in segments])
        change = np.zeros(ends[-1] + 1, np.int64)
        learned = np.array([r == LEARNED_ROLE for r in roles])
        np.add.at(change, ends[2::5][learned], 1)
        np.add.at(change, ends[3::5][learned], -1)
        return np.concatenate(segments).astype(np.int32), np.cumsum(change[:-1]).astype(np.int8)

    def decode(self, ids: np.ndarray) -> str:
        """The plain text of ids without reserved ones."""
        return unescape(self.tokenizer.decode(ids.tolist(), skip_special_tokens=False))

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """(role, text) of each turn."""
        marks = [np.flatnonzero(ids == mark) for mark in (self.turn, self.text, self.end)]
        return [(self.decode(ids[a + 1:b]), self.decode(ids[b + 1:c])) for a, b, c in zip(*marks, strict=True)]

    def learned_text(self, ids: np.ndarray, loss: np.ndarray) -> str:
        """All text under the loss mask, in order."""
        edges = np.flatnonzero(np.diff(loss, prepend=0, append=0))
        return "".join(self.decode(ids[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True))

    def shown(self, ids: np.ndarray) -> str:
        """The formatted conversation as text, reserved ids by name and texts escaped."""
        return "".join(NAMES[0] + escape(role) + NAMES[1] + escape(text) + NAMES[2] for role, text in self.turns(ids))


@functools.lru_cache(maxsize=2)
def chat_format(path: str) -> ChatFormat:
    """The format of a tokenizer file, kept by a Python worker from task to task."""
    return ChatFormat(path)


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """(conv_id, turns, ids, loss) for each conversation in a table of turns.

    ``turns`` has conv_id, turn, role and text. Turns are in ascending order,
    those without a number first, equal ones by role and text; repeated rows
    stay. A null role or text is empty. Conversations stream through sorted
    partitions, so a task holds one of them at a time.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = chat_format(tokenizer_path)
        current, held = None, ([], [], [])

        def row() -> pa.RecordBatch:
            ids, loss = layout.assemble(*held)
            return pa.RecordBatch.from_arrays([
                pa.array([current[0]], pa.int64()), pa.array([len(held[0])], pa.int64()),
                pa.array([ids], pa.list_(pa.int32())), pa.array([loss], pa.list_(pa.int8()))],
                ["conv_id", "turns", "ids", "loss"])

        for batch in batches:
            keys, roles, texts = (batch.column(i).to_pylist() for i in range(3))
            done = []
            for key, role, role_ids, text_ids in zip(keys, roles, layout.encode(roles), layout.encode(texts), strict=True):
                if current is not None and current[0] != key:
                    done.append(row())
                    held = ([], [], [])
                current = (key,)
                for part, value in zip(held, (role, role_ids, text_ids), strict=True):
                    part.append(value)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if current is not None:
            yield row()

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), "turn")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(build, FORMATTED)
