"""Remove passages that an earlier document already has, found by recompression.

Recompression names word sequences in rounds: two neighbours become one symbol when a
coin drawn from the left one's name shows heads and one from the right one's shows
tails.  Names are hashes of content, so they are the same in all tasks and documents,
and whether two symbols join depends on nothing but themselves.  Equal passages
therefore fall into the same symbols except at their ends: a passage of ``WINDOW`` words
always has a border of third-round symbols whose surrounding words lie inside the passage.

Three steps follow from that.  The borders' surroundings are compared between all
documents; only the windows around shared borders are then compared as a whole; last,
the words that repeated windows cover are taken out.  Each comparison sends compact
arrays to shards of the key space.  A key that a batch holds many times is sent once, so
a very common passage does not pile up in one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.words import Words, mix, packed, slices, split_words, windows

WINDOW = 13
LONGEST = (2, 4, 6)  # words in a symbol after each round
CONTEXT = 4  # words on either side of a border that decide on it
SHARD_BYTES = 16 << 20
_ASKED = "shard int, doc_ids binary, keys binary"


def symbol_borders(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of the words that start a symbol of the last round."""
    names, starts = hashes, np.arange(len(hashes))
    for turn, longest in enumerate(LONGEST):
        if len(names) < 2:
            break
        coins = mix(names + np.uint64(turn + 1)) >> np.uint64(63)
        ends = np.append(starts[1:], len(hashes))
        join = (coins[:-1] == 0) & (coins[1:] == 1) & (ends[1:] - starts[:-1] <= longest) & (owner[starts[:-1]] == owner[starts[1:]])
        paired = np.append(names[1:], np.uint64(0))
        names = np.where(np.append(join, False), mix(names * np.uint64(3) + paired), names)
        keep = np.insert(~join, 0, True)
        names, starts = names[keep], starts[keep]
    return starts


def _inside(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Which runs of ``width`` words from the given positions lie in one text."""
    owner = words.text_of
    fits = (starts >= 0) & (starts + width <= len(owner))
    out = np.zeros(len(starts), bool)
    out[fits] = owner[starts[fits]] == owner[starts[fits] + width - 1]
    return out


def _border_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Borders with whole surroundings, and a 32-bit key of the words around each."""
    borders = symbol_borders(words.hashes, words.text_of)
    borders = borders[_inside(words, borders - CONTEXT, 2 * CONTEXT)]
    return borders, windows(words.hashes, 2 * CONTEXT)[borders - CONTEXT]


def _ask(ids: np.ndarray, keys: np.ndarray, n_shards: int, kind: type, earlier: bool) -> pa.RecordBatch:
    """Questions to the shards, from (document, key) pairs of one batch.

    Pairs whose answer is known from the batch itself travel apart, in answer groups.
    """
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    ids, keys = ids[fresh], keys[fresh]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    known = ~first
    if not earlier:  # the first one is shared as well
        known[:-1] |= first[:-1] & ~first[1:]
    shards = (keys % np.uint64(n_shards)).astype(np.int64)
    spread = n_shards + (ids % n_shards)
    group = np.concatenate([shards[first], spread[known]])
    ids, keys = np.concatenate([ids[first], ids[known]]), np.concatenate([keys[first], keys[known]])
    order = np.lexsort((ids, group))
    group, ids, keys = group[order], ids[order], keys[order] if kind is np.uint64 else (keys[order] >> np.uint64(32)).astype(kind)
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    bounds = np.append(cuts, len(group))
    return pa.RecordBatch.from_arrays([pa.array(group[cuts], pa.int32()), packed(ids, bounds), packed(keys, bounds)],
                                      names=["shard", "doc_ids", "keys"])


def _answers(asked: DataFrame, n_shards: int, kind: type, earlier: bool) -> DataFrame:
    """Per document, the keys that another document has too; with ``earlier``, one with a smaller id."""
    def answer(table: pa.Table) -> pa.Table:
        join = lambda name, of: np.frombuffer(b"".join(table[name].to_pylist()), of)
        ids, keys = join("doc_ids", np.int64), join("keys", kind)
        order = np.lexsort((ids, keys))
        ids, keys = ids[order], keys[order]
        if table["shard"][0].as_py() < n_shards and len(keys):
            fresh = keys[1:] != keys[:-1]
            repeated = np.concatenate([[False], ~fresh])
            if earlier:
                first = np.maximum.accumulate(np.where(repeated, 0, np.arange(len(keys))))
                repeated = ids > ids[first]
            else:
                repeated[:-1] |= ~fresh
            ids, keys = ids[repeated], keys[repeated]
        bucket = ids % n_shards
        order = np.lexsort((ids, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        bounds = np.append(cuts, len(ids))
        return pa.table({"bucket": pa.array(bucket[order][cuts], pa.int32()), "doc_ids": packed(ids[order], bounds), "keys": packed(keys[order], bounds)})

    def gather(table: pa.Table) -> pa.Table:
        """One row per document from all shards' answers."""
        ids, keys = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("doc_ids", np.int64), ("keys", kind)))
        order = np.argsort(ids, kind="stable")
        ids, keys = ids[order], keys[order]
        cuts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        return pa.table({"doc_id": ids[cuts], "keys": packed(keys, np.append(cuts, len(ids)))})

    found = asked.groupBy("shard").applyInArrow(answer, "bucket int, doc_ids binary, keys binary")
    return found.groupBy("bucket").applyInArrow(gather, "doc_id bigint, keys binary")


def _answered(words: Words, found: pa.Array, keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which of the keys are among the answers for their text."""
    out = np.zeros(len(keys), bool)
    starts = np.searchsorted(owner, np.arange(len(found) + 1))
    for i, answer in enumerate(found.to_pylist()):
        if answer and starts[i] < starts[i + 1]:
            own = slice(starts[i], starts[i + 1])
            out[own] = np.isin(keys[own], np.frombuffer(answer, keys.dtype))
    return out


def _ask_borders(n_shards: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            words = split_words(part["text"])
            borders, keys = _border_keys(words)
            yield _ask(part["doc_id"].to_numpy()[words.text_of[borders]], keys, n_shards, np.uint32, earlier=False)

    return ask


def _ask_windows(n_shards: int):
    """Ask for those windows whose inner borders are all shared."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            words = split_words(part["text"])
            borders, keys = _border_keys(words)
            shared = _answered(words, part["keys"], (keys >> np.uint64(32)).astype(np.uint32), words.text_of[borders])
            seen = np.zeros((2, len(words.hashes) + 1), np.int64)
            np.add.at(seen[0], borders + 1, shared)
            np.add.at(seen[1], borders + 1, ~shared)
            seen = seen.cumsum(axis=1)
            starts = np.arange(max(0, len(words.hashes) - WINDOW + 1))
            inner = seen[:, starts + WINDOW - CONTEXT + 1] - seen[:, starts + CONTEXT]
            starts = starts[(inner[0] > 0) & (inner[1] == 0) & _inside(words, starts, WINDOW)]
            yield _ask(part["doc_id"].to_numpy()[words.text_of[starts]], windows(words.hashes, WINDOW)[starts], n_shards, np.uint64, earlier=True)

    return ask


def _take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b, "text")):
        words = split_words(part["text"])
        keys = windows(words.hashes, WINDOW)
        starts = np.flatnonzero(_inside(words, np.arange(len(keys)), WINDOW))
        starts = starts[_answered(words, part["keys"], keys[starts], words.text_of[starts])]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        cover[starts] += 1
        cover[starts + WINDOW] -= 1
        kept = cover.cumsum()[:-1] == 0
        counts = np.diff(words.offsets)
        n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.offsets])
        texts = []
        for i, text in enumerate(part["text"].to_pylist()):
            own = (text or "").encode().split()
            texts.append(b" ".join(own if n_kept[i] == len(own) else compress(own, kept[words.offsets[i]:words.offsets[i + 1]])))
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts), pa.array(counts - n_kept), pa.array(texts, pa.binary()).cast(pa.string())],
                                         names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    A word goes if it lies in a run of ``WINDOW`` words that also starts in a document with a
    smaller id.  Runs are compared by 64-bit hashes.  A null text counts as empty.  Ids must
    be unique; rows without an id are left out.
    """
    docs = docs.where(docs[id_column].isNotNull()).select(
        docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n_shards = size // SHARD_BYTES + 8
    borders = _answers(docs.mapInArrow(_ask_borders(n_shards), _ASKED), n_shards, np.uint32, earlier=False)
    asked = docs.join(borders, "doc_id").mapInArrow(_ask_windows(n_shards), _ASKED)
    repeated = _answers(asked, n_shards, np.uint64, earlier=True)
    return docs.join(repeated, "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(
        _take_out, "doc_id bigint, n_words bigint, n_removed bigint, text string")
