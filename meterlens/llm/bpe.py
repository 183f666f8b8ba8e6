"""Byte-pair encoding and decoding of whole texts, exactly as the tokenizer file defines it.

White space always separates tokens for tokenizers that drop it, so a text's tokens
are those of its words, and each distinct word is encoded once per task.  A long word,
a text that offers no place to split, is encoded by tree concatenation: its pieces are
encoded in parallel, then neighbours are joined pairwise.  To join two sides, a
window around the border is encoded again; it grows until its tokens agree with the
left side's near its start and with the right side's near its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

LEAF_CHARS = 2048
LONG_WORD = 2 * LEAF_CHARS
CACHED_WORDS = 250_000


def split_points(tokenizer, text: str) -> list[int]:
    """Starts of the parts that the tokenizer encodes independently of each other."""
    normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    if len(normal) != len(text):
        return []
    return [span[0] for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


def _spans(encoding, shift: int) -> list[tuple[int, int, int]]:
    """Each token as (start, end, id), with character positions in the whole text."""
    return [(a + shift, b + shift, i) for (a, b), i in zip(encoding.offsets, encoding.ids, strict=True)]


def join_tokens(tokenizer, text: str, left: list, right: list, width: int = 32) -> list:
    """Tokens of a stretch of ``text`` from those of its two neighbouring parts.

    The window's tokens are taken between the first run of tokens it shares with the left
    side and the last run it shares with the right side.  Three tokens in a row have to be
    the same on either side, unless the window reaches that side's outer end.
    """
    start, border, stop = left[0][0], left[-1][1], right[-1][1]
    while True:
        low, high = max(start, border - width), min(stop, border + width)
        low = max((t[0] for t in left if t[0] <= low), default=start)
        high = min((t[1] for t in right if t[1] >= high), default=stop)
        window = _spans(tokenizer.encode(text[low:high], add_special_tokens=False), low)
        begin = 0 if low == start else _agreed(window, set(left), range(len(window) - 2))
        end = len(window) if high == stop else _agreed(window, set(right), range(len(window) - 3, -1, -1))
        if begin is not None and end is not None and begin <= end:
            head = [] if low == start else left[:left.index(window[begin])]
            tail = [] if high == stop else right[right.index(window[end]):]
            return head + window[begin:end] + tail
        width *= 2


def _agreed(window: list, side: set, places: range) -> int | None:
    return next((i for i in places if all(t in side for t in window[i:i + 3])), None)


def encode_long(tokenizer, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of a text without white space, by tree concatenation of its pieces.

    Pieces end where the tokenizer itself splits, if it does so inside the piece.
    """
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    points = split_points(tokenizer, text)
    if not points or any(s in text for s in special):
        return tokenizer.encode(text, add_special_tokens=False).ids
    own = np.array(points)
    cuts = [0]
    while len(text) - cuts[-1] > leaf_chars:
        at = own[np.searchsorted(own, cuts[-1] + leaf_chars, side="right") - 1]
        cuts.append(int(at) if at > cuts[-1] else cuts[-1] + leaf_chars)
    cuts.append(len(text))
    pieces = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    level, edges = [_spans(e, a) for e, a in zip(pieces, cuts)], set(points)
    while len(level) > 1:
        pairs = [(level[i], level[i + 1]) for i in range(0, len(level) - 1, 2)]
        joined = [a + b if b[0][0] in edges else join_tokens(tokenizer, text, a, b) for a, b in pairs]
        level = joined + level[len(pairs) * 2:]
    return [t[2] for t in level[0]]


class WordCoder:
    """Encodes texts word by word, remembering the ids of recent words, and decodes ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.tokens = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token

    def _ids(self, word: bytes) -> bytes:
        """Encode a word that is not among the recent ones."""
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            long = len(text) > LONG_WORD
            ids = np.array(encode_long(self.tokenizer, text) if long else self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            if long:
                return ids
        if len(self.recent) >= CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        self.recent[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        data = text.encode()
        if self.folds_case:  # ASCII letters only; names of special tokens keep their case
            folded = data.lower()
            data = data if any(s in folded for s in self.special) else folded
        return b"".join([self.recent.get(w) or self._ids(w) for w in data.split()])

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; without a decoder that is the tokens joined by spaces."""
        values = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, values))
        return self.tokenizer.decode(values, skip_special_tokens=False)


def _batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Collect (row, size) pairs into batches of bounded size."""
    held, size = [], 0
    for row, n in rows:
        held.append(row)
        size += n
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema)], schema=schema)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 decode: bool = False) -> DataFrame:
    """Per row: its id, ``n_tokens`` and ``ids``, the tokens as little-endian unsigned 32-bit integers.

    With ``decode`` the text decoded from the ids is added as ``decoded``.  A null text
    counts as empty and has no tokens.  Every row gives one row, also if ids repeat or are
    null.  ``tokenizer_path`` names a tokenizer file that every executor has, whose
    normalizer or splitting drops white space.
    """
    fields = [("doc_id", pa.int64(), LongType()), ("n_tokens", pa.int64(), LongType()), ("ids", pa.binary(), BinaryType())]
    fields += [("decoded", pa.string(), StringType())] * decode
    schema = pa.schema([f[:2] for f in fields])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(tokenizer_path)

        def rows() -> Iterator[tuple[tuple, int]]:
            for batch in batches:
                for doc_id, text in zip(batch[0], batch[1], strict=True):
                    ids = coder.encode(text.as_py() or "")
                    text = [coder.decode(ids)] * decode
                    yield (doc_id.as_py(), len(ids) // 4, ids, *text), len(ids) * (3 if decode else 1)

        yield from _batches(rows(), schema)

    return docs.select(docs[id_column].cast("bigint"), docs[text_column]).mapInArrow(
        code, StructType([StructField(name, kind) for name, _, kind in fields]))
