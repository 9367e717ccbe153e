"""Byte-level BPE: turn texts into token ids and back.

A text is split into pieces by a pattern, and the bytes of each piece merge pair
by pair: always the pair whose merged token has the lowest rank, the leftmost
among equals.  Here the different pieces of many texts merge together.  Pieces of
similar length lie in one matrix, a row each, and every round merges one pair in
each row; rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Lookup, ranges
from tidemark.llm.tables import prepare, read
from tidemark.llm.text import Texts, chunks

#: Pieces: contractions, words, numbers, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Longer pieces merge with a heap: in a matrix the work grows with the square of the length.
LONGEST_ROW = 1024
#: Pieces a task remembers the tokens of.
REMEMBERED = 1_000_000
NO_PAIR = np.int32(2**31 - 1)

SPACE, LETTER, NUMBER, OTHER = range(4)


@cache
def character_classes() -> np.ndarray:
    """For every code point whether it is white space, a letter, a number or something else."""
    spaces = {*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
    kinds = {"L": LETTER, "N": NUMBER}
    return np.array(
        [SPACE if c in spaces else kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8
    )


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and where each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    lead = points.copy()
    for least, most, extra in ((0xC0, 0xDF, 1), (0xE0, 0xEF, 2), (0xF0, 0xF7, 3)):
        long = np.flatnonzero((lead >= least) & (lead <= most))
        found = lead[long] - least
        for i in range(1, extra + 1):
            found = found << 6 | data[at[long] + i] & 0x3F
        points[long] = found
    return points, at


def piece_starts(texts: Texts) -> np.ndarray:
    """Where the pieces of all texts begin: the matches of PATTERN, found for all at once."""
    if not len(texts.data):
        return np.zeros(0, np.int64)
    points, at = code_points(texts.data)
    n, kind = len(points), character_classes()[points]
    begins = np.zeros(n + 1, bool)
    begins[np.searchsorted(at, texts.offsets)] = True
    space, blank = kind == SPACE, points == 0x20
    changes = np.ones(n, bool)
    changes[1:] = kind[1:] != kind[:-1]
    # One blank joins the run after it; other white space before a run stands alone.
    joined = np.zeros(n, bool)
    joined[1:] = blank[:-1] & ~space[1:]
    starts = changes & ~joined | begins[:n]
    starts[:-1] |= space[:-1] & ~space[1:] & ~begins[1:n]
    # Contractions: an apostrophe that begins a piece takes its letters along.
    quotes = np.flatnonzero(starts & (points == 0x27))
    padded = np.concatenate((np.where(begins[:n], -points, points), [0, 0, 0]))
    first, second = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for ending in ("re", "ve", "ll"):
        long |= (first == ord(ending[0])) & (second == ord(ending[1]))
    starts[quotes[short | long] + 1] = False
    after = np.concatenate((quotes[short] + 2, quotes[long] + 3))
    starts[after[after < n]] = True
    return at[starts]


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class Vocabulary:
    """The tokens by rank, with lookups by bytes and by pairs of tokens."""

    def __init__(self, tokens: list[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.byte_ranks = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        texts = Texts(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]))
        self.whole = Lookup(-1)
        self.whole.add(texts.hashes(texts.offsets[:-1], texts.offsets[1:]), np.arange(len(tokens), dtype=np.int32))
        pairs = {
            (left << 32 | right) + 1: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        }
        self.pairs = Lookup(NO_PAIR)
        self.pairs.add(np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the tokens that pairs of tokens make, or NO_PAIR; -1 pairs with nothing."""
        # With a -1 the key has bits that no key in the table has.
        return self.pairs.get((left.astype(np.int64) << 32 | right.astype(np.int64)).view(np.uint64) + np.uint64(1))

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of byte ranges with these hashes, one after the other, and their numbers."""
        lengths = ends - starts
        whole = self.whole.get(hashes)
        known = np.flatnonzero(whole >= 0)
        parts = [(known, np.ones(len(known), np.int64), whole[known])]
        for i in np.flatnonzero((whole < 0) & (lengths > LONGEST_ROW)).tolist():
            tokens = self._merge_long(data[starts[i] : ends[i]].tobytes())
            parts.append((np.array([i]), np.array([len(tokens)]), tokens))
        width = 0
        while width < LONGEST_ROW:
            narrower, width = width, width + 4 if width < 32 else 2 * width
            rows = np.flatnonzero((whole < 0) & (lengths > narrower) & (lengths <= width))
            step = (1 << 17) // width
            for i in range(0, len(rows), step):
                parts += self._merge_rows(data, starts, lengths, rows[i : i + step], width)
        counts = np.zeros(len(starts), np.int64)
        for rows, numbers, _ in parts:
            counts[rows] = numbers
        out, first = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
        for rows, numbers, tokens in parts:
            out[ranges(first[rows], numbers)] = tokens
        return out, counts

    def _merge_rows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge the pieces ``rows`` in one matrix; yields rows that are done, their numbers of tokens, and these."""
        column, lengths = np.arange(width), lengths[rows]
        held = data[np.minimum(starts[rows][:, None] + column, len(data) - 1)]
        tokens = np.where(column < lengths[:, None], self.byte_ranks[held], np.int32(-1))
        pairs = np.full(tokens.shape, NO_PAIR)
        pairs[:, :-1] = self.merged(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(-1, width - 1)
        while len(rows):
            at = pairs.argmin(axis=1)  # the leftmost of equal ranks
            best = pairs[np.arange(len(rows)), at]
            done = best == NO_PAIR
            if done.any():
                numbers = lengths[done]
                yield rows[done], numbers, tokens[done][np.arange(tokens.shape[1]) < numbers[:, None]]
                rows, tokens, pairs, lengths, at, best = (x[~done] for x in (rows, tokens, pairs, lengths, at, best))
                if not len(rows):
                    return
            lengths -= 1
            width, every = int(lengths.max()), np.arange(len(rows))
            after = np.arange(width) > at[:, None]
            tokens = np.where(after, tokens[:, 1 : width + 1], tokens[:, :width])
            pairs = np.where(after, pairs[:, 1 : width + 1], pairs[:, :width])
            tokens[every, at] = best
            right = np.where(at + 1 < lengths, tokens[every, np.minimum(at + 1, width - 1)], np.int32(-1))
            left = np.where(at > 0, tokens[every, np.maximum(at - 1, 0)], np.int32(-1))
            new = self.merged(np.concatenate((left, best)), np.concatenate((best, right)))
            pairs[every, np.maximum(at - 1, 0)] = new[: len(rows)]
            pairs[every, at] = new[len(rows) :]

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """One long piece, with the possible merges in a heap and the tokens as a linked list."""
        tokens = self.byte_ranks[np.frombuffer(piece, np.uint8)]
        heap = [(r, i) for i, r in enumerate(self.merged(tokens[:-1], tokens[1:]).tolist()) if r != NO_PAIR]
        heapq.heapify(heap)
        n, ranks = len(piece), self.ranks
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def rank_at(i: int) -> int | None:
            """The rank of the token at byte i with the one after it."""
            middle = following[i]
            return ranks.get(piece[i : following[middle]]) if middle < n else None

        while heap:
            rank, i = heapq.heappop(heap)
            if following[i] < 0 or rank_at(i) != rank:
                continue  # one of the two has merged since
            gone = following[i]
            following[i], following[gone] = following[gone], -1
            if following[i] < n:
                before[following[i]] = i
            for j in (i, before[i]):
                if j >= 0 and (r := rank_at(j)) is not None:
                    heapq.heappush(heap, (r, j))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : following[i]]])
            i = following[i]
        return np.array(out, np.int32)


class Encoder:
    """Encodes texts and remembers the tokens of pieces it has met, by the pieces' hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known = Lookup(-1)
        self.tokens, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of ``texts`` in a row, and where those of each text begin and the last end."""
        if self.known.size > REMEMBERED:
            self._forget()
        starts = piece_starts(texts)
        ends = np.append(starts[1:], len(texts.data))[: len(starts)]
        hashes = texts.hashes(starts, ends)
        number = self.known.get(hashes)
        new = np.flatnonzero(number < 0)
        if len(new):
            _, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            tokens, counts = self.vocabulary.encode_pieces(texts.data, starts[first], ends[first], hashes[first])
            self.known.add(hashes[first], np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(first), dtype=np.int32))
            self.tokens = np.concatenate((self.tokens, tokens))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
            number[new] = self.known.get(hashes[new])
        lengths = self.starts[number + 1] - self.starts[number]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.tokens[ranges(self.starts[number], lengths)], total[np.searchsorted(starts, texts.offsets)]


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text): doc_id and ids, little-endian 32-bit token ids.

    ``ranks_path`` names a file of token ranks that the driver can read.  The
    strings of special tokens count as ordinary text.  Null and empty texts give
    no ids.  Repeated rows stay, and further columns don't matter.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value))
        for batch in chunks(batches, "text"):
            ids, offsets = encoder.encode(Texts.of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binaries(ids.astype("<u4"), offsets * 4)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of ``tokens`` (doc_id, ids) stand for."""
    prepare(tokens.sparkSession)
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) for t in shared.value])
        starts, held = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(shared.value), np.uint8)
        for batch in chunks(batches, "ids"):
            packed = batch.column("ids").to_pylist()
            ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
            total = np.concatenate(([0], np.cumsum(lengths[ids])))
            ends = total[np.cumsum([0, *(len(p) // 4 for p in packed)])]
            text = binaries(held[ranges(starts[ids], lengths[ids])], ends)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), text], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded binary")


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column of the byte strings of ``data`` between the byte offsets."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def default_ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and SHA-256 of every document's tokens, and SHA-256 of the bytes they decode to."""
    path = default_ranks_path()
    tokens = decode(encode(read(spark, root, "documents"), path), path)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
