"""Byte-level BPE encoding and decoding of text columns from a file of merge ranks.

Texts are split by the tokenizer's pattern; each distinct piece is encoded once per
task. Pieces of similar length form one padded matrix in which every row merges its
leftmost pair of lowest rank per step, until no pair of the row has a rank.

A null text encodes like the empty text, to no ids. Texts of any length are encoded whole.
"""

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.llm.storage import prepare
from rafflecast.llm.text_tasks import PairTable, text_chunks

#: How the published rank files split a text into pieces.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: The endings that the pattern lists first.
ENDINGS = re.compile("'(?:s|t|re|ve|m|ll|d)")

_NO_IDS = np.empty(0, np.int32)
_NO_RANK = np.int32(2**31 - 1)


class Splitter:
    """Cuts texts exactly as ``SPLIT_PATTERN`` does, by arrays of character classes.

    A class change starts a piece, a single space joins the piece that follows it, and
    the listed English endings form pieces of their own after an apostrophe.
    """

    SPACE, LETTER, NUMBER, OTHER = range(4)

    def __init__(self):
        every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
        self._class = np.full(len(every), self.OTHER, np.uint8)
        for kind, members in ((self.SPACE, r"\s+"), (self.LETTER, r"\p{L}+"),
                              (self.NUMBER, r"\p{N}+")):
            for run in regex.finditer(members, every):
                self._class[run.start():run.end()] = kind

    def split(self, text: str) -> list[str]:
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(code):
            return []
        kind = self._class[code]
        start = np.ones(len(code) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=start[1:-1])
        before = np.flatnonzero((kind[:-1] == self.SPACE) & start[1:-1])
        start[before] = True
        start[before[code[before] == ord(" ")] + 1] = False
        if "'" in text:
            self._cut_endings(text, kind, start)
        at = np.flatnonzero(start).tolist()
        return [text[a:b] for a, b in zip(at, at[1:])]

    def _cut_endings(self, text: str, kind: np.ndarray, start: np.ndarray) -> None:
        for ending in ENDINGS.finditer(text):
            if start[ending.start()]:
                start[ending.start() + 1:ending.end()] = False
                start[ending.end()] = True


class Codec:
    """Encoder and decoder over merge ranks, in which a token's rank is its id."""

    #: Pieces of more bytes are merged one by one through a heap: a matrix row would take
    #: time with the square of its length.
    LONG_PIECE = 256

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.splitter = ranks, Splitter()
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._pairs = PairTable(left, right, merged)

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank)
                        for token, rank in map(bytes.split, lines)})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shape = left.shape
        rank = self._pairs.get(np.maximum(left, 0).ravel(), np.maximum(right, 0).ravel())
        rank[(rank < 0) | (left.ravel() < 0) | (right.ravel() < 0)] = _NO_RANK
        return rank.reshape(shape)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, packed as 32-bit integers."""
        out = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > self.LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for rows in buckets.values():
            width = max(len(pieces[i]) for i in rows)
            step = max(1, 200_000 // width)
            for at in range(0, len(rows), step):
                self._merge_rows(pieces, rows[at:at + step], width, out)
        return out

    def _merge_rows(self, pieces, rows, width, out) -> None:
        raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8)
        ids = self._bytes[raw].reshape(len(rows), width)
        lengths = np.array([len(pieces[i]) for i in rows])
        ids[np.arange(width) >= lengths[:, None]] = -1
        rows = np.array(rows)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(rows), np.int64)
            best = (rank[np.arange(len(rows)), at] if rank.shape[1]
                    else np.full(len(rows), _NO_RANK))
            done = best == _NO_RANK
            if done.any():
                ended = ids[done]
                sizes = np.cumsum((ended >= 0).sum(axis=1) * 4).tolist()
                packed = ended[ended >= 0].tobytes()
                for i, start, stop in zip(rows[done].tolist(), [0, *sizes], sizes):
                    out[i] = packed[start:stop]
                rows, ids, rank, at, best = (x[~done] for x in (rows, ids, rank, at, best))
            if not len(rows):
                break
            # Each row left loses one token and one pair, so the matrices stay rectangular.
            each = np.arange(len(rows))
            ids[each, at] = best
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(rank.shape, bool)
            keep[each, at] = False
            rank = rank[keep].reshape(len(rows), -1)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < rank.shape[1])
                row, col = each[ok], side[ok]
                rank[row, col] = self._rank(ids[row, col], ids[row, col + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # of the token that starts here
        start_before = list(range(-1, n))  # of the token that ends where this one starts
        heap = [(r, i, i + 2) for i in range(n - 1)
                if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle in (0, n) or end[middle] != stop:
                continue  # one of the two has been merged since
            end[i], end[middle] = stop, 0
            if stop < n:
                start_before[stop] = i
                if (r := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(piece[start_before[i]:stop])) is not None:
                heapq.heappush(heap, (r, start_before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:end[i]]])
            i = end[i]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts, known: dict[str, bytes] | None = None,
               max_pieces: int = 120_000) -> Iterator[np.ndarray]:
        """The ids of every text; ``known`` keeps encoded pieces until there are ``max_pieces``."""
        known = {} if known is None else known
        for chunk in text_chunks(texts):
            found = [self.splitter.split(text) for text in chunk]
            if len(known) > max_pieces:
                known.clear()
            new = list({piece for pieces in found for piece in pieces if piece not in known})
            known.update(zip(new, self.encode_pieces([p.encode() for p in new]), strict=True))
            for pieces in found:
                yield np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def load_codec(spark: SparkSession, ranks_file: str):
    """Read a rank file once and send the codec to the executors."""
    prepare(spark)
    return spark.sparkContext.broadcast(Codec.from_file(ranks_file))


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, _NO_IDS])))


def encode_column(codec, text: Column) -> Column:
    """Token ids of a text column, as an array of integers (null text: no ids)."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}
        for batch in batches:
            yield _id_lists(list(codec.value.encode((value.as_py() for value in batch), known)))
    return encode(text)


def decode_column(codec, ids: Column) -> Column:
    """Bytes of an array of token ids (null: null)."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if row.values is None
                            else codec.value.decode(row.values.to_numpy(zero_copy_only=False))
                            for row in batch], pa.binary())
    return decode(ids)


def coded_column(codec, text: Column) -> Column:
    """A struct of the ``ids`` of a text column and the bytes ``decoded`` from them."""
    @F.arrow_udf("ids array<int>, decoded binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}
        for batch in batches:
            ids = list(codec.value.encode((value.as_py() for value in batch), known))
            yield pa.StructArray.from_arrays(
                [_id_lists(ids), pa.array(map(codec.value.decode, ids), pa.binary())],
                ["ids", "decoded"])
    return code(text)


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: its token ids, and the bytes that they decode to."""
    codec = load_codec(docs.sparkSession, ranks_file)
    return docs.select("doc_id", coded_column(codec, F.col("text")).alias("coded")).select(
        "doc_id", "coded.*")
