"""Byte-level BPE encoding and decoding.

Encoding runs each piece of text through a finite-state transducer that is
compiled from the merge ranks while it is used. A state holds the
places that are still open, where a token that is not finished may begin; they
lie no further back than the longest token, which bounds how far the output lags
behind the input. Every (state, byte) pair is worked out once; later texts
only follow the stored transitions.

Decoding concatenates the tokens' bytes chunk by chunk and passes them
through an incremental UTF-8 decoder, which carries a character that is cut
between two chunks over to the next one.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import documents

#: How texts are split before encoding; tokens never cross these pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and rank."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _Known(dict):
    """Results by key, worked out at first use."""

    def __init__(self, work: Callable) -> None:
        self.work = work

    def __missing__(self, key):
        value = self[key] = self.work(key)
        return value


class Transducer:
    """The lazily built transducer of one vocabulary.

    A state is the set of open places: for each, the prefix-tree node that
    the bytes since then lead to. It maps a byte to the next state and to the
    tokens that may end there, longest first. The first of them that can stand
    behind the token before it is the last token of everything read so far, so
    going back from a position token by token gives the encoding up to there.

    Whatever follows, the next token begins at one of the open places. Going back
    from all of them soon leads to the same position, and the tokens up to there
    are final.
    """

    #: Bytes read between two looks for tokens that are final, in a long piece.
    LOOK_AHEAD = 1024
    _NOTHING = -1  # stands before the first token

    def __init__(self, ranks: dict[bytes, int], most_pairs: int = 1_000_000, most_moves: int = 500_000) -> None:
        self.ranks = ranks
        self.most_pairs, self.most_moves = most_pairs, most_moves
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.next_node: dict[int, int] = {}  # by node * 256 + byte
        self.token_at = [-1]  # the token that ends at a node
        self.depth = array("I", [0])  # bytes from the root to a node
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                edge = node << 8 | byte
                if edge not in self.next_node:
                    self.next_node[edge] = len(self.token_at)
                    self.token_at.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = self.next_node[edge]
            self.token_at[node] = rank
        self.inner = {edge >> 8 for edge in self.next_node}  # nodes that longer tokens pass
        self.halves: dict[int, tuple[int, int] | None] = {}
        self._forget_moves()
        self.pairs = 0
        self.may_follow = _Known(self._followed)  # by token, then by the token before it

    def _forget_moves(self) -> None:
        self.moves = 0
        self.states = _Known(lambda places: _Known(partial(self._move, places)))
        self.start = self.states[(0,)]

    def _move(self, places: tuple[int, ...], byte: int) -> tuple[_Known, tuple]:
        """Work out one transition: the next state and the tokens that may end there."""
        self.moves += 1
        nodes = [node for place in places if (node := self.next_node.get(place << 8 | byte)) is not None]
        tokens = [self.token_at[node] for node in nodes if self.token_at[node] >= 0]
        to = self.states[(*(node for node in nodes if node in self.inner), 0)]
        return to, tuple((token, -self.length[token], self.may_follow[token]) for token in tokens)

    def _followed(self, token: int) -> _Known:
        def follows(before: int) -> bool:
            self.pairs += 1
            return self._stay_apart(before, token)

        known = _Known(follows)
        known[self._NOTHING] = True
        return known

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self.halves:
            parts = [self.bytes_of[token][i : i + 1] for i in range(len(self.bytes_of[token]))]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                at = min(range(len(joined)), key=joined.__getitem__)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        Both tokens are taken apart, latest merge first. If at any moment the
        pieces that touch could have merged earlier than the merges that
        built the tokens around them, BPE would have joined them instead.
        """
        # The ranks of the merges that used up the touching pieces; until
        # the first of these, the pieces could have merged with each
        # other. Of equal ranks, the merge further left comes first.
        used_left = used_right = len(self.bytes_of)
        while True:
            across = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if across is not None and across < used_left and across <= used_right:
                return False
            if left > right and self._halves(left):
                used_left, left = left, self._halves(left)[1]
            elif self._halves(right):
                used_right, right = right, self._halves(right)[0]
            elif self._halves(left):
                used_left, left = left, self._halves(left)[1]
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece of text."""
        return [token for part in self.parts(piece) for token in part]

    def parts(self, piece: bytes) -> Iterator[list[int]]:
        """The token ids of one piece, as far as they are final after every
        ``LOOK_AHEAD`` bytes, and the others at the end."""
        if self.pairs > self.most_pairs:  # worked out again when needed
            self.pairs = 0
            for known in self.may_follow.values():
                known.clear()
                known[self._NOTHING] = True
        if self.moves > self.most_moves:
            self._forget_moves()
        state, ends = self.start, [self._NOTHING]
        for at in range(0, len(piece), self.LOOK_AHEAD):
            if at:
                final = self._final(state, ends)
                yield self._tokens(ends[: final + 1])
                del ends[:final]
            for byte in piece[at : at + self.LOOK_AHEAD]:
                state, tokens = state[byte]
                for token, back, follows in tokens:
                    if follows[ends[back]]:
                        break
                ends.append(token)
        yield self._tokens(ends)

    def _final(self, state: _Known, ends: list[int]) -> int:
        """The last position that going back from every open place leads to."""
        places = state.work.args[0]
        open_at = {len(ends) - 1 - self.depth[node] for node in places}
        while len(open_at) > 1:
            last = max(open_at)
            open_at.remove(last)
            open_at.add(last - self.length[ends[last]])
        return open_at.pop()

    def _tokens(self, ends: list[int]) -> list[int]:
        """Go back from the last position to the first, token by token."""
        found, at, length = [], len(ends) - 1, self.length
        while at:
            token = ends[at]
            found.append(token)
            at -= length[token]
        found.reverse()
        return found


class Encoder:
    """Encodes whole texts; ids come as little-endian unsigned 32-bit bytes.

    Pieces met before are looked up. Of these, the latest ``most_pieces`` and up
    to as many older ones are kept.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, most_pieces: int = 250_000) -> None:
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(split)
        self.most_pieces = most_pieces
        self.older: dict[str, bytes] = {}
        self.known = _Known(self._packed)

    def _packed(self, piece: str) -> bytes:
        return self.older.get(piece) or array("I", self.transducer.encode(piece.encode("utf-8", "replace"))).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self.known) > self.most_pieces:
            self.older, self.known = self.known, _Known(self._packed)
        return b"".join(map(self.known.__getitem__, self.pieces.findall(text)))


class Decoder:
    """Turns packed ids back into text, a chunk at a time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def chunks(self, packed: bytes, tokens: int = 65_536) -> Iterator[str]:
        """The text of the ids, in chunks; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(packed), 4 * tokens):
            ids = array("I", packed[at : at + 4 * tokens])
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield state.decode(b"", final=True)


class Ranks(NamedTuple):
    """A vocabulary file's lines, and a name for them."""

    name: str
    lines: list[str]


def read_ranks(spark: SparkSession, tokenizer_dir: str | None = None, file: str = RANKS_FILE) -> Broadcast:
    """The vocabulary (a fixed size), sent once to every executor."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), encoding="ascii") as lines:
        text = lines.read()
    return spark.sparkContext.broadcast(Ranks(hashlib.sha256(text.encode()).hexdigest(), text.splitlines()))


_coders: dict[str, tuple[Encoder, Decoder]] = {}


def _coder(ranks: Broadcast) -> tuple[Encoder, Decoder]:
    """One encoder and decoder per Python worker and vocabulary."""
    name, lines = ranks.value
    if name not in _coders:
        parsed = parse_ranks(lines)
        _coders[name] = (Encoder(parsed), Decoder(parsed))
    return _coders[name]


def _decoded_sha256(decoder: Decoder, ids: bytes) -> str:
    decoded = hashlib.sha256()
    for chunk in decoder.chunks(ids):
        decoded.update(chunk.encode())
    return decoded.hexdigest()


def encode(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every
    document. Null texts count as empty and have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _coder(ranks)
        for batch in batches:
            ids = pa.array((encoder.encode(text.as_py() or "") for text in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """``doc_id`` and ``text`` from ``encode``'s output."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decoder = _coder(ranks)
        for batch in batches:
            texts = pa.array(("".join(decoder.chunks(ids.as_py() or b"")) for ids in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """``encode``'s output with ``decoded_sha256``, the digest of the text (in
    UTF-8) that the ids decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coder(ranks)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            digests = pa.array((_decoded_sha256(decoder, i) for i in ids), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), digests], ["doc_id", "ids", "decoded_sha256"])

    schema = "doc_id long, ids binary, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def round_trip(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Encode every document and decode its ids again, in one pass.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8). Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coder(ranks)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(_decoded_sha256(decoder, ids))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests."""
    return round_trip(documents(spark, folder), read_ranks(spark))
