"""Byte-level BPE encoding and decoding with a rank queue.

Texts are split by the tokenizer's pattern and every piece is merged on its own:
the adjacent pair of lowest rank first, the leftmost of equal ranks before the
others.  ``RankQueue`` finds those pairs without rescanning, so a piece of n bytes
costs about n log n steps even when a text is one enormous word.

Null texts encode as empty texts; an empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read, text_or_empty, tokenizer_file

#: Splits text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: A space that no piece is sure to start with.
SPACE_AFTER_SPACE = re.compile(r" (?<=\s\s)")

#: Bytes of stretches remembered by a Python worker; the memory is emptied when it is full.
REMEMBERED_BYTES = 80 << 20

#: Bytes that a remembered stretch takes beside its characters and ids.
STRETCH_BYTES = 200

#: Characters of text that are encoded at once.
BATCH_CHARS = 1_000_000


class RankQueue:
    """Positions queued by merge rank.

    A bucket for each rank holds arrays of positions.  A bitmap of two levels, 256
    ranks to a word, marks the ranks whose buckets are in use, so two
    find-first-set steps give the lowest rank.
    """

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, at, end in zip(
            ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)], strict=True
        ):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[at:end]]
                high = rank >> 8
                self.words[high] = self.words.get(high, 0) | 1 << (rank & 255)
                self.top |= 1 << high
            else:
                bucket.append(positions[at:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in order; only while ``top`` is not 0."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        self.words[high] = word = word & (word - 1)
        if not word:
            self.top &= self.top - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


def stretches(text: str) -> list[str]:
    """A text cut at every space that follows a visible character.

    The pattern always starts a piece there, whatever stands before or after.
    """
    words = text.split(" ")
    if text and text[0] != " " and not text[-1].isspace() and not SPACE_AFTER_SPACE.search(text):
        return [words[0], *[" " + word for word in words[1:]]]
    found, held = [], ""
    for n, word in enumerate(words):
        word = f"{held} {word}" if n else word
        if word and not word[-1].isspace():
            found.append(word)
            held = ""
        else:
            held = word
    return [*found, held] if held else found


class ByteBPE:
    """A byte-level BPE vocabulary: token bytes with their ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.numbers = {i: i for i in self.tokens}
        self.decimals = {i: str(i) for i in self.tokens}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        # Every way to make a token of two others: both ids as one number, and the rank.
        made = {
            ranks[t[:i]] << 32 | ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.pairs = np.array(sorted(made))
        self.pair_ranks = np.array([made[pair] for pair in self.pairs.tolist()])
        #: Tokens that a later merge can take to a lower rank than their own.
        self.unsteady = {
            half for pair, rank in made.items() for half in (pair >> 32, pair & 0xFFFFFFFF) if half > rank
        }
        self.split = regex.compile(pattern).findall
        self.known: dict[str, list[int]] = {}
        self.held = 0

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Reads lines of base64 token and rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def rank_of(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """The merge ranks of tokens that meet, -1 for none."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], -1)

    def _lower_follows(self, rank, at, token, first, before, after) -> bool:
        """Whether merging at these positions, one after the other, makes a pair of lower rank."""
        end = after[after[at]]
        right = end[~first[end]]
        left = before[at[~first[at]]]
        swallowed = np.isin(before[at[~first[at]]], after[at])
        made = np.concatenate(
            [self.rank_of(rank, token[right]), self.rank_of(np.where(swallowed, rank, token[left]), np.array(rank))]
        )
        return bool(((made >= 0) & (made < rank)).any())

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece; all pieces share one queue.

        Their parts form one linked list by their start, in which no pair reaches
        over the start of a piece.  A queued position is stale, and skipped, when its
        part is gone or its pair has another rank by now.  Equal ranks merge together,
        unless that would pass over a lower rank: then only the first of each piece does.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        if not n:
            return [[] for _ in pieces]
        sizes = np.array([len(piece) for piece in pieces])
        piece_of = np.repeat(np.arange(len(pieces)), sizes)
        first = np.ones(n + 1, bool)
        first[1:n] = piece_of[1:] != piece_of[:-1]
        token = self.single[data]
        alive = np.ones(n, bool)
        after, before = np.arange(1, n + 1), np.arange(-1, n)
        pair_rank = np.full(n, -1)
        pair_rank[:-1] = np.where(first[1:n], -1, self.rank_of(token[:-1], token[1:]))
        queue = RankQueue()
        waiting = np.flatnonzero(pair_rank >= 0)
        queue.push(pair_rank[waiting], waiting)
        while queue.top:
            rank, at = queue.pop()
            at = at[pair_rank[at] == rank]
            if len(at) > 1:
                waiting = at
                # In a chain of pairs that share parts, as in "aaaa", every other one merges.
                starts = np.append(True, after[at[:-1]] != at[1:])
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0]
                if rank in self.unsteady and self._lower_follows(rank, at, token, first, before, after):
                    leading = np.diff(piece_of[waiting], prepend=-1) > 0
                    later = waiting[~leading]
                    queue.push(np.full(len(later), rank), later)
                    at = waiting[leading]
            if not len(at):
                continue
            gone = after[at]
            end = after[gone]
            alive[gone] = False
            pair_rank[gone] = pair_rank[at] = -1
            after[at] = end
            token[at] = rank
            joined = ~first[end]
            at_left, right = at[joined], end[joined]
            before[right] = at_left
            pair_rank[at_left] = self.rank_of(rank, token[right])
            at_right = at[~first[at]]
            left = before[at_right]
            pair_rank[left] = self.rank_of(token[left], token[at_right])
            changed = np.concatenate([at_left, left])
            changed = changed[pair_rank[changed] >= 0]
            queue.push(pair_rank[changed], changed)
        # The vocabulary's own numbers, so that remembered ids take no room of their own.
        ids = list(map(self.numbers.__getitem__, token[alive].tolist()))
        ends = np.cumsum(np.bincount(piece_of[alive], minlength=len(pieces))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; stretches that repeat are merged once."""
        known = self.known
        if self.held >= REMEMBERED_BYTES:
            known.clear()
            self.held = 0
        rows, gaps = [], []
        for text in texts:
            words = stretches(text)
            rows.append(row := list(map(known.get, words)))
            if None in row:
                gaps += [(row, k, words[k]) for k, ids in enumerate(row) if ids is None]
        new = {word: self.split(word) for word in {word for _, _, word in gaps}}
        pieces = list({p for found in new.values() for p in found if p not in known})
        data = [piece.encode() for piece in pieces]
        merged = iter(self.merge([d for d in data if d not in self.ranks]))
        ids = ([self.ranks[d]] if d in self.ranks else next(merged) for d in data)
        known.update(zip(pieces, ids, strict=True))
        known.update((word, [i for p in found for i in known[p]]) for word, found in new.items())
        for row, k, word in gaps:
            row[k] = known[word]
        for stretch in [*pieces, *new]:
            if len(stretch) > 64:
                known.pop(stretch, None)
            else:
                self.held += STRETCH_BYTES + 2 * len(stretch)
        return [list(chain.from_iterable(row)) for row in rows]

    def encode(self, text: str) -> list[int]:
        return self.encode_batch([text])[0]

    def decode(self, ids) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def batches(texts: Iterable[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Texts in lists of about ``chars`` characters, longer texts alone."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> ByteBPE:
    return ByteBPE.from_file(path)


def encode(text: Column, ranks_file: str) -> Column:
    """Token ids of a text column as ``array<int>``."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encode_batch = _vocabulary(ranks_file).encode_batch
        return pd.Series([ids for batch in batches(texts) for ids in encode_batch(batch)], dtype=object)

    return ids(text_or_empty(text))


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.pandas_udf("binary")
    def content(batch: pd.Series) -> pd.Series:
        return batch.map(lambda x: _vocabulary(ranks_file).decode(x.tolist()))

    return content(F.coalesce(ids, F.array().cast("array<int>")))


def encoded_digests(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document.

    The digests are of the decimal ids, joined by single spaces, and of the bytes they decode
    to.  They are taken next to the encoder, so neither ids nor bytes of whole texts leave the
    Python worker, which holds those of some ``BATCH_CHARS`` characters at a time.
    """

    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe = _vocabulary(ranks_file)
        rows = [
            (len(ids), sha256(" ".join(map(bpe.decimals.__getitem__, ids)).encode()).hexdigest(), sha256(bpe.decode(ids)).hexdigest())
            for batch in batches(texts) for ids in bpe.encode_batch(batch)
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests(text_or_empty()).alias("coded")).select("doc_id", "coded.*")


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes, by document."""
    return encoded_digests(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
