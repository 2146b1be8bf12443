"""Exact token counts of texts of any length.

Huge texts are encoded in overlapping chunks.  Two neighbours are spliced at a
boundary that both found inside their overlap and that no context can move: a
space after a visible character, where byte-level tokenizers always start a new
piece.  An overlap without such a boundary is widened until there is one or the
text ends.  Between boundaries the tokenizer library does the encoding, once for
each distinct stretch a worker meets.

Null texts count as empty: no bytes and no tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import stretches
from farebox.llm.tables import read, text_or_empty, tokenizer_file

#: Characters of a chunk, and of the first overlap tried between two chunks.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

#: Stretches remembered by a Python worker; the memory is emptied when it is full.
REMEMBERED_STRETCHES = 400_000


class TokenCounter:
    """Counts tokens as the library does for a byte-level BPE ``.json`` file."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or not splitter["use_regex"] or spec["normalizer"]:
            raise ValueError(f"{path} is no byte-level tokenizer; its boundaries can't be proven stable")
        if splitter["add_prefix_space"] or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec["added_tokens"]
        ):
            raise ValueError(f"{path} adds or takes spaces around tokens")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def encode_chunk(self, text: str) -> tuple[list[int], list[int]]:
        """Stable boundaries of a chunk, its end included, and the tokens of each stretch before them."""
        cut = stretches(text)
        known = self.known
        if len(known) >= REMEMBERED_STRETCHES:
            known.clear()
        new = list({s for s in cut if s not in known})
        # Stretches between two boundaries stay apart when joined: one call encodes them all.
        inner = [s for s in new if s[0] == " " and not s[-1].isspace()]
        if inner:
            bounds = np.cumsum([len(s) for s in inner])
            found = self.tokenizer.encode("".join(inner), add_special_tokens=False)
            of = np.searchsorted(bounds, [start for start, _ in found.offsets], side="right")
            known.update(zip(inner, np.bincount(of, minlength=len(inner)).tolist(), strict=True))
        for stretch in new:
            if stretch not in known:
                known[stretch] = len(self.tokenizer.encode(stretch, add_special_tokens=False))
        ends, at = [], 0
        for stretch in cut:
            at += len(stretch)
            ends.append(at)
        counts = [known[s] for s in cut]
        for stretch in new:
            if len(stretch) > 64:
                del known[stretch]
        return ends, counts

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        total, start, end = 0, 0, min(len(text), self.chunk)
        ends, counts = self.encode_chunk(text[:end])
        while end < len(text):
            overlap = self.overlap
            while True:
                back = max(start, end - overlap)
                stop = min(len(text), back + max(self.chunk, 2 * overlap))
                next_ends, next_counts = self.encode_chunk(text[back:stop])
                # The last end of either side is where a chunk was cut, not a boundary.
                inner = {start + e for e in ends[:-1]}
                common = next((back + e for e in next_ends[:-1] if back + e in inner), None)
                if common is not None:
                    total += sum(n for e, n in zip(ends, counts, strict=True) if start + e <= common)
                    kept = [i for i, e in enumerate(next_ends) if back + e > common]
                    ends = [next_ends[i] + back - common for i in kept]
                    counts = [next_counts[i] for i in kept]
                    start, end = common, stop
                    break
                if back == start:
                    # Both begin at the same proven boundary, so the longer one replaces the other.
                    ends, counts, end = next_ends, next_counts, stop
                    break
                overlap *= 2
        return total + sum(counts)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Token count of a text column as ``long``."""

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(tokenizer_path).count).astype("int64")

    return tokens(text_or_empty(text))


def count_tokens_job(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokens = count_tokens(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
