"""Byte-pair encoding (BPE) token counts using a heap and a linked list.

A word starts as one symbol per byte. The heap yields the lowest-ranked adjacent pair, leftmost first, and the
linked list merges it in constant time. Each merge removes one symbol, so the token count is the initial symbol count
minus the number of merges. This takes ``O(n log n)`` time for a word of any length and never produces token ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from mastwatch.llm.frames import make_text_udf, sanitize_text
from mastwatch.llm.vocabulary import (
    SLICE_BYTES,
    Chunker,
    build_tokenizer,
    read_tokenizer_definition,
)

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens that the ``tokenizers`` library produces for each full ``text``.

    Special tokens are not added, but each one that appears in a text counts as one token. Null or empty text has
    zero tokens. Pairs of equal rank merge leftmost first. All rows are preserved, including duplicates, and an
    existing ``n_tokens`` column is replaced. No shuffle is required.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    TokenCounter.check(definition)

    def make_batch_counter() -> Callable[[pa.Array], pa.Array]:
        counter = TokenCounter(definition)
        chunker = Chunker(counter.tokenizer, counter.count_chunks)

        def count_batch(texts: pa.Array) -> pa.Array:
            counts, indices = chunker.results(texts)
            return pa.array(
                indices.with_values(counts.to_numpy()[indices.values]).reduce(),
                pa.int64(),
            )

        return count_batch

    return docs.withColumn(
        "n_tokens",
        make_text_udf(make_batch_counter, "long", SLICE_BYTES)(sanitize_text()),
    )


def count_merges(symbols: list[str | None], ranks: dict[tuple[str, str], int]) -> int:
    """Merge a word's ``symbols`` in place until no adjacent pair has a rank, and return the number of merges."""
    get_rank, num_symbols = ranks.get, len(symbols)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # None is a sentinel after the last symbol and, at index -1, before the first. Pairs containing it have no rank.
    symbols.append(None)
    next_idx = list(range(1, num_symbols + 2))
    prev_idx = list(range(-1, num_symbols))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            # Stale heap entry: one of the two symbols has been merged since it was pushed.
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        num_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens within a task by applying BPE merges to the tokenizer's normalised, pre-tokenized words."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = build_tokenizer(definition)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.word_end = config["model"].get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.split_at_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        self.normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self.split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}

    @staticmethod
    def check(definition: str) -> None:
        """Raise ``ValueError`` if the tokenizer's token count cannot be computed as bytes minus merges."""
        config = json.loads(definition)
        model = config["model"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        covers_all_bytes = all(
            byte + suffix in model["vocab"]
            for byte in ByteLevel.alphabet()
            for suffix in ("", word_suffix)
        )
        if not covers_all_bytes or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError(
                "only byte-level tokenizers can be counted by their merges"
            )
        normalises_added_tokens = config["normalizer"] and any(
            token["normalized"] for token in config["added_tokens"]
        )
        has_match_flags = any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if (
            normalises_added_tokens
            or has_match_flags
            or model.get("ignore_merges")
            or model.get("continuing_subword_prefix")
        ):
            raise ValueError(
                "the tokenizer has options that change its count beyond its merges"
            )

    def count_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(list(map(self._count_chunk, chunks.to_pylist())), pa.int32())

    def _count_chunk(self, chunk: str) -> int:
        segments = self.split_at_specials(chunk)
        count = len(segments) - 1
        for segment in segments:
            for word, _ in self.split_words(self.normalise(segment)):
                count += self.known.get(word) or self._count_word(word)
        return count

    def _count_word(self, word: str) -> int:
        count = len(word) - count_merges(
            [*word[:-1], word[-1] + self.word_end], self.ranks
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self.known) >= _WORD_CACHE_SIZE:
                self.known.clear()
            self.known[word] = count
        return count
