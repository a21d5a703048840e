"""Distributed byte-pair encoding (BPE) using tree concatenation, and decoding.

Long texts are recursively halved into short leaves, ignoring word boundaries, and the leaves are encoded in parallel
tasks. The halves are then merged bottom-up: a window around each boundary is re-encoded and doubled in size until its
tokens match both sides. A token sequence is the BPE encoding of its text if and only if every adjacent pair is
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Tokens beyond the matching ones therefore cannot
change, and the result is identical to encoding the whole text at once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    log2,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from mastwatch.llm.arrays import (
    RaggedArray,
    bounded_slices,
    sizes_to_offsets,
    make_struct_array,
)
from mastwatch.llm.frames import (
    chunk_text,
    row_key,
    make_text_udf,
    text_group_slices,
    sanitize_text,
)
from mastwatch.llm.vocabulary import (
    SLICE_BYTES,
    Chunker,
    build_tokenizer,
    read_tokenizer_definition,
    token_ids,
)

# Initial window size in characters on each side of a boundary. The longest special token's length is added to it.
_INITIAL_WINDOW_RADIUS = 32
_CHUNK_BYTES_PER_BATCH = 1 << 15
_TOKENS_PER_BATCH = 1 << 19


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 1 << 15,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` and return ``doc_id`` and ``ids``, exactly matching the ``tokenizers`` library.

    Special tokens are not added, but any that appear in the text are mapped to their ids. Texts of up to
    ``leaf_chars`` characters form a single leaf and are not shuffled. ``decode`` adds a ``decoded`` column equivalent
    to :func:`decode_token_ids`, which avoids sending the ids to a second Python worker.

    Null text is treated as empty and yields no tokens. Every input row produces an output row, including duplicate
    rows and rows with null or non-unique ids. Other columns are ignored, and empty input produces empty output.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    definition = read_tokenizer_definition(tokenizer_path)
    encode_leaf = make_text_udf(
        lambda: TreeEncoder(definition).encode_leaves, "array<int>", SLICE_BYTES
    )
    return_type = "ids array<int>, decoded string" if decode else "ids array<int>"

    def make_encode_fn(
        method: Callable[[TreeEncoder, pa.Array], pa.ListArray],
    ) -> Callable[[pa.Array], pa.StructArray]:
        encoder = TreeEncoder(definition)
        decoder = _Decoder(definition) if decode else None

        def encode(inputs: pa.Array) -> pa.StructArray:
            ids = method(encoder, inputs)
            return (
                make_struct_array(ids=ids, decoded=decoder.decode(ids))
                if decode
                else make_struct_array(ids=ids)
            )

        return encode

    @arrow_udf(return_type)
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for trees in (
            sub_batch for batch in batches for sub_batch in text_group_slices(batch)
        ):
            encode = encode or make_encode_fn(TreeEncoder.concatenate_rows)
            yield encode(trees)

    length = F.length(sanitize_text())
    tree_depth = ceil(log2(length / leaf_chars))
    leaves = chunk_text(sanitize_text(), ceil(length / F.pow(2, tree_depth)))
    leaf_struct = struct("leaf", "text", "ids")
    long_docs = (
        docs.filter(length > leaf_chars)
        .select(row_key(), "text", spark_partition_id().alias("origin"))
        .select("row_key", "origin", posexplode(leaves).alias("leaf", "text"))
        # This shuffle distributes a text's leaves across tasks. Duplicate rows are encoded once per source
        # partition, so no task has to write more copies than a single task read.
        .groupBy("row_key", "origin", "leaf", "text")
        .count()
        .withColumn("ids", encode_leaf(col("text")))
        .groupBy("row_key", "origin", "count")
        .agg(sort_array(collect_list(leaf_struct)).alias("leaves"))
        .select(
            "row_key.doc_id",
            explode(array_repeat(merge_leaves("leaves"), col("count").cast("int"))),
        )
    )
    encode_text = make_text_udf(
        lambda: make_encode_fn(TreeEncoder.encode_leaves), return_type, SLICE_BYTES
    )
    short_docs = docs.filter(length <= leaf_chars).select(
        "doc_id", encode_text(sanitize_text()).alias("encoding")
    )
    return short_docs.union(long_docs).select("doc_id", "encoding.*")


def decode_token_ids(ids: Column, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, matching ``tokenizers`` with ``skip_special_tokens=False``.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = None
        for batch in batches:
            decoder = decoder or _Decoder(definition)
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            yield from (
                decoder.decode(batch[row_slice])
                for row_slice in bounded_slices(sizes, _TOKENS_PER_BATCH)
            )

    return decode(ids)


class TreeEncoder:
    """Executor-side encoder that tokenizes leaves and merges the leaves of each text."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = build_tokenizer(definition)
        special_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.first_reach = _INITIAL_WINDOW_RADIUS + max(
            (len(token.content) for token in special_tokens), default=0
        )
        self.chunker = Chunker(self.tokenizer, partial(_encode_chunks, self.tokenizer))

    def encode_leaves(self, texts: pa.Array) -> pa.ListArray:
        chunk_token_ids, chunk_indices = self.chunker.results(texts)
        ordered_ids = chunk_token_ids.take(chunk_indices.values)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(chunk_indices.offsets), ordered_ids.values
        )

    def concatenate_rows(self, trees: pa.ListArray) -> pa.ListArray:
        """Merge each row's leaves into one token sequence. Each leaf is a struct with ``text`` and ``ids``."""
        rows = (tree.values for tree in trees)
        ids = [
            self.concatenate(
                row.field("text").to_pylist(), RaggedArray.from_lists(row.field("ids"))
            )
            for row in rows
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def concatenate(self, texts: Sequence[str], ids: RaggedArray) -> np.ndarray:
        """Return the token ids of a full text, given the texts and token ids of its leaves."""
        return self._subtree(texts, ids, 0, len(texts))[1] if texts else ids.values

    def _subtree(
        self, texts: Sequence[str], ids: RaggedArray, start: int, stop: int
    ) -> tuple[str, np.ndarray]:
        if stop - start == 1:
            return texts[start], ids[start]
        middle = (start + stop) // 2
        left, left_ids = self._subtree(texts, ids, start, middle)
        right, right_ids = self._subtree(texts, ids, middle, stop)
        return left + right, self.join(left, left_ids, right, right_ids)

    def join(
        self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the token ids of ``left + right`` by re-encoding a window around the boundary."""
        radius = self.first_reach
        while True:
            before, after = left[-radius:], right[:radius]
            window_ids, before_ids, after_ids = map(
                self._encode, (before + after, before, after)
            )
            head = (
                (0, len(left_ids))
                if radius >= len(left)
                else _find_anchor(window_ids, before_ids, left_ids, before)
            )
            tail = (0, len(right_ids))
            if radius < len(right):
                tail = _find_anchor(
                    window_ids[::-1], after_ids[::-1], right_ids[::-1], after
                )
            if head and tail and head[0] + tail[0] <= len(window_ids):
                boundary_ids = window_ids[head[0] : len(window_ids) - tail[0]]
                return np.concatenate(
                    [
                        left_ids[: len(left_ids) - head[1]],
                        boundary_ids,
                        right_ids[tail[1] :],
                    ]
                )
            radius *= 2

    def _encode(self, text: str) -> np.ndarray:
        return np.array(token_ids(self.tokenizer, text), np.int32)


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> pa.ListArray:
    ids = [np.empty(0, np.int32)]
    sizes = np.zeros(len(chunks), np.int64)
    for span in bounded_slices(
        pc.binary_length(chunks).to_numpy(), _CHUNK_BYTES_PER_BATCH
    ):
        encoding = tokenizer.encode(
            chunks[span].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        sizes[span] = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=span.stop - span.start
        )
    return RaggedArray(np.concatenate(ids), sizes_to_offsets(sizes)).to_lists()


def _find_anchor(
    window_ids: np.ndarray, half_ids: np.ndarray, side_ids: np.ndarray, half_text: str
) -> tuple[int, int] | None:
    """Find where the window's tokens align with the side before the boundary, or return None if they do not yet.

    ``half_ids`` encodes that side's half of the window. It starts where the window starts and ends where the side
    ends, so a token it shares with both has the same text position in all three. Returns the number of window
    tokens up to and including the last shared token, and the number of side tokens after it.
    """
    prefix_len = _common_prefix_length(half_ids, window_ids)
    suffix_len = _common_prefix_length(half_ids[::-1], side_ids[::-1])
    # Unicode normalization can propagate a change across any number of combining marks, but only a few starters.
    num_starters = sum(
        not unicodedata.combining(char)
        for char in unicodedata.normalize("NFD", half_text)
    )
    return (
        (prefix_len, len(half_ids) - prefix_len)
        if prefix_len + suffix_len >= len(half_ids) + 2 and num_starters >= 4
        else None
    )


def _common_prefix_length(ids: np.ndarray, other_ids: np.ndarray) -> int:
    min_len = min(len(ids), len(other_ids))
    return int(np.argmax(np.append(ids[:min_len] != other_ids[:min_len], True)))


class _Decoder:
    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self.tokenizer = build_tokenizer(definition) if config["decoder"] else None

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        in_vocab = np.append(self.tokens.is_valid(), False)
        is_known = in_vocab[ids.clip(-1, len(self.tokens))]
        offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ]
        if self.tokenizer is None:
            # With no decoder configured, the tokenizers library joins tokens with spaces.
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self.tokens.take(ids[is_known])), " "
            )
        id_lists = RaggedArray(ids[is_known], offsets).to_lists().to_pylist()
        return pa.array(
            [self.tokenizer.decode(row, skip_special_tokens=False) for row in id_lists],
            pa.string(),
        )
