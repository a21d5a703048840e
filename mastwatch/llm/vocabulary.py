"""Load BPE tokenizer files for the ``tokenizers`` library, and split text at boundaries that tokens never span.

Most words in a corpus are repeats. Texts are therefore split into chunks, each a word with its leading whitespace
or the punctuation after a word, and a task tokenizes only the chunks that it has not already cached.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mastwatch.llm.arrays import RaggedArray

MAX_FILE_BYTES = 64 << 20
SLICE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20

_WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\r"))
_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:])
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]
# Synthetic text covering every kind of chunk boundary. It must tokenize identically with and without chunking.
_PROBE_TEXT = (
    "a".join(string.punctuation)
    + "It's 12 o'clock,\n\nsaid  the\tclock.\r\nCafé e \u0301 \u00a0 (中 文)  \n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(directory, name)


def read_tokenizer_definition(path: str) -> str:
    """Read and validate a tokenizer file. Its contents are serialized with the tasks, so executors need no local copy."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    definition = Path(path).read_text(encoding="utf-8")
    model = json.loads(definition)["model"]
    if model["type"] != "BPE" or model.get("dropout"):
        raise ValueError(f"{path} is not a deterministic byte-pair tokenizer")

    tokenizer = build_tokenizer(definition)
    chunks, indices = Chunker(tokenizer, lambda chunks: chunks).results(
        pa.array([_PROBE_TEXT])
    )
    chunked_ids = [
        token
        for chunk in chunks.take(indices.values).to_pylist()
        for token in token_ids(tokenizer, chunk)
    ]
    if chunked_ids != token_ids(tokenizer, _PROBE_TEXT):
        raise ValueError(
            f"{path} lets tokens run from a word into the white space or punctuation after it"
        )
    return definition


def build_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class Chunker:
    """Splits texts into chunks and applies ``compute`` to uncached ones. The result cache is bounded in size."""

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[pa.Array], pa.Array]
    ) -> None:
        special_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation_bytes = [
            ord(char)
            for char in string.punctuation
            if char not in f"'{special_token_chars}"
        ]
        self._may_open_chunk = _WHITESPACE_MASK | np.isin(
            np.arange(256), punctuation_bytes
        )
        self._compute = compute
        self._known = pa.array([], pa.large_string())
        self._results = compute(self._known)

    def results(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return an array of chunk results and, for each text, the indices of its chunks' results in text order."""
        text_bytes = RaggedArray.from_bytes(texts)
        boundaries = self._cuts(text_bytes)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries),
            pa.py_buffer(text_bytes.values),
        )
        encoded = chunks.dictionary_encode()
        # Look up the cached chunks in the batch's smaller dictionary to keep the hash table small.
        batch_indices = pc.index_in(self._known, encoded.dictionary)
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        cache_misses = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )

        results = pa.concat_arrays([self._results, self._compute(cache_misses)])
        if (
            self._known.nbytes + cache_misses.nbytes + results.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known, self._results = (
                pa.concat_arrays([self._known, cache_misses]),
                results,
            )
        return results, RaggedArray(
            result_indices[encoded.indices],
            np.searchsorted(boundaries, text_bytes.offsets),
        )

    def _cuts(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return chunk boundary offsets: text starts and ends, starts of whitespace runs, and punctuation after a letter."""
        candidates = np.flatnonzero(self._may_open_chunk[text_bytes.values[2:]]) + 2
        prev_bytes = text_bytes.values[candidates - 1]
        after_space = (prev_bytes <= ord(" ")) | np.isin(
            text_bytes.values[candidates - 2].astype(np.uint16) << 8 | prev_bytes,
            _UNICODE_SPACE_SUFFIXES,
        )
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[candidates] = np.where(
            _WHITESPACE_MASK[text_bytes.values[candidates]],
            ~after_space,
            _LETTER_MASK[prev_bytes],
        )
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)
