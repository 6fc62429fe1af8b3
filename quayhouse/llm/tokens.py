"""Tokenize full texts using a `tokenizers` file, encoding each distinct word once per worker.

BPE tokenizers split text into words and never merge across word boundaries. A text can therefore be split at any
guaranteed word boundary: concatenating the token IDs of the pieces gives the token IDs of the text. Most pieces
are cache hits.
"""

import os
import re
import string
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

END_ID = 1

CACHE_BYTES = 64 * 2**20

_OTHER, _SPACE, _VISIBLE, _LETTER, _PUNCTUATION = range(5)
_BYTE_KINDS = np.where(np.arange(256) > 0x20, _VISIBLE, _OTHER).astype(np.uint8)
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_BYTE_KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = _OTHER
_BYTE_KINDS[0x20] = _SPACE
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(string.punctuation.encode())] = _PUNCTUATION

# Covers every kind of split point, in the contexts where tokenizers behave differently.
_PROBE_TEXT = "It's  one of the (two) e-mails, isn't it?\n \tSee a.b/c_d: 12.5%, \"déjà vu\"... and so on! "

# Cased Latin, Greek and Cyrillic letters. Their normalization never depends on adjacent characters.
_LETTERS = [
    letter
    for letter in map(chr, range(0x500))
    if unicodedata.category(letter) in ("Lu", "Ll")
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of spaces before a visible character in the same text, and of punctuation after a letter."""
    kinds = _BYTE_KINDS[data]
    word_starts = np.zeros_like(text_starts)
    word_starts[:-2] = (
        (kinds[:-1] == _SPACE) & (kinds[1:] >= _VISIBLE) & ~text_starts[1:-1]
    )
    word_starts[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
    return word_starts


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    char_map = {
        letter: words[0][1:-1]
        for letter in _LETTERS
        if len(words := pre_tokenize(f"a{letter}a")) == 1
    }
    return char_map | {" ": pre_tokenize(" a")[0][:-1]}


class Encoder:
    """Caching encoder that adds no special tokens and treats any found in the input as ordinary text.

    Falls back to encoding whole texts if splitting a probe text into words changes its token IDs.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.table(
            {
                "piece": pa.array([], pa.large_binary()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )
        char_map = _spellings(self._tokenizer)
        self._spellings = [
            char_map.get(chr(code_point), "")
            for code_point in range(ord(_LETTERS[-1]) + 1)
        ]
        self._is_plain_word = re.compile(f" ?[{''.join(char_map).rstrip()}]+").fullmatch
        self._by_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_words = self.encode(pa.array([_PROBE_TEXT]), END_ID).to_pylist() == [
            [*expected_ids, END_ID]
        ]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token IDs of each text, followed by `end_id`. Nulls are treated as empty strings."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        text_starts = np.zeros(len(data) + 1, bool)
        text_starts[offsets] = True
        splits = np.flatnonzero(
            text_starts | _find_word_starts(data, text_starts)
            if self._by_words
            else text_starts
        )
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        pieces = pieces.dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(splits, offsets)]
        terminated_ids = np.insert(ids.flatten().to_numpy(), token_offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(offsets), dtype=np.int32), terminated_ids
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct pieces, encoding and caching any misses.

        A full cache evicts its newer half, because the most frequent words are in the older half.
        """
        while self._known.nbytes > CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        piece_indices = (
            pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_entries = pa.table({"piece": misses, "ids": self._encode_each(misses)})
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        return self._known["ids"].take(cache_indices).combine_chunks()

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. Plain words use the tokenizer's model directly, twice as fast as the full pipeline."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for piece in (piece.decode(errors="replace") for piece in pieces.to_pylist()):
            if self._by_words and self._is_plain_word(piece):
                ids += [
                    token.id for token in tokenize(piece.translate(self._spellings))
                ]
            else:
                ids += self._tokenizer.encode(piece, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per worker. Only the driver needs the tokenizer file."""
    # A worker deserializes a broadcast once, so an encoder cached in it is reused by later tasks of the same job.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder
