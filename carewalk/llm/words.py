"""Word tokenization helpers shared by the operators.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased, so
results do not depend on the locale or Unicode version.
"""

import re
import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, translate
from xxhash import xxh64_intdigest

from carewalk.llm.batches import split_text_chunks

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = re.compile(_WORD_PATTERN.encode())

_LOWER = bytes(range(256)).lower()
_WORDS_ONLY = bytes(
    byte if _WORD_BYTES.match(bytes([byte])) else ord(" ") for byte in _LOWER
)

_SPACE, _IN_WORD, _MARK = range(3)
_BYTE_CLASSES = np.where(
    np.frombuffer(_WORDS_ONLY, np.uint8) == ord(" "), _MARK, _IN_WORD
).astype(np.int8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE

# Tabulation hashing: a token's hash is the sum of one fixed random value per (position, byte) pair.
_HASH_POSITIONS = 32
_POSITION_BYTE_HASHES = np.array(
    [xxh64_intdigest(b"%d" % n) for n in range(_HASH_POSITIONS * 256)], np.uint64
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_array(text_col: str) -> Column:
    """Split a text column into an array of lowercased words. Null gives an empty array."""
    text = ascii_lower(coalesce(col(text_col).cast("string"), lit("")))
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def split_words(text: bytes) -> list[bytes]:
    """Split a text into the same words as `word_array`, for use inside a task."""
    return text.translate(_WORDS_ONLY).split()


def word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of each word from `split_words`."""
    in_word = np.frombuffer(text.translate(_WORDS_ONLY), np.uint8) != ord(" ")
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each token, in order, and the token count of each text.

    A token is a lowercased word or a run of other non-whitespace characters, such as punctuation.
    Whitespace only acts as a delimiter.
    """
    bytes_left = np.cumsum([len(text) + 1 for text in texts])
    chunk_hashes = []
    ends = np.zeros(len(texts), np.intp)
    for chunk in split_text_chunks(b" ".join([*texts, b""])):
        hashes, starts = _hash_tokens(chunk)
        chunk_hashes.append(hashes)
        ends += np.searchsorted(starts, bytes_left)
        bytes_left -= len(chunk)
    return np.concatenate(chunk_hashes), np.diff(ends, prepend=0)


def _hash_tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting byte offset of each token."""
    data = np.frombuffer(text.lower(), np.uint8)
    byte_classes = _BYTE_CLASSES.take(data)
    starts = np.flatnonzero(np.diff(byte_classes, prepend=np.int8(-1)) != 0)
    positions = np.arange(len(data)) - np.repeat(
        starts, np.diff(starts, append=len(data))
    )
    hashes = np.add.reduceat(
        _POSITION_BYTE_HASHES.take((positions & (_HASH_POSITIONS - 1)) << 8 | data),
        starts,
    )
    is_token = byte_classes[starts] != _SPACE
    return hashes[is_token].view(np.int64), starts[is_token]
