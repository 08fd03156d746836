r"""Vectorized pre-tokenization: split texts into the words within which byte-level BPE merges.

Boundaries are derived from the classes of adjacent characters and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def character_classes() -> np.ndarray:
    """Return the character class of every code point, using Arrow's bundled Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = _split_at_offsets(
        data, np.flatnonzero(np.append(_is_utf8_start_byte(data), True))
    ).cast(pa.string())
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x85\pZ]"),
    }
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, mask in class_masks.items():
        classes[code_points[mask.to_numpy(zero_copy_only=False)]] = char_class
    return classes


def pretokenize(texts: list[bytes], classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts into words. Return a flat word array and each text's offsets into it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    byte_classes = classes.take(data)
    is_non_ascii = data > 0x7F
    non_ascii = data[is_non_ascii]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_classes[is_non_ascii] = classes[code_points][
        np.cumsum(_is_utf8_start_byte(non_ascii)) - 1
    ]

    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True
    # Split off the last character of a whitespace run that precedes other text. If it is an ASCII
    # space, it becomes the prefix of the next word.
    is_space = byte_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_start[1:-1])
    while (is_continuation := ~_is_utf8_start_byte(data[last_spaces])).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True
    is_start[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != ord(" "))
    _split_contractions(data, text_offsets, is_start)

    word_offsets = np.flatnonzero(is_start)
    return _split_at_offsets(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _split_contractions(
    data: np.ndarray, text_offsets: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        starts = apostrophes[remaining_bytes >= len(contraction)]
        starts = starts[
            (
                data[starts[:, None] + np.arange(len(contraction))] == list(contraction)
            ).all(axis=1)
        ]
        is_start[starts + 1], is_start[starts + len(contraction)] = False, True


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
