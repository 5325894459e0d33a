"""Pre-tokenization: split texts into the pieces that byte-level BPE never merges across.

A piece is a contraction, a run of letters, digits or other symbols with at most one leading space, or
a run of whitespace. Boundaries depend on the classes of adjacent characters, so they are computed
for a whole chunk of texts at once.
"""

import re
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from bidweave.llm.chunks import to_binary_array, to_byte_buffers, run_start_mask

# Contraction suffixes, without the leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

UNSEEN, LETTER, DIGIT, SIGN, BLANK = range(5)
_CLASS_SAMPLES = {LETTER: "a", DIGIT: "1", SIGN: "!"}
_char_class_cache = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)


def split_pieces(
    texts: pa.Array, special_pattern: re.Pattern | None
) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces as bytes, and each text's offset into them. A ``special_pattern`` match is a single piece."""
    data, offsets = to_byte_buffers(texts)
    raw_bytes = data.tobytes()
    code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))

    matches = (
        [
            match.span()
            for span in pairwise(offsets)
            for match in special_pattern.finditer(raw_bytes, *span)
        ]
        if special_pattern
        else []
    )
    special_spans = np.searchsorted(char_offsets, matches)
    hard_boundaries = np.zeros(len(char_offsets), bool)
    hard_boundaries[np.searchsorted(char_offsets, offsets)] = hard_boundaries[
        special_spans
    ] = True

    is_start = _piece_start_mask(code_points, hard_boundaries)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    piece_offsets = char_offsets[is_start]
    return to_binary_array(data, piece_offsets), np.searchsorted(piece_offsets, offsets)


def _piece_start_mask(
    code_points: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Mark the characters that start a piece. No rule crosses ``hard_boundaries``, the last of which ends the input."""
    classes = _get_char_classes(code_points)
    is_start = hard_boundaries | np.append(run_start_mask(classes), True)

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it prefixes the next piece.
    is_last_whitespace = (
        (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~hard_boundaries[1:-1]
    )
    is_start[: len(is_last_whitespace)] |= is_last_whitespace
    is_start[1 : len(is_last_whitespace) + 1] &= ~(
        is_last_whitespace & (code_points[:-1] == ord(" "))
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + len(suffix) + 1] = True
    return is_start


def _get_char_classes(code_points: np.ndarray) -> np.ndarray:
    classes = _char_class_cache[code_points]
    if classes.all():
        return classes
    for code_point in np.unique(code_points[classes == UNSEEN]):
        _char_class_cache[code_point] = _look_up_char_class(chr(code_point))
    return _char_class_cache[code_points]


def _look_up_char_class(character: str) -> int:
    """Classify a character using the library that defines the vocabulary format, as Unicode versions differ on new letters."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, sample in _CLASS_SAMPLES.items()
            if len(pre_tokenize(sample + character)) == 1
        ),
        BLANK,
    )
