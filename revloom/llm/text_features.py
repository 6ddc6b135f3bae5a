"""Language-agnostic features that measure how closely a text resembles natural prose."""

import math
import re
import string
from collections import Counter
from itertools import pairwise, starmap
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from revloom.functions.expressions import ColumnOrName, or_empty

# ASCII character classes, each measured as a fraction of the text.
_CHARACTER_CLASSES = {
    "digits": string.digits,
    "exclamations": "!?",
    "symbols": "#$%&*+=@^_~",
    "separators": "/\\|",
    "brackets": "()<>[]{}",
    "sentence_marks": ",.:;",
    "line_breaks": "\n",
}
_WORD_FEATURES = (
    "shouted_words",
    "words_without_letters",
    "words_with_symbols",
    "stuttered_words",
    "repeated_phrases",
    "commonest_word",
    "long_words",
    "repeated_lines",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES, "non_ascii", "length")

_CLASS_CODES = [list(chars.encode()) for chars in _CHARACTER_CLASSES.values()]
_LETTER_PATTERN = re.compile(r"[^\W\d_]")
_SYMBOL_PATTERN = re.compile(r"[#$%&*<>^|~]|[!?]{2}")


def text_features(text: ColumnOrName) -> Column:
    """Compute ``FEATURES`` over the full text, each roughly in [0, 1]. Null is treated as empty."""

    @arrow_udf("array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_features(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    return extract_features_udf(make_valid_utf8(or_empty(text)))


def extract_features(text: str) -> list[float]:
    """Compute ``FEATURES`` for one text. Ratios are square-root scaled to amplify small values."""
    byte_counts = np.bincount(
        np.frombuffer(text.encode(), np.uint8), minlength=256
    ).tolist()
    words = text.split()
    word_counts = Counter(words)
    non_alpha_counts = [
        (word, n) for word, n in word_counts.items() if not word.isalpha()
    ]
    lines = [line for line in text.splitlines() if line.strip()]

    # Smooth the denominators so that one unusual character does not dominate a very short text.
    n_bytes = sum(byte_counts) + 20
    n_words = len(words) + 3
    ratios = [
        sum(byte_counts[code] for code in codes) / n_bytes for codes in _CLASS_CODES
    ]
    word_feature_counts = [
        sum(n for word, n in word_counts.items() if word.isupper() and len(word) > 2),
        sum(n for word, n in non_alpha_counts if not _LETTER_PATTERN.search(word)),
        sum(n for word, n in non_alpha_counts if _SYMBOL_PATTERN.search(word)),
        sum(starmap(eq, pairwise(words))),
        max(len(words) - 3, 0) - len(set(zip(words, words[1:], words[2:], words[3:]))),
        max(word_counts.values(), default=1) - 1,
        sum(n for word, n in word_counts.items() if len(word) > 20),
    ]
    ratios += [count / n_words for count in word_feature_counts]
    ratios += [
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        sum(byte_counts[128:]) / n_bytes,
    ]
    return [*map(math.sqrt, ratios), math.log1p(len(words)) / 10]
