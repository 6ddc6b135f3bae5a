"""Word-level diffs between two texts."""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import batched, takewhile
from operator import eq

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from revloom.functions.expressions import ColumnOrName

WORD_PATTERN = "[^ \t\r\n]+"

_WORD_DIFF_TYPE = pa.struct(
    dict.fromkeys(["n_kept", "n_added", "n_removed"], pa.int64())
)

# Limits memory usage to about 8 MB per comparison.
_WORDS_PER_BLOCK = 8_192


def count_word_changes(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return ``n_kept``, ``n_added`` and ``n_removed`` for a minimal diff of two non-null texts."""

    def count_changes(old_text: pa.Scalar, new_text: pa.Scalar) -> tuple[int, int, int]:
        old, new = (
            re.findall(WORD_PATTERN, text.as_py()) for text in (old_text, new_text)
        )
        n_kept = lcs_length(old, new)
        return n_kept, len(new) - n_kept, len(old) - n_kept

    @arrow_udf(from_arrow_type(_WORD_DIFF_TYPE))
    def word_diff_udf(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return pa.array(list(map(count_changes, old_texts, new_texts)), _WORD_DIFF_TYPE)

    return word_diff_udf(before, after)


def lcs_length(
    old: list[str], new: list[str], block_size: int = _WORDS_PER_BLOCK
) -> int:
    """Return the length of the longest common subsequence.

    The common prefix and suffix are trimmed first, since most edits only change the middle of a
    text. The rest uses a bit-parallel algorithm (Crochemore et al., 2001) that stores a row of the
    dynamic programming table as an integer bit vector, one block of columns at a time.
    """
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(
        reversed(old[prefix_len:]), reversed(new[prefix_len:])
    )
    old, new = (words[prefix_len : len(words) - suffix_len] for words in (old, new))

    n_kept = prefix_len + suffix_len
    carries = [0] * len(new)
    for block in batched(old, block_size):
        match_masks = defaultdict(int)
        for position, word in enumerate(block):
            match_masks[word] |= 1 << position
        row = full_mask = (1 << len(block)) - 1
        for i, word in enumerate(new):
            matches = row & match_masks.get(word, 0)
            total = row + matches + carries[i]
            row, carries[i] = (total | (row - matches)) & full_mask, total >> len(block)
        n_kept += len(block) - row.bit_count()
    return n_kept


def _common_prefix_length(left: Iterable[str], right: Iterable[str]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))
