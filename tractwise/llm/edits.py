"""Levenshtein edit distance and fast threshold checks."""

from os.path import commonprefix

# Numbers of words to skip in each string, smallest first, to realign them after a mismatch.
_WORD_SKIP_OFFSETS = sorted(
    ((i, j) for i in range(4) for j in range(4) if i or j), key=max
)


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Check whether the edit distance is at most ``limit``. Three cheap bounds decide most pairs."""
    if abs(len(left) - len(right)) > limit:
        return False
    if _is_greedy_alignment_within_limit(left, right, limit):
        return True
    # Trimming both strings by the same number of characters never increases their distance.
    # Unrelated lines differ in most characters, so their prefixes alone already exceed the limit.
    trim_length = max(len(left), len(right)) - 8 * limit // 5
    if (
        trim_length > 0
        and edit_distance(left[:-trim_length], right[:-trim_length]) > limit
    ):
        return False
    return edit_distance(left, right) <= limit


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Each column of the dynamic programming table is stored as two bit vectors of vertical deltas.
    """
    for _ in ("front", "back"):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    char_masks = {}
    for index, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for char in right:
        matches = char_masks.get(char, 0)
        diag_zero = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _is_greedy_alignment_within_limit(left: str, right: str, limit: int) -> bool:
    """Check whether a greedy word alignment's cost, an upper bound on the distance, is within limit."""
    left_words = left.split(" ")
    right_words = right.split(" ")
    n_left = len(left_words)
    n_right = len(right_words)
    i = j = cost = 0
    while cost <= limit and (i < n_left or j < n_right):
        if i < n_left and j < n_right and left_words[i] == right_words[j]:
            i, j = i + 1, j + 1
            continue
        matching_offsets = (
            (a, b)
            for a, b in _WORD_SKIP_OFFSETS
            if left_words[i + a : i + a + 2] == right_words[j + b : j + b + 2]
        )
        a, b = next(matching_offsets, (1, 1))
        cost += max(
            sum(map(len, skipped)) + len(skipped)
            for skipped in (left_words[i : i + a], right_words[j : j + b])
        )
        i, j = i + a, j + b
    return cost <= limit
