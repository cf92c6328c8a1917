"""Bounded edit distance check using Hyyrö's banded bit-parallel algorithm (2003)."""

from os.path import commonprefix


def is_within_edit_distance(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``.

    Only the ``2 * limit + 1`` central diagonals of the distance matrix matter. A bit vector holds
    one bit per diagonal, so each column takes a few operations regardless of string length.

    In the paper's notation, ``vp``/``vn`` and ``hp``/``hn`` mark the positive/negative vertical and
    horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    shorter, longer = sorted((a, b), key=len)
    distance = len(longer) - len(shorter)
    for _ in range(2):
        prefix_len = len(commonprefix([shorter, longer]))
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]

    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    final_diagonal_bit = 1 << limit + distance
    vp, vn = band_mask >> limit << limit, 0
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        last_column, mask = match_masks.get(char, (column, 0))
        return mask >> column - last_column

    for column in range(-limit, len(shorter)):
        if distance > limit:
            break
        next_char = longer[column + limit : column + limit + 1]
        match_masks[next_char] = (
            column,
            get_match_mask(next_char, column) | bottom_row_bit,
        )
        if column >= 0:
            match_mask = get_match_mask(shorter[column], column)
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp = (hn | ~(d0 >> 1 | hp)) & band_mask
            vn = d0 >> 1 & hp
            distance += not d0 & final_diagonal_bit
    return distance <= limit
