"""Brute-force Python reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_duplicate_spans(texts: dict, length: int) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    pos = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    steps = ((1, 1), (1, 0), (0, 1))
    return pos is None or any(
        is_within_edit_distance(a[pos + i :], b[pos + j :], max_edits - 1)
        for i, j in steps
    )


def remove_duplicate_lines(
    texts: dict, max_edits: int, min_chars: int
) -> dict[int, str]:
    seen = set()
    by_length = defaultdict(list)
    result = {}
    for doc_id in sorted(texts):
        result[doc_id] = ""
        for raw_line in re.findall("[^\n]*\n?", texts[doc_id] or ""):
            line = raw_line.removesuffix("\n")
            is_duplicate = line in seen
            if words(line) and not is_duplicate:
                seen.add(line)
                if len(line) >= min_chars:
                    lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
                    candidates = (
                        other for length in lengths for other in by_length[length]
                    )
                    is_duplicate = any(
                        is_within_edit_distance(line, other, max_edits)
                        for other in candidates
                    )
                    by_length[len(line)].append(line)
            result[doc_id] += "" if is_duplicate else raw_line
    return result


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = lower_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_near_duplicate_components(texts: dict) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(shingle_sets, 2):
        if (
            component[a] != component[b]
            and 0.75 <= len(shingle_sets[a]) / (len(shingle_sets[b]) or 0.1) <= 4 / 3
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= 75 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                low, high = sorted((component[a], component[b]))
                component = {
                    doc: low if label == high else label
                    for doc, label in component.items()
                }
    return component


def best_fit_bins(lengths: list[int], capacity: int) -> list[int]:
    """Pack with best-fit decreasing and return the sorted remaining bin capacities."""
    residuals = []
    for length in sorted(lengths, reverse=True):
        if not any(residual >= length for residual in residuals):
            residuals.append(capacity)
        residuals[
            residuals.index(
                min(residual for residual in residuals if residual >= length)
            )
        ] -= length
    return sorted(residuals)


def min_bin_count(
    lengths: list[int], capacity: int, residuals: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(residuals)
    length, *rest = lengths
    next_states = {(*residuals, capacity - length)}
    for i, residual in enumerate(residuals):
        if residual >= length:
            next_states.add((*residuals[:i], residual - length, *residuals[i + 1 :]))
    return min(
        min_bin_count(rest, capacity, s)
        for s in {tuple(sorted(state)) for state in next_states}
    )
