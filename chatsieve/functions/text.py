"""Case folding and tokenization for user names, words and message text."""

from functools import cache

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement text for a banned word, regardless of the word's length.
MASK = "***"

_CASED_PLANES_END = 0x20000
_SURROGATES = range(0xD800, 0xE000)


@cache
def _build_case_fold_table() -> tuple[str, str]:
    """Return the characters that case folding changes, and their replacements."""
    characters = "".join(
        chr(c) for c in range(_CASED_PLANES_END) if c not in _SURROGATES
    )
    folded = pc.utf8_lower(pc.utf8_upper(characters)).as_py()
    replacements = {
        old: new for old, new in zip(characters, folded, strict=True) if old != new
    }
    return "".join(replacements), "".join(replacements.values())


def fold_case(text: Column | str) -> Column:
    """Normalize text for case-insensitive comparison.

    Each character maps one-to-one to upper case and then to lower case, so ``ς`` equals ``σ``
    and ``İ`` equals ``i``, while ``ß`` remains distinct from ``ss``. ``lower`` is unsuitable: it
    is context-sensitive and may change the length of the text.
    """
    return F.translate(text, *_build_case_fold_table())


def user_id(name: Column | str) -> Column:
    """Return the case-folded user name, or null if the name is null or empty."""
    return fold_case(F.nullif(name, F.lit("")))


def pieces(text: Column | str) -> Column:
    """Split text on spaces (U+0020 only), keeping empty strings so the split is reversible."""
    return F.split(text, " ")


def tokens(text: Column | str) -> Column:
    """Split text on spaces into non-empty tokens, preserving punctuation, tabs and newlines."""
    return F.array_remove(pieces(text), "")


def case_folded_tokens(text: Column | str) -> Column:
    """Return case-folded tokens for dictionary lookups."""
    return tokens(fold_case(text))


def extract_letter_runs(text: Column | str) -> Column:
    """Extract maximal runs of Unicode letters; digits and combining marks end a run."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def count_masks(text: Column | str) -> Column:
    """Count the tokens that equal ``MASK``."""
    return F.size(pieces(text)) - F.size(F.array_remove(pieces(text), MASK))


def fingerprint(*values: Column | str) -> Column:
    """Return a null-safe SHA-256 digest to replace long values in shuffles and state."""
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
