"""Text expressions: white-space stripping and the two tokenizers.

There are deliberately two tokenizers and they must never be merged:

* ``name_terms`` (restaurant search): lower-case, then every maximal run of
  Unicode letters or numbers is a term; any other character separates terms.
  ``Joe's`` -> ``joe``, ``s``; ``BAR-B-Q #004`` -> ``bar``, ``b``, ``q``, ``004``.
* ``book_terms`` (catalog search): strip outer white space, split at single
  spaces only, delete every character that is not a letter, number or
  apostrophe, lower-case character by character. ``Joe's`` -> ``joe's``;
  ``Sci-Fi`` -> ``scifi``; ``end.\\nNext`` -> ``endnext``.

Everything is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a value is stripped: ASCII control
# white space, the information separators 0x1C-0x1F, NEL, and every Unicode
# space/line/paragraph separator (category Z).
WHITE_SPACE_CLASS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}"

_OUTER_WS = rf"\A[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+\z"

# A term of the name tokenizer: a maximal run of Unicode letters or numbers.
NAME_TERM_PATTERN = r"[\p{L}\p{N}]+"

# Characters the book tokenizer deletes from each space-separated piece.
BOOK_DROP_PATTERN = r"[^\p{L}\p{N}']"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def name_terms(c: Column | str) -> Column:
    """array<string> of name-tokenizer terms in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(NAME_TERM_PATTERN), 0)


def book_terms(c: Column | str, keep_empty: bool = False) -> Column:
    """array<string> of book-tokenizer terms in order.

    With ``keep_empty`` the pieces that end up empty stay in the array as ``''``
    (a query with a doubled space or a lone ``&`` must match nothing).
    Capital sigma is mapped to the plain small sigma before lower-casing, so a
    word-final sigma never becomes the final form: characters are lower-cased
    one by one, without context.
    """
    pieces = F.split(strip_ws(c), " ", -1)
    cleaned = F.transform(
        pieces,
        lambda p: F.lower(F.translate(F.regexp_replace(p, BOOK_DROP_PATTERN, ""), "Σ", "σ")),
    )
    if keep_empty:
        return cleaned
    return F.filter(cleaned, lambda t: t != F.lit(""))


def chain_stem(c: Column | str) -> Column:
    """Lower-cased name without a final `` #<digits>`` suffix (the chain stem)."""
    return F.regexp_replace(F.lower(_col(c)), r" #[0-9]+\z", "")
