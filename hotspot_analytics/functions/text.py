"""String rules: JavaScript whitespace, payer phone numbers, ASCII case, LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript's \s class: ASCII whitespace, the Unicode space separators (\p{Z}: no-break space,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) and the byte-order mark.
JS_SPACE = r"[\t\n\x{0B}\f\r \p{Z}\x{FEFF}]"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def js_trim(col: Column) -> Column:
    """String.prototype.trim: strip JavaScript whitespace at both ends (Spark's trim keeps \\n)."""
    return F.regexp_replace(col, rf"^{JS_SPACE}+|{JS_SPACE}+$", "")


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only, as SQLite's UPPER does."""
    return F.translate(col, _LOWER, _UPPER)


def ascii_lower(col: Column) -> Column:
    return F.translate(col, _UPPER, _LOWER)


def ascii_lower_text(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def normalize_phone(col: Column) -> Column:
    """Canonical payer number.

    Remove all whitespace and the first '+'; a leading '0' becomes '254' at any length;
    otherwise a 9-character number starting with 7 or 1 gets '254' in front; anything else
    passes through unchanged.
    """
    compact = F.regexp_replace(F.regexp_replace(col, f"{JS_SPACE}+", ""), r"^([^+]*)\+", "$1")
    return (
        F.when(compact.startswith("0"), F.concat(F.lit("254"), F.substring(compact, 2, 1 << 30)))
        .when((F.length(compact) == 9) & compact.rlike("^[71]"), F.concat(F.lit("254"), compact))
        .otherwise(compact)
    )


def like_contains_pattern(text: str) -> str:
    """Pattern for Spark's LIKE that finds ``text`` anywhere, keeping '%' and '_' as wildcards.

    A backslash in the search text is literal, so it is doubled for Spark's escape character.
    The pattern is ASCII lower-cased; compare it with :func:`ascii_lower` of the value.
    """
    return "%" + ascii_lower_text(text).replace("\\", "\\\\") + "%"
