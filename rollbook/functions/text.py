"""Expressions for trimming, matching and comparing strings."""

import unicodedata
from collections.abc import Iterable

# Whitespace: U+0009 to U+000D, the Unicode separators and the byte-order mark.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
_WHITESPACE_CLASS = r"\s\p{Z}\x{FEFF}"
_WHITESPACE_LAST_BYTES = bytes(sorted({char.encode()[-1] for char in WHITESPACE}))

# Validation patterns for personal names and email addresses.
NAME_PATTERN = rf"[A-Za-z{_WHITESPACE_CLASS}'-]+"
EMAIL_PATTERN = (
    rf"[^{_WHITESPACE_CLASS}@]+@[^{_WHITESPACE_CLASS}@]+\.[^{_WHITESPACE_CLASS}@]+"
)

# The Unicode Combining Diacritical Marks block.
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase letter to its unaccented base letter."""
    base_letters = {"ς": "σ"}
    for letter in map(chr, range(0xC0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            letter.islower()
            and marks
            and all(mark in _COMBINING_MARKS for mark in marks)
        ):
            base_letters[letter] = base
    return base_letters


_BASE_LETTERS = _build_base_letter_map()


def quote_literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return "'" + escaped.replace("\n", "\\n").replace("\r", "\\r") + "'"


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def trim_to_null(text: str) -> str:
    """Trim leading and trailing whitespace. Return null if the result is empty."""
    return f"nullif(btrim({text}, {quote_literal(WHITESPACE)}), '')"


def trim_column_to_null(column: str) -> str:
    """Faster :func:`trim_to_null` for expressions that are cheap to re-evaluate, such as columns.

    Trimming a custom character set is slow, so it is skipped when the first and last bytes show
    that the value has no padding.
    """
    last_byte = f"substring(binary({column}), -1)"
    may_start_padded = f"{column} < '!' OR {column} > '~'"
    may_be_padded = f"{may_start_padded} OR contains(X'{_WHITESPACE_LAST_BYTES.hex()}', {last_byte})"
    return f"if({may_be_padded}, {trim_to_null(column)}, {column})"


def is_blank(text: str) -> str:
    """Check whether the string is empty or contains only whitespace."""
    return f"(TRIM(LEADING {quote_literal(WHITESPACE)} FROM {text}) = '')"


def matches(text: str, pattern: str) -> str:
    """Check whether the whole string matches a regular expression. Null input gives false."""
    anchored_pattern = quote_literal(rf"^(?:{pattern})\z")
    return f"coalesce({text} RLIKE {anchored_pattern}, false)"


def fits_width(text: str, max_length: int) -> str:
    """Check whether the string is null or has at most ``max_length`` code points."""
    return f"coalesce(octet_length({text}) <= {max_length} OR length({text}) <= {max_length}, true)"


def to_lower_case(text: str) -> str:
    """Convert to lowercase, mapping 'I' to 'i' even when the JVM locale is Turkish."""
    return f"lower(replace({text}, 'I', 'i'))"


def normalise_name(name: str) -> str:
    """Build a case- and accent-insensitive matching key for a name.

    Unlike a collated string, the key is hashed and broadcast as a plain string, and it
    distinguishes between different whitespace characters. ASCII names skip accent stripping.
    """
    accented_letters = "".join(_BASE_LETTERS)
    base_letters = "".join(_BASE_LETTERS.values())
    unaccented = f"translate({to_lower_case(name)}, {quote_literal(accented_letters + _COMBINING_MARKS)}, {quote_literal(base_letters)})"
    return f"if(octet_length({name}) > length({name}), {unaccented}, lower({name}))"


def row_to_json(*columns: str) -> str:
    """Serialise columns as a JSON object. Nulls are kept because they often explain a rejection."""
    return f"to_json(struct({comma_join(columns)}), map('ignoreNullFields', 'false'))"


def record_key(*columns: str) -> str:
    """Concatenate key columns into a colon-separated string."""
    return f"concat_ws(':', {comma_join(f'CAST({column} AS STRING)' for column in columns)})"


def extract_json_string(document: str, field: str) -> str:
    """Extract a top-level string field, or null if it is missing, not a string or in invalid JSON.

    Spark's parser stops at the end of the first value, so the document is wrapped in an object with
    a trailing sentinel field to make trailing garbage a parse error. Garbage that continues or
    closes the wrapper object is invalid in an array, so the document must also parse inside one.
    """
    wrapped_in_object = f"""concat('{{"document":', {document}, ',"closed":true}}')"""
    schema = quote_literal(f"document STRUCT<{field}: VARIANT>, closed BOOLEAN")
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    value = f"parsed.document.{field}"
    wrapped_in_array = f"""concat('{{"document":[', {document}, '],"closed":true}}')"""
    parses_in_array = (
        f"from_json({wrapped_in_array}, 'closed BOOLEAN', {strict_options}).closed"
    )
    is_valid_string = (
        f"parsed.closed AND schema_of_variant({value}) = 'STRING' AND {parses_in_array}"
    )
    string_value = f"if({is_valid_string}, string({value}), NULL)"
    return f"transform(array(from_json({wrapped_in_object}, {schema}, {strict_options})), parsed -> {string_value})[0]"
