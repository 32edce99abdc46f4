"""Text helpers, including single-pass tokenization for text of any length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_EDGE_PATTERN = r"[^\p{IsWhite_Space}\p{Punct}]"
_TOKEN_PATTERN = rf"{_TOKEN_EDGE_PATTERN}\P{{IsWhite_Space}}*{_TOKEN_EDGE_PATTERN}"
_ALL_CAPS_PATTERN = r"\A[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*+\z"


def tokenize(text: Column | str) -> Column:
    """Split `text` into tokens, returning an empty array for null.

    Splits on Unicode whitespace, strips leading and trailing ASCII punctuation, and drops tokens
    shorter than two characters.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0)


def lowercase_tokens(tokens: Column | str) -> Column:
    """Convert each token to lowercase."""
    return F.transform(tokens, lambda token: F.lower(token))


def terms(text: Column | str) -> Column:
    """Tokenize and lowercase `text` to match lexicon entries."""
    return lowercase_tokens(tokenize(text))


def bigrams(words: Column | str) -> Column:
    """Return the space-separated bigram starting at each word, with null for the last word."""
    return F.transform(
        words, lambda word, pos: F.concat(word, F.lit(" "), F.get(words, pos + 1))
    )


def is_all_capitals(token: Column) -> Column:
    """Return whether `token` has at least one uppercase letter and no lowercase letters."""
    return token.rlike(_ALL_CAPS_PATTERN)


def count_char(text: Column | str, char: str) -> Column:
    """Count occurrences of the ASCII character `char` in `text`."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def normalize_text(text: Column | str) -> Column:
    """Lowercase `text` and collapse whitespace so that reformatted duplicates compare equal."""
    return F.trim(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "))


def is_blank(text: Column | str) -> Column:
    """Return whether `text` is null, empty or only whitespace."""
    return ~F.coalesce(text, F.lit("")).rlike(r"\P{IsWhite_Space}")
