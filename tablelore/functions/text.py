"""Helpers for string normalization, tokenization and keyword matching."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.functions.lists import collection_literal

LETTERS = "A-Za-z"
LETTERS_AND_DIGITS = "A-Za-z0-9"
WORD_CHARACTERS = "A-Za-z0-9_"


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def stem(text: Column | str) -> Column:
    """Normalize to lowercase ASCII letters and digits, so 'crewSize' matches 'CREW_SIZE'."""
    return F.lower(F.regexp_replace(or_empty(text), f"[^{LETTERS_AND_DIGITS}]+", ""))


def ascii_tokens(text: Column | str, alphabet: str = LETTERS_AND_DIGITS) -> Column:
    """Tokenize into lowercased runs of ``alphabet`` characters. Null gives an empty array.

    Other characters are removed before lowercasing because a few lowercase to ASCII letters.
    """
    return split_on_whitespace(
        F.lower(F.regexp_replace(or_empty(text), f"[^{alphabet}]+", " "))
    )


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace, omitting empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def unicode_words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring, ignoring word boundaries."""
    return reduce(or_, [text.contains(keyword) for keyword in keywords])


def first_matching_label(
    text: Column, keywords_by_label: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label with a keyword in the lowercased text, or null if none matches."""
    lowercased = F.lower(text)
    return F.coalesce(
        *[
            F.when(contains_any(lowercased, keywords), label)
            for label, keywords in keywords_by_label.items()
        ]
    )


def first_matching_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Return the first of ``keywords`` found in the lowercased text, or null if none matches."""
    return first_matching_label(text, {keyword: [keyword] for keyword in keywords})


def map_lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return F.try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )
