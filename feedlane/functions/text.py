"""Tokens, hashtags, phrase matching and text normalisation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is an optional # or @ followed by letters, digits or underscores.
TOKEN_PATTERN = r"[#@]?[\p{L}\p{N}_]+"
# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \t\n\x0B\f\r]"


def tokens(text: Column | str) -> Column:
    """Maximal token matches in the lower-cased text (empty for null text)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text, # included."""
    return F.array_distinct(F.filter(tokens(text), lambda t: t.startswith("#")))


def mentions(text: Column | str) -> Column:
    """Distinct lower-cased mentioned names, without the @."""
    at = F.filter(tokens(text), lambda t: t.startswith("@"))
    return F.array_distinct(F.transform(at, lambda t: F.substring(t, 2, 1 << 30)))


def term_keys(term: str) -> list[str]:
    """Tokens that satisfy one phrase term.

    A bare term also matches its hashtag and mention forms; a term that
    starts with # matches only that exact hashtag.
    """
    if term.startswith("#"):
        return [term]
    return [term, "#" + term, "@" + term]


def parse_track(track: str) -> list[list[str]]:
    """Split a track list: commas separate phrases, spaces separate terms."""
    phrases = []
    for phrase in track.split(","):
        terms = [t for t in phrase.strip().lower().split() if t]
        if terms:
            phrases.append(terms)
    return phrases


def matches_track(text: Column | str, track: str) -> Column:
    """True when the text matches any phrase of a track list.

    The expression is built once on the driver from the (small, fixed) track
    list and evaluated per row on the JVM.
    """
    toks = tokens(text)
    phrase_tests = []
    for terms in parse_track(track):
        term_tests = [
            F.arrays_overlap(toks, F.array(*[F.lit(k) for k in term_keys(t)]))
            for t in terms
        ]
        phrase_tests.append(reduce(lambda a, b: a & b, term_tests))
    if not phrase_tests:
        return F.lit(False)
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.isNotNull() & reduce(lambda a, b: a | b, phrase_tests),
                      F.lit(False))


def normalise_text(text: Column | str) -> Column:
    """Lower-case, trim white space at both ends and collapse inner runs."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(
        F.regexp_replace(F.lower(c), f"^{SPACE}+|{SPACE}+$", ""), f"{SPACE}+", " ")
