"""Tracked-term matching and facet keys.

Tracked terms are a small configuration table: literal terms (hashtags whose
characters all match literally, so ``#kelp.run`` needs a real dot) and raw
regular-expression terms. All active terms are compiled into one
case-insensitive alternation, in ``term_id`` order, which the JVM evaluates
with ``rlike`` / ``regexp_extract_all``: no Python runs per row.

Java's regex engine tries the alternatives left to right at each position, so
the alternation gives exactly "the first term in term_id order that matches
at this position wins, and the scan resumes after the match".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Case-insensitive, Unicode-aware case folding.
CASE_FLAGS = "(?iu)"


def literal_regex(term: str) -> str:
    """A Java regex that matches ``term`` character for character."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def term_regex(term: str, is_pattern: bool) -> str:
    return f"(?:{term})" if is_pattern else literal_regex(term)


@dataclass(frozen=True)
class TermSet:
    """Active tracked terms in ``term_id`` order, compiled to one pattern."""

    terms: tuple[tuple[int, str, bool], ...]

    @property
    def pattern(self) -> str | None:
        if not self.terms:
            return None
        body = "|".join(term_regex(t, p) for _, t, p in self.terms)
        return f"{CASE_FLAGS}(?:{body})"

    @classmethod
    def of(cls, terms: list[str] | tuple[str, ...], is_pattern: bool = False) -> "TermSet":
        return cls(tuple((i, t, is_pattern) for i, t in enumerate(terms)))


def load_terms(tracked_terms: DataFrame, active_only: bool = True) -> TermSet:
    """Collect the tracked list, which is configuration and not data, in term_id order."""
    df = tracked_terms
    if active_only:
        df = df.where(F.col("active"))
    rows = (df.select("term_id", "term", "is_pattern")
              .where(F.col("term").isNotNull())
              .orderBy("term_id")
              .collect())
    return TermSet(tuple((int(r.term_id), r.term, bool(r.is_pattern)) for r in rows))


def matches_terms(text: Column, terms: TermSet) -> Column:
    """True when ``text`` contains a match of any term; NULL text never matches."""
    pattern = terms.pattern
    if pattern is None:
        return F.lit(False)
    return F.coalesce(text.rlike(pattern), F.lit(False))


def matches_term(text: Column, term: str, is_pattern: bool) -> Column:
    """True when ``text`` matches one term on its own."""
    return F.coalesce(text.rlike(CASE_FLAGS + term_regex(term, is_pattern)), F.lit(False))


def facet_key(text: Column, terms: TermSet) -> Column:
    """Matched terms of ``text``: lower-cased, distinct, sorted, joined with ``_``.

    NULL when the text is NULL or nothing matches.
    """
    pattern = terms.pattern
    if pattern is None:
        return F.lit(None).cast("string")
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    keys = F.array_sort(F.array_distinct(F.transform(
        F.filter(found, lambda m: F.length(m) > 0), lambda m: F.lower(m))))
    return F.nullif(F.array_join(keys, "_"), F.lit(""))
