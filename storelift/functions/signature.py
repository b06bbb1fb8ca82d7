"""Behaviour signatures: five did/did-not characters per user.

Characters one to four flag the engagement actions (page scroll, gallery
scroll, reviews, read-more) and the fifth flags the page view, so a user who
scrolled the page, opened reviews and saw the page reads ``10101``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelift import spec


def behaviour_signature(counts: dict[str, Column | str] | None = None) -> Column:
    """Signature string from per-user action counts (default: profile columns)."""
    if counts is None:
        counts = {a: spec.COUNT_COLUMNS[a] for a in (*spec.SIGNATURE_ACTIONS, spec.VIEW)}
    flags = []
    for action in (*spec.SIGNATURE_ACTIONS, spec.VIEW):
        c = counts[action]
        c = F.col(c) if isinstance(c, str) else c
        flags.append(F.when(c > 0, F.lit("1")).otherwise(F.lit("0")))
    return F.concat(*flags)


def signature_actions(signature: Column | str) -> Column:
    """Engagement actions flagged in the first four characters, in order."""
    signature = F.col(signature) if isinstance(signature, str) else signature
    picks = [
        F.when(F.substring(signature, i + 1, 1) == "1", F.lit(name))
        for i, name in enumerate(spec.SIGNATURE_ACTIONS)
    ]
    return F.array_compact(F.array(*picks))


def signature_exposed(signature: Column | str) -> Column:
    """Whether the fifth character (page view) is set."""
    signature = F.col(signature) if isinstance(signature, str) else signature
    return F.substring(signature, 5, 1) == "1"
