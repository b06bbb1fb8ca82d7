"""Experiment vocabulary: action names, their roles, and the typed-log schema.

An A/B/n test of an app-store page logs one row per visitor action. Each
action plays a role in the analysis: the entry (ad click), the exposure
(page view), the conversion (install click) and four engagement actions.
``ExperimentSpec`` holds those roles so every operator reads the names from
one place; the defaults are the page's fixed action vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The seven action names the page logs, with their roles.
ENTRY = "serverInit"
VIEW = "viewAppPage"
CONVERSION = "appRedirect"
PAGE_SCROLL = "appPageScroll"
GALLERY_SCROLL = "galleryScroll"
REVIEWS = "openReviews"
READ_MORE = "rmd"

# Name given to any action outside the vocabulary after cleaning.
OTHER_ACTION = "other"

# Column order of the action-count matrix: the seven known actions.
KNOWN_ACTIONS = (ENTRY, VIEW, CONVERSION, PAGE_SCROLL, GALLERY_SCROLL, READ_MORE, REVIEWS)

# Engagement actions in the order they appear in the behaviour signature;
# the signature's fifth character is the page view.
SIGNATURE_ACTIONS = (PAGE_SCROLL, GALLERY_SCROLL, REVIEWS, READ_MORE)

# Profile count columns, keyed by action name.
COUNT_COLUMNS = {
    ENTRY: "n_entry",
    VIEW: "n_view",
    CONVERSION: "n_conversion",
    PAGE_SCROLL: "n_page_scroll",
    GALLERY_SCROLL: "n_gallery_scroll",
    READ_MORE: "n_rmd",
    REVIEWS: "n_reviews",
}

# Typed clean-log schema (the output of ingestion).
CLEAN_LOG_SCHEMA = (
    "user_id string, variant string, action string, event_time timestamp_ntz, "
    "seq bigint, received_at timestamp_ntz"
)

# Raw columns the collector delivers; ingestion fails when one is missing.
RAW_COLUMNS = ("uId", "storeId", "action", "eventTime", "receivedAt")

# Order of rows within a user wherever "earliest" or "next" is meant.
ORDER_COLUMNS = ("event_time", "seq", "action", "variant")

# Segment key: a variant, a day type and a behaviour signature.
SEGMENT_KEYS = ("variant", "weekend", "behaviour")


@dataclass(frozen=True)
class ExperimentSpec:
    """Roles of the logged actions; defaults are the app-store page's names."""

    entry: str = ENTRY
    view: str = VIEW
    conversion: str = CONVERSION
    engagement: tuple[str, ...] = field(default=SIGNATURE_ACTIONS)
    prior_strength: int = 100

    @property
    def active(self) -> tuple[str, ...]:
        """Actions that make a user active: conversion and engagement."""
        return (self.conversion, *self.engagement)

    @property
    def known(self) -> tuple[str, ...]:
        return (self.entry, self.view, self.conversion, *self.engagement)


DEFAULT_SPEC = ExperimentSpec()
