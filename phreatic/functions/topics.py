"""MQTT topic classification and subscription filter matching."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that identify the field app's two topic types.
READINGS_KEYWORD = "leituras"
PHOTO_KEYWORD = "fotos"


def classify_topic(topic: Column, topic_base: str) -> Column:
    """Classify a topic as ``echo`` (our own catalog), ``readings``, ``photo`` or ``other``, in that precedence."""
    return (
        F.when(topic.startswith(topic_base), "echo")
        .when(topic.contains(READINGS_KEYWORD), "readings")
        .when(topic.contains(PHOTO_KEYWORD), "photo")
        .otherwise("other")
    )


def last_topic_level(topic: Column) -> Column:
    """Return the level after the last slash, which is the id in a photo topic."""
    return F.substring_index(topic, "/", -1)


def matches(topic: Column, topic_filter: str) -> Column:
    """Check whether ``topic`` matches an MQTT filter. Filters without ``+`` can be pushed down to Parquet."""
    levels = topic_filter.split("/")
    is_multi_level = levels[-1] == "#"
    prefix_levels = levels[:-1] if is_multi_level else levels
    if any("#" in level or ("+" in level and level != "+") for level in prefix_levels):
        raise ValueError(f"misplaced wildcard in topic filter {topic_filter!r}")
    if not prefix_levels:
        return F.lit(True)
    if "+" in prefix_levels:
        pattern = "/".join(
            "[^/]*" if level == "+" else re.escape(level) for level in prefix_levels
        )
        return topic.rlike(
            rf"\A{pattern}(/|\z)" if is_multi_level else rf"\A{pattern}\z"
        )
    prefix = "/".join(prefix_levels)
    return (
        (topic == prefix) | topic.startswith(f"{prefix}/")
        if is_multi_level
        else topic == prefix
    )


def is_subscribed(topic: Column, topic_filters: Sequence[str]) -> Column:
    """Check whether ``topic`` matches any of the filters."""
    return reduce(or_, (matches(topic, topic_filter) for topic_filter in topic_filters))


def first_matching_filter(topic: Column, topic_filters: Sequence[str]) -> Column:
    """Return the first filter that matches ``topic``, or null if none does."""
    return F.coalesce(
        *(
            F.when(matches(topic, topic_filter), topic_filter)
            for topic_filter in topic_filters
        )
    )
