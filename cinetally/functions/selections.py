"""Event filters that discard most non-matching records before JSON parsing.

Parsing is the main cost of a job that reads the topic or the landed files, and a text search is an order
of magnitude cheaper. The search is only a prefilter; the exact condition is applied after parsing.
"""

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class EventFilter:
    """A SQL `condition` on the event columns, and a regex `pattern` found in every matching event's JSON."""

    condition: str
    pattern: str


VIEWS = EventFilter("event_type = 'view'", '"view"')
COMPLETES = EventFilter("event_type = 'complete'", '"complete"')
# Players attach ratings to events of every type, not only to "rating" events.
RATED = EventFilter("rating IS NOT NULL", r'"rating"\s*:\s*-?\d')


def may_contain(json_text: Column, pattern: str) -> Column:
    """Check whether raw JSON may match. Unicode escapes and single quotes always pass, to avoid false negatives."""
    return (
        json_text.rlike(pattern) | json_text.contains("\\u") | json_text.contains("'")
    )
