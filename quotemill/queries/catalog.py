"""Registry of all named queries."""

from inspect import getmembers, isfunction

from quotemill.queries import (
    anomalies,
    curated,
    hot,
    indicators,
    raw,
    refresh,
    serving,
    staging,
    streams,
    training,
)

QUERIES = {
    name: query
    for module in (
        raw,
        staging,
        indicators,
        curated,
        training,
        anomalies,
        hot,
        serving,
        refresh,
        streams,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
