"""Deterministic IDs for serving tables, derived from row content so reruns upsert the same rows."""

from collections.abc import Sequence

from tillroll.functions.times import format_utc_timestamp

FORECAST_ID = "concat(stock_code, '_', string(forecast_date))"

RULE_ID = "sha1(to_json(array(antecedent, consequent)))"


def window_id(keys: Sequence[str]) -> str:
    """Return SQL for the SHA-1 of the window start and string grouping keys, joined by ``||``.

    Composite keys are serialised as a JSON array first, so that nulls or a ``||`` inside a
    value cannot cause collisions between groups.
    """
    group_key = keys[0] if len(keys) == 1 else f"to_json(array({', '.join(keys)}))"
    return f"sha1(concat_ws('||', {format_utc_timestamp('window_start')}, {group_key}))"
