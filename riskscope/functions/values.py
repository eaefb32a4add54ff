"""Column helpers for missing values, literals, safe division and ordered validation rules."""

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscope.functions import sql_text


def observed(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return F.expr(sql_text.finite_or_null_sql(name))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length in one JVM call; the optimiser constant-folds it."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def constant_lookup(mapping: Mapping[str, int], key_col: Column) -> Column:
    """Return the key's value, or null. Hash buckets avoid a linear scan of one big map literal."""
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_index = (F.crc32(key_col) % len(buckets)).cast("int")
    return F.try_element_at(
        F.get(constant_array(buckets, "map<string, int>"), bucket_index), key_col
    )


def is_false_or_null(condition: Column) -> Column:
    """Return whether a condition is false or null, so that nulls fail validation."""
    return ~condition.eqNullSafe(True)


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all of them."""
    return F.coalesce(
        *(
            F.when(is_false_or_null(condition), name)
            for name, condition in rules.items()
        )
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def utc_now() -> Column:
    """Return the current UTC timestamp, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
