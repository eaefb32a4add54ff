"""Spark SQL fragments for expressions generated from a model.

A model compiles to thousands of expression nodes. Passing Spark a single string takes milliseconds,
whereas building it from ``Column`` objects costs one JVM call per node. Only column names and
numbers are interpolated into these strings; string values from the data go through ``lit``.
"""

from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a finite value as a full-precision double literal, or None as a null double."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def finite_or_null_sql(name: str) -> str:
    """Return SQL casting a column to double, or null if not finite (Spark has NaN > infinity)."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def impute_sql(name: str, fill_value: float | None) -> str:
    """Return SQL that casts a column to double and imputes null or non-finite values."""
    return f"coalesce({finite_or_null_sql(name)}, {number(fill_value)})"


def standardise_sql(name: str, fill_value: float, mean: float, stddev: float) -> str:
    """Return SQL that imputes, centres and scales a numeric column."""
    return f"(({impute_sql(name, fill_value)} - {number(mean)}) / {number(stddev)})"


def total(terms: Sequence[str]) -> str:
    """Return SQL summing the terms as a balanced tree, which stays shallow even for thousands."""
    if len(terms) <= 1:
        return terms[0] if terms else number(0.0)
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap a numeric SQL expression to exclude its projection from whole-stage code generation.

    Whole-stage codegen would inline all trees, slots or terms into one method, too large for the
    JVM to compile. A higher-order function opts the projection out without changing the value, so
    Spark generates many small methods, which run several times faster.
    """
    return f"aggregate(array({expression}), 0D, (total, term) -> total + term)"
