"""SQL expressions for validating raw string fields and casting them to their column types."""

# Strict formats for each type. Spark's own casts would also accept padding, "1.5" as an integer,
# a bare year as a date and so on.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": "(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
}


def cast_expr(expr: str, dtype: str) -> str:
    """Build a SQL ``try_cast`` of ``expr`` to ``dtype``. Strings and geometries are not cast."""
    return f"try_cast({expr} AS {dtype})" if dtype in TYPE_PATTERNS else expr


def type_mismatch_expr(field_types: dict[str, str]) -> str:
    """Build a SQL predicate that is true if any non-null field fails to parse as its type."""
    return " OR ".join(
        f"({expr} IS NOT NULL AND (NOT {expr} RLIKE r'\\A({TYPE_PATTERNS[dtype]})\\z'"
        f" OR {cast_expr(expr, dtype)} IS NULL))"
        for expr, dtype in field_types.items()
        if dtype in TYPE_PATTERNS
    )
