"""Exact Levenshtein threshold checks, optimised for unrelated strings and long, similar ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import bind

PIECE_BYTES = 24
ANCHOR_BYTES = 8

# Strings at least this long use 4-character chunks, as 3-character ones match by chance too often.
LONG_STRING = 128


def filter_edit_candidates(
    pairs: DataFrame, keys: Sequence[str], a: Column, b: Column, max_edits: Column
) -> DataFrame:
    """Return the ``keys`` of all pairs that satisfy ``within_edits``, plus a few false positives.

    ``keys`` must uniquely identify each row.

    ``a`` is split into chunks, and each edit affects at most one. All but ``max_edits`` chunks must
    therefore appear in ``b``, shifted no further than the edits allow. As in Pass-Join (Li et al.,
    2011), this still holds when a matching chunk may have no more edits than chunks on either side.
    Unrelated strings match too few chunks and are pruned.
    """
    # A fixed-width encoding allows constant-time chunk extraction. Pairs that are variable-width
    # even in UTF-16 require no matching chunks and always pass the filter.
    to_bytes = "if(width = 1, binary({0}), encode({0}, 'UTF-16LE'))"
    is_fixed_width = "length(a) + length(b) = width * (2 * chars + gap)"
    search_window = (
        "substr(b, width * (n * chunk + low) + 1, width * (chunk + high - low))"
    )
    chunk = "substr(a, width * n * chunk + 1, width * chunk)"
    return (
        pairs.select(*keys, a.alias("a"), b.alias("b"), max_edits.alias("edits"))
        .selectExpr("*", "length(a) AS chars", "length(b) - length(a) AS gap")
        .selectExpr(
            "*",
            "if(octet_length(a) + octet_length(b) = 2 * chars + gap, 1, 2) AS width",
            f"if(chars >= {LONG_STRING}, 4, 3) AS chunk",
            # Any shift beyond the length difference must be undone, which doubles its edit cost.
            "shiftright(edits - abs(gap), 1) AS slack",
        )
        .withColumns({name: F.expr(to_bytes.format(name)) for name in "ab"})
        .selectExpr("*", "int(chars DIV chunk) - 1 AS last")
        .selectExpr("*", f"if({is_fixed_width}, last + 1 - edits, 0) AS needed")
        .selectExpr("*", "explode(sequence(0, if(needed > 0, last, 0))) AS n")
        .selectExpr(
            "*",
            "greatest(least(gap, 0) - slack, -n, gap - last + n) AS low",
            "least(greatest(gap, 0) + slack, n, gap + last - n) AS high",
        )
        .filter(f"needed <= 0 OR contains(string({search_window}), string({chunk}))")
        .groupBy(*keys, "needed")
        .count()
        .filter("count >= needed")
        .select(*keys)
    )


def within_edits(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    The full comparison takes quadratic time, so it runs only if the cheap bounds are inconclusive.
    """

    def check_distance(args: Column) -> Column:
        return (
            F.when(F.abs(F.length(a) - F.length(b)) > args["limit"], False)
            .when(
                _edit_distance_upper_bound(args["a"], args["b"], args["limit"])
                <= args["limit"],
                True,
            )
            .otherwise(_bounded_edit_distance(a, b, args["limit"]).isNotNull())
        )

    binary_columns = a.cast("binary").alias("a"), b.cast("binary").alias("b")
    return bind(F.struct(*binary_columns, max_edits.alias("limit")), check_distance)


def _bounded_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Return the Levenshtein distance, or null if it exceeds ``max_edits``."""
    distance = F.call_function("levenshtein", a, b, max_edits)
    return bind(distance, lambda value: F.when(value >= 0, value))


def _edit_distance_upper_bound(a: Column, b: Column, max_edits: Column) -> Column:
    """Compute an upper bound by splitting at matching anchors and summing the segment distances.

    Operates on UTF-8 bytes, which can be sliced in constant time and never underestimate the
    distance. Returns null if a segment grows too long without a match, since comparing it would
    cost as much as the full comparison.
    """
    max_segment_bytes = max_edits + 2 * PIECE_BYTES

    def make_state(pos_a: Column, pos_b: Column, edits: Column) -> Column:
        return F.struct(pos_a.alias("a"), pos_b.alias("b"), edits.alias("edits"))

    def decode_slice(*substr_args: Column) -> Column:
        return F.decode(F.substr(*substr_args), "ISO-8859-1")

    def finish(acc: Column) -> Column:
        edits = _bounded_edit_distance(
            decode_slice(a, acc["a"]), decode_slice(b, acc["b"]), max_edits
        )
        return F.when(F.length(a) - acc["a"] <= max_segment_bytes, acc["edits"] + edits)

    def advance(acc: Column, split_pos: Column) -> Column:
        len_a = split_pos - acc["a"]

        def realign(len_b: Column) -> Column:
            edits = _bounded_edit_distance(
                decode_slice(a, acc["a"], len_a),
                decode_slice(b, acc["b"], len_b),
                max_edits,
            )
            next_state = make_state(split_pos, acc["b"] + len_b, acc["edits"] + edits)
            return F.when(len_b < 0, acc).otherwise(next_state)

        anchor = decode_slice(a, split_pos, F.lit(ANCHOR_BYTES))
        len_b = (
            F.position(anchor, decode_slice(b, acc["b"], 2 * len_a + ANCHOR_BYTES)) - 1
        )
        segments_match = F.substr(a, acc["a"], len_a) == F.substr(b, acc["b"], len_a)
        return (
            F.when(len_a > max_segment_bytes, acc)
            .when(segments_match, make_state(split_pos, acc["b"] + len_a, acc["edits"]))
            .otherwise(bind(len_b, realign))
        )

    return F.aggregate(
        F.sequence(
            F.lit(1),
            F.greatest(F.length(a) - ANCHOR_BYTES, F.lit(1)),
            F.lit(PIECE_BYTES),
        ),
        make_state(F.lit(1), F.lit(1), F.lit(0)),
        advance,
        finish,
    )
