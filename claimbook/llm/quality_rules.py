"""Heuristic quality rules, run as a cascade that stops at the first rule that rejects a text.

A sample tells what each rule costs and which texts it rejects. The rules are then ordered by
rejections per cost and become the branches of one ``CASE`` expression, so that an expensive rule
sees only the texts that all cheaper ones let through. Everything is a built-in function.

A word is a run of anything but ASCII white space, and lines end at line feeds.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import bind, sanitize_text, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """``rejects`` gets the columns of a text and of its words. Null doesn't reject."""

    name: str
    rejects: Callable[[Column, Column], Column]


class RuleProfile(NamedTuple):
    """What a sample showed: each rule's nanoseconds, and how many texts each set of rules hit."""

    cost: dict[str, int]
    rejected: dict[frozenset[str], int]


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def split_nonblank_lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def count_word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def repeats(values: Column) -> Column:
    """How many elements of an array equal an earlier one."""
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight that occurs twice or more, going by 64-bit hashes."""

    def doubled(runs: Column, length: int) -> Column:
        count = F.size(runs) - length
        halves = F.slice(runs, 1, count), F.slice(runs, length + 1, count)
        return F.zip_with(*halves, lambda first, second: F.xxhash64(first, second))

    def repeated_starts(runs: Column) -> Column:
        def has_twin(found: Column, at: Column) -> Column:
            return found["run"].isin(
                F.get(runs, at - 1)["run"], F.get(runs, at + 1)["run"]
            )

        return F.sort_array(F.filter(runs, has_twin)["start"])

    def covered(starts: Column) -> Column:
        window = F.lit(REPEAT_WINDOW)
        new = F.transform(
            starts, lambda at, n: F.least(at - F.get(starts, n - 1), window)
        )
        return F.aggregate(new, F.lit(0), lambda total, more: total + more)

    def count(runs: Column) -> Column:
        placed = F.transform(
            runs, lambda run, at: F.struct(run.alias("run"), at.alias("start"))
        )
        return F.when(
            repeats(runs) > 0,
            bind(bind(F.sort_array(placed), repeated_starts), covered),
        )

    runs, length = words, 1
    while length < REPEAT_WINDOW:
        runs, length = bind(runs, partial(doubled, length=length)), 2 * length
    return F.coalesce(F.when(F.size(words) > length, bind(runs, count)), F.lit(0)).cast(
        "long"
    )


def too_short(n_words: Column) -> Column:
    return n_words < 20


def too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > 30 * n_words.cast("long")


def _has_abnormal_word_length(_: Column, words: Column) -> Column:
    return bind(
        F.try_divide(count_word_characters(words), F.size(words)),
        lambda n: ~n.between(3, 10),
    )


def _has_excess_duplicate_lines(text: Column, _: Column) -> Column:
    return bind(
        split_nonblank_lines(text),
        lambda own: repeats(own) > F.greatest(0.3 * F.size(own), F.lit(2)),
    )


def _make_line_ratio_check(
    pattern: str, share: float
) -> Callable[[Column, Column], Column]:
    return lambda text, _: bind(
        split_nonblank_lines(text), lambda lines: _match_ratio(lines, pattern) > share
    )


def _match_ratio(values: Column, pattern: str) -> Column:
    return F.try_divide(
        F.size(F.filter(values, lambda v: v.rlike(pattern))), F.size(values)
    )


BASE_RULES = (
    Rule("too_short", lambda _, words: too_short(F.size(words))),
    Rule(
        "repetitive",
        lambda _, words: too_repetitive(repeated_words(words), F.size(words)),
    ),
)

# Most thresholds are those published for the Gopher and C4 corpora.
STYLE_RULES = (
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule(
        "many_symbols",
        lambda text, words: count_matches(text, SYMBOL) > 0.1 * F.size(words),
    ),
    Rule("few_letters", lambda _, words: _match_ratio(words, r"\p{L}") < 0.8),
    Rule("capitals", lambda _, words: _match_ratio(words, r"^\p{Lu}{2}") > 0.5),
    Rule("duplicate_lines", _has_excess_duplicate_lines),
    Rule("bullet_lines", _make_line_ratio_check(r"^\s*[-*•‣◦]\s", 0.9)),
    Rule("ellipsis_lines", _make_line_ratio_check(r"(\.\.\.|…)\s*$", 0.3)),
    Rule("placeholder", lambda text, _: text.rlike("(?i)lorem ipsum")),
)

RULES = BASE_RULES + STYLE_RULES


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that the rules rest on. All are 0 for a null or empty text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the lines
    with a word that equal an earlier line; and ``n_repeat_words``, the words in runs of eight that
    occur twice or more, the first time included.
    """

    def counts(text: Column, words: Column) -> Column:
        values = (
            F.size(words).cast("long"),
            count_word_characters(words),
            count_matches(text, SYMBOL),
            bind(split_nonblank_lines(text), repeats),
            repeated_words(words),
        )
        return F.struct(*(value.alias(name) for name, value in zip(STATISTICS, values)))

    return with_struct_fields(
        docs, _bind_text_and_words(text_column, counts), STATISTICS
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = 2000,
    text_column: str = "text",
) -> RuleProfile:
    """Run every rule on about ``sample_rows`` texts drawn from the whole table, in one job.

    The executor's clock is read just before and after each rule, so that reading and scheduling
    don't count as its cost.
    """
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def trials(text: Column, words: Column) -> Column:
        hits = [
            F.when(rule.rejects(text, words), rule.name).alias("hit") for rule in rules
        ]
        return F.array(
            *(F.struct(clock.alias("start"), hit, clock.alias("end")) for hit in hits)
        )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    spent = [
        F.expr(f"sum(trials[{n}].end - trials[{n}].start)") for n in range(len(rules))
    ]
    outcomes = (
        sample.select(_bind_text_and_words(text_column, trials).alias("trials"))
        .groupBy(F.array_compact("trials.hit").alias("hits"))
        .agg(F.count("*").alias("texts"), F.array(*spent).alias("spent"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(row.spent[n] for row in outcomes)
            for n, rule in enumerate(rules)
        },
        {frozenset(row.hits): row.texts for row in outcomes},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Repeatedly take the rule that rejects most of the texts still left, per unit of cost.

    A rule earns nothing for texts that an earlier one rejects. Among equals the cheaper is first.
    """
    waiting, ordered, left = list(rules), [], profile.rejected

    def merit(rule: Rule) -> tuple[float, int]:
        cost = max(profile.cost[rule.name], 1)
        return (
            sum(texts for hits, texts in left.items() if rule.name in hits) / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(best)
        left = {hits: texts for hits, texts in left.items() if best.name not in hits}
    return ordered


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Add ``rejected_by``, the first of the rules that rejects the text, and ``kept``."""

    def first_hit(text: Column, words: Column) -> Column:
        cascade = F.when(F.lit(False), F.lit(""))
        for rule in rules:
            cascade = cascade.when(rule.rejects(text, words), rule.name)
        return cascade

    judged = docs.withColumn(
        "rejected_by", _bind_text_and_words(text_column, first_hit)
    )
    return judged.withColumn("kept", F.isnull("rejected_by"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """Profile the rules, order them and apply them to every row, without a shuffle.

    The sample decides only the order. ``kept`` never depends on it, while ``rejected_by`` does for
    a text that breaks several rules. Repeated rows are judged alike. A null or empty text has no
    words, so the default rules reject it as too short.
    """
    if len(rules) > 1:
        rules = order_rules(rules, profile_rules(docs, rules, sample_rows, text_column))
    return apply_cascade(docs, rules, text_column)


def _bind_text_and_words(
    text_column: str, body: Callable[[Column, Column], Column]
) -> Column:
    return bind(
        sanitize_text(text_column),
        lambda t: bind(split_words(t), lambda words: body(t, words)),
    )
