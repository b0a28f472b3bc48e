"""Test text statistics, rule ordering and short-circuit evaluation of the rule cascade."""

import pytest
from pyspark.sql import functions as F

from claimbook.llm import queries, statements
from claimbook.llm.quality_rules import (
    RULES,
    RuleProfile,
    Rule,
    apply_cascade,
    evaluate_quality,
    order_rules,
    profile_rules,
    with_text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    get_executed_plan,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support.tables import assert_same_rows, collect_tuples

# Each text is built to fail only the rule named by its key. The None entry passes every rule.
TEXT_BY_REJECTION_REASON = {
    None: generate_text(0),
    "too_short": generate_text(1, 19),
    "repetitive": f"{generate_text(2, 20)} {generate_text(2, 20)}",
    "odd_word_length": " ".join(word * 5 for word in generate_text(3).split()),
    "many_symbols": generate_text(4).replace(" ", "# "),
    "few_letters": f"{generate_text(5, 30)} {' '.join(map(str, range(1000, 1030)))}",
    "capitals": generate_text(6).upper(),
    "duplicate_lines": generate_text(7) + "\nread more" * 4,
    "bullet_lines": "\n".join(f"- {generate_text(n, 9)}" for n in range(10, 15)),
    "ellipsis_lines": "\n".join(f"{generate_text(n, 9)}.." for n in range(20, 25)),
    "placeholder": f"{generate_text(8)} Lorem Ipsum",
}


def test_text_statistics_match_expected_values(spark):
    eight_words = "a b c d e f g h"
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        "é😀\u00a0x\t<b>|\n \n \n": (2, 8, 3, 0, 0),
        "one\ntwo\none\none \none": (5, 15, 0, 2, 0),
        f"{eight_words} x {eight_words}": (17, 17, 0, 0, 16),
        f"{eight_words} {eight_words[:-2]}": (15, 15, 0, 0, 0),
        "x " * 9: (9, 9, 0, 0, 9),
        "x " * 300_000: (300_000, 300_000, 0, 0, 300_000),
    }
    result = with_text_statistics(documents(spark, enumerate(expected)))
    assert {row[1]: row[2:] for row in collect_tuples(result)} == expected


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_verdicts_match_reference_sql(spark, samples, tmp_path, tables):
    rows = [
        (n % 7 or None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *TEXT_BY_REJECTION_REASON.values()])
    ]
    data_dir = (
        write_corpus(tmp_path, documents=rows * 2)
        if tables == "odd"
        else samples / tables
    )
    expected = run_sql(data_dir, statements.RULE_VERDICTS_SQL)
    assert_same_rows(queries.rule_verdicts(spark, data_dir), expected)


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    docs = documents(spark, enumerate(TEXT_BY_REJECTION_REASON.values()))
    for result in (evaluate_quality(docs), apply_cascade(docs, RULES[::-1])):
        assert [row[2:] for row in sorted(collect_tuples(result))] == [
            (name, not name) for name in TEXT_BY_REJECTION_REASON
        ]
        assert not any(
            node in get_executed_plan(result) for node in ("Python", "Exchange")
        )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("idle", "dear", "twin", "cheap", "rare")]
    profile = RuleProfile(
        cost={"idle": 5, "dear": 1000, "twin": 11, "cheap": 10, "rare": 10},
        rejected={
            frozenset({"cheap", "twin"}): 50,
            frozenset({"rare"}): 2,
            frozenset({"dear"}): 90,
        },
    )
    ordered = [rule.name for rule in order_rules(rules, profile)]
    assert ordered == ["cheap", "rare", "dear", "idle", "twin"]


def test_profile_measures_cost_and_selectivity(spark):
    rules = [
        Rule("dear", lambda text, _: F.sha2(F.repeat(text, 3_000), 512) == ""),
        Rule("cheap", lambda _, words: F.size(words) < 50),
    ]
    profile = profile_rules(
        documents(spark, [(n, generate_text(n, 10 + n)) for n in range(100)]), rules
    )
    assert profile.rejected == {frozenset({"cheap"}): 40, frozenset(): 60}
    assert profile.cost["dear"] > 3 * profile.cost["cheap"]


def test_cascade_short_circuits_after_first_rejection(spark):
    asserting_rule = Rule(
        "fussy", lambda _, words: F.assert_true(F.size(words) >= 20).isNull()
    )
    result = apply_cascade(
        documents(spark, [(1, "short"), (2, generate_text(0))]),
        [RULES[0], asserting_rule],
    )
    assert_same_rows(
        result.select("doc_id", "rejected_by"), [(1, "too_short"), (2, "fussy")]
    )


def test_preserves_columns_and_handles_empty_input(spark):
    docs = documents(spark, enumerate([generate_text(0), "short", None]))
    assert_preserves_columns(
        lambda df: with_text_statistics(evaluate_quality(df, RULES[:2])), docs
    )
