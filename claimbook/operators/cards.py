"""Dashboard card reference dates: when the data was last checked, whether or not it changed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.operators.skew import skew_join

CARD_LIST = "card"

# IDs of the cards that display cadastre data and therefore use its reference date.
DATED_CARDS = (1, 6, 7)


def is_card() -> Column:
    return F.col("list_name") == CARD_LIST


def set_card_dates(code_lists: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return all code lists with the date of ``DATED_CARDS`` set to ``as_of`` (default: today)."""
    reference_date = F.current_date() if as_of is None else F.lit(as_of)
    is_dated_card = is_card() & F.col("code_id").isin(*DATED_CARDS)
    return code_lists.withColumn(
        "reference_date",
        F.when(is_dated_card, reference_date).otherwise(F.col("reference_date")),
    )


def build_source_cards(code_lists: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per source and dated card, with the source's ``reference_date``."""
    source_cards = sources.select(
        "source_id",
        "reference_date",
        F.explode(F.lit(list(DATED_CARDS))).alias("code_id"),
    )
    labels = code_lists.filter(is_card()).select("code_id", "code_label")
    return skew_join(source_cards, labels, ["code_id"], "inner").selectExpr(
        "source_id", "bigint(code_id) AS code_id", "code_label", "reference_date"
    )
