"""Block-wise SimHash fingerprints for short texts, using built-in functions and aggregates.

Each bit is a majority vote over a text's n-gram hashes, as in Charikar (2002), but the projection
is sparse: each n-gram contributes to one block only, and long texts sample only n-grams with low
hashes. An edit therefore changes a few blocks instead of a few bits in every block, so blocks can
be wide enough to avoid collisions between unrelated texts and still match for similar ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_BYTES = 7
BLOCK_BITS = 32
BLOCKS = tuple(f"block_{n}" for n in range(6))

# Target number of n-grams per block, and the minimum for a block to be a selective join key.
VOTERS = 8
QUORUM = 4

# Votes for each bit are stored in a 16-bit bitmap (a lane), packed four to a long. An n-gram always
# maps to the same bitmap position (``seat``), so duplicate n-grams add no votes.
SEATS = 16
LANES = 4
TALLIES = BLOCK_BITS // LANES
FIRST_SEATS = 0x0001_0001_0001_0001

# The aggregation has one group per text and block. As long as the keys aren't structs, Spark keeps
# up to 2^20 groups in its fast hash map.
SETTINGS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], text_column: str
) -> DataFrame:
    """Compute the ``BLOCKS`` of each row's non-empty text. ``keys`` must uniquely identify a row.

    The low 32 bits hold the block value. The next bit is set if it had at least ``QUORUM`` votes.
    """
    num_ngrams = F.greatest(F.length("bytes") - NGRAM_BYTES + 1, F.lit(1))
    # Non-nullable values and a 32-bit hash keep the per-n-gram loop cheap.
    ngram_hashes = (
        df.select(
            *keys,
            F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("bytes"),
        )
        .withColumn(
            "bar",
            F.zeroifnull(F.ceil((VOTERS * len(BLOCKS) << 32) / num_ngrams) - 2**31),
        )
        .withColumn("start", F.explode(F.sequence(F.lit(1), num_ngrams)))
        .withColumn("gram", F.hash(F.substr("bytes", "start", F.lit(NGRAM_BYTES))))
        # Always keep the first n-gram so the row isn't dropped if no n-gram is sampled.
        .filter("gram < bar OR start = 1")
        .withColumn("ballot", F.xxhash64("gram"))
        .selectExpr(
            *keys,
            "ballot",
            f"(shiftright(ballot, 24) & 255) % {len(BLOCKS)} AS block_no",
            f"int(shiftright(ballot, 8) & {SEATS - 1}) AS seat",
            f"if(gram < bar, {FIRST_SEATS}, 0) AS lanes",
        )
    )
    blocks = (
        ngram_hashes.groupBy(*keys, "block_no")
        .agg(*_vote_count_aggregates())
        .withColumn("block", _majority_vote())
    )
    return blocks.groupBy(*keys).agg(
        *(
            F.expr(f"max(if(block_no = {n}, block, 0))").alias(name)
            for n, name in enumerate(BLOCKS)
        )
    )


def bucket_keys() -> Column:
    """Build join keys from the index and value of each block with at least ``QUORUM`` votes."""
    keys = [
        F.when(F.col(name) >= 1 << BLOCK_BITS, F.col(name) + (n << BLOCK_BITS))
        for n, name in enumerate(BLOCKS)
    ]
    return F.array(*keys)


def _vote_count_aggregates() -> list[Column]:
    """Build the aggregates for the total vote count (``voters``) and each bit's vote bitmap."""
    masks = [
        f"shiftleft(shiftright(ballot, {n}) & lanes, seat)" for n in range(TALLIES)
    ]
    return [
        F.expr("bit_count(nvl(bit_or(shiftleft(lanes & 1, seat)), 0)) AS voters"),
        *(
            F.expr(f"nvl(bit_or({mask}), 0) AS tally_{n}")
            for n, mask in enumerate(masks)
        ),
    ]


def _majority_vote() -> Column:
    """Compute a block's value by majority vote on each bit.

    This is a separate step because, inside the aggregate, the generated code is too large for the
    JVM to compile.
    """
    bits = [
        f"bit_count(shiftright(tally_{n}, {SEATS * lane}) & {2**SEATS - 1}) > shiftright(voters, 1)"
        for n in range(TALLIES)
        for lane in range(LANES)
    ]
    bits.append(f"voters >= {QUORUM}")
    return F.expr(" | ".join(f"if({bit}, {1 << n}L, 0L)" for n, bit in enumerate(bits)))
