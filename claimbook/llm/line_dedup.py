"""Corpus-wide removal of exact and near-duplicate lines.

1. Normalise each line and compute a SimHash of its character n-grams.
2. Deduplicate equal normalised lines into one *form*, so a frequent line is one row from then on.
3. Join forms on their SimHash blocks to find near-duplicates. By the pigeonhole principle, two
   fingerprints that differ in fewer bits than they have blocks must match on a whole block.
4. Also join forms on the substrings that edits leave intact, because short or heavily edited lines
   rarely match on a block.
5. Link forms that share a bucket of either kind if their edit similarity meets the threshold.
6. Keep the first occurrence in each connected component of forms.

Only built-in functions, joins and aggregations are used.
"""

from bisect import bisect_right
from collections.abc import Callable
from functools import reduce
from itertools import accumulate, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm import simhash, stretches
from claimbook.llm.edit_distance import filter_edit_candidates, within_edits
from claimbook.llm.frames import (
    bind,
    limit_small_files,
    pack_rows,
    bloom_prefilter,
    split_by_bloom_filter,
    unpack_rows,
    workspace,
)
from claimbook.llm.groups import find_component_roots, replace_with_root
from claimbook.operators.skew import skew_join
from claimbook.session import default_settings
from claimbook.storage.folders import Scratch, checkpoint_as_parquet

# Normalised lines are treated as equal if both of these 64-bit hashes match.
DIGESTS = {"digest_a": "xxhash64(line)", "digest_b": "xxhash64(1, line)"}

SETTINGS = {
    # Text and form IDs compress much better with this codec than with the default one.
    "spark.sql.parquet.compression.codec": "zstd",
    # Comparing a megabyte of lines takes seconds, so even that much is worth parallelising.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The job has many small steps. Broadcast tables and plan descriptions stay in memory long
    # after their step, and broadcasting a table that is already shuffled gains little.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ui.explainMode": "simple",
}

# Forms are sorted by length and stored in small pages, so length filters can skip pages.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# The shorter form, then the longer one. On a tie, the lower form ID comes first.
PAIR_COLUMNS = ["one", "other"]
PAIR_ORDER_CONDITION = (
    "(a.length < b.length OR a.length = b.length AND a.form < b.form)"
)

# Buckets with more postings are flagged as crowded and compared against pivots, not pairwise.
SMALL_BUCKET_POSTINGS = 64

# A slice holds one posting or pair per CHARS_PER_POSTING characters across all forms, or
# SLICE_POSTINGS rows if that is more.
CHARS_PER_POSTING = 10
SLICE_POSTINGS = 16 << 20

# The pivot count grows by this factor on each pass over the unresolved buckets.
PIVOT_GROWTH = 32

# Buckets are salted into parts of about this many forms to spread them across tasks.
PART_FORMS = 256

# Up to this many allowed edits, computing the edit distance is faster than checking a bound first.
SMALL_EDIT_LIMIT = 64

# A batch of pairs holds up to half the total characters of all forms, or this many if that is more.
BATCH_CHARS = 64 << 20

# Pairs are batched by line-length bands, which grow geometrically by this factor.
BAND_GROWTH = 1.05


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that duplicate an earlier line, and add ``n_cut_lines`` to every row.

    Earlier means in an earlier document, or higher up in the same one. Lines are split on line
    feeds and compared by their lowercased letters and digits. Lines without any are always kept,
    as are null and empty texts. A text becomes empty if all its lines are removed. Rows with the
    same id and text count as one document and get the same result.

    Lines match only if one minus their Levenshtein distance over the longer length is at least
    ``similarity``. Exact duplicates are always found, as are near-duplicates under 32 characters.
    Longer ones must share an n-gram or a SimHash block, which evenly spread edits can prevent.
    """
    rows = pack_rows(docs, id_column, text_column)
    text = F.col("row")[text_column]
    first_occurrences = find_first_occurrences(
        rows.select("document", text.alias("text")), similarity
    )

    def deduplicate_lines(lines: Column) -> Column:
        def drop_lines(duplicate_nos: Column) -> Column:
            kept_lines = F.transform(
                F.array_except(line_nos, duplicate_nos), lambda line_no: lines[line_no]
            )
            new_text = F.when(
                F.size(duplicate_nos) > 0, F.array_join(kept_lines, "\n")
            ).otherwise(text)
            return F.struct(new_text.alias("text"), F.size(duplicate_nos).alias("cut"))

        line_nos = F.sequence(F.lit(0), F.size(lines) - 1)
        candidate_nos = F.array_except(line_nos, F.coalesce("line_nos", F.array()))
        return bind(
            F.filter(candidate_nos, lambda line_no: lines[line_no].rlike(r"\p{LD}")),
            drop_lines,
        )

    rows = skew_join(rows, first_occurrences, ["document"])
    rows = rows.withColumn(
        "new", bind(_split_lines(F.coalesce(text, F.lit(""))), deduplicate_lines)
    )
    return unpack_rows(
        rows, {text_column: F.col("new.text"), "n_cut_lines": F.col("new.cut")}
    )


def find_first_occurrences(texts: DataFrame, similarity: float) -> DataFrame:
    """Return each document's first-occurrence ``line_nos``, given ``(document, text)`` rows."""
    spark = texts.sparkSession
    with workspace(spark, "line-dedup") as scratch, default_settings(spark, SETTINGS):
        forms = distinct_normalized_lines(texts).withColumn("length", F.length("line"))
        forms = forms.sortWithinPartitions("length")
        with default_settings(spark, SMALL_PAGE_OPTIONS):
            forms = scratch.table(
                forms.withColumn("form", F.monotonically_increasing_id())
            )
        direct_pairs, pivot_postings = _generate_candidates(forms, similarity, scratch)
        components = _find_connected_components(
            direct_pairs, pivot_postings, forms, similarity, scratch
        )
        first_occurrences = components.groupBy("group").agg(
            F.min("first").alias("first")
        )
        return checkpoint_as_parquet(
            _collect_line_numbers(first_occurrences.select("first.*")), "lines"
        )


def normalised(line: Column) -> Column:
    """Lowercase a line and strip everything except letters and digits."""
    # Literal replacements are much faster than a regex, so try them first.
    stripped = reduce(F.replace, map(F.lit, " .,"), F.lower(line))
    return bind(
        stripped,
        lambda value: F.when(value.rlike(r"\A\p{LD}*\z"), value).otherwise(
            F.regexp_replace(value, r"\P{LD}", "")
        ),
    )


def distinct_normalized_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct, non-empty normalised ``line`` and its ``first`` occurrence."""
    lines = F.transform(_split_lines(F.col("text")), normalised)
    return (
        texts.select("document", F.posexplode_outer(lines).alias("line_no", "line"))
        .filter("line != ''")
        .select(F.struct("document", "line_no").alias("place"), "line")
        .groupBy(*(F.expr(digest).alias(name) for name, digest in DIGESTS.items()))
        .agg(F.min("place").alias("first"), F.first("line").alias("line"))
        .select("first", "line")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    """Collect each document's ``line_nos``, aggregating them through a bitmap."""
    fields = lines.select("document.*").columns
    set_bits = F.expr(
        "filter(sequence(64 * word_no, last), n -> getbit(bits, n & 63) = 1)"
    )
    return (
        lines.selectExpr("document.*", "line_no", "shiftright(line_no, 6) AS word_no")
        .repartition(*fields)
        .groupBy(*fields, "word_no")
        .agg(
            F.expr("bit_or(shiftleft(1L, line_no & 63)) AS bits"),
            F.max("line_no").alias("last"),
        )
        .groupBy(*fields)
        .agg(F.flatten(F.collect_list(set_bits)).alias("line_nos"))
        .select(F.struct(*fields).alias("document"), "line_nos")
    )


def _generate_candidates(
    forms: DataFrame, similarity: float, scratch: Scratch
) -> list[DataFrame]:
    """Return candidate pairs from small buckets, and the postings that need pivot comparison.

    Each key type is processed one slice at a time, releasing each shuffle before the next.
    """
    key_types = stretches.keys(forms, similarity)
    metrics = (
        F.col("length"),
        F.lit(len(simhash.BLOCKS)),
        *(key_type.per_form for key_type in key_types),
    )
    total_chars, num_blocks, *posting_counts = forms.agg(
        *(F.zeroifnull(F.sum(metric)) for metric in metrics)
    ).first()
    spark, tables = forms.sparkSession, []

    def write_candidates(
        postings: DataFrame, num_postings: float, kind_no: int
    ) -> None:
        num_slices = ceil(num_postings / _rows_per_slice(total_chars))
        for n in range(num_slices):
            slice_postings = postings.filter(
                f"pmod(shiftright(bucket, 8), {num_slices}) = {n}"
            )
            expanded = _expand_small_buckets(
                _filter_shared_buckets(slice_postings), similarity
            )
            tables.append(scratch.table(expanded).withColumn("kind_no", F.lit(kind_no)))

    with Scratch(spark, "line-blocks") as block_scratch:
        write_candidates(
            _compute_simhash_blocks(forms, block_scratch), max(num_blocks, 1), 0
        )
    for kind_no, (key_type, num_postings) in enumerate(
        zip(key_types, posting_counts), 1
    ):
        write_candidates(key_type.postings, num_postings, kind_no)
    candidates = reduce(DataFrame.union, tables)
    return [
        candidates.filter("one IS NOT NULL").select(*PAIR_COLUMNS, "length"),
        _with_previous_key(candidates.filter("form IS NOT NULL")).drop(
            *PAIR_COLUMNS, "kind_no"
        ),
    ]


def _rows_per_slice(total_chars: int) -> int:
    return max(total_chars // CHARS_PER_POSTING, SLICE_POSTINGS)


def _compute_simhash_blocks(forms: DataFrame, scratch: Scratch) -> DataFrame:
    fingerprints = simhash.compute_fingerprints(forms, ["form", "length"], "line")
    blocks = fingerprints.select(
        F.explode(simhash.bucket_keys()).alias("bucket"), "form", "length"
    ).dropna()
    with default_settings(forms.sparkSession, simhash.SETTINGS):
        return scratch.table(blocks).selectExpr("*", "0 AS start", "true AS is_owner")


def _filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Keep one posting per form in buckets with multiple postings, and flag ``crowded`` buckets.

    Most buckets have a single posting and are dropped after one shuffle and one sort. ``start`` is
    null for a substring that occurs more than once in its line.
    """
    # Each column takes eight bytes in a shuffle, so pack the three small ones into one.
    packed_expr = "shiftleft(shiftleft(bigint(length), 31) | start, 1) | int(is_owner)"
    start_expr = f"int(shiftright(place, 1) & {2**31 - 1})"
    return (
        postings.selectExpr("bucket", "form", f"{packed_expr} AS place")
        .withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
        .filter("size > 1")
        .withColumn("crowded", F.col("size") > SMALL_BUCKET_POSTINGS)
        .groupBy("bucket", "form", "crowded")
        .agg(
            F.expr("int(shiftright(max(place), 32)) AS length"),
            F.expr(
                f"if(min({start_expr}) = max({start_expr}), min({start_expr}), NULL) AS start"
            ),
            F.expr("max(place & 1) = 1 AS is_owner"),
        )
    )


def _expand_small_buckets(postings: DataFrame, similarity: float) -> DataFrame:
    """Expand small buckets into pair rows, and pass the other buckets through as posting rows.

    The other buckets are ``crowded`` (never collected into one row) or have a repeated substring.
    """
    is_pair = F.expr(PAIR_ORDER_CONDITION) & stretches.can_align(
        F.col("a"), F.col("b"), similarity
    )
    return (
        postings.groupBy("bucket", "crowded", F.expr("if(crowded, form, NULL)"))
        .agg(
            F.expr("collect_list(struct(form, length, start, is_owner)) AS postings"),
            F.expr("any(crowded OR start IS NULL) AS left_over"),
        )
        .filter("crowded OR size(postings) > 1")
        .withColumn("a", F.explode("postings"))
        .withColumn("b", F.expr("explode(if(left_over, array(a), postings))"))
        .filter(F.col("left_over") | is_pair)
        .selectExpr(
            "if(left_over, NULL, a.form) AS one",
            "if(left_over, NULL, b.form) AS other",
            "b.length",
            "if(left_over, bucket, NULL) AS bucket",
            *(
                f"if(left_over, b.{name}, NULL) AS {name}"
                for name in ("form", "start", "is_owner")
            ),
        )
        .distinct()
    )


def _with_previous_key(postings: DataFrame) -> DataFrame:
    """Add ``previous``, a hash of the bucket of and distance to the line's preceding posting.

    Two lines with the same hash also share that bucket with the same alignment, so lines with a
    long common substring only need to be paired at its start.
    """
    window = Window.partitionBy("kind_no", "form").orderBy("start")
    gap = F.col("start") - F.lag("start").over(window)
    previous = F.when(gap > 0, F.xxhash64(F.lag("bucket").over(window), gap))
    return postings.withColumn("previous", previous)


def _find_connected_components(
    direct_pairs: DataFrame,
    postings: DataFrame,
    forms: DataFrame,
    similarity: float,
    scratch: Scratch,
) -> DataFrame:
    """Return each form's ``first`` occurrence and component ``group`` without listing all pairs.

    The forms in a large bucket are compared with one pivot, which usually connects them all. A
    bucket that still spans several components gets many more pivots, until every form has been a
    pivot. ``direct_pairs`` are compared last. Only pairs that are already connected or compared
    are skipped, so the result is the same as comparing all pairs.

    Pairs are materialised one slice at a time, and only those that reach verification are tracked.
    """
    postings = postings.withColumn("group", F.col("form"))
    node_roots = postings.selectExpr("form AS node", "form AS root").limit(0)
    total_chars = _count_characters(forms)
    batch_chars = max(total_chars // 2, BATCH_CHARS)
    compared_pairs = []
    num_pivots = 1
    num_postings = postings.count()
    while True:
        if num_postings:
            unresolved = scratch.table(
                limit_small_files(_with_pivots(postings, num_pivots), num_postings)
            )
            num_postings, max_pairs = unresolved.selectExpr(
                "count(*)", "sum(if(is_pivot, forms, 0))"
            ).first()
            num_pivots *= PIVOT_GROWTH
            postings = unresolved.filter("NOT is_pivot")[postings.columns]
        if num_postings:
            slices = _pairs_in_slices(
                unresolved, similarity, max_pairs, _rows_per_slice(total_chars)
            )
        else:
            slices = [_filter_cross_group_pairs(direct_pairs, node_roots)]
        results = []
        for pairs in slices:
            with Scratch(forms.sparkSession, "line-pairs") as pair_scratch:
                candidates = pair_scratch.table(pairs.distinct())
                results.append(
                    _find_similar_pairs(
                        candidates,
                        forms,
                        similarity,
                        batch_chars,
                        scratch,
                        compared_pairs,
                    )
                )
        if similar_pairs := [pairs for pairs in results if pairs is not None]:
            edges = _with_groups(
                reduce(DataFrame.union, similar_pairs), node_roots
            ).filter("a != b")
            new_roots = find_component_roots(
                scratch.table(edges.select("a", "b").distinct()), scratch
            )
            postings = replace_with_root(postings, new_roots, "group")
            node_roots = scratch.table(
                replace_with_root(node_roots, new_roots, "root").union(new_roots)
            )
        if not num_postings:
            return replace_with_root(
                forms.selectExpr("first", "form AS group"), node_roots, "group"
            )


def _with_pivots(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Keep multi-component buckets, flagging about ``num_pivots`` forms in each as ``is_pivot``."""
    unresolved_buckets = (
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("forms"),
            F.min("form").alias("lowest"),
            (F.min("group") != F.max("group")).alias("mixed"),
        )
        .filter("mixed")
    )
    return skew_join(postings, unresolved_buckets, ["bucket"], "inner").selectExpr(
        *postings.columns,
        "forms",
        f"form = lowest OR pmod(xxhash64(form, {num_pivots}), forms) < {num_pivots - 1} AS is_pivot",
        f"ceil(forms / {PART_FORMS}) AS parts",
    )


def _pairs_in_slices(
    postings: DataFrame, similarity: float, max_pairs: int, slice_size: int
) -> list[DataFrame]:
    """Split the pivot pairs (at most ``max_pairs``) into slices of up to about ``slice_size``."""
    num_slices = (
        ceil(_generate_pivot_pairs(postings, similarity).count() / slice_size)
        if max_pairs > slice_size
        else 1
    )
    slice_no = f"pmod(xxhash64(bucket, form), {num_slices})"
    return [
        _generate_pivot_pairs(postings, similarity, f"{slice_no} = {n}")
        for n in range(num_slices)
    ]


def _generate_pivot_pairs(
    postings: DataFrame, similarity: float, pivot_filter: str = "true"
) -> DataFrame:
    """Pair each pivot with the alignable forms from other components in its bucket."""
    posting_struct = "struct(form, length, start, is_owner, previous, group, is_pivot)"
    pivots = postings.filter(f"is_pivot AND {pivot_filter}").selectExpr(
        "bucket", "explode(sequence(0, parts - 1)) AS part", f"{posting_struct} AS a"
    )
    salted = postings.selectExpr(
        "bucket", "pmod(xxhash64(form), parts) AS part", f"{posting_struct} AS b"
    )
    posting_pairs = (
        salted.join(pivots, ["bucket", "part"])
        .filter("(a.previous = b.previous) IS NOT TRUE")
        .filter("a.group != b.group AND (a.form < b.form OR NOT b.is_pivot)")
    )
    return _filter_aligned_pairs(posting_pairs, similarity)


def _filter_aligned_pairs(posting_pairs: DataFrame, similarity: float) -> DataFrame:
    """Return the form IDs and the longer ``length`` of alignable postings ``a`` and ``b``."""
    return posting_pairs.filter(
        stretches.can_align(F.col("a"), F.col("b"), similarity)
    ).select(
        F.expr(f"if({PAIR_ORDER_CONDITION}, a.form, b.form) AS one"),
        F.expr(f"if({PAIR_ORDER_CONDITION}, b.form, a.form) AS other"),
        F.greatest("a.length", "b.length").alias("length"),
    )


def _with_groups(pairs: DataFrame, node_roots: DataFrame) -> DataFrame:
    """Add the component IDs of each pair's forms as ``a`` and ``b``."""
    pairs = pairs.selectExpr("*", "one AS a", "other AS b")
    return replace_with_root(replace_with_root(pairs, node_roots, "a"), node_roots, "b")


def _filter_cross_group_pairs(pairs: DataFrame, node_roots: DataFrame) -> DataFrame:
    """Keep pairs whose forms aren't connected yet. A Bloom filter avoids shuffling most pairs."""
    linked_forms = node_roots.selectExpr("explode(array(node, root)) AS one")
    maybe_connected, unconnected = split_by_bloom_filter(pairs, linked_forms, "one")
    return unconnected.union(
        _with_groups(maybe_connected, node_roots).filter("a != b")[pairs.columns]
    )


def _count_characters(df: DataFrame) -> int:
    return df.agg(F.sum("length")).first()[0] or 0


def _split_into_batches(
    pairs: DataFrame, batch_chars: int
) -> list[tuple[DataFrame, int, int]]:
    """Split pairs into even batches, each returned with its lower and upper ``length`` bound.

    Each pair shuffles a line, which takes disk space. Pairs of similar length are batched
    together, so that each line is read by only a few batches.
    """
    band = F.floor(F.log(BAND_GROWTH, "length"))
    aggregations = F.min("length"), F.max("length"), F.sum("length")
    band_stats = sorted(pairs.groupBy(band).agg(*aggregations).collect())
    if not band_stats:
        return []
    _, min_lengths, max_lengths, band_chars = zip(*band_stats)
    band_offsets = [0, *accumulate(band_chars)]
    num_batches = ceil(band_offsets[-1] / batch_chars)

    def hash_to_offset(band_no: int) -> Column:
        return band_offsets[band_no] + F.pmod(
            F.xxhash64(*PAIR_COLUMNS), F.lit(band_chars[band_no])
        )

    batches = []
    for start, end in pairwise(
        band_offsets[-1] * n // num_batches for n in range(num_batches + 1)
    ):
        first_band, last_band = (
            bisect_right(band_offsets, offset) - 1 for offset in (start, end - 1)
        )
        in_batch = (
            F.col("length").between(min_lengths[first_band], max_lengths[last_band])
            & (
                (F.col("length") > max_lengths[first_band])
                | (hash_to_offset(first_band) >= start)
            )
            & (
                (F.col("length") < min_lengths[last_band])
                | (hash_to_offset(last_band) < end)
            )
        )
        batches.append(
            (pairs.filter(in_batch), min_lengths[first_band], max_lengths[last_band])
        )
    return batches


def _find_similar_pairs(
    pairs: DataFrame,
    forms: DataFrame,
    similarity: float,
    batch_chars: int,
    scratch: Scratch,
    compared_pairs: list[DataFrame] | None = None,
) -> DataFrame | None:
    """Return pairs that pass the prefilter and verification, or None if none reach verification.

    Verification skips the pairs in ``compared_pairs`` and appends the ones it checks to that list.
    """

    def filter_in_batches(
        filter_fn: Callable[..., DataFrame], pairs: DataFrame
    ) -> DataFrame | None:
        results = []
        for batch, min_length, max_length in _split_into_batches(pairs, batch_chars):
            batch_forms = forms.filter(
                F.col("length").between(int(min_length * similarity), max_length)
            )
            results.append(scratch.table(filter_fn(batch, batch_forms, similarity)))
        return reduce(DataFrame.union, results) if results else None

    if (candidates := filter_in_batches(_prefilter_pairs, pairs)) is None:
        return None
    if compared_pairs:
        candidates = scratch.table(
            candidates.join(
                reduce(DataFrame.union, compared_pairs), PAIR_COLUMNS, "anti"
            )
        )
    if compared_pairs is not None:
        compared_pairs.append(candidates)
    return filter_in_batches(_verify_pairs, candidates)


def _with_lines(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    """Join the line text to both sides of each pair, reusing one shuffle of the lines."""
    form_ids = pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("form"))
    lines = bloom_prefilter(forms.select("form", "line"), form_ids, "form")
    for side in PAIR_COLUMNS:
        pairs = skew_join(pairs, lines.toDF(side, f"{side}_line"), [side], "inner")
    return pairs


def _prefilter_pairs(
    pairs: DataFrame, forms: DataFrame, similarity: float
) -> DataFrame:
    """Drop pairs whose edit similarity is guaranteed to be below ``similarity``."""
    shorter = F.col("one_line")
    longer = F.col("other_line")
    max_edits = stretches.max_edit_distance(F.col("length"), similarity)
    # Chunk the longer line, because more of its chunks have to match.
    return filter_edit_candidates(
        _with_lines(pairs, forms), pairs.columns, longer, shorter, max_edits
    )


def _verify_pairs(pairs: DataFrame, forms: DataFrame, similarity: float) -> DataFrame:
    """Keep pairs whose edit similarity is at least ``similarity``."""
    shorter = F.col("one_line")
    longer = F.col("other_line")
    max_edits = stretches.max_edit_distance(F.col("length"), similarity)
    levenshtein_match = F.call_function("levenshtein", shorter, longer, max_edits) >= 0
    is_similar = F.when(max_edits <= SMALL_EDIT_LIMIT, levenshtein_match).otherwise(
        within_edits(shorter, longer, max_edits)
    )
    return _with_lines(pairs, forms).filter(is_similar).select(*PAIR_COLUMNS)
