"""Pseudonymisation of PII and secrets, with surrogates that are consistent across a corpus.

Each surrogate is derived from the entity's keyed digest, so all mentions agree without a lookup.
A first pass extracts the entities and checks their surrogates for collisions with each other and
with real values. Colliding surrogates are regenerated, and only these overrides are joined to the
documents. Intermediate tables hold digests and format masks, never real values.

Detects e-mail addresses, phone, card, bank account and social security numbers, IP addresses,
passwords and access keys, and names that follow a title or start with a common given name.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from claimbook.llm import surrogates
from claimbook.llm.batches import make_sliced_udf
from claimbook.llm.entities import (
    NAME_PREFILTER,
    PATTERN_PREFILTER,
    Mention,
    find_mentions,
)
from claimbook.llm.frames import (
    document_key,
    pack_rows,
    unpack_rows,
    sanitize_text,
    workspace,
)
from claimbook.llm.names import FEMALE, MALE
from claimbook.operators.skew import skew_join
from claimbook.storage.folders import Scratch, checkpoint_as_parquet

MAX_ATTEMPTS = 64

_ENTITIES_TYPE = pa.list_(
    pa.struct({"entity": pa.binary(), "kind": pa.string(), "form": pa.string()})
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_REWRITTEN_TYPE = pa.struct({"text": pa.string(), "entities": pa.list_(_SPAN_TYPE)})


def pseudonymize(
    docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace PII with surrogates and add ``entities``: their kind, start and end in the new text.

    An entity gets the same surrogate in all documents, formatted to match each mention. Distinct
    entities get distinct surrogates, and none is a value found in the corpus, except that one given
    name may replace another. Texts without entities, including null and empty ones, are unchanged.
    Duplicate rows get the same result. Keep ``key`` secret.
    """
    if not key:
        raise ValueError("the key must not be empty")
    with workspace(docs.sparkSession, "pii") as scratch:
        detect_udf = make_sliced_udf(
            lambda: partial(_extract_entities, key), _ENTITIES_TYPE
        )
        detected = docs.select(
            document_key(docs, id_column, text_column),
            detect_udf(sanitize_text(text_column)).alias("found"),
        )
        mentions = scratch.table(detected.select("document", F.inline("found")))
        retried = _resolve_collisions(
            mentions.drop("document").distinct(), key, scratch
        )
        overrides = (
            skew_join(mentions, retried, ["entity"], "inner")
            .groupBy("document")
            .agg(F.collect_set(F.struct("entity", "attempt")).alias("attempts"))
        )
        overrides = checkpoint_as_parquet(overrides, "pii-exceptions")

    def rewrite_batch(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(texts, _find_batch_mentions(texts), attempts)
        return pa.array([_rewrite_text(key, *row) for row in rows], _REWRITTEN_TYPE)

    rewrite_udf = F.arrow_udf(
        rewrite_batch, from_arrow_type(_REWRITTEN_TYPE)
    ).asNondeterministic()
    rows = skew_join(pack_rows(docs, id_column, text_column), overrides, ["document"])
    text = F.col("row")[text_column]
    rows = rows.withColumn("new", rewrite_udf(sanitize_text(text), "attempts"))
    return unpack_rows(
        rows,
        {text_column: F.coalesce("new.text", text), "entities": F.col("new.entities")},
    )


def _resolve_collisions(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """Return each ``entity`` whose first candidate collides, with the ``attempt`` that succeeds.

    Real values and assigned surrogates are reserved. If several entities generate the same
    available candidate, it is assigned to the one with the lowest digest.
    """
    pending = scratch.table(_with_surrogate_candidates(entities, key, 0))
    reserved = pending.filter(~F.col("kind").isin(FEMALE, MALE)).selectExpr(
        "entity AS candidate"
    )
    retried = pending.select("entity", "attempt").limit(0)
    for attempt in range(1, MAX_ATTEMPTS + 1):
        available = pending.filter("candidate != entity").join(
            reserved, "candidate", "left_anti"
        )
        assigned = scratch.table(
            available.groupBy("candidate", "attempt").agg(
                F.min("entity").alias("entity")
            )
        )
        reserved = reserved.union(assigned.select("candidate"))
        retried = retried.union(
            assigned.filter("attempt > 0").select("entity", "attempt")
        )
        pending = scratch.table(
            _with_surrogate_candidates(
                pending.join(assigned, "entity", "left_anti"), key, attempt
            )
        )
        if not pending.count():
            return retried
    raise ValueError(
        f"the corpus has more values of kind {pending.first().kind} than are left free"
    )


def _with_surrogate_candidates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    def generate_candidates(
        kinds: pa.Array, masks: pa.Array, digests: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), masks.to_pylist(), digests.to_pylist())
        generated = [
            (row[0], surrogates.generate_surrogate(*row, attempt)) for row in rows
        ]
        return pa.array(
            [surrogates.digest(key, *entity) for entity in generated], pa.binary()
        )

    candidate = F.arrow_udf(generate_candidates, "binary")("kind", "form", "entity")
    return entities.withColumns({"attempt": F.lit(attempt), "candidate": candidate})


def _find_batch_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Find each text's mentions, prefiltering in Arrow so that few texts become Python strings."""
    pattern_matches = pc.match_substring_regex(texts, PATTERN_PREFILTER).to_pylist()
    name_matches = pc.match_substring_regex(texts, NAME_PREFILTER).to_pylist()
    return [
        find_mentions(texts[row].as_py(), *match_flags) if any(match_flags) else []
        for row, match_flags in enumerate(zip(pattern_matches, name_matches))
    ]


def _extract_entities(key: bytes, texts: pa.Array) -> pa.Array:
    def build_record(kind: str, value: str) -> tuple:
        return (
            surrogates.digest(key, kind, value),
            kind,
            surrogates.mask_value(kind, value),
        )

    entity_sets = [
        {(m.kind, m.value) for m in mentions}
        for mentions in _find_batch_mentions(texts)
    ]
    return pa.array(
        [[build_record(*entity) for entity in entities] for entities in entity_sets],
        _ENTITIES_TYPE,
    )


def _rewrite_text(
    key: bytes, text: pa.Scalar, mentions: list[Mention], overrides: pa.Scalar
) -> tuple:
    """Return the new text and its spans. Unchanged text is null to avoid sending it to the JVM."""
    if not mentions:
        return None, []
    original = text.as_py()
    attempts = {row["entity"]: row["attempt"] for row in overrides.as_py() or ()}
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        entity = surrogates.digest(key, kind, value)
        mask = surrogates.mask_value(kind, value)
        surrogate = surrogates.generate_surrogate(
            kind, mask, entity, attempts.get(entity, 0)
        )
        replacement = surrogates.match_mention_format(
            kind, surrogate, original[start:end]
        )
        parts += [original[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, original[cursor:]]), spans
