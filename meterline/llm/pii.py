"""Pseudonymisation of PII and secrets, using surrogates that are consistent across a corpus.

The first scan collects the distinct entities as keyed digests. Candidate surrogates are then tried
in order until each entity has one that collides with neither a real entity nor another surrogate.
Nearly all entities keep their first candidate, which any task can derive from the key, so only the
collisions need to be passed to the second scan, which rewrites the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import BatchTextUDF, broadcast, columns_except
from meterline.llm.entities import Detector, Mention
from meterline.llm.names import COMMON_NAMES, Lexicon
from meterline.llm.surrogates import Entity, SurrogateGenerator
from meterline.storage import Workspace

# Broadcast threshold for colliding entities. Above it, they are joined to the texts they appear in.
BROADCAST_ENTITIES = 200_000

_ENTITY_TYPE = pa.struct(
    {"kind": pa.string(), "mould": pa.string(), "digest": pa.binary()}
)
_REPLACEMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
)
_ENTITY_KEY = ["kind", "digest"]


def pseudonymise_pii(
    docs: DataFrame,
    key: str | bytes,
    lexicon: Lexicon = COMMON_NAMES,
    text_col: str = "text",
    spans_col: str | None = "replacements",
    broadcast_entities: int = BROADCAST_ENTITIES,
) -> DataFrame:
    """Replace each entity detected by ``entities.Detector`` with its surrogate.

    An entity maps to the same surrogate in every document, regardless of spelling. Distinct
    entities get distinct surrogates, and none equals a detected entity. The mapping cannot be
    reversed without ``key``. Unless None, ``spans_col`` holds the ``start``, ``end`` (in code
    points) and ``kind`` of each surrogate in the new text, overwriting any column of that name.

    Texts are scanned in full; null, empty and PII-free texts are unchanged. When two entities
    collide on a surrogate, the smaller digest takes priority. Duplicate rows are kept and rewritten
    identically, other columns may contain nulls, and empty input gives empty output.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark)
    detector_bc = broadcast(spark, Detector(lexicon))
    generator_bc = broadcast(spark, SurrogateGenerator(key, lexicon))
    df = docs.select(
        F.struct(*columns_except(docs)).alias("doc"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    extract_udf = BatchTextUDF(
        lambda texts: [_extract_entities(texts, detector_bc.value, generator_bc.value)],
        found=pa.list_(_ENTITY_TYPE),
    )
    mentions_df = workspace.keep(
        extract_udf.add_to(df, "text").select("text_hash", F.inline("found"))
    )
    collisions_df = _resolve_collisions(
        mentions_df.drop("text_hash").distinct(), generator_bc, workspace
    )

    if collisions_df.count() <= broadcast_entities:
        attempts_bc = broadcast(
            spark, _build_attempt_lookup(collisions_df.toArrow().to_pylist())
        )
        input_cols = ["text"]
    else:
        attempts_bc = broadcast(spark, {})
        retries = F.collect_set(F.struct(*_ENTITY_KEY, "attempt")).alias("retries")
        retries_df = (
            mentions_df.join(collisions_df, _ENTITY_KEY)
            .groupBy("text_hash")
            .agg(retries)
        )
        df = df.join(workspace.keep(retries_df), "text_hash", "left")
        input_cols = ["text", "retries"]

    def rewrite(
        texts: pa.LargeStringArray, row_retries: pa.ListArray | None = None
    ) -> list[list]:
        rewritten = [None] * len(texts)
        spans = [[]] * len(texts)
        for row, text, mentions in detector_bc.value.find(texts):
            attempts = (
                attempts_bc.value
                if row_retries is None
                else _build_attempt_lookup(row_retries[row].as_py() or [])
            )
            rewritten[row], spans[row] = _replace_mentions(
                text, mentions, generator_bc.value, attempts
            )
        return [rewritten, spans]

    rewrite_udf = BatchTextUDF(
        rewrite, rewritten=pa.string(), spans=pa.list_(_REPLACEMENT_TYPE)
    )
    added_cols = {spans_col: F.col("spans")} if spans_col else {}
    retained_cols = [
        name for name in docs.columns if name.lower() not in map(str.lower, added_cols)
    ]
    output_cols = {name: F.col("doc")[name] for name in retained_cols} | added_cols
    output_cols[text_col] = F.coalesce("rewritten", "text")
    rewritten_df = rewrite_udf.add_to(df, *input_cols)
    return rewritten_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def _build_attempt_lookup(collisions: list[dict]) -> dict[tuple[str, bytes], int]:
    return {
        (entity["kind"], entity["digest"]): entity["attempt"] for entity in collisions
    }


def _extract_entities(
    texts: pa.LargeStringArray, detector: Detector, generator: SurrogateGenerator
) -> list[list]:
    entities = [[]] * len(texts)
    for row, text, mentions in detector.find(texts):
        surface_forms = {(kind, text[start:end]) for start, end, kind in mentions}
        entities[row] = sorted({generator.entity(*form) for form in surface_forms})
    return entities


def _resolve_collisions(
    entities_df: DataFrame, generator_bc: Broadcast, workspace: Workspace
) -> DataFrame:
    """Return the assigned ``attempt`` for each entity whose first candidate collides.

    Each iteration tries twice as many candidates as the last for the entities still unresolved.
    """
    pending_df = workspace.keep(entities_df)
    reserved_df = pending_df.select(F.col("digest").alias("candidate"))
    resolved_dfs = []
    attempts = range(1)
    pending_count = pending_df.count()
    while True:
        available_df = _generate_candidates(pending_df, generator_bc, attempts).join(
            reserved_df, "candidate", "left_anti"
        )
        first_available_df = available_df.groupBy(_ENTITY_KEY).agg(
            F.min("attempt").alias("attempt"),
            F.min_by("candidate", "attempt").alias("candidate"),
        )
        winner = F.min(F.struct("digest", "kind", "attempt")).alias("winner")
        winners_df = first_available_df.groupBy("candidate").agg(winner)
        assigned_df = workspace.keep(winners_df.select("candidate", "winner.*"))
        resolved_dfs.append(assigned_df)
        pending_count -= assigned_df.count()
        if not pending_count:
            return (
                reduce(DataFrame.union, resolved_dfs)
                .filter("attempt > 0")
                .drop("candidate")
            )
        reserved_df = reserved_df.union(assigned_df.select("candidate"))
        pending_df = workspace.keep(
            pending_df.join(assigned_df, _ENTITY_KEY, "left_anti")
        )
        attempts = range(attempts.stop, 2 * attempts.stop + 1)


def _generate_candidates(
    entities_df: DataFrame, generator_bc: Broadcast, attempts: range
) -> DataFrame:
    """Return one row per entity and attempt, with the surrogate's digest in ``candidate``."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entities = [Entity(**row) for row in batch.to_pylist()]
            for attempt in attempts:
                digests = [
                    generator_bc.value.digest(generator_bc.value.candidate(e, attempt))
                    for e in entities
                ]
                attempt_col = pa.array([attempt] * len(entities), pa.int32())
                columns = [
                    batch["kind"],
                    batch["digest"],
                    attempt_col,
                    pa.array(digests, pa.binary()),
                ]
                yield pa.record_batch(
                    columns, names=[*_ENTITY_KEY, "attempt", "candidate"]
                )

    return entities_df.mapInArrow(
        generate, "kind string, digest binary, attempt int, candidate binary"
    )


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    generator: SurrogateGenerator,
    attempts: Mapping[tuple, int],
) -> tuple[str, list[Mention]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind in mentions:
        original = text[start:end]
        entity = generator.entity(kind, original)
        surrogate = generator.surrogate(
            entity, attempts.get((kind, entity.digest), 0), original
        )
        parts += [text[cursor:start], surrogate]
        spans.append(Mention(start + shift, start + shift + len(surrogate), kind))
        cursor = end
        shift = shift + len(surrogate) - len(original)
    return "".join([*parts, text[cursor:]]), spans
