"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import BatchTextUDF, columns_except, sizes_to_offsets
from meterline.llm.pigeonhole import find_spanning_edges
from meterline.llm.words import WordSpans
from meterline.operators.components import connected_components
from meterline.storage import Workspace

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Broadcast up to this many duplicate row keys to avoid shuffling the document text.
BROADCAST_ROWS = 500_000

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a long.

    The text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if the text is shorter. Repeated shingles count
    each time. A bit is set if it is set in the XXH64 hash of more than half of the shingles, so
    null texts and texts with no words return 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = BatchTextUDF(
        lambda texts: [_compute_fingerprints(texts, shingle_words)], bits=pa.int64()
    )
    return simhash_udf(text)["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    partitions: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id`` (the minimum ID in its group).

    Groups are the connected components formed by linking fingerprints within a Hamming distance of
    ``max_distance``. Fingerprints are deduplicated before the search. ``partitions`` does not
    affect the result; see ``pigeonhole.find_spanning_edges``.

    Texts are not truncated. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. A row with a null ID can connect other rows, but ``component_id``
    is null only if every ID in the group is null. Other columns are not read, and empty input
    produces empty output.
    """
    workspace = Workspace(docs.sparkSession)
    simhash = fingerprint(text_col, shingle_words)
    fingerprints = workspace.keep(
        docs.select(F.col(id_col).alias("id"), simhash.alias("code"))
    )
    representatives = _find_representatives(
        fingerprints, max_distance, partitions, workspace
    )
    return fingerprints.join(representatives, "code").select(
        F.col("id").alias(id_col),
        F.col("code").alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    partitions: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Keep only the row with the minimum ID, unchanged, from each of the ``near_duplicate_groups``.

    A row with a null ID is kept only if its group has no non-null ID. Ties on ID are broken by a
    hash of the text. If the text is also identical, one of the tied rows is kept arbitrarily.
    """
    workspace = Workspace(docs.sparkSession)
    row_key = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("name"),
        F.xxhash64(text_col).alias("content"),
    ).alias("id")
    fingerprints = workspace.keep(
        docs.select(row_key, fingerprint(text_col, shingle_words).alias("code"))
    )
    clustered = fingerprints.join(
        _find_representatives(fingerprints, max_distance, partitions, workspace), "code"
    )
    key_counts = clustered.groupBy(
        "id", (F.col("id") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = workspace.keep(key_counts.filter("NOT leads OR count > 1"))
    num_duplicate_keys, num_tied_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    if num_duplicate_keys <= broadcast_rows:
        duplicate_keys = F.broadcast(duplicate_keys)

    keyed_docs = docs.select(row_key, F.struct(*columns_except(docs)).alias("doc"))
    deduplicated = keyed_docs.join(duplicate_keys, "id", "left_anti")
    if num_tied_keys:
        tied_docs = keyed_docs.join(duplicate_keys.filter("leads"), "id", "left_semi")
        deduplicated = deduplicated.union(tied_docs.dropDuplicates(["id"]))
    return deduplicated.select("doc.*")


def _find_representatives(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None,
    workspace: Workspace,
) -> DataFrame:
    """Map each fingerprint (``code``) to the minimum ``id`` in its component, as ``leader``.

    Aggregates are materialised before being joined back so that Spark can split skewed partitions.
    """
    nodes = workspace.keep(fingerprints.groupBy("code").agg(F.min("id").alias("id")))
    edges = find_spanning_edges(nodes.select("code"), max_distance, partitions)
    components = connected_components(edges).withColumnRenamed("node", "code")
    labelled_nodes = nodes.join(components, "code", "left").withColumn(
        "root", F.coalesce("root", "code")
    )
    labelled_nodes = workspace.keep(labelled_nodes)
    representatives = workspace.keep(
        labelled_nodes.groupBy("root").agg(F.min("id").alias("leader"))
    )
    return labelled_nodes.join(representatives, "root").select("code", "leader")


def _compute_fingerprints(texts: pa.LargeStringArray, shingle_words: int) -> np.ndarray:
    words = WordSpans.of(pc.ascii_lower(texts))
    word_sizes = words.ends - words.starts
    normalised = np.insert(
        words.data[words.inside], np.cumsum(word_sizes), ord(" ")
    ).tobytes()
    offsets = sizes_to_offsets(word_sizes + 1)

    text_indices = words.owners()
    shingle_ends = (
        np.arange(len(text_indices))
        + np.minimum(words.per_text(), shingle_words)[text_indices]
    )
    shingle_starts = np.flatnonzero(
        shingle_ends <= words.first_of_text[text_indices + 1]
    )
    text_indices = text_indices[shingle_starts]
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(
        offsets[shingle_starts].data, (offsets[shingle_ends[shingle_starts]] - 1).data
    )
    hashes = np.fromiter(
        (hash_fn(normalised[start:end], SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )

    # Building a histogram per byte takes an eighth of the work of counting each bit separately.
    bin_offsets = text_indices * 256
    num_bins = len(texts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=num_bins).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
