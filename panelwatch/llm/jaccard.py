"""Exact Jaccard similarity join over word shingles, and near-duplicate clustering.

1. Exact duplicates are treated as one text. Shingles are ordered by document frequency, and texts with
   too few shared shingles to meet the threshold are pruned.
2. Candidates are generated from the prefix signatures of :mod:`panelwatch.llm.signatures`. Each signature's
   most representative text is its leader, and signatures with the same leader form a block.
3. Each text is verified against its leaders, which connects a cluster of any size with one comparison per member.
4. Members that are still disconnected are verified against the whole block, in tiles of bounded size.

No candidate is dropped, but pairs that are already known to be connected are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from panelwatch.llm.arrays import chunk_slices, lengths_to_offsets, run_start_mask
from panelwatch.llm.census import lookup_doc_frequencies, compute_token_frequencies
from panelwatch.llm.frames import (
    WORD,
    ddl_to_arrow_type,
    join_lookup,
    text_digest,
    text_or_empty,
    unique_column_name,
    workspace,
)
from panelwatch.llm.signatures import prefix_signatures, shingle_hashes
from panelwatch.operators.components import connected_components
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import ScratchSpace, materialize

_SHINGLE_SET_SCHEMA = "struct<node: binary, size: long, shingles: array<long>, signatures: array<long>, reaches: array<long>>"
_EDGE_SCHEMA = "struct<node: binary, other: binary, n_common: long, n_either: long>"
_RANK_BYTES = 2
_MAX_LEADER_CANDIDATES = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their Jaccard similarity over ``shingle_words``-word shingles is at least ``percent``.

    The other fields only affect performance. Shingles with a document frequency above the first of
    ``class_limits`` are indexed in pairs, and above the second in triples. A tile compares two slices of
    about ``slice_shingles`` shingles each.
    """

    percent: int = 75
    shingle_words: int = 5
    class_limits: tuple[int, int] = (16, 512)
    slice_shingles: int = 200_000


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, the distinct shingle count, and ``component_id``, the minimum id in the connected component.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size forms a single shingle; long texts are not truncated.
    Also adds ``first_copy_id``, the minimum id among exact duplicates, which is the id :func:`similar_pairs` uses.

    All input rows are returned. Null or blank texts match nothing, not even each other. The threshold is
    inclusive. Duplicate rows and ids get no special handling. Rows with a null id can match but never supply
    the component id, so it is null if all ids in the component are. Empty input produces empty output.
    """
    group_struct = struct(
        "n_shingles", col("keeper.doc_id").alias("component_id"), "first_copy_id"
    )
    joined, value_name = join_lookup(
        docs,
        text_digest(),
        _build_duplicate_groups(docs, similarity).select("digest", group_struct),
    )
    group = col(value_name)
    id_columns = {
        field: when(group["n_shingles"] > 0, group[field]).otherwise(col("doc_id"))
        for field in ("component_id", "first_copy_id")
    }
    return joined.withColumns({"n_shingles": group["n_shingles"]} | id_columns).drop(
        value_name
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each group from :func:`near_duplicate_groups`.

    Ties between different texts are broken by digest. Null and blank texts are all kept, except that
    rows with the same id and text are always deduplicated.
    """
    canonical = _build_duplicate_groups(docs, similarity).filter(
        col("digest") == col("keeper.digest")
    )
    canonical = canonical.select(
        _row_key(col("digest"), col("keeper.doc_id")), lit(True)
    )
    key_name = unique_column_name(docs, "_row")
    distinct_docs = docs.withColumn(
        key_name, _row_key(text_digest(), col("doc_id"))
    ).dropDuplicates([key_name])
    joined, is_canonical = join_lookup(distinct_docs, col(key_name), canonical)
    return joined.filter(col(is_canonical) | ~text_or_empty().rlike(WORD)).drop(
        key_name, is_canonical
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, ``other_id``, ``n_common`` and ``n_either``.

    Each text uses the minimum id among its exact duplicates, and the smaller id comes first. A cluster of n
    near duplicates has up to n^2/2 pairs; :func:`near_duplicate_groups` needs only about n of them.
    """
    with workspace(docs.sparkSession) as scratch:
        texts, shingle_sets = _build_signature_index(docs, similarity, scratch)
        members = scratch.materialize(
            _build_candidate_blocks(shingle_sets).withColumn("label", col("node"))
        )
        edges = _verify_blocks(
            members, shingle_sets, similarity, scratch, every_link=True
        ).distinct()
        for endpoint in ("node", "other"):
            ids = texts.select("digest", col("doc_id").alias(f"{endpoint}_id"))
            edges = join_summary(
                edges.withColumn("digest", _node_digest(endpoint)), ids, ["digest"]
            )
        ids = sort_array(array("node_id", "other_id"))
        return materialize(
            edges.select(
                ids[0].alias("doc_id"), ids[1].alias("other_id"), "n_common", "n_either"
            )
        )


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, ``n_shingles``, ``first_copy_id`` and canonical record (``keeper``)."""
    with workspace(docs.sparkSession) as scratch:
        texts, shingle_sets = _build_signature_index(docs, similarity, scratch)
        blocks = scratch.materialize(_build_candidate_blocks(shingle_sets))
        leader_edges = scratch.materialize(
            _verify_leaders(blocks, shingle_sets, similarity)
        )
        labels = leader_edges.groupBy("node").agg(F.min("other").alias("label"))
        members = join_summary(blocks, labels, ["node"], "left").withColumn(
            "label", coalesce("label", "node")
        )
        block_edges = _verify_blocks(
            scratch.materialize(members),
            shingle_sets,
            similarity,
            scratch,
            every_link=False,
        )

        roots = connected_components(
            leader_edges.union(block_edges.select("node", "other"))
        )
        roots = roots.select(
            _node_digest("node").alias("digest"), _node_digest("root").alias("root")
        )
        clustered = texts.join(roots, "digest", "left")
        clustered = scratch.materialize(
            clustered.withColumn("root", coalesce("root", "digest"))
        )
        canonical = F.min(
            struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")
        )
        grouped = join_summary(
            clustered,
            clustered.groupBy("root").agg(canonical.alias("keeper")),
            ["root"],
        )
        return materialize(
            grouped.select(
                "digest", "n_shingles", col("doc_id").alias("first_copy_id"), "keeper"
            )
        )


def _build_signature_index(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, and the shingle sets and signatures of those that could have a match."""
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("holder", xxhash64("text"))
    frequencies = compute_token_frequencies(
        texts, partial(shingle_hashes, similarity.shingle_words), scratch
    )
    sizes = frequencies.sizes.groupBy("holder").agg(F.min("n_tokens").alias("size"))
    # Fingerprint collisions can undercount shared shingles, so allow a margin; signatures apply the exact threshold.
    eligible = frequencies.shared.join(sizes, "holder").filter(
        110 * col("n_shared") >= similarity.percent * col("size")
    )
    candidates = join_summary(
        texts.drop("doc_id"), eligible.select("holder", "tally"), ["holder"]
    ).dropDuplicates(["digest"])
    shingle_sets = candidates.mapInArrow(
        partial(
            _compute_signatures,
            similarity,
            frequencies.n_buckets,
            ddl_to_arrow_type(_SHINGLE_SET_SCHEMA),
        ),
        _SHINGLE_SET_SCHEMA,
    )
    agg_exprs = F.min("doc_id").alias("doc_id"), F.min("n_tokens").alias("n_shingles")
    return frequencies.sizes.groupBy("digest").agg(*agg_exprs), scratch.materialize(
        shingle_sets
    )


def _compute_signatures(
    similarity: SimilarityConfig,
    n_buckets: int,
    kind: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shared shingles and prefix signatures.

    ``node`` is the text's digest prefixed with a rank, so the least edited text in a cluster sorts first.
    """
    for batch in batches:
        for rows in chunk_slices(batch["text"], 1 << 20):
            hashes, offsets = shingle_hashes(
                similarity.shingle_words, batch["text"][rows]
            )
            records = []
            for doc, (start, end) in zip(
                batch[rows].select(["digest", "tally"]).to_pylist(), pairwise(offsets)
            ):
                shingles = np.sort(hashes[start:end])
                shingles = shingles[run_start_mask(shingles)]
                doc_frequencies = lookup_doc_frequencies(
                    shingles, doc["tally"], n_buckets
                )
                order = np.argsort(doc_frequencies, kind="stable")[
                    np.count_nonzero(doc_frequencies == 1) :
                ]
                shared = shingles[order].view(np.int64)
                classes = 1 + np.searchsorted(
                    similarity.class_limits, doc_frequencies[order]
                )
                if signatures := prefix_signatures(
                    shared.tolist(), classes.tolist(), len(shingles), similarity.percent
                ):
                    rank = int(
                        (32 - np.log2(doc_frequencies).mean())
                        / 32
                        * (256**_RANK_BYTES - 1)
                    )
                    node = rank.to_bytes(_RANK_BYTES) + doc["digest"]
                    records.append(
                        (
                            node,
                            len(shingles),
                            shared,
                            list(signatures),
                            list(signatures.values()),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(records, kind))


def _build_candidate_blocks(shingle_sets: DataFrame) -> DataFrame:
    """Group nodes that share a signature into blocks by ``leader``, pruning those that fail the size filter."""
    postings = shingle_sets.select(
        "node",
        "size",
        inline(arrays_zip("signatures", "reaches")).alias("signature", "reach"),
    )
    signature_stats = postings.groupBy("signature").agg(
        F.min("node").alias("leader"),
        count("*").alias("n_holders"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("widest_reach"),
    )
    signature_stats = signature_stats.filter(
        (col("n_holders") > 1) & (col("least_size") <= col("widest_reach"))
    )
    size_filter = (col("least_size") <= col("reach")) & (
        col("size") <= col("widest_reach")
    )
    members = (
        join_summary(postings, signature_stats, ["signature"])
        .filter(size_filter)
        .groupBy("leader", "node", "size")
    )
    return members.agg(F.max("reach").alias("reach"), count("*").alias("votes"))


def _verify_leaders(
    blocks: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each node with its top leaders by signature count and return the matching edges."""
    leader_window = Window.partitionBy("node").orderBy(desc("votes"), "leader")
    ranked = blocks.filter(col("node") != col("leader")).withColumn(
        "choice", row_number().over(leader_window)
    )
    pairs = ranked.filter(col("choice") <= _MAX_LEADER_CANDIDATES).select(
        "node", col("leader").alias("other")
    )
    shingle_sets = shingle_sets.select("node", "size", "shingles")
    pairs = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_size", "other_shingles"), "other"
    )
    n_common = size(array_intersect("shingles", "other_shingles")).cast("long")
    return pairs.filter(
        _is_similar(n_common, col("size") + col("other_size"), similarity)
    ).select("node", "other")


def _verify_blocks(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
    every_link: bool,
) -> DataFrame:
    """Return edges between similar members of a block that have different ``label`` values.

    Members outside a block's largest label form the probe side. Each tile pairs one slice of the probes
    with one slice of all members, so the largest label is never compared with itself.
    """
    weights = members.groupBy("leader", "label").agg(F.sum("size").alias("weight"))
    total = F.sum("weight")
    largest = F.max(struct("weight", "label"))
    layouts = weights.groupBy("leader").agg(
        largest["label"].alias("core"),
        ceil((total - largest["weight"]) / similarity.slice_shingles).alias("n_rows"),
        ceil(total / similarity.slice_shingles).alias("n_columns"),
    )
    assignments = join_summary(
        members, layouts.filter(col("n_rows") > 0), ["leader"]
    ).withColumns(
        {
            "own_row": when(
                col("label") != col("core"), pmod(xxhash64("node"), "n_rows")
            ).otherwise(-1),
            "own_column": pmod(xxhash64("node"), "n_columns"),
        }
    )
    tiles = scratch.materialize(
        assignments.join(shingle_sets.select("node", "shingles"), "node")
    )
    tiles = tiles.withColumn("row", explode(sequence(lit(0), col("n_rows") - 1)))
    probe_columns = when(
        col("row") == col("own_row"), sequence(lit(0), col("n_columns") - 1)
    )
    tiles = tiles.withColumn(
        "column", explode(probe_columns.otherwise(array("own_column")))
    ).select(
        *("leader", "row", "column", "node", "label", "size", "reach", "shingles"),
        (col("row") == col("own_row")).alias("probes"),
        (col("column") == col("own_column")).alias("is_probed"),
    )
    verify = partial(
        _verify_tile, similarity, every_link, ddl_to_arrow_type(_EDGE_SCHEMA)
    )
    return tiles.groupBy("leader", "row", "column").applyInArrow(
        lambda tile: verify(tile), _EDGE_SCHEMA
    )


def _verify_tile(
    similarity: SimilarityConfig, every_link: bool, kind: pa.DataType, tile: pa.Table
) -> pa.Table:
    """Return a tile's edges, computing each probe's overlap with all members in one vectorized pass.

    Unless ``every_link`` is set, only one edge is emitted to merge two labels.
    """
    nodes = tile["node"].to_pylist()
    sizes = tile["size"].to_numpy()
    size_limits = tile["reach"].to_numpy()
    labels = (
        tile["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    is_probed = tile["is_probed"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(shingle_sets.value_lengths().to_numpy())
    edges = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        is_candidate = (
            is_probed
            & (labels != labels[probe])
            & (sizes <= size_limits[probe])
            & (sizes[probe] <= size_limits)
        )
        if not is_candidate.any():
            continue
        in_probe = np.zeros(len(shingles), bool)
        in_probe[shingles[offsets[probe] : offsets[probe + 1]]] = True
        n_common, total_size = (
            np.add.reduceat(in_probe.take(shingles), offsets[:-1], dtype=np.int64),
            sizes + sizes[probe],
        )
        matches = np.flatnonzero(
            is_candidate & _is_similar(n_common, total_size, similarity)
        )
        if not every_link:
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)], matches = (
                labels[probe],
                matches[first_indices],
            )
        edges += [
            (
                *sorted([nodes[probe], nodes[m]]),
                n_common[m],
                total_size[m] - n_common[m],
            )
            for m in matches
        ]
    return pa.Table.from_struct_array(pa.array(edges, kind))


def _is_similar(
    n_common: Column | np.ndarray,
    total_size: Column | np.ndarray,
    similarity: SimilarityConfig,
):
    return (100 + similarity.percent) * n_common >= similarity.percent * total_size


def _node_digest(node: str) -> Column:
    return substr(node, lit(_RANK_BYTES + 1))


def _row_key(digest: Column, doc_id: Column) -> Column:
    return concat_ws(" ", F.hex(digest), doc_id)
