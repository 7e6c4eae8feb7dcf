"""Pack tokenized documents into training sequences using best-fit decreasing and swap-based local search.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). The local search increases the sum of squared bin loads, which empties the least full sequences (Loh,
Golden and Wasil, "Solving the One-Dimensional Bin Packing Problem with a Weight Annealing Heuristic", 2008).
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence
from itertools import accumulate, combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from panelwatch.llm.bpe import ID_TYPE
from panelwatch.llm.frames import join_lookup, unique_column_name
from panelwatch.runtime import materialize

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    encoded_docs: DataFrame, capacity: int = SEQUENCE_TOKENS, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each document's packed ``ids`` and split it into rows of at most ``capacity`` tokens.

    Adds ``piece`` (0-based), ``start`` and ``length``, and replaces ``ids`` with the piece's slice. All pieces
    except a document's first are full. A document with null or empty ids yields one piece holding only ``eos_id``.
    """
    id_bytes = ID_TYPE.itemsize
    with_eos = encoded_docs.withColumn(
        "ids",
        concat(coalesce("ids", lit(b"")), lit(eos_id.to_bytes(id_bytes, "little"))),
    )
    n_ids = (F.length("ids") / id_bytes).cast("long")
    first_length = (n_ids - 1) % capacity + 1
    piece = col("piece")
    pieces = with_eos.withColumn(
        "piece", explode(sequence(lit(0), ((n_ids - 1) / capacity).cast("int")))
    )
    pieces = pieces.withColumns(
        {
            "start": when(piece == 0, 0).otherwise(
                first_length + (piece - 1).cast("long") * capacity
            ),
            "length": when(piece == 0, first_length).otherwise(capacity),
        }
    )
    return pieces.withColumn(
        "ids", substring("ids", col("start") * id_bytes + 1, col("length") * id_bytes)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, leaving no gaps and aiming for the fewest sequences.

    Full pieces get their own sequence. The rest are hash-partitioned into shards of about ``shard_pieces``
    rows, and each shard is packed by :func:`pack_lengths`. Only lengths, not tokens, are sent to Python.

    Every row is a separate piece, including duplicates and rows with null ids. Ties between equal lengths
    are broken by read order. If ``length`` is null or outside 1 to ``capacity``, both output columns are
    null. Empty input returns an empty DataFrame.
    """
    row_id_col = unique_column_name(pieces, "_serial")
    row_id = col(row_id_col)
    length = col("length")
    with_row_ids = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    partial_pieces = with_row_ids.filter(length.between(1, capacity - 1)).select(
        row_id.alias("serial"), "length"
    )
    n_shards = max(1, -(-partial_pieces.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        row_ids, lengths = (
            shard.sort_by("serial").select(["serial", "length"]).to_pydict().values()
        )
        bins = pack_lengths(lengths, capacity)
        return pa.table(
            {
                "serial": [row_ids[item] for items in bins for item in items],
                "sequence_id": [row_ids[items[0]] for items in bins for _ in items],
                "offset": [
                    pos
                    for items in bins
                    for pos in accumulate((lengths[i] for i in items[:-1]), initial=0)
                ],
            }
        )

    shards = partial_pieces.withColumn(
        "shard", pmod(xxhash64("serial"), lit(n_shards))
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "serial long, sequence_id long, offset long"
    )
    joined_df, assignment_col = join_lookup(
        with_row_ids,
        row_id,
        assignments.select("serial", struct("sequence_id", "offset")),
    )
    is_full = length == capacity
    return joined_df.withColumns(
        {
            "sequence_id": when(is_full, row_id).otherwise(
                col(assignment_col)["sequence_id"]
            ),
            "offset": when(is_full, 0).otherwise(col(assignment_col)["offset"]),
        }
    ).drop(row_id_col, assignment_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: packed ``ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indexes into ``lengths``.

    Runs best-fit decreasing, then swaps items until no swap helps or the bin count reaches its lower bound.
    """
    bins = best_fit(lengths, capacity)
    min_bins = -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _SwapPass(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack with best-fit decreasing: assign each item, longest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_free_space = _SizeIndex()
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        if free_space := bins_by_free_space.at_least(lengths[item]):
            items = bins_by_free_space.pop(free_space)
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(item)
        bins_by_free_space.add(free_space - lengths[item], items)
    return bins


class _SizeIndex:
    """FIFO queues keyed by size, with a bitset to find the nearest size that has entries (0 if there is none)."""

    def __init__(self) -> None:
        self._queues: defaultdict[int, deque] = defaultdict(deque)
        self._bits = 0

    def add(self, size: int, entry: object) -> None:
        self._queues[size].append(entry)
        self._bits |= 1 << size

    def first(self, size: int):
        return self._queues[size][0]

    def pop(self, size: int):
        if len(self._queues[size]) == 1:
            self._bits ^= 1 << size
        return self._queues[size].popleft()

    def at_least(self, size: int) -> int:
        high_bits = self._bits >> size
        return high_bits and size + (high_bits & -high_bits).bit_length() - 1

    def at_most(self, size: int) -> int:
        return max((self._bits & (2 << size) - 1).bit_length() - 1, 0)


class _SwapPass:
    """One local search pass over the underfull bins, emptiest first, swapping items with previously visited bins.

    A bin exchanges zero, one or two items for one or two with a greater total length: a move, or a
    1-for-1, 2-for-1 or 2-for-2 swap. Load only moves to the fuller bin, so every swap increases the sum
    of squared loads, which guarantees termination.
    """

    def __init__(
        self, bins: list[list[int]], lengths: Sequence[int], capacity: int
    ) -> None:
        self._bins = bins
        self._lengths = lengths
        self._capacity = capacity
        self._fills = [sum(lengths[item] for item in items) for items in bins]
        self._trades = [0] * len(bins)
        self._offers = _SizeIndex()

    def run(self) -> bool:
        """Update the bins in place and return whether any swap was made."""
        loads = self._fills
        for target in sorted(
            (b for b, load in enumerate(loads) if load < self._capacity),
            key=loads.__getitem__,
        ):
            while loads[target] < self._capacity and self._trade(target):
                pass
            self._offer(target)
        return any(self._trades)

    def _lots(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total length achievable with one or two of the bin's items to one such subset."""
        lengths, items = self._lengths, self._bins[bin_id]
        last_by_length = {lengths[item]: (item,) for item in items}
        first_by_length = {lengths[item]: (item,) for item in reversed(items)}
        candidates = sorted({*last_by_length.values(), *first_by_length.values()})
        return {
            lengths[a] + lengths[b]: (a, b)
            for (a,), (b,) in combinations(candidates, 2)
        } | last_by_length

    def _offer(self, bin_id: int) -> None:
        if self._fills[bin_id] < self._capacity:
            for size, subset in self._lots(bin_id).items():
                self._offers.add(size, (bin_id, self._trades[bin_id], subset))

    def _largest_offer(self, lower: int, upper: int) -> int:
        """Return the largest swap candidate size in ``(lower, upper]``, or 0. A swap invalidates a bin's candidates."""
        while (size := self._offers.at_most(upper)) > lower:
            bin_id, version, _ = self._offers.first(size)
            if version == self._trades[bin_id] and self._fills[
                bin_id
            ] <= self._capacity - (upper - lower):
                return size
            self._offers.pop(size)
        return 0

    def _trade(self, target: int) -> bool:
        """Apply the swap that adds the most load to the ``target`` bin, and return whether one was found."""
        free_space = self._capacity - self._fills[target]
        gain = 0
        for size, subset in ({0: ()} | self._lots(target)).items():
            if (
                candidate_size := self._largest_offer(size, size + free_space)
            ) - size > gain:
                gain, outgoing, (source, _, incoming) = (
                    candidate_size - size,
                    subset,
                    self._offers.first(candidate_size),
                )
                if gain == free_space:
                    break
        if gain:
            for bin_id, removed, added, delta in (
                (target, outgoing, incoming, gain),
                (source, incoming, outgoing, -gain),
            ):
                self._bins[bin_id] = [
                    *(item for item in self._bins[bin_id] if item not in removed),
                    *added,
                ]
                self._fills[bin_id] += delta
                self._trades[bin_id] += 1
            self._offer(source)
        return gain > 0
