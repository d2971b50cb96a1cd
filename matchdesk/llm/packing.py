"""Pack tokenized documents into fixed-length sequences with a grouping genetic algorithm (Falkenauer, 1996).

Chunks are randomly partitioned into shards of bounded size, so each shard reflects the corpus's length
distribution. Each shard is optimized by several islands, each in its own task. Between epochs, a shuffle
migrates each island's best packing to the next island in a ring. The best packing per shard is used.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.llm.bpe import ID_TYPE
from matchdesk.llm.texts import Batches, Columns, map_batches
from matchdesk.operators.relational import number_rows
from matchdesk.sources.scratch import materialize, materialize_with_aggregates


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Search budget for each shard of ``shard_pieces`` chunks. ``children`` is the offspring count per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 25


def chunk_documents(encoded_df: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split them into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``. Null
    ``ids`` are treated as empty.
    """
    end_token = F.lit(np.array([end_id], ID_TYPE).tobytes())
    bytes_per_id = ID_TYPE.itemsize
    terminated_df = encoded_df.select(
        "doc_id", F.coalesce(F.concat("ids", end_token), end_token).alias("whole")
    )
    starts_expr = f"sequence(0, length(whole) div {bytes_per_id} - 1, {capacity})"
    exploded_df = terminated_df.selectExpr(
        "*", f"posexplode({starts_expr}) AS (piece, start)"
    )
    chunks_df = exploded_df.selectExpr(
        "*",
        f"substr(whole, int(start * {bytes_per_id} + 1), {capacity * bytes_per_id}) AS ids",
    )
    return chunks_df.selectExpr(
        "doc_id", "piece", "start", f"length(ids) div {bytes_per_id} AS length", "ids"
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int,
    evolution: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to ``(doc_id, piece, length)`` rows, aiming to minimize the sequence count.

    Every row is assigned exactly once, including duplicates and rows with null ids, and offsets are
    contiguous from 0. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are
    preserved. The result is independent of input partitioning. A null length is treated as 0, and a
    length outside 0 to ``capacity`` raises ``ValueError``.
    """
    rows_df, stats = materialize_with_aggregates(
        chunks_df.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            "coalesce(bigint(length), 0) AS size",
            "monotonically_increasing_id() AS row_id",
        ),
        pieces="count(*)",
        misfits=f"count_if(size NOT BETWEEN 0 AND {capacity})",
    )
    if stats["misfits"]:
        raise ValueError(
            f"{stats['misfits']} pieces do not fit a sequence of {capacity} tokens; cut them first."
        )
    sizes_df = rows_df.selectExpr(
        "row_id", "size", "xxhash64(row.doc_id, row.piece) AS draw"
    )
    num_shards = max(-(-stats["pieces"] // evolution.shard_pieces), 1)
    numbered_df = number_rows(sizes_df, ["draw", "size", "row_id"], "number")
    items_df = numbered_df.selectExpr(
        "*",
        f"(number - 1) % {num_shards} AS shard",
        f"(number - 1) div {num_shards} AS item",
    )

    bins_df = _find_best_packings(items_df, num_shards, capacity, evolution).selectExpr(
        "shard", "posexplode(packing) AS (item, bin)"
    )
    assigned_df = items_df.join(bins_df, ["shard", "item"]).selectExpr(
        "*", f"bigint(bin) * {num_shards} + shard AS sequence_id"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("item")
    offsets_df = assigned_df.select(
        "row_id",
        "sequence_id",
        (F.sum("size").over(sequence_window) - F.col("size")).alias("offset"),
    )
    return rows_df.join(offsets_df, "row_id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids_expr = (
        "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids"
    )
    return grouped_df.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _find_best_packings(
    items_df: DataFrame, num_shards: int, capacity: int, evolution: GeneticSearchConfig
) -> DataFrame:
    """Return the best ``packing`` found for each shard, as an array with one bin index per item."""
    num_partitions = min(
        num_shards * evolution.islands,
        4 * items_df.sparkSession.sparkContext.defaultParallelism,
    )
    item_sizes_df = items_df.groupBy("shard").agg(
        F.expr("sort_array(collect_list(struct(item, size))).size AS sizes")
    )
    islands_df = item_sizes_df.selectExpr(
        "shard",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "sizes",
        "cast(array() AS array<array<int>>) AS packings",
    ).repartition(num_partitions, "shard", "island")
    schema = "shard long, island int, sizes array<long>, packings array<array<int>>"
    for epoch in range(evolution.epochs):
        islands_df = (
            migrate_elites(islands_df, evolution.islands, num_partitions)
            if epoch
            else islands_df
        )
        islands_df = map_batches(
            islands_df, partial(_evolve_islands, capacity, evolution, epoch), schema
        )
    best_packing_expr = (
        "min_by(packings[0], struct(array_max(packings[0]), island)) AS packing"
    )
    return materialize(islands_df.groupBy("shard").agg(F.expr(best_packing_expr)))


def migrate_elites(
    islands_df: DataFrame, num_islands: int, num_partitions: int
) -> DataFrame:
    """Add a copy of each island's best packing to the next island in the ring. Packings must be sorted best first."""
    migration_expr = f"stack(2, island, packings, (island + 1) % {num_islands}, slice(packings, 1, 1)) AS (island, packings)"
    migrated_df = islands_df.selectExpr("shard", "sizes", migration_expr).repartition(
        num_partitions, "shard", "island"
    )
    agg_exprs = F.first("sizes").alias("sizes"), F.flatten(
        F.collect_list("packings")
    ).alias("packings")
    return migrated_df.groupBy("shard", "island").agg(*agg_exprs)


def _evolve_islands(
    capacity: int, evolution: GeneticSearchConfig, epoch: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for row in (batch.slice(index, 1) for index in range(len(batch))):
            rng = np.random.default_rng(
                [row["shard"][0].as_py(), row["island"][0].as_py(), epoch]
            )
            island = Island(row["sizes"].flatten().to_numpy(), capacity, rng)
            packings = list(
                row["packings"]
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, len(island.sizes))
            )
            evolved = island.evolve(
                packings or island.founders(evolution.population), evolution
            )
            yield {**dict(zip(row.schema.names, row.columns)), "packings": [evolved]}


@dataclass(frozen=True)
class Island:
    """Genetic search over one population. A packing is an array with one bin index per item; bin indices are contiguous."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with increasing noise in the item order."""
        empty_packing = np.full(len(self.sizes), -1, np.int32)
        return [
            self._best_fit(empty_packing, disorder=0.02 * i)
            for i in range(population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], evolution: GeneticSearchConfig
    ) -> list[np.ndarray]:
        """Evolve the population and return the fittest packings, best first.

        Stops after ``evolution.children`` offspring, or once the bin count reaches its lower bound.
        """
        min_bins = max(
            -(-self.sizes.sum() // self.capacity),
            (2 * self.sizes > self.capacity).sum(),
            1,
        )
        ranked = sorted({self._ranking(packing) for packing in packings})[
            : evolution.population
        ]
        for _ in range(evolution.children):
            if ranked[0][0] == min_bins:
                break
            parent_indices = np.sort(self.random.integers(len(ranked), size=2))
            recipient, donor = (
                np.frombuffer(ranked[index][-1], np.int32) for index in parent_indices
            )
            ranked = sorted({*ranked, self._ranking(self.cross(recipient, donor))})[
                : evolution.population
            ]
        return [np.frombuffer(packing_bytes, np.int32) for *_, packing_bytes in ranked]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by crossover, inserting some of the donor's well-filled bins intact into the recipient.

        Recipient bins that now contain duplicate items are removed, and mutation removes a few more
        with free capacity. The remaining items from those bins are reinserted using best fit.
        """
        donor_loads = self._fills(donor)
        free_capacity = self.capacity - self._fills(recipient)
        well_filled_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_from_donor = np.isin(
            donor, self.random.choice(well_filled_bins, self.random.integers(1, 5))
        )
        mutated_bins = np.argsort(
            -free_capacity * self.random.random(len(free_capacity))
        )[: self.random.integers(2, 7)]
        is_unassigned = np.isin(
            recipient, np.concatenate([recipient[is_from_donor], mutated_bins])
        )
        child = np.where(
            is_from_donor,
            len(free_capacity) + donor,
            np.where(is_unassigned, -1, recipient),
        )
        child = (
            np.unique(np.append(child, -1), return_inverse=True)[1][:-1].astype(
                np.int32
            )
            - 1
        )
        return self._best_fit(self._trade_up(child), disorder=0)

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with smaller packed items to increase bin loads; smaller items are easier to reinsert."""
        # Unassigned items are in bin -1, which is given zero free capacity.
        free_capacity = np.append(self.capacity - self._fills(packing), 0)
        for item in np.flatnonzero(packing < 0):
            candidates = np.flatnonzero(free_capacity[packing] > 0)
            candidate_sizes = self.sizes[candidates]
            while True:
                gains = self.sizes[item] - candidate_sizes
                gains[gains > free_capacity[packing[candidates]]] = 0
                if gains.max(initial=0) <= 0:
                    break
                evicted_item = candidates[gains.argmax()]
                free_capacity[packing[evicted_item]] -= gains.max()
                packing[item], packing[evicted_item], item = (
                    packing[evicted_item],
                    -1,
                    evicted_item,
                )
        return packing

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Assign each unassigned item, largest first, to the fullest bin it fits in, opening a new bin if needed."""
        packing, loads, scale = packing.copy(), self._fills(packing), len(packing)
        unassigned = np.flatnonzero(packing < 0)
        num_bins = len(loads)
        noisy_sizes = self.sizes[unassigned] * self.random.lognormal(
            0, disorder, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]
        # Sort bins by free capacity, encoding each as free capacity * scale + bin index.
        bin_keys = np.sort(
            (self.capacity - loads) * scale + np.arange(num_bins)
        ).tolist()
        for item, scaled_size in zip(
            unassigned.tolist(), (self.sizes[unassigned] * scale).tolist()
        ):
            position = bisect_left(bin_keys, scaled_size)
            if position < len(bin_keys):
                bin_key = bin_keys.pop(position)
            else:
                bin_key = self.capacity * scale + num_bins
                num_bins = num_bins + 1
            packing[item] = bin_key % scale
            insort(bin_keys, bin_key - scaled_size)
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _ranking(self, packing: np.ndarray) -> tuple[int, int, bytes]:
        """Return the fitness sort key: fewest bins first, then highest sum of squared loads.

        Uneven loads are preferred because they are closer to emptying a bin.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads), packing.tobytes()
