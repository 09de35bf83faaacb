"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

If the bits are split into m partitions whose thresholds sum to `distance - m + 1`, two fingerprints within the
distance are within the threshold in at least one partition; a threshold of -1 skips a partition. Each fingerprint gets
the thresholds that minimize its estimated candidate count, so it avoids partitions in which its value is common (Qin,
Wang, Xiao, Wang, Lin and Ishikawa, "GPH: similarity search in Hamming space", ICDE 2018).
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, expr, lit, when

from perplake.llm.corpus import Batches, WorkingTable, map_batches
from perplake.operators.joins import adaptive_lookup_join

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 11
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 20.0
MAX_BUCKET_SIZE = 1_024
BATCH_ROWS = 2_048


def _mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return (sum(1 << int(bit) for bit in bits) + 2**63) % 2**64 - 2**63


def _bit_matrix(
    fingerprints: np.ndarray, bits: Sequence[int] = range(FINGERPRINT_BITS)
) -> np.ndarray:
    return fingerprints[:, None] >> np.array(bits) & 1


def _project_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return _bit_matrix(fingerprints, bits) @ (1 << np.arange(len(bits)))


def _aggregate_counts(
    nodes: DataFrame, num_counters: int, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting arrays of `num_counters` counts."""

    def count_partition(batches: Batches) -> Batches:
        counts = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches),
            np.zeros(num_counters, np.int64),
        )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_sums = map_batches(
        nodes.select("fingerprint"), count_partition, "counter long, count long"
    )
    counter_ids, sums = partial_sums.groupBy("counter").sum("count").toArrow().columns
    return np.bincount(counter_ids.to_numpy(), sums.to_numpy(), num_counters)


def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    """For each pair of bit positions, count the fingerprints that have both bits set."""
    bits = _bit_matrix(fingerprints).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def group_correlated_bits(
    bit_pair_counts: np.ndarray, num_rows: int, num_partitions: int
) -> list[list[int]]:
    """Build partitions of near-equal width, greedily adding to each the unassigned bit most correlated with its bits."""
    joint_probs = bit_pair_counts.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(
        num_rows, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining in range(num_partitions, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each row's minimum-cost thresholds by dynamic programming, given `costs[row, partition, threshold + 1]`.

    A partition with threshold t uses t + 1 units of a budget of `costs.shape[-1] - 1`, which must be used in full.
    """
    num_rows, num_partitions, num_options = costs.shape
    min_costs = costs[:, 0]
    choices = [np.broadcast_to(np.arange(num_options), (num_rows, num_options))]
    for partition in range(1, num_partitions):
        totals = np.full((num_rows, num_options, num_options), np.inf)
        for units in range(num_options):
            totals[:, units:, units] = (
                min_costs[:, : num_options - units] + costs[:, partition, units, None]
            )
        min_costs = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))
    thresholds = np.empty((num_rows, num_partitions), int)
    budget = np.full(num_rows, num_options - 1)
    for partition in reversed(range(num_partitions)):
        units = choices[partition][np.arange(num_rows), budget]
        thresholds[:, partition], budget = units - 1, budget - units
    return thresholds


class BitPartitioning:
    """A partitioning of the fingerprint bits. Each partition is split into slices narrow enough for an exact histogram."""

    def __init__(self, groups: Sequence[Sequence[int]], distance: int):
        self.groups, self.distance = groups, distance
        self._slices = [
            np.array_split(group, math.ceil(len(group) / HISTOGRAM_BITS))
            for group in groups
        ]
        self.counters = sum(map(len, self._slices)) << HISTOGRAM_BITS

    def histograms(self, fingerprints: np.ndarray) -> np.ndarray:
        slice_values = (
            _project_bits(fingerprints, bits)
            for slices in self._slices
            for bits in slices
        )
        return np.concatenate(
            [
                np.bincount(values, minlength=1 << HISTOGRAM_BITS)
                for values in slice_values
            ]
        )

    def _flips(self, bits: Sequence[int]) -> list[np.ndarray]:
        """For each k from 0 to `distance`, return the XOR masks that flip exactly k of the given bits."""
        distances = range(self.distance + 1)
        return [
            np.array([_mask(subset) for subset in combinations(bits, k)], np.int64)
            for k in distances
        ]

    def _shares(
        self, values: np.ndarray, width: int, histogram: np.ndarray
    ) -> np.ndarray:
        """For each slice value, return the fraction of all fingerprints at each Hamming distance from it, starting at 0."""
        counts = [
            histogram[values[:, None] ^ masks].sum(axis=1)
            for masks in self._flips(range(width))
        ]
        return np.column_stack(counts) / max(histogram.sum(), 1)

    def _costs(
        self,
        histograms: np.ndarray,
        fractions_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Compute threshold costs, where `fractions_fn` maps a slice's bits and histogram to its distance distribution."""
        slice_histograms = iter(histograms.reshape(-1, 1 << HISTOGRAM_BITS))
        num_distances = self.distance + 1
        costs = []
        for group, slices in zip(self.groups, self._slices, strict=True):
            candidate_counts = (
                np.eye(1, num_distances) * histograms[: 1 << HISTOGRAM_BITS].sum()
            )
            for fractions in map(fractions_fn, slices, slice_histograms):
                convolved = np.zeros_like(fractions)
                for num_flips in range(num_distances):
                    convolved[:, num_flips:] += (
                        fractions[:, num_flips, None]
                        * candidate_counts[:, : num_distances - num_flips]
                    )
                candidate_counts = convolved
            probe_counts = np.array(
                [math.comb(len(group), num_flips) for num_flips in range(num_distances)]
            )
            costs.append(
                np.pad(
                    np.cumsum(candidate_counts + PROBE_COST * probe_counts, axis=1),
                    ((0, 0), (1, 0)),
                )
            )
        return np.stack(costs, axis=1)

    def costs(self, fingerprints: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus the probe cost, assuming a partition's slices are independent."""
        return self._costs(
            histograms,
            lambda bits, hist: self._shares(
                _project_bits(fingerprints, bits), len(bits), hist
            ),
        )

    def mean_cost(self, histograms: np.ndarray) -> float:
        """Estimate the mean cost per fingerprint with shared thresholds. Per-fingerprint thresholds can only lower it."""

        def mean_fractions(bits: np.ndarray, histogram: np.ndarray) -> np.ndarray:
            values = np.flatnonzero(histogram)
            return (
                histogram[None, values]
                @ self._shares(values, len(bits), histogram)
                / max(histogram.sum(), 1)
            )

        costs = self._costs(histograms, mean_fractions)
        return np.take_along_axis(
            costs, allocate_thresholds(costs)[..., None] + 1, axis=2
        ).sum()

    def entries(self, nodes: pa.RecordBatch, histograms: np.ndarray) -> Batches:
        """Yield, per node and partition, an index entry for its value and probes for all values within its threshold."""
        fingerprints = nodes["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(self.costs(fingerprints, histograms))
        for group, group_thresholds in zip(self.groups, thresholds.T, strict=True):
            for num_flips in range(max(group_thresholds.max(), 0) + 1):
                masks = np.array(
                    [_mask(subset) for subset in combinations(group, num_flips)],
                    np.int64,
                )
                selected = np.flatnonzero(
                    (group_thresholds >= num_flips) | (num_flips == 0)
                )
                rows = np.repeat(selected, len(masks))
                entry_columns = {
                    "mask": np.full(len(rows), _mask(group)),
                    "value": (
                        fingerprints[selected, None] & _mask(group) ^ masks
                    ).ravel(),
                    "probes": group_thresholds[rows] >= num_flips,
                    "indexed": np.full(len(rows), num_flips == 0),
                }
                yield pa.record_batch(
                    {name: nodes[name].take(rows) for name in nodes.column_names}
                    | entry_columns
                )


def candidate_layouts(
    bit_pair_counts: np.ndarray, num_rows: int, distance: int
) -> list[BitPartitioning]:
    """Return the layout with partitions about log2(`num_rows`) bits wide, and those with one partition fewer or more."""
    base_count = min(round(FINGERPRINT_BITS / math.log2(num_rows + 2)), distance + 1)
    partition_counts = range(
        max(base_count - 1, 1), min(base_count + 1, distance + 1) + 1
    )
    return [
        BitPartitioning(
            group_correlated_bits(bit_pair_counts, num_rows, count), distance
        )
        for count in partition_counts
    ]


def _choose_best_layout(
    nodes: DataFrame, distance: int
) -> tuple[BitPartitioning, np.ndarray]:
    """Return the candidate layout with the lowest estimated cost, and its histograms. All histograms share one pass."""
    layouts = candidate_layouts(
        _aggregate_counts(nodes, FINGERPRINT_BITS**2, count_bit_pairs),
        nodes.count(),
        distance,
    )
    *offsets, size = np.cumsum([layout.counters for layout in layouts])
    counts = _aggregate_counts(
        nodes,
        size,
        lambda batch: np.concatenate([layout.histograms(batch) for layout in layouts]),
    )
    return min(
        zip(layouts, np.split(counts, offsets), strict=True),
        key=lambda pair: pair[0].mean_cost(pair[1]),
    )


def _split_skewed_buckets(
    entries: DataFrame, distance: int, max_bucket: int, temp_tables: list[WorkingTable]
) -> DataFrame:
    """Split oversized buckets so that every close pair that shared a bucket before still shares one.

    The pigeonhole principle is applied again within a skewed bucket: a close pair agrees on at least one of
    `distance + 1` parts of the bits outside the mask, so each entry is replicated once per part.
    """
    final_entries = []
    while True:
        temp_tables.append(
            entries_table := WorkingTable(entries, "fingerprint-entries")
        )
        sizes = entries_table.rows.groupBy("mask", "value").agg(
            F.count("*").alias("size")
        )
        oversized = sizes.filter(
            f"size > {max_bucket} AND bit_count(~mask) > {distance}"
        )
        temp_tables.append(skewed_buckets := WorkingTable(oversized, "crowded-buckets"))
        masks = skewed_buckets.rows.agg(collect_set("mask")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, final_entries, entries_table.rows)

        joined = adaptive_lookup_join(
            entries_table.rows,
            skewed_buckets.rows,
            ["mask", "value"],
            spread_by=["fingerprint"],
        )
        final_entries.append(joined.filter("size IS NULL").drop("size"))
        parts = lit(None)
        for mask in masks:
            unmasked_bits = [
                bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1
            ]
            part_masks = array(
                *(
                    lit(_mask(bits)).cast("long")
                    for bits in np.array_split(unmasked_bits, distance + 1)
                )
            )
            parts = when(col("mask") == mask, part_masks).otherwise(parts)
        exploded = joined.filter("size IS NOT NULL").withColumn("part", explode(parts))
        refined_keys = {
            "mask": expr("mask | part"),
            "value": expr("value | (fingerprint & part)"),
        }
        entries = exploded.withColumns(refined_keys).drop("size", "part")


def find_hamming_pairs(
    nodes: DataFrame, distance: int, *, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs (`a`, `b`) of `node`s whose `fingerprint`s differ in at most `distance` bits.

    Fingerprints must be distinct, and `nodes` is read several times. Fewer, wider partitions produce fewer false
    positives but need more probes, so the partition count is chosen by estimated cost. Buckets with more than
    `max_bucket` entries are split without losing any pairs.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"distance must be between 0 and {FINGERPRINT_BITS - 1}")
    nodes = nodes.select("node", "fingerprint")
    layout, histograms = _choose_best_layout(nodes, distance)

    def build_entries(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                yield from layout.entries(batch.slice(start, BATCH_ROWS), histograms)

    schema = f"{nodes.schema.toDDL()}, mask long, value long, probes boolean, indexed boolean"
    temp_tables: list[WorkingTable] = []
    entries = _split_skewed_buckets(
        map_batches(nodes, build_entries, schema), distance, max_bucket, temp_tables
    )
    probes = entries.filter("probes").selectExpr(
        "mask", "value", "node AS a", "fingerprint AS low"
    )
    index = entries.filter("indexed").selectExpr(
        "mask", "value", "node AS b", "fingerprint AS high"
    )
    verified = probes.join(index, ["mask", "value"]).filter(
        f"low < high AND bit_count(low ^ high) <= {distance}"
    )
    pairs = WorkingTable(verified.select("a", "b").distinct(), "fingerprint-links")
    for table in temp_tables:
        table.drop()
    return pairs.rows
