"""Exact stratified sampling without sorting or shuffling the flows.

Each flow gets a seeded hash. Selecting exactly n flows of a class only requires the class's n-th
smallest hash, which radix selection finds in a few counting passes. Sampling, splitting and fold
assignment then reduce to comparisons with constants that are evaluated during the scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.errors import LabelError
from flowsift.operators.ordering import seeded_hash
from flowsift.schema import SEED
from flowsift.session import collect_arrow

# Number of low-order hash bits left unresolved after each pass. Three passes suffice for 10^10 flows per class.
PASS_SHIFTS = (52, 39, 26, 13, 0)
MAX_COUNTERS = 4_000_000
LOWEST_DRAW, HIGHEST_DRAW = -(2**63), 2**63 - 1


@dataclass
class _CutoffSearch:
    """Radix selection state for finding the cutoff that selects a class's ``wanted`` smallest hashes."""

    class_name: Hashable
    wanted: int
    low: int = LOWEST_DRAW
    high: int = HIGHEST_DRAW

    def narrow(self, histogram: Sequence[tuple[int, int]], shift: int) -> None:
        """Narrow the range to the bucket containing the cutoff; ``wanted`` becomes 0 if the cutoff ends that bucket."""
        for prefix, n_flows in histogram:
            if prefix << shift < self.low:
                continue
            if self.wanted <= n_flows:
                self.low, self.high = prefix << shift, (prefix + 1 << shift) - 1
                self.wanted %= n_flows
                return
            self.wanted -= n_flows


class StratifiedSampler:
    """Samples and splits flows using a seeded random order within each class. ``flow_id`` must be unique."""

    def __init__(
        self, flows: DataFrame, classes: Column | str, salt: str, seed: int = SEED
    ):
        self._flows = flows
        self._class = F.col(classes) if isinstance(classes, str) else classes
        self._draw = seeded_hash(salt, seed)
        self._first_counts = self._count(flows, PASS_SHIFTS[0])
        if None in self._first_counts:
            raise LabelError("Flows without a class cannot be drawn by class")
        self.sizes = {
            name: sum(n for _, n in histogram)
            for name, histogram in sorted(self._first_counts.items())
        }

    def drawn(self, sample_sizes: Mapping[Hashable, int]) -> Column:
        """Return a boolean column that selects exactly the requested number of flows from each class."""
        return self.part({name: [size] for name, size in sample_sizes.items()}) == 0

    def part(self, split_sizes: Mapping[Hashable, Sequence[int]]) -> Column:
        """Assign each class's flows to splits 0, 1, ... of exactly the given sizes; the remainder forms a final split."""
        cumulative_sizes = {
            name: list(accumulate(sizes)) for name, sizes in split_sizes.items()
        }
        cutoffs = {
            name: [
                _CutoffSearch(name, end)
                for end in cumulative_sizes[name]
                if 0 < end < self.sizes[name]
            ]
            for name in cumulative_sizes
        }
        self._resolve(
            [cutoff for class_cutoffs in cutoffs.values() for cutoff in class_cutoffs]
        )
        split_index = F.when(F.lit(False), 0)
        for name, class_cutoffs in cutoffs.items():
            above_cutoff_flags = (
                (self._draw > cutoff.high).cast("int") for cutoff in class_cutoffs
            )
            split_index = split_index.when(
                self._class == name,
                sum(above_cutoff_flags, F.lit(cumulative_sizes[name].count(0))),
            )
        return split_index

    def _resolve(self, cutoffs: list[_CutoffSearch]) -> None:
        histograms = self._first_counts
        for shift, next_shift in zip(
            PASS_SHIFTS, [*PASS_SHIFTS[1:], None], strict=True
        ):
            for cutoff in cutoffs:
                cutoff.narrow(histograms[cutoff.class_name], shift)
            if not (cutoffs := [cutoff for cutoff in cutoffs if cutoff.wanted]):
                return
            if next_shift is None:
                raise ValueError(
                    "Flows share a flow_id, so they cannot be drawn in exact numbers"
                )
            is_unresolved = F.lit(False)
            for name in {cutoff.class_name for cutoff in cutoffs}:
                prefixes = [
                    cutoff.low >> shift
                    for cutoff in cutoffs
                    if cutoff.class_name == name
                ]
                is_unresolved |= (self._class == name) & F.shiftright(
                    self._draw, shift
                ).isin(prefixes)
            histograms = self._count(self._flows.where(is_unresolved), next_shift)

    def _count(
        self, flows: DataFrame, shift: int
    ) -> dict[Hashable, list[tuple[int, int]]]:
        """Return each class's histogram of (hash prefix, flow count) pairs, in ascending prefix order."""
        grouped = flows.groupBy(
            self._class.alias("class_name"),
            F.shiftright(self._draw, shift).alias("digits"),
        )
        table = collect_arrow(grouped.count(), "class counters", MAX_COUNTERS).sort_by(
            "digits"
        )
        histograms = defaultdict(list)
        for name, prefix, n in zip(*table.to_pydict().values(), strict=True):
            histograms[name].append((prefix, n))
        return histograms
