"""Joining the chains of one tile into tours, inside a task.

Chain ``c`` has the two ends ``2c`` and ``2c + 1``. A tour is listed as the ends at which it enters its chains.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.functions import arrays
from kerbside.operators.routing.resequencing import optimize_tour
from kerbside.operators.routing.savings import join_chains
from kerbside.settings import ROUTE_SPAN_COST_WEIGHT, Position

Tours = list[np.ndarray]


class Chains:
    """A tile's chains, which all belong to one day and cap."""

    def __init__(self, tile: pa.Table, depot: Position):
        self.tile = tile.sort_by("chain_id")
        self.depot = depot
        self.cap, self.drivers, self.tiles = (
            tile[name][0].as_py() for name in ("cap", "drivers", "tiles")
        )
        self.lat, self.lon = (
            np.column_stack(
                [self.tile[f"{end}_{axis}"].to_numpy() for end in ("head", "tail")]
            ).ravel()
            for axis in ("lat", "lon")
        )
        self.inner, self.stops = (
            self.tile["inner_m"].to_numpy(),
            self.tile["stops"].to_numpy(),
        )
        self.to_depot = arrays.leg_metres(depot.lat, depot.lon, self.lat, self.lon)
        if self.stops.max() > 1:
            self.between = arrays.metre_matrix(self.lat, self.lon)
        else:
            self.between = (
                arrays.metre_matrix(self.lat[::2], self.lon[::2])
                .repeat(2, axis=0)
                .repeat(2, axis=1)
            )

    def joined(self) -> pa.Table:
        """Join by savings. Nearest-first is tried too where these tours are final, or where drivers may run short."""
        plans = [self._by_savings()]
        if self.tiles == 1 or 2 * len(plans[0]) * self.tiles > self.drivers:
            plans.append(self._nearest_first())
        return self._parts(
            min(map(self._shortened, filter(None, plans)), key=self._merit)
        )

    def rejoined(self) -> pa.Table:
        """Find fewer or shorter tours for chains that are pieces of each ``tour_id``, in the order of their ``start``.

        Besides starting afresh, this reorders each tour, and all of them as one long tour that is then cut again.
        """
        order = pc.sort_indices(
            self.tile, [("tour_id", "ascending"), ("start", "ascending")]
        ).to_numpy()
        entries = 2 * order.astype(np.int64)
        present = np.split(
            entries, np.flatnonzero(self.tile["start"].to_numpy()[order] == 0)[1:]
        )
        fresh = (
            self._cut(self._reordered(entries)),
            self._by_savings(),
            self._nearest_first(),
        )
        # Legs are truncated, so a piece on its own can be a few metres over the cap that its whole tour kept.
        plans = [
            present,
            *(
                tours
                for tours in fresh
                if tours and max(map(self._length, tours)) <= self.cap
            ),
        ]
        return self._parts(min(map(self._shortened, plans), key=self._merit))

    def _merit(self, tours: Tours) -> tuple[int, int]:
        """First how many drivers are lacking, and if some are, the metres. Otherwise the balanced cost."""
        lengths = [self._length(tour) for tour in tours]
        lacking = max(len(tours) - self.drivers, 0)
        return lacking, sum(lengths) + (
            0 if lacking else ROUTE_SPAN_COST_WEIGHT * max(lengths)
        )

    def _length(self, tour: np.ndarray) -> int:
        links = self.between[tour[:-1] ^ 1, tour[1:]].sum()
        return (
            self.to_depot[tour[0]]
            + self.inner[tour // 2].sum()
            + links
            + self.to_depot[tour[-1] ^ 1]
        )

    def _by_savings(self) -> Tours:
        return [
            np.array(tour)
            for tour in join_chains(self.between, self.to_depot, self.inner, self.cap)
        ]

    def _nearest_first(self) -> Tours:
        """Extend each tour by the nearest open chain after which it can still return. No tours if that fails."""
        ends = np.arange(len(self.lat))
        to_finish = self.inner[ends // 2] + self.to_depot[ends ^ 1]
        waiting = np.ones(len(ends), bool)
        tours = []
        while waiting.any():
            tour, driven, legs = [], 0, self.to_depot
            while len(
                reachable := np.flatnonzero(
                    waiting & (driven + legs + to_finish <= self.cap)
                )
            ):
                tour.append(entry := int(reachable[legs[reachable].argmin()]))
                waiting[[entry, entry ^ 1]] = False
                driven = driven + legs[entry] + self.inner[entry // 2]
                legs = self.between[entry ^ 1]
            if not tour:
                return []
            tours.append(np.array(tour))
        return tours

    def _cut(self, entries: np.ndarray) -> Tours:
        """Cut a tour wherever it would no longer get home within the cap."""
        tours = []
        while len(entries):
            links = np.append(
                self.to_depot[entries[0]], self.between[entries[:-1] ^ 1, entries[1:]]
            )
            lengths = (links + self.inner[entries // 2]).cumsum() + self.to_depot[
                entries ^ 1
            ]
            tour, entries = np.split(
                entries, [np.flatnonzero(lengths <= self.cap).max(initial=0) + 1]
            )
            tours.append(tour)
        return tours

    def _shortened(self, tours: Tours) -> Tours:
        return [self._reordered(tour) for tour in tours]

    def _reordered(self, tour: np.ndarray) -> np.ndarray:
        """A chain of several stops takes part as its two ends, which must stay neighbours."""
        is_long = self.stops[tour // 2] > 1
        ends = np.column_stack([tour, tour ^ 1])[
            np.column_stack([np.ones_like(is_long), is_long])
        ]
        tied = 1 + np.flatnonzero(ends[:-1] // 2 == ends[1:] // 2)
        order = optimize_tour(
            np.append(self.depot.lat, self.lat[ends]),
            np.append(self.depot.lon, self.lon[ends]),
            tied,
        )
        ends = ends[np.array(order) - 1]
        return ends[np.diff(ends // 2, prepend=-1) != 0]

    def _parts(self, tours: Tours) -> pa.Table:
        """Each chain as a part of its tour: where its first stop lies in that, and which way it runs.

        The tour is the next level's chain, and is named after its first part.
        """
        entries = np.concatenate(tours)
        sizes = np.array([len(tour) for tour in tours])
        first = sizes.cumsum() - sizes
        tour = np.repeat(np.arange(len(tours)), sizes)
        head = entries[first]
        tail = entries[first + sizes - 1] ^ 1
        parts = self.tile.take(entries // 2)
        stops = self.stops[entries // 2]
        is_reversed = entries % 2 == 1
        lengths = np.array([self._length(tour) for tour in tours])
        through = stops.cumsum()
        of_tour = {
            "head_lat": self.lat[head],
            "head_lon": self.lon[head],
            "tail_lat": self.lat[tail],
            "tail_lon": self.lon[tail],
            "inner_m": lengths - self.to_depot[head] - self.to_depot[tail],
            "stops": np.add.reduceat(stops, first),
            "route_m": lengths,
        }
        of_part = {
            **{name: parts[name] for name in ("run_date", "cap")},
            "part_id": parts["chain_id"],
            "start": through
            - (through - stops)[first][tour]
            - np.where(is_reversed, 1, stops),
            "direction": np.where(is_reversed, -1, 1),
            "chain_id": parts["chain_id"].take(first[tour]),
        }
        return pa.table(
            of_part | {name: values[tour] for name, values in of_tour.items()}
        )
