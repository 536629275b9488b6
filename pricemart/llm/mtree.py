"""An M-tree index that a search task builds over one block of points (Ciaccia, Patella and Zezula, 1997)."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry has a point, a covering radius and its distance to the page's routing point.

    Entries in an internal page route to its ``children``. A leaf has no children and radii of 0.
    """

    entries: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray
    children: tuple["Page", ...] = ()


class MTree:
    """A bulk-loaded Euclidean M-tree. ``computed`` counts the distance computations made by searches."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128, fan_out: int = 16):
        self._points = points
        self._leaf_size = leaf_size
        self._fan_out = fan_out
        point_ids = np.arange(len(points))
        self.centre = self._most_central(point_ids)
        self.root = self._load(point_ids, self.centre)
        self.computed = 0

    def nearest(
        self, queries: np.ndarray, k: int, tolerance: float, excluded_ranges: np.ndarray
    ) -> list[np.ndarray]:
        """For each query, return all points within its ``k``-th nearest distance plus ``tolerance``.

        ``excluded_ranges`` holds a half-open range of point indices to skip per query. Pages are visited
        best-first by their lowest distance bound over the queries, and only for queries that have not
        pruned them. ``tolerance`` must exceed the rounding error of a few distance computations.
        """
        top_k = np.full((len(queries), k), np.inf)
        search_radii = np.full(len(queries), np.inf)
        hits, tiebreaker = [], count()
        to_centre = pairwise_distances(queries, self._points[[self.centre]])[:, 0]
        queue = [
            (
                0.0,
                next(tiebreaker),
                self.root,
                np.inf,
                np.arange(len(queries)),
                to_centre,
            )
        ]
        while queue:
            _, _, page, radius, query_ids, to_parent = heapq.heappop(queue)
            is_active = to_parent - radius <= search_radii[query_ids]
            query_ids, distances = self._measure(
                page, queries, query_ids[is_active], to_parent[is_active], search_radii
            )
            if page.children:
                for child, radius, to_child in zip(
                    page.children, page.radii, distances.T
                ):
                    in_range = np.isfinite(to_child) & (
                        to_child - radius <= search_radii[query_ids]
                    )
                    if in_range.any():
                        priority = (to_child[in_range].min() - radius, next(tiebreaker))
                        heapq.heappush(
                            queue,
                            (
                                *priority,
                                child,
                                radius,
                                query_ids[in_range],
                                to_child[in_range],
                            ),
                        )
                continue
            distances[
                (excluded_ranges[query_ids, :1] <= page.entries)
                & (page.entries < excluded_ranges[query_ids, 1:])
            ] = np.inf
            rows, columns = np.nonzero(distances < search_radii[query_ids, None])
            hits.append(
                (query_ids[rows], page.entries[columns], distances[rows, columns])
            )
            rows = np.unique(rows)
            updated_ids = query_ids[rows]
            top_k[updated_ids] = np.partition(
                np.hstack([top_k[updated_ids], distances[rows]]), k - 1
            )[:, :k]
            search_radii[updated_ids] = top_k[updated_ids, k - 1] + tolerance

        hit_queries, hit_points, hit_distances = map(np.concatenate, zip(*hits))
        selected = np.flatnonzero(hit_distances <= search_radii[hit_queries])
        selected = selected[np.argsort(hit_queries[selected], kind="stable")]
        return np.split(
            hit_points[selected],
            np.searchsorted(hit_queries[selected], np.arange(1, len(queries))),
        )

    def _measure(
        self,
        page: Page,
        queries: np.ndarray,
        query_ids: np.ndarray,
        to_parent: np.ndarray,
        search_radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries that cannot prune this page, and their distances to its entries.

        By the triangle inequality, a query's distance to an entry is at least the difference between
        their distances to the routing point. Entries pruned for all queries keep an infinite distance.
        """
        lower_bounds = np.abs(to_parent[:, None] - page.parent_distances) - page.radii
        is_candidate = lower_bounds <= search_radii[query_ids, None]
        query_ids = query_ids[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        distances = np.full((len(query_ids), len(page.entries)), np.inf)
        distances[:, entry_mask] = pairwise_distances(
            queries[query_ids], self._points[page.entries[entry_mask]]
        )
        self.computed += len(query_ids) * int(entry_mask.sum())
        return query_ids, distances

    def _load(self, point_ids: np.ndarray, pivot: int) -> Page:
        if len(point_ids) <= self._leaf_size:
            return Page(
                point_ids, np.zeros(len(point_ids)), self._from(pivot, point_ids)
            )
        parts = [point_ids]
        while 2 * len(parts) <= self._fan_out and len(parts[0]) > self._leaf_size:
            parts = [half for part in parts for half in self._halves(part) if len(half)]
        child_pivots = np.array([self._most_central(part) for part in parts])
        radii = np.array(
            [
                self._from(child_pivot, part).max()
                for child_pivot, part in zip(child_pivots, parts)
            ]
        )
        return Page(
            child_pivots,
            radii,
            self._from(pivot, child_pivots),
            tuple(map(self._load, parts, child_pivots)),
        )

    def _halves(self, point_ids: np.ndarray) -> list[np.ndarray]:
        """Bisect points by relative distance to two far-apart pivots. Duplicate points also split evenly."""
        left_distances = self._from(
            point_ids[self._from(point_ids[0], point_ids).argmax()], point_ids
        )
        right_distances = self._from(point_ids[left_distances.argmax()], point_ids)
        return np.array_split(
            point_ids[np.argsort(left_distances - right_distances, kind="stable")], 2
        )

    def _most_central(self, point_ids: np.ndarray) -> int:
        points = self._points[point_ids]
        return point_ids[
            pairwise_distances(points.mean(axis=0, keepdims=True), points).argmin()
        ]

    def _from(self, source_id: int, point_ids: np.ndarray) -> np.ndarray:
        return pairwise_distances(self._points[[source_id]], self._points[point_ids])[0]


def pairwise_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the rows of ``x`` and the rows of ``y``."""
    squared = x @ (-2 * y.T)
    squared += np.einsum("ij,ij->i", x, x)[:, None]
    squared += np.einsum("ij,ij->i", y, y)
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)
