"""Bulk loading and best-first search for a single shard's M-tree.

Based on Ciaccia, Patella and Zezula, "M-tree: an efficient access method for similarity search in metric spaces"
(1997). The inner product is not a metric, so each vector x is augmented with the component sqrt(R - |x|^2), where R is
the shard's maximum |x|^2, and each query q is augmented with 0. Their squared distance is then |q|^2 + R - 2 dot(q, x),
so the nearest vectors have the highest scores. Scores are exact integers. Distances are used only for pruning, with a
margin far larger than their rounding errors.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import flatten_values, concat_ranges, run_offsets

# Leaf pages hold data vectors. Internal pages hold routing vectors, and their `refs` point to child pages.
PAGE_SCHEMA = pa.schema(
    {
        "page": pa.int32(),
        "is_leaf": pa.bool_(),
        "reach": pa.float64(),
        "refs": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)

_MARGIN = 1e-6
_REFINEMENT_STEPS = 3
_NO_SCORE = np.iinfo(np.int64).min + 1
_MAX_PENDING = 1 << 17

# Doubles multiply much faster than integers, and are exact while the product of two vector norms is below this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52


def as_matrix(list_column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating each row to `width`."""
    values, offsets = flatten_values(list_column)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=1), width or 1)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def bulk_load_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> pa.Table:
    """Bulk load the vectors into a balanced tree and return its pages. The root is page 0."""
    squared_norms = np.square(vectors.astype(float)).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []

    def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[rows] - point, axis=1)

    def build_subtree(rows: np.ndarray, parent: int, rows_per_entry: int) -> int:
        page = {
            "page": len(pages),
            "is_leaf": rows_per_entry == 1,
            "reach": squared_norms.max(),
        }
        pages.append(page)
        entries, refs, radii = rows, ids[rows], np.zeros(len(rows))
        if rows_per_entry > 1:
            groups = _split(points, rows, -(-len(rows) // rows_per_entry))
            entries = [
                group[distances(group, points[group].mean(axis=0)).argmin()]
                for group in groups
            ]
            radii = [
                distances(group, points[entry]).max()
                for group, entry in zip(groups, entries, strict=True)
            ]
            refs = [
                build_subtree(*child, rows_per_entry // page_size)
                for child in zip(groups, entries, strict=True)
            ]
        page.update(refs=refs, vectors=vectors[entries].ravel(), radii=radii)
        page.update(
            parent_distances=distances(entries, points[parent]) * (page["page"] > 0)
        )
        return page["page"]

    rows_per_entry = 1
    while rows_per_entry * page_size < len(ids):
        rows_per_entry *= page_size
    build_subtree(np.arange(len(ids)), 0, rows_per_entry)
    return pa.Table.from_pylist(pages, PAGE_SCHEMA)


class MetricTree:
    def __init__(self, pages: pa.Table):
        pages = pages.sort_by("page")
        self._is_leaf = np.asarray(pages["is_leaf"])
        self._reach = pages["reach"][0].as_py()
        self._refs = as_matrix(pages["refs"])
        self._radii = as_matrix(pages["radii"])
        self._parent_distances = as_matrix(pages["parent_distances"])
        self._vectors = as_matrix(pages["vectors"]).reshape(*self._refs.shape, -1)
        self._sizes = np.diff(flatten_values(pages["refs"])[1])
        self.dimensions = self._vectors.shape[2]
        self.products_computed = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return (query index, id, score) for each query's top k vectors, omitting its entry in `excluded_ids`.

        Ties go to the smaller id. Queries are processed in lockstep. At each step, every query pops the pages with the
        smallest lower bounds from its own queue, twice as many as in the previous step, and prunes those whose bound
        exceeds the distance to its kth best vector. Each page is scored against all queries that visit it in a step
        with a single matrix product.
        """
        squared_norms = np.square(queries.astype(float)).sum(axis=1)
        if squared_norms.max(initial=0) * self._reach < _EXACT_DOUBLE_LIMIT**2:
            queries = queries.astype(float)
        squared_norm_sums = squared_norms + self._reach
        shape = len(self._refs), len(queries)
        queue = np.full(shape, np.inf)
        dist_to_parent = np.zeros(shape)
        queue[0] = 0
        top_k = _TopKAccumulator(len(queries), k, excluded_ids)

        for step in count():
            search_radii = _distance(
                squared_norm_sums, top_k.scores[:, -1]
            ) + _MARGIN * np.sqrt(squared_norm_sums)
            cutoff_rank = min(2**step, len(queue)) - 1
            should_visit = queue <= np.minimum(
                np.partition(queue, cutoff_rank, axis=0)[cutoff_rank], search_radii
            )
            if not should_visit.any():
                break
            queue[should_visit] = np.inf
            for page in np.flatnonzero(should_visit.any(axis=1)):
                query_idx = np.flatnonzero(should_visit[page])
                in_range = (
                    self._lower_bounds(page, dist_to_parent[page, query_idx])
                    <= search_radii[query_idx]
                )
                entries = np.flatnonzero(in_range.any(axis=1))
                query_idx = query_idx[in_range.any(axis=0)]
                scores = (
                    self._vectors[page, entries].astype(queries.dtype)
                    @ queries[query_idx].T
                ).astype(np.int64)
                self.products_computed += scores.size
                refs = self._refs[page, entries]
                if self._is_leaf[page]:
                    top_k.offer(refs, query_idx, scores)
                else:
                    dist_to_parent[np.ix_(refs, query_idx)] = dist = _distance(
                        squared_norm_sums[query_idx], scores
                    )
                    queue[np.ix_(refs, query_idx)] = (
                        dist - self._radii[page, entries, None]
                    )
            top_k.settle()
        result_query_idx, rank = np.nonzero(top_k.scores != _NO_SCORE)
        return (
            result_query_idx,
            top_k.ids[result_query_idx, rank],
            top_k.scores[result_query_idx, rank],
        )

    def _lower_bounds(self, page: int, dist_to_parent: np.ndarray) -> np.ndarray:
        """Bound each query's distance to each entry's subtree by the triangle inequality, without inner products."""
        entries = page, slice(self._sizes[page]), None
        return (
            np.abs(dist_to_parent - self._parent_distances[entries])
            - self._radii[entries]
        )


class _TopKAccumulator:
    """Tracks each query's top k scores and ids in rank order. Candidates are buffered and merged in batches."""

    def __init__(self, queries: int, k: int, excluded_ids: np.ndarray | None):
        self.scores = np.full((queries, k), _NO_SCORE)
        self.ids = np.zeros((queries, k), np.int64)
        self._own_ids = excluded_ids
        self._offers = []
        self._waiting = 0

    def offer(self, ids: np.ndarray, query_idx: np.ndarray, scores: np.ndarray) -> None:
        entry_pos, query_pos = np.nonzero(scores >= self.scores[query_idx, -1])
        if len(entry_pos):
            self._offers.append(
                (query_idx[query_pos], scores[entry_pos, query_pos], ids[entry_pos])
            )
            self._waiting += len(entry_pos)
        if self._waiting > _MAX_PENDING:
            self.settle()

    def settle(self) -> None:
        if not self._offers:
            return
        query_idx, scores, ids = map(np.concatenate, zip(*self._offers, strict=True))
        self._offers, self._waiting = [], 0
        qualifies = (scores > self.scores[query_idx, -1]) | (
            ids < self.ids[query_idx, -1]
        )
        if self._own_ids is not None:
            qualifies &= ids != self._own_ids[query_idx]
        changed = np.unique(query_idx[qualifies])
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(changed, k), query_idx[qualifies]])
        scores = np.append(self.scores[changed], scores[qualifies])
        ids = np.append(self.ids[changed], ids[qualifies])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            concat_ranges(run_offsets(query_idx[order])[:-1], np.full(len(changed), k))
        ]
        self.scores[changed], self.ids[changed] = scores[top_k_idx].reshape(-1, k), ids[
            top_k_idx
        ].reshape(-1, k)


def _distance(squared_norm_sums: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squared_norm_sums - 2.0 * scores, 0))


def _split(points: np.ndarray, rows: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Recursively bisect the rows along the axis between two centroids. Duplicates are split like any other points."""
    if num_groups == 1:
        return [rows]
    centred = points[rows] - points[rows].mean(axis=0)
    direction = centred[np.square(centred).sum(axis=1).argmax()]
    split_idx = len(rows) * (num_groups // 2) // num_groups
    for _ in range(_REFINEMENT_STEPS):
        left, right = np.split(np.argsort(centred @ direction), [split_idx])
        direction = centred[right].mean(axis=0) - centred[left].mean(axis=0)
    return _split(points, rows[left], num_groups // 2) + _split(
        points, rows[right], num_groups - num_groups // 2
    )
