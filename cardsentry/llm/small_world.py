"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Vectors come in random order. Layer 0 holds all of them, layer 1 the first
sixteenth, and so on; a search descends from the top layer and carries its best
nodes down. Nodes are added in growing batches, each linked to the nearest
nodes of the graph so far and of its own batch.
"""

from __future__ import annotations

import numpy as np

SHRINK = 16
BATCH = 256
EXPAND = 4


class SmallWorld:
    def __init__(self, vectors: np.ndarray, degree: int = 16, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.degree = degree
        if layers is not None:
            self.layers = layers
            return
        sizes = [len(vectors)]
        while sizes[-1] > SHRINK * degree:
            sizes.append(-(-sizes[-1] // SHRINK))
        self.layers = [np.full((size, 2 * degree), -1, np.int32) for size in sizes]
        start = 0
        while start < len(vectors):
            end = min(len(vectors), start + min(BATCH, max(2 * degree, start)))
            self._add(start, end)
            start = end

    def _add(self, start: int, end: int) -> None:
        new = self.vectors[start:end]
        among = new @ new.T
        np.fill_diagonal(among, -np.inf)
        for number, links in enumerate(self.layers):
            part = slice(0, max(0, min(end, len(links)) - start))
            count = part.stop
            if not count:
                continue
            near = np.where(np.isfinite(among[part, part]), np.arange(start, start + count), -1)
            score = among[part, part]
            if start:
                old, old_score = self.search(new[part], 4 * self.degree, down_to=number, size=start)
                near, score = np.hstack([old, near]), np.hstack([old_score, score])
            near, score = self._spread(near, score)
            links[start : start + count, : self.degree] = near
            self._link_back(links, np.arange(start, start + count), near, score)

    def _spread(self, near: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the nearest nodes, prefer those that are nearer to the new node than to one chosen before."""
        keep = min(4 * self.degree, near.shape[1])
        order = np.argsort(-score, 1, kind="stable")[:, :keep]
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        points = self.vectors[near]
        between = np.matmul(points, points.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        for k in range(keep):
            hidden = (chosen & (between[:, k] > score[:, k : k + 1])).any(1)
            chosen[:, k] = ~hidden & np.isfinite(score[:, k])
        order = np.argsort(~chosen, 1, kind="stable")[:, : self.degree]
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        near = np.where(np.isfinite(score), near, -1)
        missing = self.degree - near.shape[1]
        return np.pad(near, ((0, 0), (0, missing)), constant_values=-1), np.pad(score, ((0, 0), (0, missing)), constant_values=-np.inf)

    def _link_back(self, links: np.ndarray, new: np.ndarray, near: np.ndarray, score: np.ndarray) -> None:
        """Add the reverse links; a full node drops its farthest one."""
        source, target = np.repeat(new, near.shape[1]), near.ravel()
        source, target = source[target >= 0], target[target >= 0]
        for node in np.unique(target):
            known = links[node][links[node] >= 0]
            both = np.union1d(known, source[target == node])
            both = both[np.argsort(-(self.vectors[both] @ self.vectors[node]), kind="stable")[: links.shape[1]]]
            links[node] = -1
            links[node, : len(both)] = both

    def search(self, queries: np.ndarray, beam: int, down_to: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found and their cosines; -1 and -inf where there are fewer.

        Only the first ``size`` nodes are there yet while the graph grows.
        """
        queries = queries.astype(np.float32)
        size = size or len(self.vectors)
        top = len(self.layers) - 1
        first = min(size, len(self.layers[top]), 4 * self.degree)
        nodes = np.broadcast_to(np.arange(first, dtype=np.int32), (len(queries), first))
        scores = queries @ self.vectors[:first].T
        for number in range(top, down_to - 1, -1):
            width = beam if number == down_to else self.degree
            nodes, scores = self._walk(self.layers[number], queries, nodes, scores, width, min(size, len(self.layers[number])))
        return nodes, scores

    def _walk(self, links, queries, nodes, scores, beam, size):
        count = len(queries)
        seen = np.zeros((count, size + 1), bool)  # the last column stands for missing nodes
        seen[:, size] = True
        missing = max(0, beam - nodes.shape[1])
        nodes = np.pad(nodes, ((0, 0), (0, missing)), constant_values=-1)
        scores = np.pad(scores, ((0, 0), (0, missing)), constant_values=-np.inf)
        seen[np.arange(count)[:, None], np.where(nodes < 0, size, nodes)] = True
        order = np.argsort(-scores, 1, kind="stable")[:, :beam]
        nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
        visited = nodes < 0
        active = np.arange(count)
        while len(active):
            open_score = np.where(visited[active], -np.inf, scores[active])
            pick = np.argsort(-open_score, 1, kind="stable")[:, : min(EXPAND, beam)]
            usable = np.isfinite(np.take_along_axis(open_score, pick, 1))
            more = usable.any(1)
            active, pick, usable = active[more], pick[more], usable[more]
            if not len(active):
                break
            row = active[:, None]
            from_nodes = np.where(usable, nodes[row, pick], 0)
            visited[row, pick] = True
            near = np.where(usable[:, :, None], links[from_nodes], -1).reshape(len(active), -1)
            near = np.sort(np.where((near < 0) | (near >= size), size, near), 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = size
            near = np.where(seen[row, near], size, near)
            seen[row, near] = True
            gone = near == size
            score = np.einsum("qnd,qd->qn", self.vectors[np.where(gone, 0, near)], queries[active])
            score[gone] = -np.inf
            all_nodes = np.hstack([nodes[active], np.where(gone, -1, near)])
            all_scores = np.hstack([scores[active], score])
            all_visited = np.hstack([visited[active], gone])
            order = np.argsort(-all_scores, 1, kind="stable")[:, :beam]
            nodes[active] = np.take_along_axis(all_nodes, order, 1)
            scores[active] = np.take_along_axis(all_scores, order, 1)
            visited[active] = np.take_along_axis(all_visited, order, 1)
        return nodes, scores
