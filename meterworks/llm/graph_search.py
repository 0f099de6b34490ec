"""Hierarchical navigable small-world graph in flat arrays.

Nodes are sorted by their highest layer, so layer k holds the first rows of
the data and its neighbour array has one line per node, padded with -1.
Layers are built from the top down; every node is linked to the nearest ones
found by searching the graph so far.  Searches walk the graph for a whole
batch of queries at once.
"""

from __future__ import annotations

import numpy as np

#: Nodes inserted at once; they also see each other.
BATCH = 256


def layer_sizes(rows: int, links: int) -> list[int]:
    """Number of nodes of each layer, from the bottom: each holds one in ``links`` of the one below."""
    sizes = [rows]
    while sizes[-1] > links * links:
        sizes.append(sizes[-1] // links)
    return sizes


def nearest(data: np.ndarray, layer: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, and their squared distances less the query's.

    Each step expands every query's nearest node not yet expanded, and ends
    when none is left among its best.
    """
    n, half = len(queries), (data * data).sum(1) / 2
    seen = np.zeros((n, len(layer) + 1), bool)
    seen[:, -1] = True  # where padding points
    ids = np.full((n, width), -1)
    far = np.full((n, width), np.inf, np.float32)
    done = np.ones((n, width), bool)
    lines = np.arange(n)
    ids[:, 0], done[:, 0] = starts, False
    far[:, 0] = half[starts] - np.einsum("ij,ij->i", queries, data[starts])
    seen[lines, starts] = True
    active = lines
    while len(active):
        best = np.where(done[active], np.inf, far[active]).argmin(1)
        done[active, best] = True
        around = layer[ids[active, best]]
        new = ~seen[active[:, None], around]
        seen[active[:, None], around] = True
        row, column = np.nonzero(new)
        found = around[row, column]
        reach = np.full(around.shape, np.inf, np.float32)
        reach[row, column] = half[found] - np.einsum("ij,ij->i", queries[active[row]], data[found])
        both = np.concatenate([far[active], reach], 1)
        keep = np.argpartition(both, width - 1, 1)[:, :width]
        far[active] = np.take_along_axis(both, keep, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], around], 1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], 1), keep, 1)
        active = active[~done[active].all(1)]
    order = far.argsort(1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)


def spread(data: np.ndarray, nodes: np.ndarray, ids: np.ndarray, far: np.ndarray, links: int) -> np.ndarray:
    """Choose up to ``links`` neighbours of each node from candidates sorted by distance.

    A candidate nearer to a chosen one than to the node is passed over, so
    links lead into all directions; free places then go to the nearest.
    """
    x = data[ids]
    norm = (x * x).sum(2)
    apart = norm[:, :, None] + norm[:, None, :] - 2 * (x @ x.transpose(0, 2, 1))
    own = 2 * far + (data[nodes] ** 2).sum(1)[:, None]
    usable = np.isfinite(far)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        blocked = (chosen[:, :k] & (apart[:, k, :k] < own[:, k, None])).any(1)
        chosen[:, k] = usable[:, k] & ~blocked & (chosen[:, :k].sum(1) < links)
    rank = np.where(chosen, 0, 1) + np.where(usable, 0, 2)
    order = rank.argsort(1, kind="stable")[:, :links]
    return np.where(np.take_along_axis(usable, order, 1), np.take_along_axis(ids, order, 1), -1)


def link_back(data: np.ndarray, layer: np.ndarray, nodes: np.ndarray) -> None:
    """Link the neighbours of new ``nodes`` back to them; a full node keeps its best spread links."""
    links = layer.shape[1]
    to, source = layer[nodes].ravel(), np.repeat(nodes, links)
    source, to = source[to >= 0], to[to >= 0]
    order = to.argsort(kind="stable")
    to, source = to[order], source[order]
    target, first, count = np.unique(to, return_index=True, return_counts=True)
    most = int(count.max(initial=0))
    for k in range(0, len(target), BATCH):
        t, f, c = target[k : k + BATCH], first[k : k + BATCH], count[k : k + BATCH]
        place = np.arange(min(most, int(c.max())))
        added = np.where(place < c[:, None], source[np.minimum(f[:, None] + place, len(source) - 1)], -1)
        added[(added[:, :, None] == layer[t][:, None, :]).any(2)] = -1
        ids = np.concatenate([layer[t], added], 1)
        far = np.where(ids >= 0, (data[ids] ** 2).sum(2) / 2 - np.einsum("ijk,ik->ij", data[ids], data[t]), np.inf)
        order = far.argsort(1, kind="stable")[:, : 3 * links]
        layer[t] = spread(data, t, np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1), links)


def build_layer(data: np.ndarray, upper: list[np.ndarray], links: int, width: int) -> np.ndarray:
    """Neighbours within the rows of ``data``, reached through the layers above (top first)."""
    layer = np.full((len(data), links), -1, np.int32)
    half = (data * data).sum(1) / 2
    start = 0
    while start < len(data):
        nodes = np.arange(start, min(start + max(links, min(BATCH, start)), len(data)))
        x = data[nodes]
        mates = half[nodes] - x @ x.T
        np.fill_diagonal(mates, np.inf)
        ids, far = np.broadcast_to(nodes, mates.shape), mates
        if start:
            found, reach = nearest(data, layer[:start], x, descend(data, upper, x, start), width)
            ids, far = np.concatenate([found, ids], 1), np.concatenate([reach, far], 1)
        order = far.argsort(1, kind="stable")[:, :width]
        chosen = spread(data, nodes, np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1), links // 2)
        layer[nodes, : chosen.shape[1]] = chosen
        link_back(data, layer, nodes)
        start += len(nodes)
    return layer


def descend(data: np.ndarray, upper: list[np.ndarray], queries: np.ndarray, limit: int) -> np.ndarray:
    """Nearest node of the upper layers to each query, among the first ``limit``."""
    at = np.zeros(len(queries), np.int64)
    for layer in upper:
        if len(layer) <= limit:
            at = nearest(data, layer, queries, at, 1)[0][:, 0]
    return at


def build_graph(data: np.ndarray, links: int = 16, width: int = 64) -> list[np.ndarray]:
    """Neighbour arrays of all layers, top first; the lowest has twice as many links."""
    layers: list[np.ndarray] = []
    for size in reversed(layer_sizes(len(data), links)):
        layers.append(build_layer(data[:size], layers, links, width))
    return layers


def search_graph(data: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Rows of the ``width`` nearest nodes found for each query, nearest first; -1 where fewer were found."""
    starts = descend(data, layers[:-1], queries, len(data))
    return nearest(data, layers[-1], queries, starts, width)[0]
