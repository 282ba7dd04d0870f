"""Hierarchical navigable small-world graphs over the unit vectors of one shard.

A graph has layers: the lowest holds all vectors, each further one the first sixteenth of
the one below. A search starts in the top layer and follows links to ever nearer vectors;
what it finds is where the next layer's search starts. Works on many queries at once.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
WIDTH = 2 * NEIGHBOURS
TOP = 256
NONE = -2.0  # below every cosine


def _best(near, cosines, most: int):
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, axis=1), np.take_along_axis(cosines, order, axis=1), order


def search_layer(vectors, links, starts, queries, beam: int):
    """The nearest members that following links from ``starts`` finds, best first.

    ``links`` holds the places of each vector's neighbours; places beyond the vectors
    mean none. Each step opens the four best unopened members of every beam.
    """
    size, rows = len(vectors), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), size + 1), bool)
    seen[rows, starts] = seen[:, -1:] = True
    near, cosines = starts, np.einsum("qsd,qd->qs", vectors[starts], queries)
    opened = np.zeros(near.shape, bool)
    while True:
        near, cosines, order = _best(near, cosines, beam)
        opened = np.take_along_axis(opened, order, axis=1)
        waiting = np.where(opened, NONE, cosines)
        best = np.argsort(-waiting, axis=1, kind="stable")[:, :4]
        open_now = np.take_along_axis(waiting, best, axis=1) > NONE
        if not open_now.any():
            return near, cosines
        opened[rows, best] = True
        found = np.where(open_now[:, :, None], np.minimum(links[near[rows, best]], size), size).reshape(len(queries), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = size
        found[seen[rows, found]] = size
        seen[rows, found] = True
        query, column = np.nonzero(found < size)
        fresh = np.full(found.shape, NONE, cosines.dtype)
        fresh[query, column] = np.einsum("ij,ij->i", vectors[found[query, column]], queries[query])
        near = np.concatenate([near, np.where(found < size, found, 0)], axis=1)
        cosines = np.concatenate([cosines, fresh], axis=1)
        opened = np.concatenate([opened, found == size], axis=1)


def diverse(vectors, near, cosines, most: int):
    """Up to ``most`` candidates of each row, best first, that are nearer to it than to those chosen.

    Without this rule a group of copies would link only to itself and never be found.
    Candidates with cosine NONE are skipped; unused places hold the number of vectors.
    """
    result = np.full((len(near), most), len(vectors), np.int64)
    for at in range(0, len(near), 512):
        part, close = near[at : at + 512], cosines[at : at + 512]
        among = vectors[part]
        among = among @ among.transpose(0, 2, 1)
        chosen, nearest = np.zeros(part.shape, bool), np.full(part.shape, NONE, cosines.dtype)
        for i in range(part.shape[1]):
            take = (close[:, i] > NONE) & (nearest[:, i] < close[:, i]) & (chosen.sum(axis=1) < most)
            chosen[:, i] = take
            nearest = np.where(take[:, None], np.maximum(nearest, among[:, :, i]), nearest)
        row, column = np.nonzero(chosen)
        result[at + row, (np.cumsum(chosen, axis=1) - 1)[row, column]] = part[row, column]
    return result


def _link_back(vectors, links, sources, targets) -> None:
    """Add the links ``targets`` -> ``sources``; full lists keep diverse members."""
    size = len(vectors)
    cosines = np.einsum("ij,ij->i", vectors[sources], vectors[targets])
    order = np.lexsort((-cosines, targets))
    sources, targets = sources[order], targets[order]
    nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
    rank = np.arange(len(targets)) - np.repeat(first, counts)
    fits = rank < WIDTH
    new = np.full((len(nodes), WIDTH), size, np.int64)
    new[np.repeat(np.arange(len(nodes)), counts)[fits], rank[fits]] = sources[fits]
    both = np.sort(np.concatenate([links[nodes], new], axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = size
    both.sort(axis=1)
    full = both[:, WIDTH] < size
    links[nodes[~full]] = both[~full, :WIDTH]
    for at in range(0, int(full.sum()), 512):
        node, some = nodes[full][at : at + 512], both[full][at : at + 512]
        there = np.where(some < size, some, 0)
        close = np.where(some < size, np.einsum("nmd,nd->nm", vectors[there], vectors[node]), NONE)
        there, close, _ = _best(there, close, close.shape[1])
        links[node] = diverse(vectors, there, close, WIDTH)


class Graph:
    """Layers over ``vectors``, which must be in random order; the last layer has them all."""

    def __init__(self, vectors, layers: list | None = None):
        self.vectors = vectors
        self.layers = layers if layers is not None else []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > 16 * TOP:
                sizes.append(sizes[-1] // 16)
            for size in reversed(sizes):
                self.layers.append(self._build(size))

    def _starts(self, queries, size: int):
        """Where to enter a layer: the best members that the layers above lead to."""
        top = self.vectors[: min(TOP, size)]
        near, _, _ = _best(np.broadcast_to(np.arange(len(top)), (len(queries), len(top))), queries @ top.T, 8)
        for links in self.layers:
            if len(links) < size:
                near = search_layer(self.vectors[: len(links)], links, near, queries, 16)[0][:, :8]
        return near

    def _build(self, size: int):
        """Vectors join in batches; the members of a batch also see each other."""
        vectors = self.vectors[:size]
        links, done = np.full((size, WIDTH), size, np.int64), 0
        while done < size:
            new = np.arange(done, min(size, done + min(max(TOP, done), 512)))
            near = np.broadcast_to(new, (len(new), len(new)))
            cosines = vectors[new] @ vectors[new].T
            np.fill_diagonal(cosines, NONE)
            near, cosines, _ = _best(near, cosines, NEIGHBOURS)
            if done:
                starts = self._starts(vectors[new], done)
                there, close = search_layer(vectors[:done], links[:done], starts, vectors[new], WIDTH)
                near, cosines, _ = _best(np.concatenate([near, there], axis=1), np.concatenate([cosines, close], axis=1), WIDTH + NEIGHBOURS)
            links[new, :NEIGHBOURS] = diverse(vectors, near, cosines, NEIGHBOURS)
            row, column = np.nonzero(links[new] < size)
            _link_back(vectors, links, new[row], links[new][row, column])
            done += len(new)
        return links

    def search(self, queries, beam: int):
        """Places and cosines of the nearest vectors found for each query, best first."""
        return search_layer(self.vectors, self.layers[-1], self._starts(queries, len(self.vectors)), queries, beam)
