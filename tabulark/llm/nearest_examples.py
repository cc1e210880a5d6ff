"""Exact nearest examples by cosine, over a block-max inverted index.

Examples are sparse unit vectors, sorted so that alike ones lie together and
cut into blocks. For every term and block the index knows the largest weight,
which bounds the cosine of all examples of the block. A search scores blocks in
the order of their bounds and stops when no unseen block can hold a nearer
example than those found, so the result equals that of scoring every example.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class BlockMaxIndex:
    """``vectors`` are {term: weight} of unit length; ``copies`` says how many
    labelled texts share a vector, and counts towards the neighbours."""

    def __init__(self, vectors: list[dict[int, float]], copies: np.ndarray, terms: int):
        self.copies = copies
        self.blocks = -(-len(vectors) // BLOCK)
        self.most = np.zeros((terms, self.blocks))
        postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for at, vector in enumerate(vectors):
            block = at // BLOCK
            for term, weight in vector.items():
                self.most[term, block] = max(self.most[term, block], weight)
                places, weights = postings.setdefault((term, block), ([], []))
                places.append(at % BLOCK), weights.append(weight)
        self.postings = {key: (np.array(p), np.array(w)) for key, (p, w) in postings.items()}

    def nearest(self, query: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, nearest first, until
        their copies number ``k``. Equal cosines go by place."""
        terms, weights = np.array(list(query), np.int64), np.array(list(query.values()))
        bounds = weights @ self.most[terms]
        found, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if self.copies[found].sum() >= k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(min(BLOCK, len(self.copies) - block * BLOCK))
            for term, weight in query.items():
                places, held = self.postings.get((term, block), (None, None))
                if places is not None:
                    scores[places] += weight * held
            found = np.concatenate([found, block * BLOCK + np.arange(len(scores))])
            cosines = np.concatenate([cosines, scores.round(12)])
            order = np.lexsort((found, -cosines))
            enough = int(np.searchsorted(self.copies[found[order]].cumsum(), k)) + 1
            found, cosines = found[order][:enough], cosines[order][:enough]
        return found, cosines
