"""Banding parameters for MinHash locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from typing import NamedTuple


class Banding(NamedTuple):
    """A signature split into ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def reaching(cls, recall: float, similarity: float, rows: int) -> Banding:
        """Return the banding with the fewest bands of ``rows`` values that achieves ``recall`` at this similarity."""
        return cls(
            (
                1
                if similarity >= 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            ),
            rows,
        )
