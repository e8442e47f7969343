"""The settings of a search for near duplicates."""

from dataclasses import dataclass

from ticklake.llm.kernels.shingles import least_collisions


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are near duplicates, and how they are searched for.

    ``miss_rate`` bounds the chance that a pair of exactly ``similarity`` collides too seldom to
    be looked at. A tile holds about ``tile_rows`` sets, or fewer with ``tile_shingles`` in all.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    tile_rows: int = 256
    tile_shingles: int = 2**18

    @property
    def least_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        return least_collisions(self.coordinates, self.similarity, self.miss_rate)
