"""K-way merge of sorted runs using a loser tree (tournament tree)."""

from collections.abc import Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge(runs: Sequence[Iterator[Item]]) -> Iterator[Item]:
    """Yield the items of all runs in sorted order, using one comparison per tree level per item.

    A run is only advanced after its current item has been yielded. Items must not be None.
    """
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = winner + num_runs
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
