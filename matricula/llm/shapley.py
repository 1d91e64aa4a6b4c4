"""Exact Shapley values, computed as a constrained least-squares fit in rational arithmetic.

Among all allocations of the grand coalition's value, the Shapley values are the one whose sums
best fit the values of all coalitions, under a kernel that weights each coalition by its size
(Charnes, Golany, Keane and Rousseau, 1988). A coalition is represented as a bitmask of its members.
"""

from fractions import Fraction
from math import comb


def shapley_weights(num_players: int) -> list[list[Fraction]]:
    """Return, for each player, the coefficient of each coalition's value in its Shapley value.

    The normal equations depend on a game only through their right-hand side, and linearly. They
    are therefore solved once, with one right-hand side per coalition, and the solution applies to
    every game in which the empty coalition has value zero.
    """
    coalitions = range(1 << num_players)
    grand_coalition = coalitions[-1]
    kernel = [
        _kernel_weight(num_players, coalition.bit_count()) for coalition in coalitions
    ]
    equations = []
    for player in range(num_players):
        rhs = [
            kernel[coalition] * (coalition >> player & 1) for coalition in coalitions
        ]
        coefficients = [
            sum(rhs[c] for c in coalitions if c >> other & 1)
            for other in range(num_players)
        ]
        # The last unknown is the Lagrange multiplier of the efficiency constraint below.
        equations.append([*coefficients, 1, *rhs])
    equations.append(
        [*[1] * num_players, 0, *(int(c == grand_coalition) for c in coalitions)]
    )
    return _solve_linear_system(
        [list(map(Fraction, equation)) for equation in equations]
    )[:num_players]


def _kernel_weight(num_players: int, coalition_size: int) -> Fraction:
    if coalition_size in (0, num_players):
        return Fraction(0)
    return Fraction(
        num_players - 1,
        comb(num_players, coalition_size)
        * coalition_size
        * (num_players - coalition_size),
    )


def _solve_linear_system(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve by Gauss-Jordan elimination. Each row holds coefficients, then right-hand sides."""
    for column in range(len(rows)):
        pivot = rows.pop(next(i for i in range(column, len(rows)) if rows[i][column]))
        pivot = [value / pivot[column] for value in pivot]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot)
            ]
            for row in rows
        ]
        rows.insert(column, pivot)
    return [row[len(rows) :] for row in rows]
