"""Search spaces for the three forecasts.

The full spaces are kept as presets. MLlib has no L1/L2 leaf penalties or
positive-class scaling, so those dimensions are left out, and MLlib's minimum
information gain is per-row variance reduction, so split-loss values do not carry
over unchanged. The compact spaces vary the same dimensions over a few points;
a single local machine evaluates them in minutes instead of days.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from dugout.models.batters_faced import SEARCH_SEED
from dugout.models.gbt import GBTParams
from dugout.models.plate_appearances import STAGE3_SEED
from dugout.models.tuning import SearchSpace


def product_grid(seed: int = 0, **values) -> list[GBTParams]:
    """Cartesian grid over the given GBTParams fields, in the order given (first varies slowest)."""
    names = list(values)
    return [
        GBTParams(seed=seed, **dict(zip(names, combo)))
        for combo in itertools.product(*[values[n] for n in names])
    ]


# Availability grid: rounds {100, 200}; eta {.01, .1, .3}; depth {3, 5, 7};
# minimum child size {1, 5, 10}; row and column shares {.5, .7, 1}; gamma {0, 1} (972 points).
def availability_full_grid(seed: int = 0) -> list[GBTParams]:
    return product_grid(
        seed,
        rounds=(100, 200),
        eta=(0.01, 0.1, 0.3),
        depth=(3, 5, 7),
        min_child=(1, 5, 10),
        subsample=(0.5, 0.7, 1.0),
        colsample=(0.5, 0.7, 1.0),
        gamma=(0.0, 1.0),
    )


def varied(seed: int, names: Sequence[str], points: Sequence[tuple], **shared) -> list[GBTParams]:
    """Grid points given one by one as values of ``names``, each with every combination of the ``shared`` values."""
    return [p for values in points for p in product_grid(seed, **{n: (v,) for n, v in zip(names, values, strict=True)}, **shared)]


def availability_compact_grid(seed: int = 0) -> list[GBTParams]:
    """8 points: two values of each of the five dimensions tuned, half of all combinations of the first four."""
    points = [(0.1, 3, 1, 0.7), (0.1, 5, 5, 1.0), (0.3, 3, 5, 1.0), (0.3, 5, 1, 0.7)]
    return varied(seed, ("eta", "depth", "min_child", "subsample"), points, rounds=(10, 20))


# First plate-appearance grid: eta {.1, .15, .2, .25, .3}; rounds 50 to 200 by 25; depth 6 (35 points).
def pa_first_full_grid(seed: int = 0) -> list[GBTParams]:
    return product_grid(seed, eta=(0.1, 0.15, 0.2, 0.25, 0.3), rounds=tuple(range(50, 201, 25)), depth=(6,))


def pa_first_compact_grid(seed: int = 0) -> list[GBTParams]:
    """6 points over the same learning rates, with fewer rounds."""
    return product_grid(seed, eta=(0.1, 0.2, 0.3), rounds=(15, 30), depth=(6,))


# Final plate-appearance grid: eta .15; rounds 65; gamma {.15, .75, .9, 1.15, 1.5, 2.5};
# depth 3 to 8; minimum child size {1, 2, 3, 5, 10} (180 points without the L2 dimension).
def pa_final_full_grid(seed: int = 0) -> list[GBTParams]:
    return product_grid(
        seed,
        eta=(0.15,),
        rounds=(65,),
        gamma=(0.15, 0.75, 0.9, 1.15, 1.5, 2.5),
        depth=(3, 4, 5, 6, 7, 8),
        min_child=(1, 2, 3, 5, 10),
    )


def pa_final_compact_grid(seed: int = 0) -> list[GBTParams]:
    """4 points that vary split gain, depth and minimum child size."""
    points = [(0.15, 3, 1), (0.15, 6, 5), (0.75, 3, 5), (0.75, 6, 1)]
    return varied(seed, ("gamma", "depth", "min_child"), points, eta=(0.15,), rounds=(30,))


# Batters-faced random search ranges: depth 4-8, rounds 500-3000, minimum child size 10-30,
# eta .005-.3, row and column shares .6-.9 (300 draws).
BF_FULL_SPACE = SearchSpace()
BF_FULL_DRAWS = 300

# 5 draws over the same ranges but for fewer rounds.
BF_COMPACT_SPACE = SearchSpace(rounds=(25, 60), eta=(0.05, 0.3))
BF_COMPACT_DRAWS = 5


def full_searches() -> dict[str, list[GBTParams]]:
    """The full search space of each forecast model, for a journalled search that may take many sittings."""
    return {
        "games_missed": availability_full_grid(),
        "plate_appearances": pa_final_full_grid(STAGE3_SEED),
        "batters_faced": BF_FULL_SPACE.draw(BF_FULL_DRAWS, SEARCH_SEED),
    }


def compact_searches() -> dict[str, list[GBTParams]]:
    """A few points per model: two learning rates, with two depths each."""
    return {
        "games_missed": product_grid(eta=(0.1, 0.3), depth=(3, 5), rounds=(10,)),
        "plate_appearances": product_grid(STAGE3_SEED, eta=(0.15, 0.3), depth=(3, 6), rounds=(65,)),
        "batters_faced": product_grid(SEARCH_SEED, eta=(0.1, 0.3), depth=(4, 6), min_child=(10,), rounds=(25,)),
    }
