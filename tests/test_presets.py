"""Default searches against the full ones."""

from dugout.models import presets


def test_final_plate_appearance_grid_lies_within_the_full_one():
    compact, full = presets.pa_final_compact_grid(), presets.pa_final_full_grid()
    for name in ("eta", "gamma", "depth", "min_child"):
        tried, known = ({getattr(p, name) for p in grid} for grid in (compact, full))
        assert tried <= known and len(tried) >= min(2, len(known))
