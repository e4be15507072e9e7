"""Column functions shared by the operators: exact rounding, tiles, statistics."""

from ledgerlens.functions.rounding import half_up, half_up_double, money, ratio_half_up
from ledgerlens.functions.stats import normal_two_sided_p
from ledgerlens.functions.tiles import assign_tiles, global_rank, tile_of_rank

__all__ = [
    "half_up", "half_up_double", "money", "ratio_half_up", "normal_two_sided_p",
    "assign_tiles", "global_rank", "tile_of_rank",
]
