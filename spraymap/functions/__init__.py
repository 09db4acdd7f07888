"""Column functions: everything here is a built-in Spark expression."""

from spraymap.functions.geo import (
    EARTH_RADIUS_M,
    MERCATOR_MAX_LATITUDE,
    haversine_m,
    in_tile_range,
    is_coordinate,
    is_located,
    print_coordinate,
    round_coordinate,
    strictly_inside,
    tile_north,
    tile_west,
    tile_x,
    tile_y,
    valid_box,
)
from spraymap.functions.text import (
    basename,
    card_html,
    escape_html,
    popup_html,
    snippet_text,
    tag_from_filename,
)

__all__ = [
    "EARTH_RADIUS_M",
    "MERCATOR_MAX_LATITUDE",
    "basename",
    "card_html",
    "escape_html",
    "haversine_m",
    "in_tile_range",
    "is_coordinate",
    "is_located",
    "popup_html",
    "print_coordinate",
    "round_coordinate",
    "snippet_text",
    "strictly_inside",
    "tag_from_filename",
    "tile_north",
    "tile_west",
    "tile_x",
    "tile_y",
    "valid_box",
]
