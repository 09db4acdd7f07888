"""Column functions on file names, tags and HTML snippets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped in HTML snippets and their entities, in the order they are
# replaced ('&' first, so that entities are not escaped twice).
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]

# How a missing value is printed inside a snippet.
MISSING_TEXT = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(path: Column | str) -> Column:
    """Text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", -1)


def tag_from_filename(name: Column | str) -> Column:
    """File name up to, not including, the first '.' or space.

    'a 2.jpg' gives 'a', 'a_2.jpg' gives 'a_2', ' b.jpg' gives ''. NULL stays NULL.
    """
    return F.regexp_extract(_col(name), r"^([^. ]*)", 1).alias("tag_name")


def escape_html(text: Column | str) -> Column:
    """Escape & < > \" ' as HTML entities."""
    out = _col(text)
    for char, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def snippet_text(text: Column | str, escape: bool = True) -> Column:
    """A value as it is printed inside a snippet: escaped, NULL as NA."""
    value = escape_html(text) if escape else _col(text)
    return F.coalesce(value, F.lit(MISSING_TEXT))


def popup_html(tag: Column | str, url: Column | str, escape: bool = True) -> Column:
    """Marker popup: tag and image, with the spacing of the map's popup."""
    return F.concat(
        F.lit("<b>Tag:</b> "),
        snippet_text(tag, escape),
        F.lit(" <br> <img src=' "),
        snippet_text(url, escape),
        F.lit(" ' width='200'>"),
    )


def card_html(
    tag: Column | str,
    lon_text: Column | str,
    lat_text: Column | str,
    url: Column | str,
    escape: bool = True,
) -> Column:
    """Card of the list beside the map: image, tag, longitude and latitude."""
    return F.concat(
        F.lit('<div class="card"><img src="'),
        snippet_text(url, escape),
        F.lit('"><h3>'),
        snippet_text(tag, escape),
        F.lit("</h3><p>Lon: "),
        _col(lon_text),
        F.lit(" | Lat: "),
        _col(lat_text),
        F.lit("</p></div>"),
    )
