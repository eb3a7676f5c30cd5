"""Vertex colours of a breadth-first search and their text names.

A vertex is WHITE until some frontier reaches it, GRAY while it waits to be
expanded and BLACK once expanded. Colours are ordered WHITE < GRAY < BLACK and
a merge keeps the darkest, whatever order the records arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = "WHITE"
GRAY = "GRAY"
BLACK = "BLACK"

# Colour names used by the saved text layout, in the order WHITE, GRAY, BLACK.
TEXT_WHITE = "BLANCO"
TEXT_GRAY = "GRIS"
TEXT_BLACK = "NEGRO"

# Distances written for "not reached" by the two text writers: the 32-bit
# maximum of the round-by-round job and the 64-bit maximum of the search scripts.
INFINITY_32 = 2147483647
INFINITY_64 = 9223372036854775807


def color_rank(color: Column) -> Column:
    """WHITE -> 0, GRAY -> 1, BLACK -> 2 (NULL for anything else)."""
    return (F.when(color == WHITE, F.lit(0))
            .when(color == GRAY, F.lit(1))
            .when(color == BLACK, F.lit(2)))


def rank_color(rank: Column) -> Column:
    """Inverse of :func:`color_rank`."""
    return (F.when(rank == 2, F.lit(BLACK))
            .when(rank == 1, F.lit(GRAY))
            .otherwise(F.lit(WHITE)))


def color_from_text(text: Column) -> Column:
    """BLANCO/GRIS/NEGRO -> WHITE/GRAY/BLACK; NULL for any other text."""
    return (F.when(text == TEXT_WHITE, F.lit(WHITE))
            .when(text == TEXT_GRAY, F.lit(GRAY))
            .when(text == TEXT_BLACK, F.lit(BLACK)))


def color_to_text(color: Column) -> Column:
    """WHITE/GRAY/BLACK -> BLANCO/GRIS/NEGRO."""
    return (F.when(color == WHITE, F.lit(TEXT_WHITE))
            .when(color == GRAY, F.lit(TEXT_GRAY))
            .when(color == BLACK, F.lit(TEXT_BLACK)))


def color_after(dist: Column, rounds: Column | int) -> Column:
    """Colour of a vertex with least hop count ``dist`` after ``rounds`` rounds."""
    r = rounds if isinstance(rounds, Column) else F.lit(rounds)
    return (F.when(dist.isNull() | (dist > r), F.lit(WHITE))
            .when(dist == r, F.lit(GRAY))
            .otherwise(F.lit(BLACK)))
