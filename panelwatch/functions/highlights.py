"""Column expressions for detecting and highlighting changes between two values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Background colours in the Japanese market convention: red for a rise, blue for a fall.
RISE_COLOR = "#f4cccc"
FALL_COLOR = "#cfe2f3"


def change_direction(value: Column, previous: Column) -> Column:
    """Return ``up`` or ``down`` by exact comparison, or null if the values are equal or either is null."""
    return when(value > previous, "up").when(value < previous, "down")


def change_color(direction: Column) -> Column:
    """Return the background colour for a change direction."""
    return when(direction == "up", RISE_COLOR).when(direction == "down", FALL_COLOR)
