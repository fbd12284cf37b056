"""Texts as arrays of code points."""

from collections.abc import Callable

import numpy as np


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def character_table(holds: Callable[[str], bool]) -> np.ndarray:
    """For each code point, whether a condition holds for its character."""
    return np.fromiter((holds(chr(c)) for c in range(0x110000)), bool, 0x110000)
