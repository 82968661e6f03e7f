"""Bitsets of small integers (slots) stored in 64-bit columns.

Unlike arrays, primitive columns let Spark union the sets with `bit_or` in a code-generated hash
aggregate, which makes it cheap to run many searches in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

WORD_BITS = 64


@dataclass(frozen=True)
class Bitset:
    """Column layout of a bitset that holds slots 0 to `slots - 1`."""

    slots: int

    @property
    def words(self) -> list[str]:
        """Names of the 64-bit columns that store the bitset."""
        return [f"bits_{offset}" for offset in range(0, self.slots, WORD_BITS)]

    def gather(self, slot_col: str) -> list[Column]:
        """Return one aggregate expression per word, which together encode a group's `slot_col` values as a bitset."""
        mask = f"shiftleft(1L, int({slot_col} % {WORD_BITS}))"
        return [
            expr(
                f"bit_or(if({slot_col} div {WORD_BITS} = {index}, {mask}, 0L)) AS {word}"
            )
            for index, word in enumerate(self.words)
        ]

    def has(self, slot: int) -> Column:
        return expr(f"getbit({self.words[slot // WORD_BITS]}, {slot % WORD_BITS}) = 1")

    def size(self) -> Column:
        return expr(" + ".join(f"bit_count({word})" for word in self.words))
