"""Encode itemsets as integer codes and bitmasks, using a small vocabulary embedded as an array literal."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    bit_or,
    bitwise_not,
    call_function,
    get,
    getbit,
    lit,
    shiftright,
    sort_array,
    transform,
)
from pyspark.sql.types import DataType

NO_ITEM = 0

_WORD_BITS = 64


def _word_index(code: Column) -> Column:
    return shiftright(code, _WORD_BITS.bit_length() - 1)


class Vocabulary:
    """Map items to 1-based integer codes in the given order. ``set_type`` is the Spark type of an itemset.

    A *mask* is an itemset encoded as a bitmask in an array of 64-bit words, so a subset check takes only a few
    machine instructions.
    """

    def __init__(self, items: Sequence, set_type: DataType | str = "array<string>"):
        self.items = list(items)
        self.literal = lit(self.items).cast(set_type)
        self._words = range(len(self.items) // _WORD_BITS + 1)

    def __len__(self) -> int:
        return len(self.items)

    def restrict(self, items: Column | str) -> Column:
        """Remove out-of-vocabulary items from a set."""
        return F.filter(items, lambda item: item.isin(self.items))

    def code(self, item: Column) -> Column:
        """Return the item's code, or ``NO_ITEM`` if it is not in the vocabulary."""
        return array_position(self.literal, item).cast("int")

    def codes(self, items: Column | str) -> Column:
        """Encode a set as an array of codes, skipping out-of-vocabulary items."""
        return array_remove(transform(items, self.code), NO_ITEM)

    def item(self, code: Column) -> Column:
        """Look up the item for a code; null for ``NO_ITEM``."""
        return get(self.literal, code - 1)

    def mask(self, codes: Column | str) -> Column:
        """Build a bitmask from an array of item codes."""

        def build_word(word_index: int) -> Column:
            def set_bit(acc: Column, code: Column) -> Column:
                is_in_word = (_word_index(code) == word_index).cast("long")
                return acc.bitwiseOR(
                    call_function("shiftleft", is_in_word, code % _WORD_BITS)
                )

            return aggregate(codes, lit(0).cast("long"), set_bit)

        return array(*map(build_word, self._words))

    def has(self, mask: Column, code: Column) -> Column:
        """Check whether the bit for ``code`` is set in ``mask``."""
        return getbit(get(mask, _word_index(code)), code % _WORD_BITS) == 1

    def members(self, mask: Column) -> Column:
        """Decode a bitmask into a sorted array of items."""
        return sort_array(
            F.filter(self.literal, lambda _, index: self.has(mask, index + 1))
        )

    def union_agg(self, mask: Column) -> Column:
        """Aggregate a group's bitmasks into their union with bitwise OR."""
        return array(*(bit_or(mask[i]) for i in self._words))

    def covers(self, mask: Column, other: Column) -> Column:
        """Check whether ``mask`` is a superset of the bitmask ``other``."""
        return reduce(
            and_, (mask[i].bitwiseAND(other[i]) == other[i] for i in self._words)
        )

    def without(self, mask: Column, other: Column) -> Column:
        """Return the set difference ``mask - other`` as a bitmask."""
        return array(*(mask[i].bitwiseAND(bitwise_not(other[i])) for i in self._words))
