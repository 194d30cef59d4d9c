"""Text helpers that the operators of this package share."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words on lower-cased UTF-8 bytes: letters a-z, digits and every non-ASCII character.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD_SQL = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANKS = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII strings take the faster built-in ``lower``."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def wide_hash(value: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes under independent seeds; together they identify a
    string among far more than the 10^12 pieces of a 100 TB corpus."""
    return F.xxhash64(value), F.xxhash64(F.lit(1), value)


class Memo(dict):
    """A dict that computes missing values and forgets all of them once it is full."""

    def __init__(self, compute, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
