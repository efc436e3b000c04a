"""Small helpers that several operators of this subpackage share."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from hoopframe.session import scratch_path

_WORD_BREAK = re.compile(r" (?=\S)(?<=\S )")


def keep_short(known: dict, limit: int, longest: int = 6) -> None:
    """Take all but the short keys out of a dictionary, and these too if there are more than ``limit``."""
    short = {k: v for k, v in known.items() if len(k) <= longest}
    known.clear()
    if len(short) <= limit:
        known.update(short)


class Memo(dict):
    """A dictionary that computes missing values and never holds more than ``limit`` of them.

    Long keys are computed each time, so that one odd text can't fill it. When it is full, short keys stay:
    they are the ones that occur most.
    """

    def __init__(self, compute: Callable, limit: int = 250_000, longest: int = 48):
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                keep_short(self, self.limit // 2)
            self[key] = value
        return value


def spaced_words(text: str) -> list[str]:
    """Split at each single space that stands between two other characters that aren't white space.

    Byte-level vocabularies start a new piece at exactly such a space, so
    the parts after the first, each with its space put back, encode
    independently of their neighbours.
    """
    return _WORD_BREAK.split(text)


def file_bytes(path: str) -> bytes:
    """A vocabulary file's content, read where the job is planned and shipped to the tasks."""
    return Path(path).read_bytes()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not the work before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
