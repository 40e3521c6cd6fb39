"""Which hashes several blocks of a table hold, without sending where they stand."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; larger hashes never have smaller buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def starts_of(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])[:len(values)]


def listed(block: int, hashes: np.ndarray, buckets: int) -> pd.DataFrame:
    """A row for each bucket with the lower halves of a block's distinct hashes."""
    hashes = np.unique(hashes)
    bucket = bucket_of(hashes, buckets)
    first = starts_of(bucket)
    packed = [h.tobytes() for h in np.split(hashes.astype("<u4"), first[1:])][:len(first)]
    return pd.DataFrame({"bucket": bucket[first], "block": block, "hashes": packed})


def several(lists: list[np.ndarray]) -> list[np.ndarray]:
    """For each value of each list, whether it occurs more than once in all lists."""
    _, same, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    return np.split(count[same] > 1, np.cumsum([len(x) for x in lists])[:-1])


def _in_several_blocks(bucket: pd.DataFrame) -> pd.DataFrame:
    lists = [np.frombuffer(h, "<u4") for h in bucket["hashes"]]
    packed = [h[use].tobytes() for h, use in zip(lists, several(lists), strict=True)]
    return pd.DataFrame({"block": bucket["block"], "hashes": packed})


def held_elsewhere(lists: DataFrame) -> DataFrame:
    """For each block the hashes that another block has too, from rows as ``listed`` makes them.

    A block sends each hash once, so a hash that a third of all texts hold costs its
    task one value a block.
    """
    return lists.groupBy("bucket").applyInPandas(_in_several_blocks, "block long, hashes binary")


def among(hashes: np.ndarray, elsewhere: pd.DataFrame) -> np.ndarray:
    """Whether each hash of a block occurs twice there or is one that another block has too."""
    low = hashes.astype("<u4")
    own, count = np.unique(low, return_counts=True)
    return np.isin(low, np.concatenate([own[count > 1], *(np.frombuffer(h, "<u4") for h in elsewhere["hashes"])]))
