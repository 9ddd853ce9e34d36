"""Judgements of texts as columns, so that filters keep every other column as it is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Judge = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def judged(judge: Judge, result: str, kind: str) -> Column:
    """Column ``result`` of what ``judge`` returns for each row's ``text``; ``kind`` is its type."""

    @F.pandas_udf(kind)
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            rows = [out[result] for out in judge(iter([pd.DataFrame({"doc_id": 0, "text": part})]))]
            yield pd.concat(rows, ignore_index=True) if rows else pd.Series([], dtype=object)

    return column(F.col("text").cast("string"))
