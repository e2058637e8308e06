"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkwise.llm.storage import saved


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and label; rows where either is null are not drawn.
    Only the drawn ids meet the texts, so the corpus is scanned but not shuffled.
    """
    drawn = saved(
        labels.select("doc_id", "label")
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
        .dropDuplicates(["doc_id"]),
        "drawn",
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")
