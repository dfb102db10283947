"""Bounded samples of labelled documents, for training on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, most_per_class: int,
                    seed: int) -> list[tuple[str, int]]:
    """At most ``most_per_class`` texts of each label 0 and 1, as (text, label).

    ``allowed`` says which label rows may be learned from.  They are drawn by a hash of the id, so reruns agree.  Only
    the chosen ids, whose number is bounded, are broadcast to the scan of the documents.
    """
    usable = labels.filter(allowed & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("label")).distinct()
    order = F.xxhash64("doc_id", F.lit(seed))
    chosen = [usable.filter(F.col("label") == c).orderBy(order, "doc_id").limit(most_per_class) for c in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = texts.filter(F.col("text").isNotNull()).select("doc_id", "text", "label").toArrow().to_pylist()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["label"], r["text"]))]
