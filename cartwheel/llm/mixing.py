"""Mix sources to target weights by Efraimidis-Spirakis sampling within each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.storage import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Key ranges a source is cut into; only the range that holds the budget's end is ever sorted.
MIN_RANGES = 64
DOCS_PER_RANGE = 50_000


def count_words(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, WORD_GAP), lambda w: w != "")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A quality weight in (0, 1]: falls with the share of symbols in the text; 1 for null and empty texts."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))
    return F.coalesce(1 / (1 + 20.0 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Token targets by source: columns source, source_size, target.

    ``sizes`` has one row a source with its ``source_size``.  Sources in code point order, null last, get the
    ``weights`` in turn and share ``share`` of all words.  No target exceeds ``max_epochs`` times its source's size;
    what is cut off goes to the others by weight until none is above.  That end state is a water level: sources
    ordered by size / weight fill up first, and the level follows from running sums, with no iteration.
    The windows run over one row a source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    wheel = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_w", F.element_at(wheel, F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1))
    cap = max_epochs * F.col("source_size")
    filling = Window.orderBy(cap / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    # Once a source can hold the level, so can all after it, and the level stays where it was there.
    open_level = ranked.withColumns({"_level": level, "_cap": cap, "_place": F.row_number().over(filling)})
    fits = F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.struct("_place", "_level"))
    return (open_level.withColumn("_final", F.min(fits).over(everything)["_level"])
            .select("source", "source_size",
                    F.when(F.col("_final").isNull(), F.col("_cap"))
                    .otherwise(F.least(F.col("_cap"), F.col("_final") * F.col("_w"))).alias("target")))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document: doc_id, size, source_size, target, copies and taken words.

    Every source first goes through whole epochs.  What is left of its target is a weighted sample without
    replacement: each document draws the key -ln(u) / quality, and documents enter by rising key until the budget is
    full, the last one only if that brings the sum nearer to the target.  The draw ``u`` is a hash of the id, the
    text and ``seed``, so reruns agree.  Repeated rows draw the same key and are ordered among themselves by a second
    hash only; they are interchangeable.  A null source is a source of its own; a null text has size 0, and
    documents of size 0 are never repeated.  An empty table gives an empty result.
    """
    draw = (F.pmod(F.xxhash64(F.col(doc_id), F.length(text), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    slim = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
        (-F.log(draw) / text_quality(F.col(text))).alias("_key")))
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    plan = source_targets(sizes, weights, share, max_epochs).join(
        sizes.select(F.col("source").alias("_s"), "_docs"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = materialize(plan.withColumn("_epochs", epochs)
                       .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
                       .withColumn("_ranges", F.greatest(F.lit(MIN_RANGES), F.ceil(F.col("_docs") / DOCS_PER_RANGE)))
                       .withColumnRenamed("source", "_s"))
    # exp(-key) falls from 1 to 0 as keys rise, so its ranges are key ranges of similar size.
    placed = (slim.join(plan, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
              .withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * F.col("_ranges"))))
    totals = placed.groupBy("source", "_range").agg(F.sum("size").alias("_in"), F.first("_rest").alias("_rest"))
    running = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (totals.withColumn("_before", F.coalesce(F.sum("_in").over(running), F.lit(0)))
            .filter((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_in") >= F.col("_rest")))
            .select(F.col("source").alias("_s"), F.col("_range").alias("_end"), "_before"))
    marked = placed.join(materialize(ends), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    taken = ["doc_id", "size", "source_size", "target", "copies"]
    is_end = F.coalesce(F.col("_range") == F.col("_end"), F.lit(False))
    whole = marked.filter(~is_end).withColumn(
        "copies", F.col("_epochs") + F.when(F.col("_range") < F.col("_end"), 1).otherwise(0))
    in_order = (Window.partitionBy("source").orderBy("_key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    last = marked.filter(is_end).withColumn(
        "_sum", F.col("_before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    last = last.withColumn("copies", F.col("_epochs") + F.when(
        F.col("_sum") + F.col("size") / 2 <= F.col("_rest"), 1).otherwise(0))
    return (whole.select(*taken).unionByName(last.select(*taken))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(1).cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def repeat_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                     **options) -> DataFrame:
    """The documents, each as often as ``mix_sources`` takes it; columns unchanged.

    The decision is joined back by id and size.  Rows that share both get the same number of copies, the rounded mean of
    theirs.
    """
    copies = (mix_sources(docs, doc_id, source, text, **options).groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_n"))
              .agg(F.round(F.avg("copies")).cast("int").alias("_copies")))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), count_words(F.col(text)).alias("n"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("_id")) & (F.col("n") == F.col("_n")))
            .select(F.explode(F.array_repeat("row", F.col("_copies"))).alias("row")).select("row.*"))
