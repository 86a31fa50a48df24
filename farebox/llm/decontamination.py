"""Training documents that contain benchmark items, found by spaced seeds.

A spaced seed is a fixed mask over neighbouring words that looks at some positions and
ignores the others.  The words it looks at are hashed, in the benchmark items and in the
documents.  A substituted word spoils plain word runs, but not the seeds that ignore its
position.  Where hashes meet, item and document are laid side by side and compared
word by word.  Words inserted or left out shift the rest of a copy, so the stretches that
match at different shifts are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import same_document, sized, text_digest, written

#: Masks over neighbouring words: 1 looks at a word, 0 ignores it.
SEEDS = ("11011011", "11101011")
#: Share of an item's words that a document must hold, or so many of them in matching stretches, whatever the item's length.
OVERLAP, QUOTED = 0.6, 20
#: A stretch matches where DENSE words are equal within the span of a seed, which every hit has.
DENSE = 5


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def seed_hashes(words: str) -> Column:
    """An array of (hash, at) for every place of every seed in a column of words."""
    span = len(SEEDS[0])

    def placed(number: int, seed: str) -> Column:
        looked_at = [i for i, mark in enumerate(seed) if mark == "1"]
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - span),
            lambda at: F.struct(F.xxhash64(F.lit(number), *[F.get(words, at + i) for i in looked_at]).alias("hash"), at.alias("at")),
        )

    return F.when(F.size(words) >= span, F.concat(*[placed(i, seed) for i, seed in enumerate(SEEDS)]))


def in_stretches(places: Column) -> Column:
    """Of the sorted places of equal words those in a matching stretch; single words that happen to be equal are left out."""

    def close(place: Column, i: Column) -> Column:
        ends = [F.get(places, i + DENSE - 1 - k) - F.get(places, i - k) < len(SEEDS[0]) for k in range(DENSE)]
        return F.coalesce(*[F.when(x, True) for x in ends], F.lit(False))

    return F.filter(places, close)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, digest, item_id, n_words, n_equal): the items of ``benchmark`` (item_id, text) found in
    ``documents`` (doc_id, text), with the item's words and how many of them match in order.

    Items with the same words count as one, under their smallest item_id.  Items shorter than a
    seed are no evidence and never found; NULL and empty texts hold nothing.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item_words")).groupBy("item_words")
    items = written(items.agg(F.min("item_id").alias("item_id")), "benchmark-items")
    item_seeds = items.select("item_id", F.explode(seed_hashes("item_words")).alias("seed"))
    item_seeds = sized(written(item_seeds.select("item_id", "seed.hash", F.col("seed.at").alias("item_at")), "item-seeds"))

    rows = documents.select("doc_id", text_digest(F.col("text")).alias("digest"), words_of(F.col("text")).alias("words"))
    seeds = rows.select("doc_id", "digest", F.explode(seed_hashes("words")).alias("seed")).select("doc_id", "digest", "seed.*")
    hits = seeds.join(item_seeds, "hash").select("doc_id", "digest", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = written(hits.distinct(), "seed-hits")

    hit = sized(hits.select("doc_id", "digest").distinct())
    texts = rows.join(hit, same_document(rows, hit), "left_semi").distinct()
    pairs = hits.join(texts, same_document(hits, texts)).drop(texts["doc_id"], texts["digest"]).join(items, "item_id")
    beside = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("item_words") + F.least(F.col("shift"), F.lit(0)))
    within = F.slice("item_words", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item_words"))
    equal = F.zip_with(beside, within, lambda a, b: a == b)
    first = F.greatest(-F.col("shift"), F.lit(0))
    places = F.filter(F.transform(equal, lambda x, i: F.when(x, i + first)), lambda x: x.isNotNull())
    # The places are bound to a name, lest they be computed anew for each of them.
    found = F.transform(F.array(places), lambda x: F.struct(F.size(x).alias("n"), in_stretches(x).alias("places")))
    found = pairs.select("doc_id", "digest", "item_id", F.size("item_words").alias("n_words"), F.explode(found).alias("found"))
    found = found.groupBy("doc_id", "digest", "item_id", "n_words").agg(
        F.max("found.n").alias("n"), F.size(F.array_distinct(F.flatten(F.collect_set("found.places")))).alias("together")
    )
    # In long texts many words are equal by chance; outside of stretches they count only if they are most of the item.
    n_equal = F.when(F.col("n") >= OVERLAP * F.col("n_words"), F.greatest("n", "together")).otherwise(F.col("together"))
    found = found.select("doc_id", "digest", "item_id", "n_words", n_equal.alias("n_equal"))
    return found.where(F.col("n_equal") >= F.least(OVERLAP * F.col("n_words"), F.lit(QUOTED)))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; all columns are kept."""
    found = sized(written(contaminated(documents, benchmark).select("doc_id", "digest").distinct(), "contaminated"))
    rows = documents.select(F.struct("*").alias("document"), "doc_id", text_digest(F.col("text")).alias("digest"))
    return rows.join(found, same_document(rows, found), "left_anti").select("document.*")
