"""Finding benchmark items in training documents, with DataFrame operations only.

Words that a document shares with an item line up an item-sized window.  The
SimHash fingerprints of windows and items meet in a multi-index over eight
blocks of bits: two fingerprints within the radius differ in at most two bits
of some block, and the index holds each item's blocks with up to two bits
changed.  Pairs within the radius are then compared exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.session import cut_lineage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Largest distance of 64-bit fingerprints that is looked up; pairs at the similarity above lie near 10 bits apart.
RADIUS = 20
BLOCKS = 8
#: Item shingles up to which every task gets them all (some 50 MB); beyond, the shingles of both sides are shuffled.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle(words_: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words_, at + k) for k in range(SHINGLE_WORDS)])


def _shingles(words_: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words_) - SHINGLE_WORDS), lambda i: _shingle(words_, i))


def _simhash(hashes: Column) -> Column:
    """Bit by bit what over half of the hashes have."""

    def add(print_, bit):
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit))
        return F.when(2 * ones > F.size(hashes), print_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(print_)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def _block_keys(print_: Column, changed_bits: int) -> Column:
    """``(block, bits)`` of each block of a fingerprint, with up to so many bits changed."""
    size = 64 // BLOCKS
    flips = F.array(*[F.lit(sum(1 << b for b in c)) for n in range(changed_bits + 1) for c in combinations(range(size), n)])

    def keys(k: int) -> Column:
        bits = F.shiftrightunsigned(print_, k * size).bitwiseAND(F.lit((1 << size) - 1)).cast("int")
        return F.transform(flips, lambda f: F.struct(F.lit(k).alias("block"), bits.bitwiseXOR(f).alias("bits")))

    return F.flatten(F.array(*map(keys, range(BLOCKS))))


def _counted(ordered: Column) -> Column:
    """Sorted shingles numbered by occurrence, so that sets of them compare as weighted by their counts.

    In fingerprints, too, repeated shingles then vote independently.
    """
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h).cast("int")))


def _item_windows(texts: DataFrame, anchors: DataFrame, broadcast: bool) -> DataFrame:
    """``(doc_id, start_word, n_words, w)``: windows of an item's length, placed where a text shares a shingle with it."""
    start = F.greatest(F.lit(0), F.least(F.col("i") - F.col("at"), F.col("size") - F.col("n_words"))).alias("start_word")
    positions = F.explode(F.sequence(F.lit(0), F.size("w") - SHINGLE_WORDS)).alias("i")
    window = F.slice("w", F.col("start_word") + 1, F.col("n_words")).alias("w")
    if broadcast:
        places = texts.select("doc_id", "w", F.size("w").alias("size"), positions)
        hits = places.withColumn("shingle", _shingle(F.col("w"), F.col("i"))).join(F.broadcast(anchors), "shingle")
        return hits.select("doc_id", "w", start, "n_words").select("doc_id", "start_word", "n_words", window)
    # Only numbers are shuffled for each word; the texts that hold a hit follow once.
    texts = texts.withColumn("text_hash", F.xxhash64("w"))
    places = texts.select("text_hash", F.size("w").alias("size"), positions, "w")
    hits = places.select("text_hash", "size", "i", _shingle(F.col("w"), F.col("i")).alias("shingle")).join(anchors, "shingle")
    starts = hits.select("text_hash", start, "n_words").distinct()
    return texts.join(starts, "text_hash").select("doc_id", "start_word", "n_words", window)


def find_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY,
               broadcast_shingles: int = BROADCAST_SHINGLES) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word, n_words)``: where documents hold benchmark items.

    The similarity is that of the five-word shingles of an item and of a
    window of as many words, as a Jaccard index weighted by the shingles'
    counts; the best window of each document and item is returned.  Case and
    punctuation don't matter.  Null texts and items of fewer than five words
    match nothing; repeated rows change nothing, and different texts of one
    ``doc_id``, or without one, count together; other columns are ignored.
    """
    known = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") >= SHINGLE_WORDS).distinct()
    known = known.select("item_id", F.size("w").alias("n_words"), _shingles(F.col("w")).alias("shingles"))
    known = known.select("*", F.array_sort("shingles").alias("ordered")).select("item_id", "n_words", "shingles", _counted(F.col("ordered")).alias("hashes"))
    known = cut_lineage(known.select("*", _simhash(F.col("hashes")).alias("item_print")))
    anchors = known.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct()
    # A struct, unlike a null id, equals itself in joins.
    texts = docs.select(F.struct("doc_id").alias("doc_id"), words(F.col("text")).alias("w")).where(F.size("w") >= SHINGLE_WORDS)
    windows = _item_windows(texts, anchors, anchors.count() <= broadcast_shingles)
    windows = windows.groupBy("doc_id", "start_word", "n_words", F.xxhash64("w").alias("words_hash")).agg(F.first("w").alias("w"))
    windows = windows.select("doc_id", "start_word", "n_words", "words_hash", F.array_sort(_shingles(F.col("w"))).alias("ordered"))
    windows = windows.select("doc_id", "start_word", "n_words", "words_hash", _counted(F.col("ordered")).alias("own"))
    windows = cut_lineage(windows.select("*", _simhash(F.col("own")).alias("print")))

    index = known.select("item_id", "n_words", "item_print", F.inline(_block_keys(F.col("item_print"), RADIUS // BLOCKS)))
    asked = windows.select("doc_id", "start_word", "n_words", "words_hash", "print", F.inline(_block_keys(F.col("print"), 0)))
    near = asked.join(index, ["block", "bits", "n_words"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    pairs = near.select("doc_id", "start_word", "n_words", "words_hash", "item_id").distinct()
    both = pairs.join(windows, ["doc_id", "start_word", "n_words", "words_hash"]).join(known.select("item_id", "n_words", "hashes"), ["item_id", "n_words"])
    common = F.size(F.array_intersect("own", "hashes"))
    scored = both.select("doc_id", "item_id", "start_word", "n_words", (common / (F.size("own") + F.size("hashes") - common)).alias("similarity"))
    best = F.max_by(F.struct("similarity", "start_word", "n_words"), F.struct("similarity", -F.col("start_word"), "n_words"))
    return scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id.doc_id", "item_id", "b.*")
