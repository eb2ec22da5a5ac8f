"""Finding benchmark items inside documents by a size-partitioned MinHash containment search, in built-in functions.

A short item has almost no Jaccard similarity with a long document that holds it, so one signature length cannot
serve all sizes (Zhu et al., "LSH Ensemble", VLDB 2016). Here the items are partitioned by size, in powers of two:

1. A partition's upper size and the containment threshold fix the length k of its bottom-k MinHash sketches.
2. The greatest hash in these sketches is the partition's ceiling. A document's sketch is all its hashes up to the
   ceilings of the partitions that it is long enough for, so the sketch grows with the document.
3. A document that lacks no more of an item's sketch than it may lack of the whole item is a candidate. The sketch
   is longer than that allowance, so a candidate shares a hash with the item, and no true match is missed.
4. Candidates are verified on the shingles themselves.

A phrase that many items share, such as an instruction, comes last in the order of hashes. Otherwise every document
with that phrase would be paired with all those items.

An item shorter than a shingle is its own single shingle. Such items have a partition for each ``width`` in words, and
documents are shingled once more for each width that occurs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from changefold.llm.staging import staging, materialize, exclude_ids
from changefold.operators.keyed import broadcast_if_small, union_all

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_ITEMS_PER_PHRASE = 8


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All pairs in which a document has at least ``threshold`` of the distinct shingles of an item.

    ``items`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id`` and ``containment``. Words are
    runs of letters and digits, in lower case. An item shorter than a shingle matches where all its words stand in a
    row. A text that is null or has no words matches nothing, and so does a document without an id. Rows that share an
    id give one pair, with their highest containment.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    with staging(docs.sparkSession, "decontamination") as stage:
        sets = stage(
            _build_shingle_sets(items, shingle_words, Fraction(str(threshold)))
        )
        item_shingles = sets.agg(F.sum("size")).first()[0] or 0
        sketches = stage(_sketch_items(sets, shingle_words))
        sizes = sketches.groupBy("width", "upper_size")
        partitions = sizes.agg(
            F.min("needed").alias("needed"), F.max(array_max("sketch")).alias("top")
        ).collect()
        widths = sorted({partition.width for partition in partitions}) or [
            shingle_words
        ]
        sketched = union_all(
            [_sketch_documents(texts, partitions, width) for width in widths]
        )
        index = sketches.select("item", "least_hits", explode("sketch").alias("hash"))
        hits = sketched.join(broadcast_if_small(index, item_shingles), "hash")
        counted = hits.distinct().groupBy("doc_id", "item", "least_hits").count()
        candidates = stage(
            counted.where("count >= least_hits").select("doc_id", "item")
        )

        candidate_count = candidates.count()
        suspects = texts.join(
            broadcast_if_small(candidates.select("doc_id"), candidate_count),
            "doc_id",
            "left_semi",
        )
        held = concat(*(coalesce(_shingles(width), array()) for width in widths)).alias(
            "held"
        )
        shingled = suspects.select("doc_id", _words()).select("doc_id", held)
        pairs = shingled.join(broadcast_if_small(candidates, candidate_count), "doc_id")
        pairs = pairs.join(broadcast_if_small(sets, item_shingles), "item")
        shared = F.size(array_intersect("held", "shingles"))
        best = F.max(when(shared >= col("needed"), shared / col("size"))).alias(
            "containment"
        )
        return materialize(
            pairs.groupBy("doc_id", "item_id")
            .agg(best)
            .where("containment is not null"),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` whose id ``find_benchmark_items`` does not report."""
    found = find_benchmark_items(
        docs, items, shingle_words, threshold, id_column, text_column
    )
    return exclude_ids(docs, id_column, found)


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")


def _shingle_starts(shingle_words: Column | int) -> Column:
    return when(
        F.size("words") >= shingle_words,
        sequence(lit(0), F.size("words") - shingle_words),
    )


def _shingles(shingle_words: Column | int) -> Column:
    starts = _shingle_starts(shingle_words)
    return transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start + 1, shingle_words))
    )


def _build_shingle_sets(
    items: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Each item's shingles, how many of them a match needs, and its size partition with the sketch length."""

    def needed(size: Column) -> Column:
        return ceil(size.cast("long") * threshold.numerator / threshold.denominator)

    words = items.select("item_id", _words()).where("size(words) > 0").distinct()
    width = least(F.size("words"), lit(shingle_words))
    shingles = array_distinct(_shingles(width)).alias("shingles")
    item = unhex(sha2(concat_ws(" ", "words"), 256)).alias("item")
    size = F.size("shingles")
    upper_size = F.pow(lit(2), ceil(log2(size))).cast("int")
    sketch_size = least(upper_size - needed(upper_size) + 2, size).cast("int")
    sets = words.select("item_id", item, width.alias("width"), shingles)
    return sets.withColumns(
        {
            "size": size,
            "needed": needed(size),
            "upper_size": upper_size,
            "k": sketch_size,
        }
    )


def _sketch_items(sets: DataFrame, shingle_words: int) -> DataFrame:
    """For each distinct ``item``, its ``sketch`` and the ``least_hits`` in it that a match has."""
    shingles = (
        sets.drop("item_id")
        .dropDuplicates(["item"])
        .withColumn("shingle", explode("shingles"))
    )
    hashes = shingles.withColumn(
        "hash", _shingle_hash(split("shingle", " "), 0, shingle_words)
    )
    shared = hashes.groupBy("hash").agg(
        (count("*") >= _MAX_ITEMS_PER_PHRASE).alias("is_phrase")
    )
    in_order = sort_array(collect_list(struct("is_phrase", "hash")))["hash"]
    least_hits = expr("k - (size - needed)").alias("least_hits")
    by_item = hashes.join(shared, "hash").groupBy(
        "item", "width", "needed", "upper_size", "k", least_hits
    )
    return by_item.agg(F.slice(in_order, 1, col("k")).alias("sketch"))


def _shingle_hash(words: Column, start: Column | int, shingle_words: int) -> Column:
    """Words past the end are null and leave the hash as it is, so a short item hashes as a shingle of its width."""
    return xxhash64(*(get(words, start + shift) for shift in range(shingle_words)))


def _sketch_documents(
    texts: DataFrame, partitions: list[Row], shingle_words: int
) -> DataFrame:
    """``doc_id`` and ``hash`` for each document's sketch. Exploding positions keeps this in generated code."""
    own = [
        (partition.needed, partition.top)
        for partition in partitions
        if partition.width == shingle_words
    ]
    shingle_count = F.size("words") - shingle_words + 1
    nothing = lit(None).cast("long")
    ceiling = greatest(
        nothing, nothing, *(when(shingle_count >= needed, top) for needed, top in own)
    )
    sized = texts.select("doc_id", _words()).withColumn(
        "ceiling", coalesce(ceiling, lit(-(2**63)))
    )
    places = sized.withColumn("start", explode(_shingle_starts(shingle_words)))
    hashed = places.withColumn(
        "hash", _shingle_hash(col("words"), col("start"), shingle_words)
    )
    return hashed.where("hash <= ceiling").select("doc_id", "hash")
