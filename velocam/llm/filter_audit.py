"""How quality filters overlap: what each one removes in every order.

A document's failures become a five-bit mask. Whatever the order of the filters,
what happens to a document depends on its mask alone, so the audit of all 120
orders needs only the number of documents per part and mask.

Four filters look at one text. The fifth, exact repeats, looks at the whole
table. A counting Bloom filter clears the texts that are certainly unique: each
text raises two counters chosen by its hash, counters merge by addition, and a
text with a counter at one has no copy. Only texts that pass both counters are
shuffled whole, to find the smallest id of each exact text.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.llm.tables import stored

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
# Counters for each text, and in total at most: a bit each, 64 MB, is what every
# executor holds. With more than 2^25 texts, more unique ones are shuffled too.
COUNTERS_PER_TEXT = 16
MAX_COUNTERS = 1 << 29
# Counters of one row of the merged filter.
BUCKET = 1 << 15


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text: A under 200 words, B fewer
    than half of the words distinct, C over 2 % capitals (A-Z), D a character of
    #$%&*|. A word is a run without space and U+0009 to U+000D."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    checks = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(checks)), F.lit(0))


def _counters(print_: str, n_buckets: int) -> tuple[Column, list[Column]]:
    """A text's bucket of the counting filter and its two counters there."""
    value = F.col(print_)
    spots = [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(BUCKET - 1)).cast("int") for shift in (48, 32)]
    return value.bitwiseAND(F.lit(n_buckets - 1)), spots


def repeat_filter(prints: DataFrame, n_buckets: int) -> DataFrame:
    """The counters above one, as a bitmap for each bucket (`bucket`, `bits`).

    `prints` has one text hash for each document, in the column `print`. Tasks
    add up their own counters first, so a text with very many copies costs no
    more than another."""
    bucket, spots = _counters("print", n_buckets)
    raised = prints.select(bucket.alias("bucket"), F.explode(F.array_distinct(F.array(*spots))).alias("spot"))
    counted = raised.groupBy("bucket", "spot").agg(F.count("*").alias("texts")).where("texts > 1")
    return counted.groupBy("bucket").agg(F.bitmap_construct_agg(F.col("spot").cast("long")).alias("bits"))


def mark_repeats(rows: DataFrame, merged: DataFrame, n_buckets: int) -> DataFrame:
    """Add `possible`: the row's text (hash in `print`) may occur more than once."""
    bucket, spots = _counters("print", n_buckets)

    def high(spot: Column) -> Column:
        octet = F.conv(F.hex(F.substring("bits", F.shiftright(spot, 3) + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(octet, spot.bitwiseAND(F.lit(7))) == 1

    tested = rows.withColumn("bucket", bucket).join(F.broadcast(merged), "bucket", "left")
    return tested.select(*rows.columns, F.coalesce(high(spots[0]) & high(spots[1]), F.lit(False)).alias("possible"))


def failure_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """`doc_id`, `part` and `mask` (the filters it fails) of every document.

    A null text is an empty one, a null part an empty string. Rows that repeat an
    id are a document each, and no repeat of each other; a row without id is
    never a repeat. Other columns are ignored."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    whole = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("body"), F.xxhash64(text).alias("print")
    )
    rows = stored(whole.select("doc_id", "part", "print", text_failures(F.col("body")).alias("mask")), "text-failures")

    wanted = min(MAX_COUNTERS, max(BUCKET, rows.count() * COUNTERS_PER_TEXT))
    n_buckets = 1 << (wanted // BUCKET - 1).bit_length()
    merged = stored(repeat_filter(rows, n_buckets), "repeat-filter")
    texts = mark_repeats(whole.select("doc_id", "body", "print"), merged, n_buckets).where("possible")
    first = texts.groupBy("body", "print").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "print", F.lit(True).alias("first")).distinct()

    marked = mark_repeats(rows, merged, n_buckets)
    suspects = marked.where("possible").join(first, ["doc_id", "print"], "left")
    mask = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), F.col("mask") + REPEATED).otherwise(F.col("mask"))
    return marked.where("not possible").select("doc_id", "part", "mask").union(suspects.select("doc_id", "part", mask))


def order_rules() -> list[tuple]:
    """What each step of each order does to a document of each mask: `mask`,
    `filter_order`, `step`, then 0 or 1 for kept, removed, redundant and
    unique_fails, and the mask's share in the filter's removals over all orders."""
    rules = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[i] for i in order)
        for mask in range(1 << len(FILTERS)):
            gone = False
            for step, i in enumerate(order, 1):
                fails = bool(mask >> i & 1)
                # Each of a document's failures comes first in equally many orders.
                share = 120 // mask.bit_count() if fails else 0
                rules.append((mask, name, step, int(not gone and not fails), int(fails and not gone), int(fails and gone), int(mask == 1 << i), share))
                gone = gone or fails
    return rules


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source", good_col: str = "quality", toxic_col: str = "toxic"
) -> DataFrame:
    """Counts of every part, order of the five filters and step.

    `kept` after the step, `removed` by it, `redundant` (failing the step's filter
    but removed before), `unique_fails` (failing that filter only), `good_lost`
    and `toxic_lost` (removed here, with a label of 1), and `shapley`: the
    filter's removals summed over all orders. A document is good or toxic if any
    of its label rows says so. An empty table gives no rows.
    """
    marks = labels.select(F.col(id_col).cast("long").alias("doc_id"), (F.col(good_col) == 1).alias("good"), (F.col(toxic_col) == 1).alias("toxic"))
    marks = marks.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    counts = (
        failure_masks(docs, id_col, text_col, part_col)
        .join(marks, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    schema = "mask int, filter_order string, step int, keeps int, removes int, repeats int, alone int, share int"
    rules = docs.sparkSession.createDataFrame(order_rules(), schema)
    sums = {"kept": "n * keeps", "removed": "n * removes", "redundant": "n * repeats", "unique_fails": "n * alone"}
    sums |= {"good_lost": "good * removes", "toxic_lost": "toxic * removes", "shapley": "n * share"}
    return counts.join(F.broadcast(rules), "mask").groupBy("part", "filter_order", "step").agg(*(F.expr(f"sum({what})").alias(name) for name, what in sums.items()))
