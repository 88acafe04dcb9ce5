"""Find benchmark passages inside training documents.

A benchmark item is looked for by its windows of 13 consecutive words.  A
window can only occur where its rarest word occurs, so only rare words are
joined: words are ordered by their frequency in the corpus, each window
names its rarest word as anchor, and an anchor found in a document is
verified word by word at the positions where its windows would lie.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.text import GAP_CHARS, id_and_text
from cellscope.session import cut_lineage

WINDOW_WORDS = 13
SHARE = 20             # contaminated when at least one word in 20 lies in a passage
FREQUENCY_CELLS = 1 << 16
ANCHORS_AT_ONCE = 10_000  # broadcast rows, each at most two windows long; more anchors take more passes


def words_of(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, split at every other ASCII character but digits and letters.

    ``lower`` would change other letters too.  Read as Latin-1, every byte of
    a non-ASCII letter is a character of its own, and lower-casing those maps
    different words to different words.  The words are good for comparison
    only, and this takes half the time of ``translate``.
    """
    low = F.lower(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"))
    return F.array_remove(F.split(low, GAP_CHARS + "+"), "")


def _cell(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FREQUENCY_CELLS)).cast("int")


def word_frequencies(docs: DataFrame, text_col: str) -> DataFrame:
    """Occurrences over all documents by hash cell of the word: an upper bound for every word, of fixed size."""
    return (docs.select(F.explode(words_of(F.col(text_col))).alias("word"))
            .groupBy(_cell(F.col("word")).alias("cell")).agg(F.count("*").alias("frequency")))


def anchors(items: DataFrame, frequencies: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Rarest words of the items' windows.

    One row per item and anchor: ``span``, the words covered by its windows,
    ``at``, the anchor's place in it, ``starts``, the windows' places in it,
    and ``width``, their length.
    """
    items = items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")
                         ).where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(window)))
    items = items.withColumn("row", F.xxhash64("item", "words"))
    each = (items.select("item", "row", "width", F.size("words").alias("n"), F.posexplode("words").alias("pos", "word"))
            .withColumn("cell", _cell(F.col("word"))).join(frequencies, "cell", "left"))
    ahead = Window.partitionBy("item", "row").orderBy("pos").rowsBetween(0, window - 1)
    rarest = F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("f"), "pos", "word")).over(ahead)
    found = (each.dropDuplicates(["item", "row", "pos"]).withColumn("anchor", rarest)
             .where(F.col("pos") <= F.col("n") - F.col("width"))
             .groupBy("item", "row", "anchor.pos", "anchor.word").agg(F.sort_array(F.collect_list("pos")).alias("at_pos")))
    first = F.col("at_pos")[0]
    return found.join(items.dropDuplicates(["item", "row"]), ["item", "row"]).select(
        "word", "item", "width", (F.col("pos") - first).alias("at"),
        F.transform("at_pos", lambda p: p - first).alias("starts"),
        F.slice("words", first + 1, F.element_at("at_pos", -1) - first + F.col("width")).alias("span"))


def _find(docs: DataFrame, block: DataFrame) -> DataFrame:
    """Windows found: (id, n_words, item, hits as start and end in the document).

    Places of anchors are picked inside the word array, so that only these
    become rows; a document without any keeps one row without item.
    """
    rare = [r["word"] for r in block.select("word").distinct().collect()]
    words = docs.select("id", words_of(F.col("text")).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    each = words.select("id", "words", F.explode_outer(places).alias("pos")).withColumn("word", F.get("words", F.col("pos")))
    begin = F.col("pos") - F.col("at")

    def same(start: Column) -> Column:
        inside = (begin + start >= 0) & (begin + start + F.col("width") <= F.size("words"))
        return inside & (F.slice("words", F.greatest(begin + start + 1, F.lit(1)), F.col("width"))
                         == F.slice("span", start + 1, F.col("width")))

    hits = F.transform(F.filter("starts", same), lambda s: F.struct(
        (begin + s).alias("start"), (begin + s + F.col("width")).alias("end")))
    return (each.join(F.broadcast(block), "word", "left")
            .select("id", F.size("words").alias("n_words"), "item", hits.alias("hits"))
            .withColumn("item", F.when(F.size("hits") > 0, F.col("item"))))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` words inside benchmark windows, ``items`` found, ``contaminated``.

    An item with fewer than ``window`` words, but not none, is one window.
    Item ids are strings, sorted as such.  Null and empty texts have no
    words and are clean; repeated items count once; without items every
    document is clean.  Ids should be unique: rows that repeat an id merge.
    """
    texts = id_and_text(docs, id_col, text_col).toDF("id", "text")
    keys = cut_lineage(anchors(items, word_frequencies(texts, "text"), item_col, item_text_col, window))
    passes = max(1, -(-keys.count() // ANCHORS_AT_ONCE))
    found = None
    for i in range(passes):
        part = keys if passes == 1 else keys.where(F.pmod(F.xxhash64("item", "word", "at"), F.lit(passes)) == i)
        hits = _find(texts, part)
        found = hits if found is None else found.unionByName(hits)
    each = found.groupBy("id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.sort_array(F.collect_set("item")).alias("items"))
    # Words in the union of the hits, which are sorted by start.
    union = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda s, h: F.struct(
        (s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], s["upto"]))).alias("n"),
        F.greatest(s["upto"], h["end"]).alias("upto")), lambda s: s["n"].cast("bigint"))
    return (each.withColumn("n_hit", union)
            .select(F.col("id").alias(id_col), "n_words", "n_hit", "items",
                    ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))
