"""Benchmark decontamination by winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). The k-gram with the minimum hash in each window of words is its fingerprint. Identical
windows select the same k-gram, so joining documents and benchmark items on fingerprint finds every
shared window. Each hit is then extended word by word, which also rules out hash collisions.

A word is a run of ASCII digits, ASCII letters in either case, and non-ASCII characters.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode_outer,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from moodwire.limits import BROADCAST_ROWS
from moodwire.llm.frames import make_temporary_aliases
from moodwire.operators.joins import broadcast_if_small, salted_join
from moodwire.operators.projection import with_columns_no_pushdown
from moodwire.sources.workspace import materialize, staged

# List each character: Java regexes test single characters in one step, but ranges sequentially.
WORD = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# Item fingerprints are broadcast only if their size is at most this times the broadcast row limit.
BROADCAST_ROW_BYTES = 512


@dataclass(frozen=True)
class Winnowing:
    """Detects all shared sequences of ``window`` words using fingerprints of ``gram`` words."""

    window: int = 10
    gram: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must lie between 1 and window")

    def fingerprints(self, df: DataFrame, context_size: int) -> DataFrame:
        """Explode the ``words`` column into rows of (fingerprint, at, behind, ahead).

        ``at`` is the 1-based position of the k-gram's first word. ``ahead`` holds the words from
        that position on, and ``behind`` the preceding words in reverse order. Together they cover
        every span of ``context_size`` words that contains the k-gram.
        """
        words = col("words")
        start = col("start")
        position = col("at")
        other_columns = [name for name in df.columns if name != "words"]
        last_start = size(words) - self.window
        # With a plain explode, Spark would infer a filter that tokenizes the texts a second time.
        starts = explode_outer(when(last_start >= 0, sequence(lit(0), last_start)))
        windows = self._with_grams(df).withColumn("start", starts)
        prev, *hashes = (
            get("grams", start + i) for i in range(-1, self.window - self.gram + 1)
        )
        if overlap := hashes[:-1]:
            # Keep a window only if the previous minimum has slid out or a smaller hash has entered.
            overlap_min = reduce(least, overlap)
            windows = windows.filter(
                (start == 0) | (prev <= overlap_min) | (hashes[-1] < overlap_min)
            )
        fingerprint = col("fingerprint")
        offset = coalesce(
            *(when(gram == fingerprint, i) for i, gram in enumerate(hashes))
        )
        lookback = least(position - 1, lit(context_size - self.gram))
        return (
            windows.withColumn("fingerprint", reduce(least, hashes))
            .withColumn("at", start + offset + 1)
            .select(
                *other_columns,
                fingerprint,
                position,
                reverse(F.slice(words, position - lookback, lookback)).alias("behind"),
                F.slice(words, position, context_size).alias("ahead"),
            )
        )

    def _with_grams(self, df: DataFrame) -> DataFrame:
        """Add the case-insensitive k-gram hash at each word, computed by prefix doubling."""
        word_hashes = transform("words", lambda word: xxhash64(lower(word)))
        df = df.withColumn("grams", word_hashes)
        gram_length = 1
        while step := min(gram_length, self.gram - gram_length):
            shifted = F.slice("grams", step + 1, size("grams"))
            combined = zip_with(
                "grams", shifted, lambda left, right: xxhash64(left, right)
            )
            df = df.withColumn("grams", combined)
            gram_length = gram_length + step
        return df


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (item_id, text).

    Adds ``n_words``; ``hit_spans``, the maximal 0-based word spans [start, end) covered by windows
    shared with an item; ``n_hit``, the number of words in those spans; and the sorted ``item_ids``
    of the matching items. An item shorter than a window must match in full.

    Null and empty texts have no words and match nothing, on either side. Every row is evaluated on
    its own text, even if its id is null or duplicated. An item with a null id produces hits but is
    omitted from ``item_ids``. Existing columns with the same names as the added ones are replaced,
    and empty inputs are allowed.
    """
    matches = _merge_spans(_find_hits(docs, items, winnowing, id_column, text_column))
    aliased, restored = make_temporary_aliases(
        docs, replaced=("n_words", "n_hit", "hit_spans", "item_ids")
    )
    n_words = coalesce(regexp_count(text_column, lit(WORD)), lit(0)).cast("long")
    keyed_docs = docs.select(
        *aliased, _key(id_column, text_column), n_words.alias("n_words")
    )
    n_hit = aggregate(
        "hit_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return keyed_docs.join(matches, "key", "left").select(
        *restored,
        "n_words",
        zeroifnull(n_hit).cast("long").alias("n_hit"),
        coalesce("hit_spans", array()).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which ``find_contamination`` would report no hits, unchanged."""
    hits = _find_hits(docs, items, winnowing, id_column, text_column)
    aliased, restored = make_temporary_aliases(docs)
    keyed_docs = docs.select(*aliased, _key(id_column, text_column))
    contaminated_keys = broadcast_if_small(hits.select("key").distinct())
    return keyed_docs.join(contaminated_keys, "key", "anti").select(*restored)


def _key(id_column: str, text_column: str) -> Column:
    fields = col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    return struct(*fields).alias("key")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0).alias("words")


def _lowered(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _find_hits(
    docs: DataFrame,
    items: DataFrame,
    winnowing: Winnowing,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the extended hits as (key, item_id, start, end).

    Items shorter than a window need a second pass, with a window sized to the shortest of them.
    """
    docs = docs.select(_key(id_column, text_column), _words(col(text_column)))
    items = items.select("item_id", _words(_lowered(col("text")))).filter(
        size("words") > 0
    )
    items = items.withColumn("needed", least(size("words"), lit(winnowing.window)))
    is_short = col("needed") < winnowing.window
    item_fingerprints = winnowing.fingerprints(
        items.filter(~is_short), winnowing.window
    )
    hits = _extend_hits(
        winnowing.fingerprints(docs, winnowing.window), item_fingerprints
    )
    min_len, max_len = (
        items.filter(is_short).agg(F.min("needed"), F.max("needed")).first()
    )
    if min_len is None:
        return hits
    fallback = Winnowing(min_len, min(min_len, winnowing.gram))
    item_fingerprints = select_rarest_fingerprints(
        fallback.fingerprints(items.filter(is_short), max_len)
    )
    return hits.unionByName(
        _extend_hits(fallback.fingerprints(docs, max_len), item_fingerprints)
    )


def select_rarest_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Keep only the least frequent fingerprint of each item that must match in full.

    Any one fingerprint is enough to find the item. Keeping them all would make the join fan out,
    as each occurrence of a common word would match most items.
    """
    frequencies = fingerprints.groupBy("fingerprint").agg(count("*").alias("uses"))
    item_window = Window.partitionBy("item_id", concat(reverse("behind"), "ahead"))
    rank_window = item_window.orderBy("uses", length(get("ahead", 0)).desc(), "at")
    with_counts = salted_join(fingerprints, frequencies, "fingerprint")
    rarest = with_counts.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )
    return rarest.select(fingerprints.columns)


def _extend_hits(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    item_fingerprints = item_fingerprints.drop("at").distinct()
    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {"behind": "item_behind", "ahead": "item_ahead"}
    )
    start = col("at") - 1 - _count_matching_words("behind")
    end = col("at") - 1 + _count_matching_words("ahead")
    with staged(item_fingerprints) as staged_fingerprints:
        hits = _join_fingerprints(doc_fingerprints, staged_fingerprints)
        spans = with_columns_no_pushdown(hits, start=start, end=end)
        valid_spans = spans.filter(col("end") - col("start") >= col("needed"))
        return materialize(valid_spans.select("key", "item_id", "start", "end"))


def _join_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    context_bytes = octet_length(concat_ws(" ", "item_behind", "item_ahead"))
    n_rows, n_bytes = item_fingerprints.agg(
        count("*"), zeroifnull(F.sum(context_bytes))
    ).first()
    max_rows = BROADCAST_ROWS.of(item_fingerprints.sparkSession)
    if n_rows <= max_rows and n_bytes <= max_rows * BROADCAST_ROW_BYTES:
        return doc_fingerprints.join(broadcast(item_fingerprints), "fingerprint")
    return salted_join(doc_fingerprints, item_fingerprints, "fingerprint")


def _count_matching_words(side: str) -> Column:
    """Count the matching words on one side of a hit, up to the first mismatch.

    Using a higher-order function also keeps this out of the generated loop over all windows, which
    the JVM only JIT-compiles if it stays small.
    """

    def words_match(doc_word: Column, item_word: Column) -> Column:
        return coalesce(_lowered(doc_word) == item_word, lit(False))

    matches = zip_with(side, f"item_{side}", words_match)
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping spans into (key, hit_spans, item_ids)."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        hits.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return merged_spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
