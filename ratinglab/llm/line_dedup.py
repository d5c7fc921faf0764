"""Remove passages that were seen before, found by windows of three consecutive sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.session import materialize

#: Sentences in a window.
WINDOW = 3
#: Sentences end at these marks if a space follows, unless a single letter comes before, or at full-width marks; the
#: space belongs to the sentence before. Marks come first in the pattern, as they are rare and found fast.
SENTENCE_END = r"[.!?…][\"')\]”»]? (?<=[^\s.]{2}[.!?…][\"')\]”»]? )(?=\S)|[。！？](?=\S)"
#: Windows that make up more than one in so many are joined apart; there can't be more of them than that.
COMMON = 1_000


def sentences(text: Column) -> Column:
    """Number of the line and sentence for all of ``text``, blank lines included; each line's first starts with a line break."""
    return F.flatten(
        F.transform(
            F.split(text, "\n"),
            lambda line, at: F.transform(
                # a line holds no line break, so that one can mark the ends of sentences
                F.split(F.regexp_replace(line, SENTENCE_END, "$0\n"), "\n"),
                lambda part, i: F.struct(at.alias("line"), F.when(i == 0, F.concat(F.lit("\n"), part)).otherwise(part).alias("part")),
            ),
        )
    )


def passage_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every run of three sentences: ``key``, number of the first and last sentence, and two hashes as ``digest``.

    Blank lines and spaces around sentences do not count.
    """
    hashed = F.transform(sentences(F.col(text)), lambda x, at: F.struct(at.alias("at"), F.btrim(x["part"], F.lit(" \n")).alias("part")))
    hashed = F.transform(F.filter(hashed, lambda x: x["part"] != ""), lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["part"]).alias("hash")))
    found = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), hashed.alias("parts"))

    def window(first: Column, i: Column) -> Column:
        last = F.get("parts", i + WINDOW - 1)
        own = [first["hash"], *(F.get("parts", i + k)["hash"] for k in range(1, WINDOW))]
        return F.struct(first["at"].alias("start"), last["at"].alias("end"), F.struct(F.xxhash64(*own).alias("a"), F.xxhash64(*reversed(own)).alias("b")).alias("digest"))

    # for the plain inline Spark would test the array's size next to the scan, splitting the texts once more
    windows = F.transform(F.slice("parts", F.lit(1), F.greatest(F.size("parts") - WINDOW + 1, F.lit(0))), window)
    return found.select("key", F.inline_outer(windows)).where("digest is not null")


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sentences of each document covered by windows that also occur earlier, by key and then by place.

    Returns ``key`` and ``spans``, the merged ranges of sentence numbers (from 0, both ends included) in
    ascending order, for documents that have any.
    """
    windows = materialize(passage_windows(docs, key, text), "windows")
    first = windows.groupBy("digest").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = materialize(first, "repeated-windows")
    # the places of a very common passage must not all meet in one task
    common = F.broadcast(first.where(F.col("n") > windows.count() / COMMON).select("digest", "first"))
    others = windows.join(common, "digest", "left_anti").join(first.select("digest", "first"), "digest")
    later = windows.join(common, "digest").unionByName(others).where(F.struct("key", "start") != F.col("first")).select("key", "start", "end")
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.withColumn("opens", F.coalesce((F.col("start") > reached + 1).cast("int"), F.lit(1)))
    merged = opened.withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = merged.groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows with ``text`` cut down to sentences that no earlier passage covers.

    A passage is a run of at least three whole sentences or lines, blank lines aside, wherever in a line it
    starts and ends. It stays where it occurs first: in the document with the smallest key, at the first place
    there. Every removed sentence is still in some document. New last columns: ``removed`` (ranges of line
    numbers that lost text, empty if none) and ``removed_lines`` (how many these are). Texts without a repeated
    passage stay as they are, as do rows with a null key; rows with the same key count as one document. Other
    columns are kept.
    """
    spans = repeated_spans(docs, key, text).select(F.col("key").alias("__key"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, docs[key] == spans["__key"], "left")
    joined = joined.withColumn("__parts", F.when(F.col("__spans").isNotNull(), sentences(docs[text])))
    n = F.size("__spans")

    def kept(i: Column) -> Column:
        """What lies between two removed ranges, before the first and after the last."""
        before, after = F.get("__spans", i - 1), F.get("__spans", i)
        start = F.when(i == 0, 0).otherwise(before["end"] + 1)
        end = F.when(i == n, F.size("__parts")).otherwise(after["start"])
        between = F.array_join(F.slice("__parts", start + 1, end - start)["part"], "")
        # what is left of two lines stays apart, and what is left of one line ends without a space
        opens = (i > 0) & F.get("__parts", before["start"])["part"].startswith("\n") & (between != "") & ~between.startswith("\n")
        closes = (i < n) & ~F.get("__parts", after["start"])["part"].startswith("\n") & F.coalesce(F.get("__parts", after["end"] + 1)["part"].startswith("\n"), F.lit(True))
        between = F.when(closes, F.rtrim(between)).otherwise(between)
        return F.when(opens, F.concat(F.lit("\n"), between)).otherwise(between)

    left = F.array_join(F.transform(F.sequence(F.lit(0), n), kept), "")
    cleaned = F.when(F.col("__spans").isNull(), docs[text]).otherwise(F.substring(left, 2, 2**31 - 1))
    lines = F.transform("__spans", lambda x: F.struct(F.get("__parts", x["start"])["line"].alias("start"), F.get("__parts", x["end"])["line"].alias("end")))
    removed = F.coalesce(lines, F.array().cast("array<struct<start:int,end:int>>"))
    total = F.size(F.array_distinct(F.flatten(F.transform(removed, lambda x: F.sequence(x["start"], x["end"])))))
    # as one generated row the results are computed once, whatever the caller filters by
    results = F.inline(F.array(F.struct(cleaned.alias("__text"), removed.alias("__removed"), total.alias("__total"))))
    found = joined.select(*(docs[c].alias(f"__own_{c}") for c in docs.columns if c != text), results)
    own = (F.col("__text").alias(c) if c == text else F.col(f"`__own_{c}`").alias(c) for c in docs.columns)
    return found.select(*own, F.col("__removed").alias("removed"), F.col("__total").alias("removed_lines"))
