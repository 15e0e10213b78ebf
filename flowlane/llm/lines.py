"""Delete passages of whole lines that already stood earlier in the corpus.

Lines are compared by hash.  A window is the shortest run of lines from one
line on, or back from one line, that holds enough words.  Each window's line
with the smallest hash is its fingerprint: equal passages choose the same
one, so only windows whose fingerprint occurs at several places can repeat.
For those, the hash of all their lines is joined with its first occurrence;
forward and backward windows together reach both ends of every repeated run.
Everything is DataFrame code; only line hashes are shuffled, not texts,
until the remaining lines are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.session import scratch_path
from flowlane.sources.tables import read_table

PASSAGE_WORDS = 50


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line of a document: its number, hash, and size in words (at least 1)."""
    parts = docs.where(F.col(text) != "").select(
        F.col(doc_id).alias("doc"), F.xxhash64(text).alias("copy"), F.posexplode(F.split(text, "\n")).alias("line", "words"))
    line = F.col("words")
    words = F.greatest(F.regexp_count(line, F.lit(r"\S+")), F.lit(1))
    return parts.select("doc", "copy", "line", F.xxhash64(line).alias("hash"), words.cast("bigint").alias("words"))


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Windows of at least ``min_words`` words, forward from and back from each line, with fingerprints."""
    doc = Window.partitionBy("doc", "copy")
    lines = lines.withColumn("before", F.lag("line").over(doc.orderBy("line"))).where(
        "before IS NULL OR before < line").drop("before")  # rows that share id and text count once
    lines = lines.withColumn("end", F.sum("words").over(doc.orderBy("line"))).withColumn("start", F.col("end") - F.col("words"))
    ahead = doc.orderBy("start").rangeBetween(0, min_words - 1)
    back = doc.orderBy("end").rangeBetween(1 - min_words, 0)

    def window(frame) -> Column:
        return F.struct(
            F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
            F.sum("words").over(frame).alias("size"), F.min(F.struct("hash", "line")).over(frame).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
        )

    both = lines.select("doc", "copy", window(ahead).alias("ahead"), window(back).alias("back"))
    return both.select("doc", "copy", F.explode(F.array("ahead", "back")).alias("w")).select("doc", "copy", "w.*").where(
        F.col("size") >= min_words)


def repeated_lines(docs: DataFrame, min_words: int = PASSAGE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of lines (doc, copy, first, last) that repeat an earlier passage of ``min_words`` words or more.

    ``copy`` is the hash of the document's text.  Earlier means a smaller
    document id, or a smaller line number in the same document without overlap.
    """
    path = scratch_path(docs.sparkSession, "line-windows")
    _windows(_lines(docs, doc_id, text), min_words).write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    place = F.struct("doc", "copy", F.col("mark.line"))
    repeated = windows.groupBy(F.col("mark.hash").alias("hash")).agg(F.min(place).alias("a"), F.max(place).alias("b")).where(
        "NOT a <=> b").select("hash")
    likely = windows.join(repeated, F.col("mark.hash") == F.col("hash"), "left_semi")
    firsts = likely.groupBy("content").agg(
        F.min(F.struct("doc", "copy", "first", "last")).alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = F.col("doc").eqNullSafe(F.col("source.doc")) & (F.col("copy") == F.col("source.copy"))
    return likely.join(firsts, "content").where(~same | (F.col("first") > F.col("source.last"))).select("doc", "copy", "first", "last")


def delete_repeated_lines(
    docs: DataFrame, min_words: int = PASSAGE_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents without repeated passages, and n_deleted, the number of lines deleted.

    The first occurrence of a passage stays.  Null and empty texts stay as they
    are.  Rows that share id and text count as one document and are all kept
    alike; rows that share only the id are told apart by their text.  A text
    whose lines all repeat earlier ones becomes empty.
    """
    runs = repeated_lines(docs, min_words, doc_id, text)
    gone = runs.select("doc", "copy", F.explode(F.sequence("first", "last")).alias("line")).groupBy("doc", "copy").agg(
        F.array_sort(F.collect_set("line")).alias("_gone"))
    split = docs.drop("n_deleted").withColumns({"_copy": F.xxhash64(text), text: F.split(text, "\n")})
    joined = split.join(
        gone.withColumnsRenamed({"doc": "_doc", "copy": "_same"}),
        F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.col("_copy") == F.col("_same")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size(text) - 1), "_gone")
    lines = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.transform(left, lambda i: F.get(text, i)))
    return joined.withColumns({text: F.array_join(lines, "\n"), "n_deleted": F.coalesce(F.size("_gone"), F.lit(0))}).drop(
        "_copy", "_doc", "_same", "_gone")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document already holds."""
    return delete_repeated_lines(read_table(spark, data_dir, "documents"))
