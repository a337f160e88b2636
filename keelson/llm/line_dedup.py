"""Drop lines that many documents share, such as menus, banners and signatures.

A line counts by its key: outer white space stripped, ASCII letters lower-cased.
The hashes of all keys are range-partitioned and sorted by key, document and
position, so the rows of a common line spread over many tasks; streaming over
them finds each key's documents and its first occurrence.  The outcome is a
bitmap per document, not text, and documents are filtered by it.

A null or empty text is one empty line.  Empty keys never count as repeats.
A document is an id, null or not, with its text: a row delivered twice counts
once, and different texts under one id are judged apart.
All of it runs as SQL functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import checkpoint_dir

MIN_DOCUMENTS = 10
BLANKS = " \t\n\v\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(text: Column) -> Column:
    """The key hash of each line; null for empty keys.

    ``lower`` would change letters beyond ASCII too.  Read as Latin-1, the
    UTF-8 bytes of such letters stay distinct when lower-cased, so equal keys
    still mean equal lines but for ASCII case.
    """
    plain = F.lower(F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1"))

    def key(line: Column) -> Column:
        return F.when(F.length(line) > 0, F.xxhash64(line))

    return F.transform(F.transform(F.split(plain, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS))), key)


def _version(text: Column) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(text)


def dropped_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """(doc, version, dropped): for documents that lose lines, a map from position
    // 64 to a 64-bit word with a bit set for each dropped line."""
    checkpoint_dir(documents.sparkSession)
    lines = (documents.select(F.col(doc_id).alias("doc"), _version(F.col(text)).alias("version"),
                              F.posexplode(_keys(F.col(text))).alias("pos", "key"))
             .where("key IS NOT NULL").checkpoint())
    ordered = lines.repartitionByRange("key", "doc", "version").sortWithinPartitions("key", "doc", "version", "pos")
    per_document = ordered.groupBy("key", "doc", "version").agg(F.min("pos").alias("pos"))
    common = (per_document.groupBy("key")
              .agg(F.count("*").alias("documents"), F.min(F.struct("doc", "version", "pos")).alias("first"))
              .where(F.col("documents") >= min_documents)
              .checkpoint())  # so that both sides of the join are plain shuffles, whose hot keys Spark can split
    lost = lines.join(common, "key")
    if keep_first:
        lost = lost.where(~F.struct("doc", "version", "pos").eqNullSafe(F.col("first")))
    words = (lost.groupBy("doc", "version", F.expr("pos div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")))
    return words.groupBy("doc", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def keep_bitmap(dropped: Column, n_lines: Column) -> Column:
    """One bit per line, 1 to keep it, in 64-bit words."""
    return F.transform(F.sequence(F.lit(0), ((n_lines - 1) / 64).cast("int")),
                       lambda w: F.bitwise_not(F.coalesce(F.element_at(dropped, w), F.lit(0).cast("long"))))


def with_keep_bitmaps(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", target: str = "keep",
                      **options) -> DataFrame:
    """``documents`` with the bitmap column ``target``; null where all lines stay."""
    dropped = dropped_lines(documents, doc_id, text, **options).select(
        F.col("doc").alias("__doc"), F.col("version").alias("__version"), F.col("dropped").alias("__dropped"))
    own = F.col(doc_id).eqNullSafe(F.col("__doc")) & (_version(F.col(text)) == F.col("__version"))
    joined = documents.join(dropped, own, "left")
    keep = F.when(F.col("__dropped").isNotNull(), keep_bitmap(F.col("__dropped"), F.size(_lines(F.col(text)))))
    return joined.withColumn(target, keep).drop("__doc", "__version", "__dropped")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines whose bit is set, joined by line feeds; the text itself without a bitmap."""
    def stays(_line: Column, i: Column) -> Column:
        return F.getbit(F.get(keep, (i / 64).cast("int")), i % 64) == 1

    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))


def drop_common_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``documents`` with the common lines taken out of the text."""
    marked = with_keep_bitmaps(documents, doc_id, text, "__keep", **options)
    return marked.withColumn(text, kept_text(F.col(text), F.col("__keep"))).drop("__keep")


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, those dropped as common to ten documents, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = with_keep_bitmaps(documents)
    n_lines = F.size(_lines(F.col("text")))
    kept = F.aggregate("keep", F.lit(0), lambda n, w: n + F.bit_count(w))
    spare = F.size("keep") * 64 - n_lines  # unused bits of the last word are set
    text = F.coalesce(kept_text(F.col("text"), F.col("keep")), F.lit(""))
    return marked.select("doc_id", n_lines.cast("long").alias("n_lines"),
                         F.coalesce(n_lines - kept + spare, F.lit(0)).cast("long").alias("n_dropped"),
                         F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
