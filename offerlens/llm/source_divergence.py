"""How differently the sources of each language use words.

Documents become exact count vectors over the words of their language.  Sums of these
vectors per source give smoothed word frequencies, whole numbers out of a billion, and two
frequencies ``p`` and ``q`` of a word diverge by ``(p - q)^2 / (p + q)``, rounded down.  All sums
are of whole numbers, so results do not depend on the order of rows.

Most words are missing in most sources, and a missing word has the same frequency wherever
it is missing.  Pairs of sources are therefore compared by the words that one of them has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import stored
from offerlens.session import new_run_dir

# What stands between words: ASCII other than letters. Every character beyond ASCII is a letter.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCALE = 1_000_000_000
MAX_VOCABULARY = 2 ** 31 - 1
LANGUAGE_FOLDERS = 64
CODEC = "lz4"
CELLS_AT_ONCE = 1 << 17
# A stored vector, read back as plain columns.
SPARSE = "lang string, source string, vector struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def _frequency(count: Column) -> Column:
    """Smoothed frequency of a word with ``count`` occurrences among ``total``, of ``words`` different ones."""
    share = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", share, (F.col("total") + 2 * F.col("words")).cast("decimal(20,0)")) + 1


def _divergence(p, q):
    """For columns and for arrays alike, as whole numbers; symmetric in both."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def _write_folders(terms: DataFrame, path: str) -> None:
    """Write ``terms`` by ``folder``.  There are few folders, so a task writes to all at once instead of sorting its rows."""
    conf, writers = terms.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, str(LANGUAGE_FOLDERS))
    try:
        terms.write.partitionBy("folder").option("compression", CODEC).parquet(path)
    finally:
        conf.set(writers, before)


def word_vectors(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Count vectors of all documents, and the words that their positions stand for.

    A vocabulary per language holds every word in at least ``min_docs`` of its documents.  Vectors
    have ``lang``, ``source`` and ``vector``; words have ``lang``, ``term`` (position) and ``word``.
    """
    spark = docs.sparkSession
    # Only A to Z change case; in pure ASCII texts no other letter could.
    is_ascii = F.octet_length("text") == F.length("text")
    lowered = F.when(is_ascii, F.lower("text")).otherwise(F.translate("text", UPPER, LOWER))
    # The blank puts an empty word before every text, so no vocabulary is empty; results leave it out.
    terms = docs.select("lang", "source", F.split(F.concat(F.lit(" "), lowered), BETWEEN_WORDS).alias("words"),
                        F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_FOLDERS)).cast("int").alias("folder"))
    run = new_run_dir(spark, "word-vectors")
    _write_folders(terms, f"{run}/words")
    terms = spark.read.schema(terms.schema).parquet(f"{run}/words")
    known = spark.createDataFrame([], "lang string, term int, word string")
    for lang, folder in (docs.groupBy("lang").count().where(F.col("count") >= min_docs)
                         .select("lang", F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_FOLDERS))).collect()):
        of_lang = terms.where((F.col("folder") == folder) & (F.col("lang") == lang))
        model = CountVectorizer(inputCol="words", outputCol="vector", minDF=min_docs, vocabSize=MAX_VOCABULARY).fit(of_lang)
        model.transform(of_lang).select("lang", "source", "vector").write.mode("append").option(
            "compression", CODEC).parquet(f"{run}/vectors")
        table = pd.DataFrame({"term": np.arange(len(model.vocabulary), dtype=np.int32), "word": model.vocabulary})
        known = known.union(spark.createDataFrame(table, "term int, word string")
                            .select(F.lit(lang).alias("lang"), "term", "word"))
    known = stored(known.where("word != ''"), "vocabulary")
    if known.isEmpty():
        return spark.createDataFrame([], SPARSE), known
    return spark.read.schema(SPARSE).parquet(f"{run}/vectors"), known


def _pair_sums(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """What the words of one or both sources add to the divergence of each pair (``lang``, ``source``, ``item``).

    ``cells`` has the frequency ``p`` of every word that a source (``nth`` of its language) has;
    ``groups`` has the frequency ``missing`` of all others.  Words are dealt to tasks in slices.
    """
    slices = F.greatest(F.lit(1), F.ceil(F.col("words") * F.col("sources") / CELLS_AT_ONCE)).cast("long")
    cells = cells.select("lang", "nth", "term", "p", F.pmod("term", slices).alias("slice"))
    groups = groups.select("lang", "source", "nth", "missing", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))

    def compare(held: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("nth")
        missing, names = sources["missing"].to_numpy(), sources["source"].to_numpy()
        held = held.sort_values("nth")
        rows, term = np.unique(held["term"].to_numpy(), return_inverse=True)
        nth, p = held["nth"].to_numpy(), held["p"].to_numpy()
        table, known = np.tile(missing, (len(rows), 1)), np.zeros((len(rows), len(names)), dtype=bool)
        table[term, nth], known[term, nth] = p, True
        added = np.zeros((len(names), len(names)), dtype=np.int64)
        for source in np.unique(nth):
            mine = nth == source
            gained = _divergence(p[mine][:, None], table[term[mine]]) - _divergence(missing[source], missing)
            # A word that both sources have is met from both sides, any other only here.
            added[source] = np.where(known[term[mine]], gained, 2 * gained).sum(axis=0)
        total = added + added.T
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else None,
                             "source": names[a], "item": names[b], "added": total[a, b] // 2})
    by = ["lang", "slice"]
    sums = cells.groupBy(*by).cogroup(groups.groupBy(*by)).applyInPandas(
        compare, "lang string, source string, item string, added long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("added").alias("added"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top_words: int = 10) -> DataFrame:
    """Divergence of every source from the others of its language, and the words typical of it.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty in each, and further columns are
    dropped.  Only words in at least ``min_docs`` documents of a language count there.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from the highest value down, ties by item:

    * part ``pair``: ``item`` is another source, ``value`` the divergence summed over all words (0 if the
      language has none).
    * part ``term``: ``item`` is one of the ``top_words`` words that diverge most among those more frequent in
      the source than in its language.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vectors, known = word_vectors(docs, min_docs)
    counts = (vectors.select("lang", "source", F.inline(F.arrays_zip("vector.indices", "vector.values")).alias("term", "n"))
              .groupBy("lang", "source", "term").agg(F.sum(F.col("n").cast("long")).alias("count")))
    counts = stored(counts.join(known, ["lang", "term"]), "word-counts")

    vocabulary = known.groupBy("lang").agg(F.count("*").alias("words"))
    by_source = Window.partitionBy("lang")
    groups = (docs.select("lang", "source").distinct().join(vocabulary, "lang")
              .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .fillna(0, ["total"])
              .withColumn("nth", F.row_number().over(by_source.orderBy("source")) - 1)
              .withColumn("sources", F.count("*").over(by_source)))
    groups = stored(groups.withColumn("missing", _frequency(F.lit(0))), "source-sizes")
    cells = stored(counts.join(groups, ["lang", "source"]).withColumn("p", _frequency(F.col("count"))), "word-frequencies")

    a, b = docs.select("lang", "source").distinct(), docs.select("lang", F.col("source").alias("item")).distinct()
    one = groups.select("lang", "source", "words", F.col("missing").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("q"))
    value = F.col("words") * _divergence(F.col("p"), F.col("q")) + F.coalesce("added", F.lit(0))
    pairs = (a.join(b, "lang").where("source != item").join(one, ["lang", "source"], "left")
             .join(other, ["lang", "item"], "left").join(_pair_sums(cells, groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(value, F.lit(0)).alias("value")))

    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(
        groups.groupBy("lang", "words").agg(F.sum("total").alias("total")), "lang")
    typical = (cells.join(whole.select("lang", "term", _frequency(F.col("count")).alias("q")), ["lang", "term"]).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"),
                       _divergence(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top_words))
