"""Search the names and descriptions of the catalog's entities.

An inverted index lists, for each word, the entities that hold it, how often, and how
many words they have.  Entities are ranked by BM25: rare words count more, repeats and
long texts less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.json import text
from snaplake.operators.tables import write_intermediate
from snaplake.session import new_workspace, prepare
from snaplake.sources.staged import DAMAGE_TYPE, load_raw

# How fast repeats of a word stop counting, and how much the length of a text matters.
REPEATS, LENGTH = 1.2, 0.75
# Scores that differ by less may be equal once they are rounded for the ranking.
ROUNDING = 2e-6


def words_of(value: Column) -> Column:
    """The lower-cased runs of letters and digits in a text; none for NULL."""
    found = F.regexp_extract_all(F.lower(value), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def word_index(raw: DataFrame) -> DataFrame:
    """``(word, component, id, times, length)`` of each word in a name or description."""
    shown = F.concat(*(words_of(text(F.col("v"), f"$.displayProperties.{name}")) for name in ("name", "description")))
    return (raw.select("component", "id", shown.alias("words")).select(
        "component", "id", F.size("words").cast("bigint").alias("length"), F.explode("words").alias("word"))
        .groupBy("word", "component", "id", "length").agg(F.count(F.lit(1)).alias("times")))


def leading_words(wanted: DataFrame, parts: DataFrame, best: int) -> DataFrame:
    """The words by which a query's ``best`` entities can be found, with the ``needed`` part of the score.

    ``wanted`` has the words of each query, ``parts`` what a word adds to an entity's score.
    The ``best`` entities score at least as much as the ``best``-th for any one word, the
    ``least``.  With the words ordered by the most that each can add, an entity is found by
    the last one that it holds, if this part and the most of all words before it reach the
    ``least``.  So a frequent word beside a rarer one leads to few entities or none."""
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.col("part").desc()))
    limits = (parts.select("word", "part", place.alias("place")).where(F.col("place") <= best).groupBy("word")
              .agg(F.max("part").alias("most"),
                   F.coalesce(F.max(F.when(F.col("place") == best, F.col("part"))), F.lit(0.0)).alias("least")))
    query = Window.partitionBy("query")
    return (wanted.join(limits, "word")
            .select("query", "word", "most", F.collect_list("word").over(query).alias("words"),
                    (F.max("least").over(query) - ROUNDING).alias("least"),
                    F.sum("most").over(query.orderBy("most", "word")).alias("together"))
            .where(F.col("together") >= F.col("least"))
            .select("query", "word", "words", "least",
                    (F.col("least") - (F.col("together") - F.col("most"))).alias("needed")))


def search(index: DataFrame, documents: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` entities for each ``query`` text, by ``rank``.

    ``documents`` has the ``length`` of every entity that has words.

    Only the ``leading_words`` lead to entities; the score counts all words of the query."""
    count, mean = documents.agg(F.count(F.lit(1)), F.avg("length")).first()
    wanted = queries.select("query").distinct().select(
        "query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    holding = index.join(wanted.select("word").distinct(), "word", "left_semi")
    rare = holding.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("word", F.log(
        1 + (F.lit(count) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    times = F.col("times")
    share = times * (REPEATS + 1) / (times + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean or 1.0)))
    parts = holding.join(rare, "word").select("word", "component", "id", (F.col("weight") * share).alias("part"))

    leading = leading_words(wanted, parts, best)
    score = F.aggregate("parts", F.lit(0.0), lambda total, p: total + F.when(
        F.array_contains("words", p["word"]), p["part"]).otherwise(0.0))
    scored = (parts.groupBy("component", "id").agg(F.collect_list(F.struct("word", "part")).alias("parts"))
              .select("component", "id", "parts", F.explode("parts").alias("by"))
              .join(leading, (F.col("by.word") == F.col("word")) & (F.col("by.part") >= F.col("needed"))).select("query", "component", "id", "least", score.alias("score"))
              .where(F.col("score") >= F.col("least")).drop("least").distinct())
    order = Window.partitionBy("query").orderBy(F.round("score", 6).desc(), "component", "id")
    return (scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= best)
            .select("query", "rank", "component", "id", "score"))


def catalog_search(spark: SparkSession, base_dir: str, snapshot: int = 4, queries: list[str] | None = None,
                   best: int = 10) -> DataFrame:
    """The entities that match each query text best; by default the names of the damage types."""
    prepare(spark)
    raw = load_raw(spark, base_dir, snapshots=[snapshot], members=["displayProperties"])
    if queries is None:
        damage_types = load_raw(spark, base_dir, [DAMAGE_TYPE], [snapshot], ["displayProperties"])
        texts = damage_types.select(text(F.col("v"), "$.displayProperties.name").alias("query")).where("query is not null")
    else:
        texts = spark.createDataFrame([(q,) for q in queries], "query string")
    workspace = new_workspace(spark, "catalog_search")
    index = write_intermediate(word_index(raw), f"{workspace}/index")
    texts = write_intermediate(texts.distinct(), f"{workspace}/queries")
    return search(index, index.select("component", "id", "length").distinct(), texts, best)
