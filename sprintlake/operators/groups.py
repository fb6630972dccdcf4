"""Groups that links form, and links between sets of words that are nearly the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.session import saved

#: Word sets up to this size are alike exactly if they share a core of all but one or two of their words.
CORE_WORDS = 14


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang the neighbours b of every a below the smallest of them and a: only larger ones, or all and a itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
    moved = edges.join(least, "a").where("b > a" if upward else "true").select(F.col("b").alias("a"), F.col("low").alias("b"))
    out = moved if upward else moved.unionAll(least)
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that links (a, b) lead to, for every id in a link but these smallest.

    The number of rounds grows with the logarithm of the longest chain of
    links. Lists of neighbours are never gathered.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state = None
    while before is None or state != before:
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = saved(_star(_star(both, True), False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _cores(words: str) -> Column:
    """The set itself and what is left of it without one or two words, as long as that is four fifths of it or more."""
    one = f"if(size({words}) >= 5, transform({words}, x -> array_remove({words}, x)), array())"
    two = (f"if(size({words}) >= 10, flatten(transform({words}, (x, i) -> transform(slice({words}, i + 2, size({words})), "
           f"y -> array_remove(array_remove({words}, x), y)))), array())")
    return F.expr(f"concat(array({words}), {one}, {two})")


def alike_word_sets(sets: DataFrame, scope: str) -> DataFrame:
    """Links (a, b) whose chains connect all sets that share at least 80% of the distinct words the two have together.

    ``sets`` is (id, scope, words): different sorted sets, compared within
    their scope only. Of the sets that leave the same core, each is linked to
    the smallest: two of them can only be alike if both are like that one. So
    a wording with many variants gives as many links, not all its pairs. Sets
    of more words have too many cores; they are compared with those that share
    one of their rarest words.
    """
    cores = (sets.where(F.size("words") <= CORE_WORDS)
             .select("id", scope, F.size("words").alias("n"), F.explode(_cores("words")).alias("core")))
    smallest = (cores.groupBy(scope, "core").agg(F.min(F.struct("n", "id")).alias("s"), F.count(F.lit(1)).alias("sets"))
                .where("sets > 1").select(scope, "core", F.col("s.id").alias("b"), F.col("s.n").alias("least")))
    by_core = (cores.join(smallest, [scope, "core"]).where("4 * (n + least - 2 * size(core)) <= size(core)")
               .select(F.col("id").alias("a"), "b"))

    long = sets.where(F.size("words") * 5 > CORE_WORDS * 4)
    placed = long.select("id", scope, "words", F.explode("words").alias("word"))
    rarity = placed.groupBy(scope, "word").agg(F.count(F.lit(1)).alias("sets"))
    ranked = (placed.select("id", scope, "word").join(rarity, [scope, "word"]).groupBy("id", scope)
              .agg(F.sort_array(F.collect_list(F.struct("sets", "word"))).alias("ranked")))
    # Alike sets share four fifths of their words, so also one of the rarest fifth and one more.
    rare = F.expr("slice(ranked, 1, int(floor(size(ranked) / 5)) + 1)")
    rare = ranked.select("id", F.explode(rare).alias("r")).where("r.sets > 1").select("id", F.col("r.word").alias("word"))
    listed = long.join(rare, "id")
    x, y = listed.alias("x"), listed.alias("y")
    by_word = (x.join(y, (F.col(f"x.{scope}") == F.col(f"y.{scope}")) & (F.col("x.word") == F.col("y.word")) & (F.col("x.id") > F.col("y.id")))
               .where(F.greatest(F.size("x.words"), F.size("y.words")) > CORE_WORDS)
               .where(9 * F.size(F.array_intersect("x.words", "y.words")) >= 4 * (F.size("x.words") + F.size("y.words")))
               .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    return by_core.unionAll(by_word)
