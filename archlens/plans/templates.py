"""Templates of log lines: the words that many lines of one shape share, with a mark for the others.

Lines are compared by position, so their order doesn't matter and no line is compared with
another.  A word is constant if a fifth of the lines of the same kind and length have it, so
a position has at most five constant words, and what the lines are matched with stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VARIABLE = "<*>"
LEAST_SHARE = 5  # one in five
SHAPE = ["kind", "n_words"]


def line_templates(rejects: DataFrame) -> DataFrame:
    """``kind, template, rejects, files, example`` for lines ``(source_file, kind, line)``, which are read twice.

    A word is constant at its place if at least a fifth of the lines of this kind and number of
    words have it there, and at least two; a line without others like it is its own template.
    """
    words = F.filter(F.split("line", r"\p{IsWhite_Space}+"), lambda word: word != "")
    lines = rejects.select("source_file", "kind", "line", words.alias("words")).withColumn("n_words", F.size("words"))
    sizes = lines.groupBy(*SHAPE).agg(F.count("*").alias("lines"))
    counted = lines.select(*SHAPE, F.posexplode("words").alias("place", "word")).groupBy(*SHAPE, "place", "word").agg(F.count("*").alias("n"))
    frequent = (F.col("n") * LEAST_SHARE >= F.col("lines")) & ((F.col("n") >= 2) | (F.col("lines") == 1))
    constant = counted.join(sizes, SHAPE).where(frequent).groupBy(*SHAPE).agg(F.collect_list(F.struct("place", "word")).alias("constant"))
    place_and_word = F.transform("words", lambda word, place: F.struct(place.alias("place"), word.alias("word")))
    template = F.transform(place_and_word, lambda x: F.when(F.array_contains("constant", x), x["word"]).otherwise(VARIABLE))
    known = lines.join(constant, SHAPE, "left").withColumn("constant", F.coalesce("constant", F.array().cast("array<struct<place:int,word:string>>")))
    return known.groupBy("kind", F.array_join(template, " ").alias("template")).agg(
        F.count("*").alias("rejects"), F.count_distinct("source_file").alias("files"), F.min("line").alias("example")
    )
