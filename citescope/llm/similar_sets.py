"""Similar documents by their SpotSigs fingerprints, without comparing all pairs.

Documents with equal fingerprints form a class, and only classes are compared.
Three facts keep the comparisons few and lose no pair: similar sets have
similar sizes, so sets are partitioned by size and only meet in their own and
the next partition; two similar sets share one of their rarest signatures, so
only these are joined; and where the two stand in each set bounds what can
still be shared after them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.llm.fingerprints import signatures
from citescope.llm.storage import stored


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) of each row: class_id is the smallest doc_id with the same fingerprint.

    Null texts count as empty. Rows without a doc_id are left out; rows that
    repeat are returned as often as they come."""
    return _classes(docs).select("doc_id", "class_id")


def _classes(docs: DataFrame) -> DataFrame:
    found = F.pandas_udf(lambda texts: pd.Series([" ".join(sorted(signatures(t))) for t in texts]), "string")
    sets = (docs.where("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), found(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("set")))
    sets = stored(sets.withColumn("digest", F.sha2("set", 256)))
    smallest = sets.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    return sets.join(smallest, "digest")


def similar_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(a, b, likeness) for every pair of classes with a Jaccard similarity of `least` or more; a < b are class ids.

    Together with fingerprint_classes this tells all similar documents. The
    rows of a pair are combined before they are shuffled, and no group of
    documents is gathered in one place. If two rows share a doc_id but not
    their text, the class that they both stand for is compared under each text.
    """
    classes = stored(_classes(docs).where("doc_id = class_id").select("class_id", "digest", F.split("set", " ").alias("set"))
                     .dropDuplicates(["class_id", "digest"]))
    spread = classes.select("digest", F.size("set").alias("n"), F.explode("set").alias("signature"))
    known = spread.groupBy("signature").agg(F.count("*").alias("sets"))
    rarest = Window.partitionBy("digest").orderBy("sets", "signature")  # a window holds the signatures of one text
    first = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    size_part = F.floor(F.log("n") / -F.log(F.lit(least)) + 1e-9).cast("int")
    leading = stored(spread.join(known, "signature").withColumn("at", F.row_number().over(rarest)).where(F.col("at") <= first)
                     .select("digest", "n", "signature", "at", size_part.alias("part")))
    small = leading.select(F.col("digest").alias("x"), F.col("n").alias("x_n"), F.col("at").alias("x_at"), "signature",
                           F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    large = leading.select(F.col("digest").alias("y"), F.col("n").alias("y_n"), F.col("at").alias("y_at"), "signature", "part")
    needed = F.ceil((F.col("x_n") + F.col("y_n")) * (least / (1 + least)) - 1e-9)
    met = (small.join(large, ["part", "signature"])
           .where((F.col("x_n") >= least * F.col("y_n") - 1e-9) & (F.struct("x_n", "x") < F.struct("y_n", "y")))
           .groupBy("x", "y", "x_n", "y_n").agg(F.count("*").alias("shared"), F.max("x_at").alias("x_at"), F.max("y_at").alias("y_at"))
           .where(F.col("shared") + F.least(F.col("x_n") - F.col("x_at"), F.col("y_n") - F.col("y_at")) >= needed))
    x, y = (classes.toDF(f"{side}_id", side, f"{side}_set") for side in "xy")
    both = F.size(F.array_intersect("x_set", "y_set"))
    return (met.join(x, "x").join(y, "y").select(
        F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b"),
        (both / (F.col("x_n") + F.col("y_n") - both)).alias("likeness")).where(F.col("likeness") >= least))
