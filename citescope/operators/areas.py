"""Research areas: works grouped by the words of their titles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Titles are vectors of so many numbers; more words than that share some of them.
FEATURES = 1 << 14
TERMS = 5


def title_words(title: Column) -> Column:
    """The distinct words of a title, runs of letters and digits in lower case, in order; empty if there are none."""
    words = F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.coalesce(F.array_sort(F.array_distinct(words)), F.array().cast("array<string>"))


def clustered(sets: DataFrame, k: int, seed: int) -> DataFrame:
    """sets (column words, no two rows alike) with area, 0 to k - 1; each area has a row if there are k rows.

    Words weigh more the fewer titles have them, and nothing if only one has.
    """
    steps = Pipeline(stages=[HashingTF(inputCol="words", outputCol="_counts", numFeatures=FEATURES, binary=True),
                             IDF(inputCol="_counts", outputCol="_weights", minDocFreq=2), Normalizer(inputCol="_weights", outputCol="_vector")])
    vectors = steps.fit(sets).transform(sets).select("words", "_vector").checkpoint()
    model = KMeans(featuresCol="_vector", predictionCol="area", k=k, seed=seed, initSteps=5, maxIter=50, solver="row").fit(vectors)
    placed = model.transform(vectors).select("words", "area").checkpoint()
    used = {r.area for r in placed.select("area").distinct().collect()}
    free = [a for a in range(k) if a not in used]
    if not free:
        return placed
    # titles that the model cannot tell apart: areas left empty take one title each, and every other area keeps one
    keeps = placed.groupBy("area").agg(F.min("words").alias("words"))
    moved = placed.join(keeps, ["area", "words"], "left_anti").orderBy("words").limit(len(free)).select("words").collect()
    if not moved:
        return placed
    new = sets.sparkSession.createDataFrame([(r.words, area) for r, area in zip(moved, free)], "words array<string>, _new int")
    return placed.join(F.broadcast(new), "words", "left").select("words", F.coalesce("_new", "area").alias("area"))


def research_areas(works: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """(doi, title, area, terms) for each row of works (doi, title).

    Titles with the same words share an area. terms are the words that best
    describe the area: many of its titles have them, and few others. Both are null for a title without words.
    """
    worded = works.select("doi", "title", title_words(F.col("title")).alias("words")).checkpoint()
    sets = worded.where(F.size("words") > 0).groupBy("words").agg(F.count("*").alias("titles"))
    if sets.isEmpty():
        return works.select("doi", "title", F.lit(None).cast("int").alias("area"), F.lit(None).cast("array<string>").alias("terms"))
    areas = clustered(sets.select("words"), k, seed).checkpoint()
    counts = (areas.join(sets, "words").select("area", "titles", F.explode("words").alias("word"))
              .groupBy("area", "word").agg(F.sum("titles").alias("here")))
    overall = counts.groupBy("word").agg(F.sum("here").alias("all"))
    total = sets.agg(F.sum("titles")).first()[0]
    weak = (F.col("here") < 2) | (2 * F.col("all") > total)  # says little; only taken if an area has no other word
    order = Window.partitionBy("area").orderBy("weak", F.desc("fit"), "word")
    best = (counts.join(overall, "word").select("area", "word", weak.alias("weak"), (F.col("here") * F.col("here") / F.col("all")).alias("fit"))
            .withColumn("place", F.row_number().over(order)).where((F.col("place") <= TERMS) & (~F.col("weak") | (F.col("place") == 1)))
            .groupBy("area").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("best")))
    named = areas.join(F.broadcast(best), "area").select("words", "area", F.col("best.word").alias("terms"))  # one row for each area
    return worded.join(named, "words", "left").select("doi", "title", "area", "terms")


def emerging_institutions(final: DataFrame, areas: DataFrame, last_year: int) -> DataFrame:
    """The institutions of each research area with their output and its growth, and their ranks by both.

    areas is the result of research_areas. Works count once for each
    institution. growth compares the works of last_year and the year before
    with those of the two years before these.
    """
    year = F.nullif(F.regexp_extract("published_date", r"^\d{4}", 0), F.lit("")).cast("int")
    works = (final.where("affiliation is not null and country is not null").groupBy("affiliation", "country", "doi").agg(F.min(year).alias("year"))
             .join(areas.where("area is not null").select("doi", "area", "terms"), "doi"))
    between = lambda first, last: F.count_if(F.col("year").between(first, last))
    counts = (works.groupBy("area", F.col("affiliation").alias("institution"), "country")
              .agg(F.first("terms").alias("terms"), F.count("*").alias("works"), between(last_year - 1, last_year).alias("recent_works"),
                   between(last_year - 3, last_year - 2).alias("earlier_works"))
              .withColumn("growth", F.col("recent_works") - F.col("earlier_works")))
    rank = lambda by: F.row_number().over(Window.partitionBy("area").orderBy(F.desc(by), "institution", "country"))
    return counts.select("area", "terms", "institution", "country", "works", "recent_works", "earlier_works", "growth",
                         rank("works").alias("output_rank"), rank("growth").alias("growth_rank"))
