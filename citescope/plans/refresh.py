"""The whole study from landed responses, restartable after a stop.

Stages run in the order of the study (articles, authors, links, ranking,
competitors, their articles and authors, final table, error report,
clusters). Each stage writes its outputs into the study's run folder, then
appends one row to the run's stage log. A rerun reads the log and skips
every stage already logged. The folder is named by the landed files and the
parameters, so new landings start a new run, while a run stopped by a lost driver or cluster
resumes at the first unfinished stage; a stage stopped half-way is simply
run again, since every write replaces its own outputs.

The clustering stage reads the stored final table rather than its lineage,
so a resumed run does not recompute the earlier stages to feed it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from citescope import schemas
from citescope.config import StudyParams
from citescope.operators import clustering, institutions
from citescope.plans.study import Study
from citescope.sources import jsonio
from citescope.sources.jsonio import path_exists

LOG = StructType([
    StructField("step", IntegerType()),
    StructField("stage", StringType()),
    StructField("output", StringType()),
    StructField("rows", LongType()),
    StructField("finished_at", TimestampType()),
])


def _stages(s: Study) -> list[tuple[str, str, Callable[[], None], Callable[[], DataFrame]]]:
    """(stage, output folder, write, read back) in run order."""
    spark = s.spark

    def write_clusters() -> None:
        final = s.read_final()
        features = institutions.institution_features(final, s.base_issn).checkpoint(eager=True)
        clusters = clustering.region_clusters(features, s.params)
        jsonio.write_jsonl(clusters, s.out("region_cluster"))

    def read_clusters() -> DataFrame:
        return jsonio.read_jsonl(spark, s.out("region_cluster"), schemas.REGION_CLUSTER)

    return [
        ("base_articles", "base_articles", s.write_base_articles, s.read_base_articles),
        ("base_authors", "base_authors", s.write_base_authors, s.read_base_authors),
        ("links", "links", s.write_links, s.read_links),
        ("ranking", "competitors_citations", s.write_ranking,
         lambda: jsonio.read_json_array(spark, s.out("competitors_citations"), schemas.RANKING)),
        ("top_competitors", "top_competitors", s.write_top,
         lambda: jsonio.read_json_array(spark, s.out("top_competitors"), schemas.RANKING)),
        ("competitor_articles", "competitor_articles", s.write_competitor_articles,
         s.read_competitor_articles),
        ("competitor_authors", "competitor_authors", s.write_competitor_authors,
         s.read_competitor_authors),
        ("final_database", "final_database", s.write_final, s.read_final),
        ("error_report", "error_report", s.write_error_report, s.read_error_report),
        ("region_clusters", "region_cluster", write_clusters, read_clusters),
    ]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(path)


def run_study(spark: SparkSession, root: str, params: StudyParams | None = None,
              run_dir: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) every stage; returns the stage log with a `resumed`
    flag on the stages that an earlier run had finished.

    `stop_after` ends the run after the named stage, as a stop would.
    """
    s = Study(spark, root, params, run_dir)
    log_path = s.out("_stage_log")
    done = {r["stage"] for r in read_log(spark, log_path).select("stage").collect()}
    try:
        for step, (stage, folder, write, read_back) in enumerate(_stages(s), 1):
            if stage not in done:
                write()
                rows = read_back().count()
                entry = [(step, stage, s.out(folder), rows, dt.datetime.now(dt.timezone.utc))]
                spark.createDataFrame(entry, LOG).write.mode("append").parquet(log_path)
            if stage == stop_after:
                break
    finally:
        s.release()
    resumed = F.coalesce(F.col("stage").isin(sorted(done)), F.lit(False)) if done else F.lit(False)
    return read_log(spark, log_path).withColumn("resumed", resumed).orderBy("step")


def full_study_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run or resume the whole study over the landed tables in `root`."""
    return run_study(spark, root)
