"""Study parameters and session settings."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

DEFAULT_AS_OF = dt.date(2026, 2, 2)


@dataclass(frozen=True)
class StudyParams:
    """Parameters of one competitor study.

    base_issn: the journal the study is about; when None it is inferred from
        the landed link responses (the journal whose works were asked for).
    as_of: the harvest date; the window is the five full calendar years
        before it.
    top_n: how many competitors to keep.
    k_min, k_max: the range of cluster counts tried per region.
    min_region_rows: regions with fewer institutions are not clustered.
    seed: seed of the k-means initialisation order.
    silhouette_block: about how many distinct feature vectors of a region a
        task compares with as many others; every vector is scored.
    keep_undated: whether works without a year count as inside the window.
    null_author_matches: whether authors without an id count as one author
        when authors of the base journal are marked.
    count_lead_works: whether an institution's leadership share counts works
        (with a lead author of its own) instead of authorship rows.
    """

    base_issn: str | None = None
    as_of: dt.date = DEFAULT_AS_OF
    years: int = 5
    top_n: int = 10
    k_min: int = 2
    k_max: int = 10
    min_region_rows: int = 3
    seed: int = 42
    silhouette_block: int = 4000
    keep_undated: bool = True
    null_author_matches: bool = True
    count_lead_works: bool = False
    extra_excluded_issns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def from_year(self) -> int:
        return self.as_of.year - self.years

    @property
    def until_year(self) -> int:
        return self.as_of.year - 1

    def with_base(self, base_issn: str) -> "StudyParams":
        return replace(self, base_issn=base_issn)


def recommended_conf() -> dict[str, str]:
    """Session settings the study's plans are written for.

    AQE re-plans joins from runtime sizes (broadcasting only sides that are
    measured small), coalesces small shuffle partitions and splits skewed
    ones; the hot DOI of the link table and the null author id rely on it.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": "256MB",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Intermediate tables, stores and streaming checkpoints live under it, so
    that a lost executor or a restarted job finds them again.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by "
                "the cluster before running a study")
        # A single-machine session: its own scratch folder is shared by all
        # of its executors.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="citescope-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")
