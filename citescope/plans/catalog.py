"""The study's jobs as functions of (spark, root).

`root` is the folder holding the landed tables (work_pages, work_records,
venue_lookups, link_records, journal_lookups as Parquet). Each function
builds its table from the landed responses; the ones whose stage stores
outputs write them to the study's run folder (under the session's
checkpoint directory) and return what was written, read back.
The base journal is inferred from the link responses and the harvest date
defaults to 2026-02-02; pass a Study for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope import schemas
from citescope.operators import (areas, clustering, communities, coupling, enrich, harvest, institutions, journals, leads,
                                 links, people, quality, requests, sketches, variants, views, works)
from citescope.plans.study import Study
from citescope.sources import jsonio, store
from citescope.sources.interim import kept
from citescope.sources.landed import (malformed_bodies, read_landed, response_status,
                                      stored_usable_responses)
from citescope.sources.layout import laid_out


def study(spark: SparkSession, root: str) -> Study:
    """A study for one output: nothing is persisted, so a query leaves no
    cached blocks behind; within its single plan Spark reuses identical
    subtrees (the shared usable-response scans) by itself."""
    return Study(spark, root, persist=False)


# Harvest ---------------------------------------------------------------------

def harvest_base_articles(spark: SparkSession, root: str) -> DataFrame:
    """Base journal articles in the window; stores them partitioned by
    journal with a manifest row."""
    s = study(spark, root)
    s.write_base_articles()
    return s.read_base_articles().select(*harvest.ARTICLE_COLS)


def harvest_base_authors(spark: SparkSession, root: str) -> DataFrame:
    """One row per authorship of the base articles; stores the authors and
    the ledger of article rows without a usable work record."""
    s = study(spark, root)
    s.write_base_authors()
    return s.read_base_authors()


def harvest_links(spark: SparkSession, root: str) -> DataFrame:
    """Incoming and outgoing links of the base articles, stored per mode."""
    s = study(spark, root)
    s.write_links()
    return jsonio.read_jsonl(spark, s.out("links"), schemas._struct(
        [("source_doi", schemas.S), ("related_doi", schemas.S), ("mode", schemas.S)])) \
        .select("mode", "source_doi", "related_doi")


def resolve_link_journals(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).journal_map.select("doi", "journal", "issn")


def competitor_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every journal scored by shared links and ranked; stores the ranking."""
    s = study(spark, root)
    s.write_ranking()
    return jsonio.read_json_array(spark, s.out("competitors_citations"), schemas.RANKING)


def top_competitors(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    s.write_top()
    schema = schemas._struct([("position", schemas.I), ("journal", schemas.S), ("issn", schemas.S),
                              ("references", schemas.L), ("citations", schemas.L),
                              ("total_score", schemas.L)])
    return jsonio.read_json_array(spark, s.out("top_competitors"), schema)


def harvest_competitor_articles(spark: SparkSession, root: str) -> DataFrame:
    """Competitor articles in the base window, stored per competitor, with
    manifest rows and ledgers of failed and empty journals."""
    s = study(spark, root)
    s.write_competitor_articles()
    return s.read_competitor_articles()


def harvest_competitor_authors(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    s.write_competitor_authors()
    return s.read_competitor_authors()


def final_database(spark: SparkSession, root: str) -> DataFrame:
    """The enriched authorship table; stored with explicit nulls, plus its
    null audit."""
    s = study(spark, root)
    s.write_final()
    return s.read_final()


def error_report(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    s.write_error_report()
    return s.read_error_report()


def institution_features(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).features


def region_clusters(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return s.region_clusters(_checkpointed_features(s))


def _checkpointed_features(s: Study) -> DataFrame:
    """The institution features, checkpointed: the clustering runs many
    small jobs over them, and the lineage behind them is the whole study."""
    return s.features.checkpoint(eager=True)


# Scans and envelopes -----------------------------------------------------------

def scan_work_pages(spark: SparkSession, root: str) -> DataFrame:
    return study_free_pages(spark, root).transform(harvest.scan_work_pages)


def study_free_pages(spark: SparkSession, root: str) -> DataFrame:
    return stored_usable_responses(spark, root, "work_pages", schemas.WORK_PAGE_BODY,
                                   ("request_key", "page"))


def work_item_dates(spark: SparkSession, root: str) -> DataFrame:
    return harvest.work_item_dates(study_free_pages(spark, root))


_BODY_OF = {"work_records": schemas.WORK_RECORD_BODY, "venue_lookups": schemas.VENUE_BODY,
            "journal_lookups": schemas.JOURNAL_BODY}


def latest_usable_response(spark: SparkSession, root: str, table: str = "work_records") -> DataFrame:
    """Per request key of a lookup table: its usable response, or none."""
    return response_status(read_landed(spark, root, table),
                           stored_usable_responses(spark, root, table, _BODY_OF[table]))


def malformed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per landed table and request key: status-200 responses whose body is
    missing or does not parse. Such responses are never used (a later or
    other attempt may be), and they never stop a job; this table counts them."""
    out = None
    for table, schema in [("work_pages", schemas.WORK_PAGE_BODY), *_BODY_OF.items()]:
        bad = (malformed_bodies(read_landed(spark, root, table), schema)
               .where(F.col("malformed") > 0)
               .select(F.lit(table).alias("table"), "request_key", "malformed"))
        out = bad if out is None else out.unionByName(bad)
    return out


def harvest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Year window and retrieval date of each harvested journal; stored with the study's outputs."""
    s = study(spark, root)
    s.write_manifest()
    return s.read_manifest()


def journal_harvest_status(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).harvest_status


def harvest_summary(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return harvest.harvest_summary(s.pages, s.records)


# Links -------------------------------------------------------------------------

def extract_link_dois(spark: SparkSession, root: str) -> DataFrame:
    return links.extract_link_dois(read_landed(spark, root, "link_records"))


def related_dois(spark: SparkSession, root: str) -> DataFrame:
    return links.related_dois(study(spark, root).links)


def doi_link_counts(spark: SparkSession, root: str) -> DataFrame:
    return links.doi_link_counts(study(spark, root).links)


def journal_link_counts(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return links.journal_link_counts(s.links, s.journal_map)


def venue_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return links.venue_source_mix(study(spark, root).journal_map)


def valid_competitor_issns(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).valid_issns


def journal_titles(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).titles


def citation_network(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).citation_network


# Final table and quality -----------------------------------------------------------

def journal_author_flags(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return enrich.journal_author_flags(s.final, s.base_issn)


def report_journal_names(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).report_names


def classify_country_region(spark: SparkSession, root: str) -> DataFrame:
    """Every first-institution country code of usable work records, with its
    region and the authorships that carry it."""
    from citescope.functions import classify_region
    recs = stored_usable_responses(spark, root, "work_records", schemas.WORK_RECORD_BODY)
    codes = recs.select(F.explode("record.authorships").alias("a")) \
        .select(F.get(F.col("a.institutions"), 0)["country_code"].alias("country"))
    return codes.groupBy("country").agg(F.count("*").alias("authorships")) \
        .select("country", classify_region(F.col("country")).alias("region"), "authorships")


def failed_author_lookups(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).base_failed


def missing_author_dois(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).missing_author_dois


def base_error_rate(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return quality.base_error_rate(s.base_articles, s.base_failed)


def competitor_article_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return quality.competitor_article_coverage(s.valid_issns, s.manifest, s.competitor_articles)


def competitor_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).competitor_rates


def pooled_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.pooled_error_rate(study(spark, root).competitor_rates)


def journal_author_counts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.journal_author_counts(study(spark, root).final)


def journal_null_audit(spark: SparkSession, root: str) -> DataFrame:
    return enrich.journal_null_audit(study(spark, root).final)


def failure_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Writes the run's ledgers (base and competitor harvests) and reads them
    back as one table."""
    s = study(spark, root)
    s.write_base_authors()
    s.write_competitor_articles()
    s.write_competitor_authors()
    return s.failure_ledgers()


# Institutions and clusters -------------------------------------------------------------

def institution_publications(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return institutions.institution_publications(s.final, s.base_issn)


def institution_oa_share(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return institutions.institution_oa_share(s.final, s.base_issn)


def institution_leadership_share(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return institutions.institution_leadership_share(s.final, s.base_issn)


def institution_journal_publications(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return institutions.institution_journal_publications(s.final, s.base_issn)


def minmax_scale_by_region(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return clustering.minmax_scale_by_region(s.features, s.params.min_region_rows)


def small_region_fallback(spark: SparkSession, root: str) -> DataFrame:
    s = study(spark, root)
    return clustering.small_region_fallback(s.features, s.params.min_region_rows)


def _fits(spark: SparkSession, root: str):
    s = study(spark, root)
    scaled = clustering.minmax_scale_by_region(_checkpointed_features(s), s.params.min_region_rows)
    assigned, centroids, _ = clustering.kmeans_by_region(scaled, s.params)
    return s, scaled, assigned, centroids


def kmeans_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Centroids and member counts of every (region, k) fit."""
    return _fits(spark, root)[3]


def silhouette_by_region(spark: SparkSession, root: str) -> DataFrame:
    s, _, assigned, _ = _fits(spark, root)
    return clustering.silhouette_by_region(assigned, s.params)


def select_best_k(spark: SparkSession, root: str) -> DataFrame:
    """Per institution of the clustered regions: the label under the best k."""
    s, scaled, assigned, _ = _fits(spark, root)
    best = clustering.select_best_k(clustering.silhouette_by_region(assigned, s.params))
    labels = assigned.join(best, ["region", "k"]).select(
        "region", *clustering.FEATURES, F.col("label").alias("region_cluster"),
        F.col("k").alias("region_cluster_k"), F.col("score").alias("silhouette"))
    return scaled.join(labels, ["region", *clustering.FEATURES]).select(
        *clustering.KEY, "region", "region_cluster", "region_cluster_k", "silhouette")


SAMPLE_SIZE = 200


def sampled_silhouette_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Silhouettes estimated on a deterministic hash sample of about
    SAMPLE_SIZE distinct points per region (all of them where a region has
    no more)."""
    s, _, assigned, _ = _fits(spark, root)
    return clustering.silhouette_by_region(assigned, s.params, sample=SAMPLE_SIZE)


# Dashboard views ------------------------------------------------------------------

def top_institutions_by_year(spark: SparkSession, root: str) -> DataFrame:
    return views.top_institutions_by_year(study(spark, root).final)


def coauthorship_edges(spark: SparkSession, root: str) -> DataFrame:
    return study(spark, root).coauthorship_edges


def cluster_collaboration(spark: SparkSession, root: str) -> DataFrame:
    """Co-authorship weights between clusters; the final table behind both is made once."""
    s = study(spark, root)
    final = kept(s.final)
    features = institutions.institution_features(final, s.base_issn, s.params.count_lead_works).checkpoint(eager=True)
    return views.cluster_collaboration(s.region_clusters(features), views.coauthorship_edges(final))


def collaboration_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of institutions that publish together more than with others."""
    return communities.collaboration_communities(*study(spark, root).coauthorship_links)


def journal_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return views.journal_trend_by_year(study(spark, root).final)


def publication_cube(spark: SparkSession, root: str) -> DataFrame:
    return views.publication_cube(study(spark, root).final)


def republish_journal_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the base and competitor articles as a new snapshot of the
    per-journal article store and reads the store's current state back."""
    s = study(spark, root)
    base = s.base_articles.withColumn("source_issn", F.lit(s.base_issn))
    rows = s.competitor_articles.unionByName(base)
    root_dir = s.out("article_store")
    store.publish(rows, root_dir)
    return store.current(spark, root_dir)


def author_journal_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Authors who publish both in the base journal and in a competitor."""
    s = study(spark, root)
    return enrich.author_journal_overlap(s.final, s.base_issn)


def institution_collaboration_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Co-authorship weights between world regions."""
    return views.collaboration_by_region(study(spark, root).coauthorship_edges)


def journal_impact_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The base journal's two-year impact in each of the last three full years."""
    s = study(spark, root)
    citations = links.harvest_links(s.base_articles, s.landed("link_records").where(F.col("mode") == links.CITATIONS), "creation")
    return views.journal_impact_by_year(s.base_articles, citations, [s.params.as_of.year - n for n in (3, 2, 1)])


def next_harvest_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests that the study needs and that have no usable response yet."""
    s = study(spark, root)
    articles = (s.base_articles.select("doi", F.lit(True).alias("is_base"))
                .union(s.competitor_articles.select("doi", F.lit(False))))
    needed = requests.needs(s.base_issn, s.valid_issns, articles, links.related_dois(s.links).select("doi"), s.venues, s.final)
    usable = {"work_pages": s.pages, "work_records": s.records, "venue_lookups": s.venues, "journal_lookups": s.journals}
    return requests.next_requests(needed, {name: s.landed(name) for name in [*usable, "link_records"]}, usable)


def merge_institution_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of an institution with the institution it belongs to."""
    return variants.merge_institution_variants(study(spark, root).final)


def institution_leads(spark: SparkSession, root: str) -> DataFrame:
    """Institutions by how likely they are to publish in the base journal next year."""
    s = study(spark, root)
    return leads.institution_leads(s.final, s.base_issn, s.params.until_year)


# Identities and themes -------------------------------------------------------------------

def research_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Works of the final table grouped into k research areas by their titles."""
    return _areas(study(spark, root), k)


def _areas(s: Study, k: int) -> DataFrame:
    titles = harvest.records_by_doi(s.records).select("doi", F.col("record.title").alias("title"))
    return areas.research_areas(s.final.select("doi").distinct().join(titles, "doi", "left"), k, s.params.seed)


def emerging_institutions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The institutions of each research area by output and by growth."""
    s = study(spark, root)
    return areas.emerging_institutions(s.final, _areas(s, k), s.params.until_year)


def mergeable_publication_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct works, institutions and authors for every span of years and journal, estimated from stored summaries."""
    return sketches.publication_spans(kept(sketches.summaries(study(spark, root).final)))


def journal_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every ISSN with the journal it belongs to, and how that journal competes under all its ISSNs."""
    s = study(spark, root)
    return journals.journal_identities(s.journals, s.landed("journal_lookups"), s.ranking, s.base_issn)


def author_identities(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every authorship of the final table."""
    return people.author_identities(study(spark, root).final)


def coupled_articles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of base articles with similar reference lists."""
    return coupling.coupled_articles(study(spark, root).links)


def work_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One flat record for each work, stored by DOI so that joins on it need no shuffle of this table."""
    s = study(spark, root)
    return laid_out(works.work_catalog(s.records, s.venues, s.links), "work_catalog", "doi")
