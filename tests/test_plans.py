"""Physical plan checks: no Python UDF in the catalog jobs, no Cartesian products,
filters and pruned columns reach the scans, and saved catalogs prune year partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from citeweave.operators.catalog import build_catalog
from citeweave.operators.lookups import publications_in_year
from citeweave.operators.uploads import uploads_about
from citeweave.plans import catalog_jobs as cj
from citeweave.plans import graph_jobs as gj
from citeweave.plans import profile_jobs as pj
from citeweave.sources.store import new_work_dir, read_catalog, write_catalog
from citeweave.sources.tables import Uploads


def plan_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_catalog_jobs_stay_in_the_jvm(spark, fixture_tables):
    for job in (cj.nested_publications, cj.most_cited_publication, cj.derive_venues, cj.citation_counts,
                gj.federated_publications, gj.graph_venues):
        text = plan_text(job(spark, fixture_tables))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, job.__name__
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, fixture_tables):
    text = plan_text(cj.journal_articles(spark, fixture_tables))
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "upload_id" in line]
    assert scan and all("modified_at" not in line for line in scan)
    graph_scan = plan_text(gj.graph_venues(spark, fixture_tables))
    assert "PushedFilters: [In(predicate" in graph_scan
    assert "PushedFilters: [In(id" in plan_text(cj.distinct_publishers(spark, fixture_tables))
    batch = plan_text(Uploads.read(spark, fixture_tables).only([1, 2]).pub_records)
    pushed = [line for line in batch.splitlines() if "PushedFilters" in line]
    assert pushed and "upload_id" in pushed[0]


def test_records_of_a_few_publications_filter_the_uploads_first(spark, fixture_tables):
    about = uploads_about(Uploads.read(spark, fixture_tables), ["doi:A"])
    for table, key in ((about.pub_records, "id"), (about.venue_id_lists, "doi"), (about.reference_lists, "doi")):
        text = plan_text(table)
        assert f"EqualTo({key},doi:A)" in text or f"In({key}" in text
    assert about.pub_records.count() < Uploads.read(spark, fixture_tables).pub_records.count()


def test_venue_jobs_leave_venue_ids_alone(spark, fixture_tables):
    for job in (cj.venue_publishers, cj.entity_keys, cj.entity_counts):
        assert "venue_id_lists" not in plan_text(job(spark, fixture_tables)), job.__name__


def test_histogram_reads_saved_counts(spark, fixture_tables):
    assert "parquet" not in plan_text(pj.papers_per_author_histogram(spark, fixture_tables))


def test_saved_catalog_prunes_year_partitions(spark, fixture_tables):
    cat = build_catalog(Uploads.read(spark, fixture_tables))
    version = write_catalog(spark, cat, new_work_dir(spark, "plans"))
    saved = read_catalog(spark, version)
    # A lookup computes its selection once; the selection's scan is where the year prunes files.
    selection = saved.publications.where(F.col("publication_year") == 2019).select("doi")
    text = plan_text(selection)
    assert "PartitionFilters: [isnotnull(publication_year" in text
    assert {r.doi for r in publications_in_year(saved, 2019).collect()} == {"doi:A", "doi:E"}


def test_citations_are_counted_before_the_join(spark, fixture_tables):
    """A heavily cited publication is one row when it meets the publications table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(cj.citation_counts(spark, fixture_tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftSemi" in plan[:plan.index("count(1)")]
