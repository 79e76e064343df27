"""Streaming loads: keep catalog tables upserted as uploads arrive.

Each job reads its upload tables as streams, tags every row with its kind and
unions them by name into one stream, so one micro-batch can carry publication lines and
enrichment lists together and a single `foreachBatch` sink keeps all the state
consistent. The state (winning lines and lists, plus the maintained table) lies in buckets
by DOI (see `sources.buckets`). A micro-batch reads only the buckets of the DOIs that it brings, and writes only what
it changes, beside the rows that are there; all tables are committed as one version. Readers
take the latest of each DOI. After a number of batches the rows that were replaced are left out.

Restart safety: the stream's checkpoint records which files each batch read, and version n + 1
is that of batch n. When a batch is replayed after a stop, the sink finds its
version and does nothing, so no upload is lost or applied twice. Because a
winner is a maximum over (upload_id, row_no), batches may also arrive in any
order or split.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citeweave.operators.catalog import current_authorships, current_publications
from citeweave.operators.loading import winning_lines, winning_lists
from citeweave.operators.uploads import quarantine
from citeweave.sources.buckets import Version, bucket_of, commit, current, read_table, with_changes, writes
from citeweave.sources.store import ensure_checkpoint_dir

LINES = "lines"
QUARANTINE = "quarantine"
AUTHOR_LISTS = "author_lists"
AUTHORSHIPS = "authorships"
REFERENCE_LISTS = "reference_lists"
COUNTS = "citation_counts"
_PERSON = ("person_key", "orcid", "given_name", "family_name")
_LOADED = ("upload_id", "row_no", "id", "publication_year")  # the columns that tell which publications are loaded
_MOST_WRITES = 16  # so many batches are stored beside each other before replaced rows are left out


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all sources' rows, each tagged with its kind in column `kind`.

    The sources share only `upload_id`; a row carries NULL in the other
    sources' columns, and the sink selects each kind's own columns again.
    """
    parts = [s.withColumn("kind", F.lit(kind)) for kind, s in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _rows(batch: DataFrame, kind: str, schema: StructType) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(*schema.fieldNames())


def _buckets(dois: list[DataFrame], base: Version) -> set[int]:
    """The buckets of all DOIs in tables of one column."""
    places = reduce(DataFrame.union, dois).toDF("doi").select(bucket_of(F.col("doi"), base.buckets).alias("bucket")).distinct()
    return {r.bucket for r in places.collect()}  # at most one row per bucket


def _stored(spark: SparkSession, base: Version, name: str, like: DataFrame, touched: set[int]) -> DataFrame:
    """The rows that a version has in some buckets of a table, replaced ones too; none if it doesn't have the table yet."""
    return read_table(spark, base, name, touched) if name in base.folders else like.where("false")


def _latest_authors(lists: DataFrame) -> DataFrame:
    """Per DOI, the authors that its latest batch found."""
    return lists.groupBy("doi").agg(F.max_by("people", "batch").alias("people"), F.max("batch").alias("batch"))


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("cited_doi").agg(F.sum("citations").alias("citations")).where("citations > 0")


# Per table: the column that deals it into buckets, and what leaves out the rows that later ones replace.
_CURRENT = {
    LINES: ("id", winning_lines),
    AUTHOR_LISTS: ("doi", lambda lists: winning_lists(lists, "authors")),
    REFERENCE_LISTS: ("doi", lambda lists: winning_lists(lists, "cited_dois")),
    AUTHORSHIPS: ("doi", _latest_authors),
    COUNTS: ("cited_doi", _total),
}


def _tidied(spark: SparkSession, root: str, base: Version) -> Version:
    """The version without replaced rows, if its buckets came in many writes."""
    long = [name for name in _CURRENT if writes(base, name) >= _MOST_WRITES]
    tables = {n: (_CURRENT[n][1](read_table(spark, base, n)).select(*read_table(spark, base, n).columns), F.col(_CURRENT[n][0])) for n in long}
    return with_changes(spark, root, base, tables, dict.fromkeys(long, set(range(base.buckets)))) if long else base


Merge = Callable[[DataFrame, Version], tuple[dict[str, tuple[DataFrame, Column]], dict[str, set[int]]]]


def _start(streams: dict[str, DataFrame], merge: Merge, root: str, checkpoint: str, available_now: bool, name: str, buckets: int) -> StreamingQuery:
    """Start a stream whose batches are merged into the buckets of `root`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        base = current(spark, root, buckets)
        if base.number > batch_id:
            return
        base = _tidied(spark, root, base)
        batch.persist()  # each step selects its own kind of rows, and would read the files of all kinds again
        try:
            if commit(spark, root, with_changes(spark, root, base, *merge(batch, base), added=_CURRENT)) is None:
                raise RuntimeError(f"another stream writes to {root}")
        finally:
            batch.unpersist()

    writer = tagged_union(streams).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def publication_upserts(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Keep the publications table upserted from a stream of publication lines.

    Each version holds the winning lines of its batches (with their upload_id and row_no, which
    tell the current one) and the last batch's quarantined lines.
    """
    schema = lines.schema

    def merge(batch: DataFrame, base: Version):
        rows = _rows(batch, LINES, schema)
        everywhere = set(range(base.buckets))
        return {LINES: (winning_lines(rows), F.col("id")), QUARANTINE: (quarantine(rows), F.col("upload_id"))}, {LINES: everywhere, QUARANTINE: everywhere}

    return _start({LINES: lines}, merge, root, checkpoint, available_now, "publication_upserts", buckets)


def read_publications(spark: SparkSession, root: str) -> DataFrame | None:
    """The current publications table of a publication_upserts folder."""
    version = current(spark, root)
    return current_publications(read_table(spark, version, LINES)) if version.number else None


def authorship_upserts(lines: DataFrame, author_lists: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Keep the authorships table upserted from streams of publication lines and author lists.

    Lists whose publication has not arrived stay in the list state (pending)
    and produce authorships in the batch that loads the publication.
    """
    lines = lines.select(*_LOADED)
    line_schema, list_schema = lines.schema, author_lists.schema

    def merge(batch: DataFrame, base: Version):
        spark = batch.sparkSession
        new_lines = winning_lines(_rows(batch, LINES, line_schema)).checkpoint()
        new_lists = winning_lists(_rows(batch, AUTHOR_LISTS, list_schema), "authors").checkpoint()
        touched = _buckets([new_lines.select("id"), new_lists.select("doi")], base)
        changed = new_lines.select(F.col("id").alias("doi")).union(new_lists.select("doi")).distinct()
        lists = _stored(spark, base, AUTHOR_LISTS, new_lists, touched).join(changed, "doi", "left_semi").unionByName(new_lists)
        loaded = _stored(spark, base, LINES, new_lines, touched).select("id").union(new_lines.select("id")).toDF("doi").join(changed, "doi", "left_semi").distinct()
        people = current_authorships(lists, loaded).groupBy("doi").agg(F.collect_list(F.struct(*_PERSON)).alias("people"))
        found = changed.join(people, "doi", "left").select("doi", F.coalesce("people", F.array().cast(people.schema["people"].dataType)).alias("people"), F.lit(base.number).alias("batch"))
        tables = {LINES: (new_lines, F.col("id")), AUTHOR_LISTS: (new_lists, F.col("doi")), AUTHORSHIPS: (found, F.col("doi"))}
        return tables, dict.fromkeys(tables, touched)

    return _start({LINES: lines, AUTHOR_LISTS: author_lists}, merge, root, checkpoint, available_now, "authorship_upserts", buckets)


def read_authorships(spark: SparkSession, root: str) -> DataFrame | None:
    version = current(spark, root)
    return _latest_authors(read_table(spark, version, AUTHORSHIPS)).select("doi", F.inline("people")) if version.number else None


def _cited(lists: Column) -> Column:
    """The distinct DOIs in a list, trimmed; blank ones are none."""
    return F.array_distinct(F.filter(F.transform(lists, lambda raw: F.regexp_replace(raw, r"^\s+|\s+$", "")), lambda doi: doi != ""))


def _counted(these: str, others: str, n: int) -> Column:
    """The DOIs in one list but not in the other, each counted as `n` citations."""
    return F.transform(F.array_except(these, others), lambda doi: F.struct(doi.alias("cited_doi"), F.lit(n).cast("bigint").alias("citations")))


def citation_count_upserts(lines: DataFrame, reference_lists: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Keep incoming citation counts current from streams of publication lines and reference lists.

    A revised list replaces the earlier one (its dropped edges stop counting);
    an edge counts once both its DOIs are loaded, whichever arrives first. Each batch stores how many edges
    it brings and removes per DOI, which add up to the counts, so other lists are never read again. Counts of DOIs that aren't loaded yet are kept, and left out on reading.
    """
    lines = lines.select(*_LOADED)
    line_schema, list_schema = lines.schema, reference_lists.schema
    latest, none = F.struct("upload_id", "cited_dois"), F.array().cast("array<string>")

    def merge(batch: DataFrame, base: Version):
        spark = batch.sparkSession
        new_lines = winning_lines(_rows(batch, LINES, line_schema)).checkpoint()
        new_lists = winning_lists(_rows(batch, REFERENCE_LISTS, list_schema), "cited_dois").checkpoint()
        touched = _buckets([new_lines.select("id"), new_lists.select("doi")], base)
        arrived = new_lines.select(F.col("id").alias("doi"), F.lit(True).alias("arrived"))
        news = new_lists.select("doi", latest.alias("new")).join(arrived, "doi", "full")
        changed = new_lines.select(F.col("id").alias("doi")).union(new_lists.select("doi"))
        old_lists = _stored(spark, base, REFERENCE_LISTS, new_lists, touched).join(changed, "doi", "left_semi").groupBy("doi").agg(F.max(latest).alias("old"))
        old_lines = _stored(spark, base, LINES, new_lines, touched).select(F.col("id").alias("doi")).join(changed, "doi", "left_semi").distinct()
        both = news.join(old_lists, "doi", "left").join(old_lines.withColumn("loaded", F.lit(True)), "doi", "left")
        # What each changed publication cited before and cites now, in one row; only the difference is sent to the cited ones.
        both = both.select(F.when(F.col("loaded"), _cited(F.col("old.cited_dois"))).alias("before"),
                           F.when(F.coalesce("loaded", "arrived"), _cited(F.greatest("old", "new")["cited_dois"])).alias("now"))
        both = both.select(F.coalesce("before", none).alias("before"), F.coalesce("now", none).alias("now"))
        difference = both.select(F.inline(F.concat(_counted("now", "before", 1), _counted("before", "now", -1)))).groupBy("cited_doi").agg(F.sum("citations").alias("citations")).where("citations != 0")
        tables = {LINES: (new_lines, F.col("id")), REFERENCE_LISTS: (new_lists, F.col("doi")), COUNTS: (difference, F.col("cited_doi"))}
        return tables, {LINES: touched, REFERENCE_LISTS: touched, COUNTS: set(range(base.buckets))}

    return _start({LINES: lines, REFERENCE_LISTS: reference_lists}, merge, root, checkpoint, available_now, "citation_count_upserts", buckets)


def read_citation_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """Incoming citations per loaded DOI."""
    version = current(spark, root)
    if not version.number:
        return None
    return _total(read_table(spark, version, COUNTS)).join(read_table(spark, version, LINES).select(F.col("id").alias("cited_doi")), "cited_doi", "left_semi")
