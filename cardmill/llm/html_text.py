"""Main-text extraction using a per-host majority vote on the article's container path.

Single-page heuristics can fail, e.g. on a short article with a long sidebar, but work for most pages of a host. Each
page scores its containers and votes for the path of the best one. A consensus path is one chosen by a majority of the
pages that contain it, so a host can have one per template. A second pass extracts the text at those paths.
Voting shuffles only pre-aggregated counts, so it is robust to skewed hosts.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.html_pages import Page
from cardmill.llm.texts import map_batches, map_texts, iter_text_slices, encode_utf8
from cardmill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from cardmill.workspace import checkpoint

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, templates_per_host: int = 64
) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url`, `text` and a `by_consensus` flag.

    Character references are decoded, whitespace is collapsed within each block, and blocks are joined with newlines.
    A page with no host or no matching consensus path falls back to its own best container. Ties between paths are
    broken deterministically, and ties between containers by document order. Null or empty HTML yields empty text;
    long HTML is not truncated. Every row votes and produces an output row, including duplicates and rows with a null
    id. Other columns are ignored.

    `templates_per_host` caps the size of the path array joined to each page and does not affect the result. For hosts
    with more consensus paths than that, pages are joined on their own paths instead, at the cost of an extra parse.
    """
    url = F.col("url").cast("string")
    host = F.nullif(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))
    host_pages = pages.select(
        F.col("page_id").cast("long"), url, host.alias("host"), encode_utf8("html")
    )

    voting_pages = host_pages.filter(F.col("host").isNotNull()).select("host", "text")
    majority_votes = (
        map_batches(
            voting_pages, _count_votes, "host string, path long, votes long, pages long"
        )
        .groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"), F.sum("pages").alias("pages"))
        .filter((F.col("votes") >= min_votes) & (2 * F.col("votes") > F.col("pages")))
    )
    consensus_paths = checkpoint(majority_votes.drop("pages"))
    overflow_hosts = (
        consensus_paths.groupBy("host")
        .count()
        .filter(F.col("count") > templates_per_host)
        .select("host")
    )
    overflow_hosts = materialize_and_broadcast_if_small(
        overflow_hosts, F.octet_length("host")
    )
    with_paths = _join_host_paths(
        *(
            lookup_join(df, overflow_hosts, "host", "left_anti")
            for df in (host_pages, consensus_paths)
        )
    )
    if not overflow_hosts.isEmpty():
        with_paths = with_paths.unionByName(
            _join_best_page_path(
                lookup_join(host_pages, overflow_hosts, "host", "left_semi"),
                consensus_paths,
            )
        )
    return map_batches(
        with_paths,
        _extract_text_batches,
        "page_id long, url string, text string, by_consensus boolean",
    )


def _path_sort_key() -> Column:
    """Return a sort key that orders consensus paths by descending votes, then by path."""
    return F.struct((-F.col("votes")).alias("rank"), "path")


def _join_host_paths(pages: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Add a `paths` column with all consensus paths for the page's host, ordered by descending votes."""
    host_paths = consensus_paths.groupBy("host").agg(
        F.sort_array(F.collect_list(_path_sort_key()))["path"].alias("paths")
    )
    return lookup_join(
        pages,
        materialize_and_broadcast_if_small(
            host_paths, F.octet_length("host") + 8 * F.size("paths")
        ),
        "host",
    )


def _join_best_page_path(pages: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Add each page's top matching consensus path as `paths`. Joins on a content hash because ids may not be unique."""
    join_keys = ["host", "digest"]
    pages = pages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    page_paths = map_texts(
        pages, _container_paths, "paths array<long>", join_keys
    ).select(*join_keys, F.explode("paths").alias("path"))
    best_paths = (
        lookup_join(
            page_paths,
            materialize_and_broadcast_if_small(consensus_paths, F.octet_length("host")),
            ["host", "path"],
            "inner",
        )
        .groupBy(*join_keys)
        .agg(F.array(F.min(_path_sort_key())["path"]).alias("paths"))
    )
    return lookup_join(
        pages,
        materialize_and_broadcast_if_small(
            best_paths, F.octet_length("host") + F.octet_length("digest") + 8
        ),
        join_keys,
    ).drop("digest")


def _container_paths(sources: list[bytes]) -> tuple[list[list[int]]]:
    pages = (Page(html.decode(errors="replace")) for html in sources)
    return (
        [list({container.path for container in page.containers}) for page in pages],
    )


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per slice: the `votes` for each (host, path) and the number of `pages` containing it."""
    for batch, sources in iter_text_slices(batches):
        votes, occurrences = Counter(), Counter()
        for host, html in zip(batch["host"].to_pylist(), sources):
            page = Page(html.decode(errors="replace"))
            if (best := page.best_container()).score:
                votes[host, best.path] += 1
                occurrences.update(
                    {(host, container.path) for container in page.containers}
                )
        if occurrences:
            columns = zip(
                *((*key, votes[key], count) for key, count in occurrences.items())
            )
            yield pa.record_batch(
                list(map(pa.array, columns)), names=["host", "path", "votes", "pages"]
            )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, sources in iter_text_slices(batches):
        texts, by_consensus = [], []
        for paths, html in zip(batch["paths"].to_pylist(), sources):
            page = Page(html.decode(errors="replace"))
            consensus_container = next(
                filter(None, map(page.container_at, paths or ())), None
            )
            texts.append(page.text_of(consensus_container or page.best_container()))
            by_consensus.append(consensus_container is not None)
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "by_consensus": by_consensus,
            }
        )
