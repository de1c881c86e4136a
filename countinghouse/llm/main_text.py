"""Extract the main text of web pages, using per-host voting to locate the article container.

The first pass counts one vote per page for the tag-and-class path of its top-scoring container. The second extracts
text using each host's top paths, which handles pages whose article is shorter than adjacent unmarked boilerplate.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import split_batches
from countinghouse.llm.html_blocks import Element, Page
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame, *, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return `page_id`, `url`, article `text` and container `path` for each row of `pages` (`page_id`, `url`, `html`).

    The text has one block per line, with character references decoded and whitespace collapsed. Menus, headers,
    footers, sidebars, notices, ads, forms, scripts and comments are removed. A path qualifies for a host if it gets at
    least `min_votes` votes and `min_share` of the host's total. Each page uses the most-voted qualifying path it
    contains, falling back to its own top-scoring container.

    Null or empty HTML produces empty text, and HTML is never truncated. Pages without a host always use the fallback.
    Duplicate rows each vote and each produce an output row, and ties between paths are broken alphabetically.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"min_share must lie above 0 and at most at 1, not at {min_share}"
        )
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host")
    pages = pages.select(
        F.col("page_id").cast("long"), "url", host, F.col("html").alias("text")
    )
    page_votes = (
        pages.filter(F.col("host") != "")
        .select("host", "text")
        .mapInArrow(_emit_path_votes, "host string, path string")
    )
    vote_counts = materialize(
        page_votes.dropna().groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    meets_threshold = F.col("votes") >= F.greatest(
        F.lit(min_votes), F.col("turnout") * min_share
    )
    # The collected list is bounded: a host has at most 1 / min_share qualifying paths.
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))[
        "path"
    ].alias("winners")
    host_paths = (
        lookup_join(vote_counts, host_totals, ["host"], spread_by="path")
        .filter(meets_threshold)
        .groupBy("host")
        .agg(ranked_paths)
    )
    pages_with_paths = lookup_join(
        pages, materialize(host_paths), ["host"], spread_by="page_id"
    )
    return pages_with_paths.mapInArrow(
        _extract, "page_id long, url string, text string, path string"
    )


def _path(container: Element) -> str:
    return " > ".join(container.path)


def _select_article_container(page: Page, ranked_paths: Sequence[str] = ()) -> Element:
    path_ranks = {path: rank for rank, path in enumerate(ranked_paths)}
    return max(
        page.containers,
        key=lambda container: (
            -path_ranks.get(_path(container), len(path_ranks)),
            container.score(),
        ),
    )


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        articles = (
            _select_article_container(Page(html or ""))
            for html in batch["text"].tolist()
        )
        # Skip votes for <body>: every page has one, so it says nothing about the host's layout.
        paths = [
            _path(article) if article.parent and article.score() > 0 else None
            for article in articles
        ]
        yield pa.record_batch(
            {"host": batch["host"], "path": pa.array(paths, pa.string())}
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, paths = [], []
        for html, ranked_paths in zip(
            batch["text"].tolist(), batch["winners"].tolist(), strict=True
        ):
            page = Page(html or "")
            article = _select_article_container(page, ranked_paths or ())
            texts.append(page.text_of(article))
            paths.append(_path(article))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "path": paths,
            }
        )
