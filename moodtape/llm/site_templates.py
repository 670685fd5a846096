"""Extract the main text of web pages by removing the DOM subtrees that make up each site's template.

Pages are parsed twice: once to count subtree hashes per host, and once to remove the frequent
subtrees. This is cheaper than storing or shuffling parsed pages. The counts use partial aggregation
keyed by host and hash, so a host that dominates the crawl is spread across all tasks without skew.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    struct,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from moodtape.llm.batches import with_arrow_columns
from moodtape.llm.columns import unique_column_name, sanitize_utf8
from moodtape.llm.html_blocks import Element, ParsedPage
from moodtape.sources.scratch import materialize

MIN_PAGES = 3
MIN_PAGES_IN_ARTICLE = 10
# Minimum fraction of a host's pages that must contain a subtree for it to be removed. Menus and ads rotate
# and vary by section, so their threshold is low. Subtrees that look more like content have higher thresholds.
MIN_SHARE = 0.005
MIN_SHARE_OF_PROSE = 0.4
MIN_SHARE_IN_ARTICLE = 0.8
MAX_BROADCAST_BYTES = 32 << 20


def site_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Detect site templates from ``url`` and ``html``, returning one row per ``host`` that has a template.

    ``subtrees`` holds the hashes found on at least ``min_pages`` and ``min_share`` of the host's ``total``
    pages, and ``n_pages`` holds their page counts. Pages are deduplicated by main text, so copies of an
    article are never mistaken for a template. Regardless of a host's page count, the array length is
    bounded by the mean number of subtrees per counted page divided by ``min_share``.
    """
    host_pages = pages.select(_extract_host().alias("host"), "html").dropna(
        subset=["host"]
    )
    parsed = with_arrow_columns(
        host_pages,
        [sanitize_utf8("html")],
        "content long, subtrees array<long>",
        lambda: _hash_pages,
    )
    hashed = materialize(parsed.drop("html"))
    totals = materialize(
        hashed.groupBy("host").agg(count_distinct("content").alias("total"))
    )
    occurrences = hashed.select("host", "content", explode("subtrees").alias("subtree"))
    counts = occurrences.groupBy("host", "subtree").agg(
        count_distinct("content").alias("n_pages")
    )

    n_pages = col("n_pages")
    frequent = (
        counts.filter(n_pages >= min_pages)
        .join(totals, "host")
        .filter(n_pages >= min_share * col("total"))
    )
    by_host = frequent.groupBy("host", "total").agg(
        collect_list(struct("subtree", "n_pages")).alias("found")
    )
    return materialize(
        by_host.select(
            "host", "total", col("found.subtree").alias("subtrees"), "found.n_pages"
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's main ``text`` and ``n_template_blocks``, the number of template blocks removed.

    ``templates`` is the output of ``site_templates`` and is computed from ``pages`` by default. Frequency
    cannot detect boilerplate that varies by page, so blocks are also dropped if they are marked up as
    menus, ads, forms, comments or similar, or lie outside the article or main element when there is
    one. Character references are decoded, whitespace is collapsed, and blocks are joined with a space.

    Null or empty ``html`` produces an empty string. A page whose ``url`` has no host has no template.
    Long pages are not truncated, and duplicate rows are preserved. Empty input produces empty output,
    and existing columns with the output names are overwritten.

    Templates totalling up to ``MAX_BROADCAST_BYTES`` are broadcast. Above that a shuffle join is used,
    and adaptive query execution splits the skewed partitions of large hosts.
    """
    template_col = unique_column_name(pages, "template")
    template = col(template_col)
    templates = site_templates(pages) if templates is None else templates
    (size_bytes,) = templates.agg(
        zeroifnull(F.sum(16 * size("subtrees") + octet_length("host")))
    ).first()
    lookup = templates.select(struct("*").alias(template_col))
    lookup = broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else lookup
    joined = pages.join(lookup, _extract_host() == template["host"], "left")
    inputs = [sanitize_utf8("html"), template["host"], template]
    return with_arrow_columns(
        joined, inputs, "text string, n_template_blocks int", lambda: _extract_texts
    ).drop(template_col)


def _extract_host() -> Column:
    host_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]+)"
    )
    return nullif(lower(regexp_extract("url", host_pattern, 1)), lit(""))


def _hash_pages(htmls: pa.Array) -> tuple[list[int], list[list[int]]]:
    content_hashes, subtree_hashes = [], []
    for page in map(ParsedPage, htmls.to_pylist()):
        content_hashes.append(
            xxh64_intdigest(_extract_main_text(page, set()).encode()) - 2**63
        )
        subtree_hashes.append(list({element.subtree for element in page.elements}))
    return content_hashes, subtree_hashes


def _extract_texts(
    htmls: pa.Array, hosts: pa.Array, templates: pa.Array
) -> tuple[list[str], list[int]]:
    texts = []
    removed_counts = []
    template_cache = {None: ({}, 0)}
    for i, (html, host) in enumerate(
        zip(htmls.to_pylist(), hosts.to_pylist(), strict=True)
    ):
        if host not in template_cache:
            field_values = (
                templates[i][field].values.to_numpy().tolist()
                for field in ("subtrees", "n_pages")
            )
            template_cache[host] = (
                dict(zip(*field_values, strict=True)),
                templates[i]["total"].as_py(),
            )
        page, (page_counts, total_pages), removed = (
            ParsedPage(html),
            template_cache[host],
            set(),
        )
        for element in page.elements:
            if element.parent in removed or _is_template(
                element, page_counts.get(element.subtree, 0), total_pages
            ):
                removed.add(element)
        texts.append(_extract_main_text(page, removed))
        removed_counts.append(sum(element in removed for _, element in page.blocks))
    return texts, removed_counts


def _is_template(element: Element, n_pages: int, total_pages: int) -> bool:
    if element.in_article or element.in_main:
        return n_pages >= max(MIN_PAGES_IN_ARTICLE, MIN_SHARE_IN_ARTICLE * total_pages)
    return n_pages > 0 and (
        not element.prose or n_pages >= MIN_SHARE_OF_PROSE * total_pages
    )


def _extract_main_text(page: ParsedPage, removed: set[Element]) -> str:
    blocks = [(text, element) for text, element in page.blocks if not element.furniture]
    main_blocks = [block for block in blocks if block[1].in_main] or blocks
    article_blocks = [
        block for block in main_blocks if block[1].in_article
    ] or main_blocks
    return " ".join(text for text, element in article_blocks if element not in removed)
