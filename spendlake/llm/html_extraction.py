"""Extract the main text of web pages using wrappers inferred from each host's pages.

Every page contributes to inferring the wrapper used to extract it. Large hosts are salted into
several groups, each with its own wrapper, to bound the amount of HTML a task holds in memory.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spendlake.llm.articles import ArticleExtractor
from spendlake.llm.html_tokens import Page
from spendlake.llm.text import or_empty
from spendlake.llm.wrappers import infer_wrapper
from spendlake.operators.joins import lookup
from spendlake.runtime.scratch import materialize

GROUP_BYTES = 4 * 1024**2

_HOST_PATTERN = r"^(?:[^:/?#]*:)?//(?:[^/?#]*@)?([^:/?#]*)"

# Wrapper inference does not improve beyond this many pages, however small they are.
_GROUP_PAGES = 200


def extract_main_text(
    pages_df: DataFrame, *, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined with newlines. `<br>` ends a block.

    Null or empty HTML, or a page without an article, yields empty text. Pages whose URL is null or
    has no host are treated as one host. If a host has only one page, extraction relies on its
    markup alone. Identical pages count once during inference, but every row is returned, including
    duplicates and rows with a null id. Ties between article candidates go to the first one. Empty
    input yields an empty result. Other columns are ignored.
    """

    def extract_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts: Counter[tuple] = Counter()
        for batch in batches:
            id_type = batch["page_id"].type
            row_counts.update(
                zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html")))
            )
        page_ids, urls, html_sources = zip(*row_counts)
        parsed_pages = _parse_pages(set(html_sources))
        extractor = ArticleExtractor(infer_wrapper(list(parsed_pages.values())))
        text_by_html = {
            html: extractor.read(page) for html, page in parsed_pages.items()
        }
        yield pa.record_batch(
            {
                "page_id": pa.array(page_ids, id_type),
                "url": pa.array(urls, pa.string()),
                "text": [text_by_html[html] for html in html_sources],
                "copies": pa.array(row_counts.values(), pa.int32()),
            }
        )

    schema = f"{pages_df.select('page_id').schema.toDDL()}, url string, text string, copies int"
    return (
        _group_by_host(pages_df, group_bytes)
        .applyInArrow(extract_group, schema)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("page_id", "url", "text")
    )


def describe_wrappers(
    pages_df: DataFrame, *, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return `host`, `pages` and `expression` to inspect each wrapper `extract_main_text` infers."""

    def describe_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parsed_pages = _parse_pages(
            {html for batch in batches for html in batch["html"].to_pylist()}
        )
        wrapper = infer_wrapper(list(parsed_pages.values()))
        yield pa.record_batch(
            {
                "host": [key[0]],
                "pages": [len(parsed_pages)],
                "expression": [str(wrapper)],
            }
        )

    schema = "host string, pages long, expression string"
    return _group_by_host(pages_df, group_bytes).applyInArrow(describe_group, schema)


def _parse_pages(html_sources: set[str]) -> dict[str, Page]:
    """Parse pages in a deterministic order, since wrapper inference is order-dependent."""
    return {
        html: Page(page_index, html)
        for page_index, html in enumerate(sorted(html_sources))
    }


def _group_by_host(pages_df: DataFrame, group_bytes: int) -> GroupedData:
    with_host_df = pages_df.select(
        "page_id",
        "url",
        or_empty("html").alias("html"),
        F.lower(F.regexp_extract(or_empty("url"), _HOST_PATTERN, 1)).alias("host"),
    )
    n_groups = F.ceil(
        F.greatest(
            F.sum(F.octet_length("html")) / group_bytes, F.count("*") / _GROUP_PAGES
        )
    )
    large_hosts_df = materialize(
        with_host_df.groupBy("host").agg(n_groups.alias("parts")).filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "html"), F.coalesce("parts", F.lit(1)))
    return (
        lookup(
            with_host_df, large_hosts_df, ["host"], "left", spread_by=["page_id", "url"]
        )
        .withColumn("part", salt)
        .groupBy("host", "part")
    )
