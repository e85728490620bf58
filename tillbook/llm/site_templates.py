"""Main text extraction that learns each site's template from the site's own pages.

The first pass hashes the subtrees of every page, and Spark counts how many pages of each host
contain them. The second pass removes the recurring subtrees. Elements marked up as navigation,
adverts or comments are also removed, since their text may differ on every page and a small host
has too few pages to learn from.

Template size is bounded by page size rather than page count, because each template subtree must
appear on a minimum fraction of the host's pages. Pages are shuffled only if the combined templates
are too large to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import extract_host
from tillbook.llm.html_blocks import INLINE_TAGS, Element, Page
from tillbook.operators.joins import broadcast_if_small, join_aggregate
from tillbook.sources.workspace import ScratchDir, materialize

# Tags, and words in a class, id or role attribute, that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Tags used for authored content, as opposed to layout containers.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td "
    "tfoot th thead tr ul".split()
)

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|\s)hidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none""",
    re.IGNORECASE,
)
_MAIN_ROLE_PATTERN = re.compile(
    r"""\srole\s*=\s*["']?(main|article)\b""", re.IGNORECASE
)
# Without semantic markup, the article is the innermost container with this share of the content.
_ARTICLE_SHARE = 0.8


class RecurrenceThreshold(NamedTuple):
    """Minimum number and share of a host's distinct pages that must contain a recurring subtree."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    layout_threshold: RecurrenceThreshold = RecurrenceThreshold(3, 0.1),
    prose_threshold: RecurrenceThreshold = RecurrenceThreshold(6, 0.8),
) -> DataFrame:
    """Extract the article text of each page (`page_id`, `url`, `html`), removing the site template.

    A subtree is removed if it meets `layout_threshold`. Plain paragraphs, lists and tables within
    the article must meet `prose_threshold`, since authors legitimately repeat content. An article
    that recurs in full is treated as a duplicate rather than a template, and is kept.

    Returns one row per input row: `page_id`, `url`, `text` (blocks in page order, character
    references decoded, whitespace collapsed to single spaces), `n_chars`, and `n_template_chars`,
    the size of the removed recurring subtrees.

    Null html produces empty text. Pages without a host have no template. Duplicate pages count once
    towards a template, but each gets an output row. Null ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        extract_host(F.col("url")).alias("host"),
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
    )
    templates = learn_templates(pages_with_host, layout_threshold, prose_threshold)
    hash_count = (
        templates.agg(F.sum(F.size("layout") + F.size("prose"))).first()[0] or 0
    )
    extracted = pages_with_host.join(
        broadcast_if_small(templates, hash_count), "host", "left"
    ).mapInArrow(
        _extract, "page_id long, url string, text string, n_template_chars long"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_chars")


def learn_templates(
    pages: DataFrame,
    layout_threshold: RecurrenceThreshold,
    prose_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return, per `host`, the hashes of the `html` subtrees that meet the recurrence thresholds."""
    if (
        min(layout_threshold.pages, prose_threshold.pages) < 2
        or min(layout_threshold.share, prose_threshold.share) <= 0
    ):
        raise ValueError("recurring takes two pages or more, and a share above 0")

    def meets_threshold(threshold: RecurrenceThreshold) -> Column:
        return F.col("count") >= F.greatest(
            F.lit(threshold.pages), threshold.share * F.col("pages")
        )

    hashed_pages = (
        pages.filter(F.isnotnull("host"))
        .select("host", "html")
        .mapInArrow(_hash_subtrees, "host string, page long, subtrees array<long>")
    )
    with ScratchDir(pages.sparkSession) as scratch:
        distinct_pages = scratch.keep(
            hashed_pages.filter(F.isnotnull("page")).dropDuplicates(["host", "page"])
        )
        subtree_counts = (
            distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .count()
            .filter(
                F.col("count") >= min(layout_threshold.pages, prose_threshold.pages)
            )
        )
        return materialize(
            join_aggregate(
                subtree_counts,
                distinct_pages.groupBy("host").agg(F.count("*").alias("pages")),
                ["host"],
            )
            .filter(
                meets_threshold(layout_threshold) | meets_threshold(prose_threshold)
            )
            .groupBy("host")
            .agg(
                F.collect_list("subtree").alias("layout"),
                F.collect_list(
                    F.when(meets_threshold(prose_threshold), F.col("subtree"))
                ).alias("prose"),
            )
        )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return (Page(html.as_py().decode(errors="replace")) for html in batch["html"])


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_hashes, subtree_hashes = [], []
        for page in _parse_pages(batch):
            page_hashes.append(page.elements[0].digest)
            block_hashes = {
                node.digest for node in page.elements[1:] if node.tag not in INLINE_TAGS
            }
            subtree_hashes.append(list(block_hashes - {None}))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": pa.array(page_hashes, pa.int64()),
                "subtrees": pa.array(subtree_hashes, pa.list_(pa.int64())),
            }
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            extract_page_text(
                page, set(layout_hashes.as_py() or ()), set(prose_hashes.as_py() or ())
            )
            for page, layout_hashes, prose_hashes in zip(
                _parse_pages(batch), batch["layout"], batch["prose"]
            )
        ]
        yield (
            batch.select(["page_id", "url"])
            .append_column("text", pa.array([text for text, _ in results], pa.string()))
            .append_column(
                "n_template_chars", pa.array([size for _, size in results], pa.int64())
            )
        )


def extract_page_text(
    page: Page, layout_hashes: Container[int] = (), prose_hashes: Container[int] = ()
) -> tuple[str, int]:
    """Return a page's article text and the number of template characters in the whole page."""
    elements = [element for element in page.elements if element.digest is not None]
    if not elements:
        return "", 0
    recurring = {
        node
        for node in elements
        if node.digest in layout_hashes and node.tag not in INLINE_TAGS
    }
    links = _collect_subtrees(
        elements, {element for element in elements if element.tag == "a"}
    )
    total_sizes = _SubtreeSizes(page, set())
    non_link_sizes = _SubtreeSizes(page, links)
    menus = {
        node
        for node in elements
        if _is_container(node) and 5 * non_link_sizes[node] < total_sizes[node]
    }
    boilerplate = _collect_subtrees(
        elements, _find_boilerplate_elements(elements, non_link_sizes) | menus
    )
    article = _find_article_element(
        [element for element in elements if element not in boilerplate],
        _SubtreeSizes(
            page, boilerplate | links | _collect_subtrees(elements, recurring)
        ),
        _SubtreeSizes(page, boilerplate),
    )
    article_elements = _collect_subtrees(elements, {article})

    def is_template(element: Element) -> bool:
        if element not in article_elements:
            return not element.first <= article.first < element.end
        is_plain_prose = element.tag in PROSE_TAGS and not element.attributes
        return article not in recurring and (
            element.digest in prose_hashes or not is_plain_prose
        )

    template = _collect_subtrees(elements, set(filter(is_template, recurring)))
    content_elements = article_elements - boilerplate - template
    text = "".join(
        fragment if parent in content_elements else " " * fragment.startswith(" ")
        for fragment, parent in zip(page.pieces, page.holders)
    )
    return (
        " ".join(text.split()),
        total_sizes[elements[0]] - _SubtreeSizes(page, template)[elements[0]],
    )


class _SubtreeSizes:
    """Character count of each element's subtree, ignoring text directly in `excluded` elements."""

    def __init__(self, page: Page, excluded: set[Element]) -> None:
        sizes = (
            len(fragment) * (parent not in excluded)
            for fragment, parent in zip(page.pieces, page.holders)
        )
        self._before = list(accumulate(sizes, initial=0))

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]


def _collect_subtrees(elements: list[Element], roots: set[Element]) -> set[Element]:
    collected = set(roots)
    for element in elements:
        if element.parent in collected:
            collected.add(element)
    return collected


def _is_container(element: Element) -> bool:
    return element.tag in ("div", "ol", "section", "table", "ul")


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        _MAIN_ROLE_PATTERN.search(element.attributes)
    )


def _find_boilerplate_elements(
    elements: list[Element], sizes: _SubtreeSizes
) -> set[Element]:
    """Return the elements whose tag or attributes mark them as boilerplate.

    Page wrappers can have boilerplate names too, such as `has-sidebar`. An element that contains
    most of the page's text and its headline or main element is therefore exempt.
    """
    article_elements = _collect_subtrees(elements, set(filter(_is_article, elements)))
    landmark = next((node for node in elements if node.tag in ("h1", "main")), None)

    def is_boilerplate(element: Element) -> bool:
        names = {element.tag} & {"header"}
        if element.attributes:
            if _HIDDEN_PATTERN.search(element.attributes):
                return True
            attribute_values = " ".join(
                _NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
            )
            names.update(
                word.lower() for word in _NAME_WORD_PATTERN.findall(attribute_values)
            )
        has_boilerplate_name = (
            names & BOILERPLATE_NAMES
            or "header" in names
            and element not in article_elements
        )
        return element.tag in BOILERPLATE_TAGS or bool(has_boilerplate_name)

    def is_wrapper(element: Element) -> bool:
        contains_landmark = landmark and element.first <= landmark.first < element.end
        has_most_text = 2 * sizes[element] > sizes[elements[0]] and element.tag not in (
            "header",
            "nav",
        )
        return element.tag in ("html", "body") or bool(
            contains_landmark and has_most_text
        )

    return {
        element
        for element in elements
        if is_boilerplate(element) and not is_wrapper(element)
    }


def _find_article_element(
    elements: list[Element], content_sizes: _SubtreeSizes, fallback_sizes: _SubtreeSizes
) -> Element:
    """Return the innermost element with most of the content, preferring semantic article markup."""
    root = elements[0]
    sizes = content_sizes if content_sizes[root] else fallback_sizes
    articles = [
        element
        for element in elements
        if _is_article(element) and fallback_sizes[element]
    ]
    if articles:
        sizes = (
            content_sizes
            if any(content_sizes[element] for element in articles)
            else fallback_sizes
        )
        max_size = max(sizes[element] for element in articles)
        outermost = next(element for element in articles if sizes[element] == max_size)
        candidates = (
            node for node in articles if outermost.first <= node.first < outermost.end
        )
        return [element for element in candidates if 2 * sizes[element] > max_size][-1]
    non_container_tags = PROSE_TAGS - {"td"} | INLINE_TAGS
    containers = [
        element for element in elements if element.tag not in non_container_tags
    ]
    container = [
        node for node in containers if sizes[node] >= _ARTICLE_SHARE * sizes[root]
    ][-1]
    # Sibling paragraphs or headings mean the container is only one section of the article.
    prose_parents = {
        node.parent for node in elements if node.tag in PROSE_TAGS and sizes[node]
    }
    while container.tag != "td" and container.parent in prose_parents:
        container = container.parent
    return container
