"""Extract the main text of web pages by removing each site's template.

Every block's subtree is hashed, Spark counts how many of a host's pages contain each hash, and
frequent subtrees are removed (based on Gibson, Punera and Tomkins, WWW 2005). This cannot detect
boilerplate that varies between pages, such as ads and user comments, or any boilerplate on hosts
with few pages. Those cases rely on markup heuristics.

Pages are parsed twice, to count and to extract, which is cheaper than shuffling their parse trees.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanbook.llm.arrays import slice_batches_by_size
from spanbook.llm.expressions import null_to_empty
from spanbook.llm.html_outline import HEADINGS, Element, Outline, with_ancestors
from spanbook.operators.skew import Lookup
from spanbook.sources.scratch import materialise_with_cleanup, materialise

# Tags, ARIA roles and class or ID keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Exceptions: modifier words describe layout or topic; article words mark an article's own header.
_MODIFIER_WORDS = frozenset("category has no tag with".split())
_ARTICLE_WORDS = frozenset("article content entry post section story".split())
# Block tags that make up body text.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre table tbody td th thead tr ul".split()
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+[a-z0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TemplateRules:
    """Per-host page frequency thresholds for classifying a subtree as part of the template.

    Articles can quote the same lines, so prose must appear on nearly all pages. Pages with the same
    main text count once, so that duplicated articles are not removed. Large sites rotate many menus
    and ads, so non-prose blocks also qualify at ``many_pages`` pages, regardless of share.
    """

    min_pages: int = 3
    min_share: float = 0.1
    min_share_of_prose: float = 0.8
    many_pages: int = 10


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    The text has one line per block, with character references decoded and whitespace collapsed.
    It is empty for null HTML and for pages without content. No template is applied if the URL has
    no host. IDs are passed through unchanged, and duplicate rows produce duplicate results.
    """
    rows = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        F.make_valid_utf8(null_to_empty("html")),
    ).toDF("page_id", "url", "host", "html")
    rows = rows.withColumn("page", F.xxhash64("html"))
    templates = materialise_with_cleanup(
        pages.sparkSession, lambda: detect_site_templates(rows, rules)
    )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "html", _SLICE_BYTES):
            columns = batch.select(
                ["html", "recurring", "ubiquitous", "rotating"]
            ).to_pydict()
            texts = [
                extract_page_text(html, *(set(digests or ()) for digests in template))
                for html, *template in zip(*columns.values())
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    schema = rows.select("page_id", "url", F.col("html").alias("text")).schema
    host_templates = Lookup(
        templates.filter("page IS NULL").select("host", "recurring", "ubiquitous")
    )
    page_templates = Lookup(
        templates.filter("page IS NOT NULL").select("host", "page", "rotating")
    )
    joined = page_templates.join(rows, ["host", "page"], "left")
    return host_templates.join(joined, ["host"], "left", keys_from=rows).mapInArrow(
        extract_partition, schema
    )


def extract_host(url_column: str) -> Column:
    """Extract the lowercase host from a URL column, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url_column, _HOST_PATTERN, 1)), F.lit(""))


def detect_site_templates(pages: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``recurring`` subtree digests and their ``ubiquitous`` subset for each ``host``.

    The number of recurring digests is bounded by 1 / ``min_share`` times the blocks per page,
    regardless of host size. ``rotating`` blocks have no such bound, so they are listed in separate
    rows, one for each ``page`` that has any.
    """

    def hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "html", _SLICE_BYTES):
            article_hashes, *digests = zip(
                *map(_compute_page_digests, batch["html"].to_pylist())
            )
            digest_arrays = [
                pa.array(column, pa.list_(pa.int64())) for column in digests
            ]
            yield pa.record_batch(
                [
                    batch["host"],
                    batch["page"],
                    pa.array(article_hashes),
                    *digest_arrays,
                ],
                ["host", "page", "article", "digests", "unmarked"],
            )

    schema = "host string, page long, article long, digests array<long>, unmarked array<long>"
    page_digests = materialise(
        pages.filter(F.col("host").isNotNull())
        .select("host", "page", "html")
        .mapInArrow(hash_subtrees, schema)
    )
    host_counts = page_digests.groupBy("host").agg(
        F.count_distinct("article").alias("host_pages")
    )
    subtree_counts = materialise(
        page_digests.select("host", "article", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(F.count_distinct("article").alias("n_pages"))
        .filter(F.col("n_pages") >= rules.min_pages)
    )
    share = F.col("n_pages") / F.col("host_pages")
    ubiquitous = F.when(share >= rules.min_share_of_prose, F.col("digest"))
    eligible_hosts = Lookup(
        materialise(host_counts.filter(F.col("host_pages") >= rules.min_pages))
    )
    subtree_stats = eligible_hosts.join(subtree_counts, ["host"], "inner")
    host_templates = (
        subtree_stats.filter(share >= rules.min_share)
        .groupBy("host")
        .agg(F.collect_list("digest"), F.collect_list(ubiquitous))
        .toDF("host", "recurring", "ubiquitous")
    )
    rotating = subtree_stats.filter(
        (share < rules.min_share) & (F.col("n_pages") >= rules.many_pages)
    )
    unmarked = page_digests.select(
        "host", "page", F.explode("unmarked").alias("digest")
    )
    page_templates = (
        Lookup(materialise(rotating.select("host", "digest")))
        .join(unmarked, ["host", "digest"], "left_semi")
        .groupBy("host", "page")
        .agg(F.collect_set("digest").alias("rotating"))
    )
    return host_templates.unionByName(page_templates, allowMissingColumns=True)


def extract_page_text(
    html: str,
    recurring: Collection[int] = (),
    ubiquitous: Collection[int] = (),
    rotating: Collection[int] = (),
) -> str:
    """Extract the main text of one page, given its host's template digests."""
    page = Outline(html)
    _delete_boilerplate(page)
    if recurring or rotating:
        _delete_template(page, {*recurring, *rotating}, ubiquitous, rotating)
    return page.text(_find_main_content(page))


def _compute_page_digests(html: str) -> tuple[int, list[int], list[int]]:
    """Hash the likely main text, all subtrees, and non-prose subtrees not marked as boilerplate."""
    page = Outline(html)
    subtree_digests = list({element.digest for element in page.elements} - {None})
    _delete_boilerplate(page)
    unmarked_digests = list(
        {e.digest for e in page.elements if e.tag not in _PROSE_TAGS} - {None}
    )
    content = _find_main_content(page)
    text = "".join(filter(None, page.pieces[content.start : content.end]))
    return (
        xxhash.xxh3_64_intdigest(text.encode()) >> 1,
        subtree_digests,
        unmarked_digests,
    )


def _delete_boilerplate(page: Outline) -> None:
    h1_containers = _find_h1_and_ancestors(page)
    size = page.sizes()
    landmarks = set(filter(_has_main_role, page.elements))
    # Protect content wrappers, such as a page-wide form or a container named after its sidebar.
    protected = with_ancestors(
        e for e in landmarks if e.tag != "article" or e in h1_containers
    )
    protected = protected or {
        e for e in h1_containers if 3 * size(e) > 2 * size(page.root)
    }
    content_elements = set(landmarks)
    for element in page.elements:
        if element.parent in content_elements:
            content_elements.add(element)

    def is_boilerplate(element: Element) -> bool:
        if element.parent.tag == "header" and element.is_block:
            return element.tag not in HEADINGS and element not in h1_containers
        if element.tag == "header":
            return element not in content_elements
        is_article_title = element in content_elements and element in h1_containers
        return (
            _has_boilerplate_attributes(element)
            and element not in protected
            and not is_article_title
        )

    page.delete(is_boilerplate)


def _find_h1_and_ancestors(page: Outline) -> set[Element]:
    return with_ancestors(element for element in page.elements if element.tag == "h1")


def _parse_attributes(element: Element) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(element.attributes)
    return {name.lower(): value.strip("\"'") for name, value in matches}


def _has_main_role(element: Element) -> bool:
    if element.tag in ("article", "main"):
        return True
    return (
        "role" in element.attributes
        and _parse_attributes(element).get("role") == "main"
    )


def _has_boilerplate_attributes(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    # In code blocks, class names such as "comment" are only used for syntax highlighting.
    if not element.attributes or element.parent.tag == "pre":
        return False
    attributes = _parse_attributes(element)
    # Ignore heading IDs: they are usually slugs of the heading text and do not indicate its role.
    names = attributes.get("class", ""), (
        "" if element.tag in HEADINGS else attributes.get("id", "")
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or any(map(_is_boilerplate_name, " ".join(names).split()))
    )


def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    if words & _ARTICLE_WORDS:
        words.discard("header")
    return bool(words & _BOILERPLATE_WORDS) and not words & _MODIFIER_WORDS


def _delete_template(
    page: Outline,
    recurring: Collection[int],
    ubiquitous: Collection[int],
    rotating: Collection[int],
) -> None:
    def get_sibling_key(element: Element) -> tuple[Element | None, str, str]:
        return element.parent, element.tag, element.attributes

    leaves = [
        element for element in page.elements if element.is_leaf and element.digest
    ]
    content_keys = {
        get_sibling_key(leaf) for leaf in leaves if leaf.digest not in recurring
    }
    size = page.sizes()
    article = _find_semantic_content(page, size)
    # On a site of near-duplicate pages, most of the article recurs but must be kept as content.
    is_near_duplicate = article and size(article) < 2 * sum(
        size(leaf)
        for leaf in leaves
        if leaf.digest in ubiquitous and article.holds(leaf)
    )

    def is_template(element: Element) -> bool:
        if element.digest not in recurring:
            return False
        if article and (
            element.holds(article) or is_near_duplicate and article.holds(element)
        ):
            return False
        if article and article.holds(element) and 2 * size(element) > size(article):
            return False
        # A block that dominates this page but is rare on others is republished content, not an ad.
        if (
            not article
            and element.digest in rotating
            and 2 * size(element) > size(page.root)
        ):
            return False
        is_prose = (
            element.tag in _PROSE_TAGS
            or element.is_leaf
            and get_sibling_key(element) in content_keys
        )
        return element.digest in ubiquitous or not is_prose

    page.delete(is_template)


def _find_semantic_content(
    page: Outline, size: Callable[[Element], int]
) -> Element | None:
    """Return the article or main element containing the content, or None if there is none."""
    h1_containers = _find_h1_and_ancestors(page)

    def score_landmark(landmark: Element) -> tuple[bool, bool, int]:
        return landmark in h1_containers, landmark.tag == "article", size(landmark)

    best = max(filter(_has_main_role, page.elements), key=score_landmark, default=None)
    is_teaser = (
        best
        and h1_containers
        and best not in h1_containers
        and 2 * size(best) < size(page.root)
    )
    return None if is_teaser else best


def _find_main_content(page: Outline) -> Element:
    """Find the main content element, first deleting link-dense blocks if no markup indicates it."""
    size = page.sizes()
    if semantic_content := _find_semantic_content(page, size):
        return semantic_content

    link_chars: dict[Element, int] = {}
    for link in (element for element in page.elements if element.tag == "a"):
        link_chars[link.parent] = link_chars.get(link.parent, 0) + size(link)
    page.delete(
        lambda e: e.tag not in ("p", *HEADINGS)
        and 3 * link_chars.get(e, 0) > 2 * size(e)
    )

    # Walk up from the title, or else the block with the most prose, until there is enough text.
    size = page.sizes()
    prose_chars: dict[Element, int] = {page.root: 0}
    for leaf in (
        element for element in page.elements if element.is_block and element.is_leaf
    ):
        prose_chars[leaf.parent] = prose_chars.get(leaf.parent, 0) + size(leaf)
    title = next((element for element in page.elements if element.tag == "h1"), None)
    content = title or max(prose_chars, key=prose_chars.get)
    min_chars = (
        size(title) + (size(page.root) - size(title)) / 4
        if title
        else size(page.root) * 2 / 3
    )
    while size(content) < min_chars:
        content = content.parent
    return content
