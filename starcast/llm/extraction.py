"""Extract the article of each web page from the variable slots of its host's template.

Pages are scanned three times: to infer draft templates, to detect duplicate articles using those
drafts, and to apply the final templates, which are inferred from one page per article. The HTML is
shuffled only if the templates are too large to broadcast, in which case large hosts are split
across many tasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starcast.llm.batches import map_arrow_columns
from starcast.llm.corpus import spread, text_or_empty
from starcast.llm.markup import PROSE_TAGS, Block, Element, Page
from starcast.llm.page_templates import (
    MIN_PAGES,
    MIN_SHARE,
    tokenise_distinct_pages,
    page_key,
    infer_templates_from_tokens,
)
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize, scratch_scope

# A slot with at least this link density is treated as a menu.
_MENU_LINK_DENSITY = 0.8
# A container whose freshness is below this fraction of the article's holds rotating content.
_ROTATING_CONTENT_THRESHOLD = 0.3
# Weights for scoring article candidates: text in `article` or `main`, and text in repeated records.
_DECLARED_WEIGHT, _RECORD_WEIGHT = 10, 0.2
# Minimum length for text between headline and body to count as a lead rather than a byline or date.
_LEAD_CHARS = 80
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Articles are compared by the k smallest hashes of their three-word shingles (bottom-k MinHash).
_NUM_FINGERPRINTS = 64
# Fraction of an article that must be new for it to be original, with a new or a known headline.
_NEW_SHARE, _NEW_SHARE_SAME_HEADLINE = 0.25, 0.5


class _ContainerKind(IntEnum):
    """Plain body text, a container that occurs once, or a repeated one such as a comment or teaser."""

    NONE = 0
    SINGLE = 1
    RECORD = 2


class _SlotStats(NamedTuple):
    once: bool
    chars: float
    link_chars: float
    fresh_chars: float

    @property
    def freshness(self) -> float:
        return self.fresh_chars / max(self.chars - self.link_chars, 1e-9)


def extract_articles(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    The article is the element whose slots contain the most text that varies between pages, plus its
    headline. This excludes fixed template text, slots of links or rotating content, containers
    before and after the body text, and anything marked up as a menu, advert, form, comment or
    similar. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line.

    Exact and near duplicates of an article count as one page towards `min_pages` and `min_share`,
    so text is considered fixed only if it appears alongside that many distinct articles.

    If no template is known, e.g. for a null or unparseable URL or a host with few articles, the
    page's own statistics are used instead of the host's. Null or empty HTML, or HTML without an
    article, yields empty text. Ties go to the first element. Duplicate rows get the same result,
    ids may be null, other columns are ignored, and empty input yields empty output.
    """
    host_pages = spread(pages).select(
        "page_id",
        "url",
        _extract_host(F.col("url")).alias("host"),
        text_or_empty("html").alias("html"),
    )
    templates = Lookup(
        _infer_deduplicated_templates(host_pages, min_pages, min_share), "host", "left"
    )
    joined = lookup_join(host_pages, templates, stored=True)
    texts = map_arrow_columns(
        joined,
        ["html", "host", "fixed", "slots"],
        "text string",
        _extract_article_batch,
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _extract_host(url: Column) -> Column:
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _infer_deduplicated_templates(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    with scratch_scope() as persist:
        tokenised = tokenise_distinct_pages(pages)
        drafts = Lookup(
            infer_templates_from_tokens(tokenised, min_pages, min_share), "host", "left"
        )
        keyed = pages.filter("host IS NOT NULL").select(page_key(), "host", "html")
        originals = materialize(
            _find_original_pages(lookup_join(keyed, drafts, stored=True)), "originals"
        )
        deduplicated = lookup_join(
            tokenised, Lookup(originals, "page", "left_semi"), stored=True
        )
        deduplicated = materialize(deduplicated, "original-tokens")
        return persist(
            infer_templates_from_tokens(deduplicated, min_pages, min_share), "templates"
        )


def _find_original_pages(pages: DataFrame) -> DataFrame:
    """Return each `page` with enough article text not found on lower-keyed pages of its host."""
    input_cols = ["html", "host", "fixed", "slots"]
    fingerprints = map_arrow_columns(
        pages, input_cols, "marks array<bigint>", _fingerprint_articles
    ).selectExpr(
        "page", "size(marks) - 1 AS body_marks", "posexplode(marks) AS (place, mark)"
    )
    first_occurrences = fingerprints.groupBy(
        "mark", F.expr("place = 0 AS is_headline")
    ).agg(
        F.min("page").alias("page"), F.min_by("body_marks", "page").alias("body_marks")
    )
    min_new_share = F.when(F.bool_or("is_headline"), _NEW_SHARE).otherwise(
        _NEW_SHARE_SAME_HEADLINE
    )
    is_original = F.count_if(~F.col("is_headline")) >= min_new_share * F.max(
        "body_marks"
    )
    flagged = first_occurrences.groupBy("page").agg(is_original.alias("is_original"))
    return flagged.filter("is_original").select("page")


def _fingerprint_articles(
    markups: pa.Array, hosts: pa.Array, fixed: pa.Array, slots: pa.Array
):
    """Return each page's headline hash, then its body hashes, seeded so that hosts share none."""
    fingerprints = []
    for host, page_and_draft in zip(
        hosts.to_pylist(), _parsed(markups, hosts, fixed, slots)
    ):
        blocks, seed = _extract_draft_article(*page_and_draft), xxh3_64_intdigest(
            host.encode()
        )
        headline = " ".join(block.text for block in blocks if block.element.tag == "h1")
        body = (
            " ".join(block.text for block in blocks if block.element.tag != "h1")
            or headline
        )
        words = [b"", b"", *body.encode(errors="replace").split(), b""]
        hashes = {
            xxh3_64_intdigest(b" ".join(shingle), seed)
            for shingle in zip(words, words[1:], words[2:])
        }
        signature = [
            xxh3_64_intdigest(headline.encode(errors="replace"), seed),
            *sorted(hashes)[:_NUM_FINGERPRINTS],
        ]
        fingerprints.append([digest >> 1 for digest in signature])
    return [fingerprints]


def _extract_draft_article(
    page: Page, fixed: set[int], draft: dict[int, _SlotStats]
) -> list[Block]:
    """Extract the article with a draft template, keeping text that duplicates may make look fixed.

    If all pages are duplicates, the most variable text may be a date or teaser next to the article.
    """
    blocks = _extract_article(page, set(), draft)
    if not any(
        block.element.tag == "h1" and block.token not in fixed for block in blocks
    ):
        fallback = _extract_article(page, set(), {})
        headlines = (block.element for block in fallback if block.element.tag == "h1")
        in_article_tag = any(
            el.tag == "article" for h1 in headlines for el in _self_and_ancestors(h1)
        )
        if (
            in_article_tag
            or sum(len(b.text) for b in blocks if b.element.tag != "h1") < _LEAD_CHARS
        ):
            return fallback
    return blocks


def _parsed(
    markups: pa.Array, hosts: pa.Array, fixed: pa.Array, slots: pa.Array
) -> Iterator[tuple[Page, set[int], dict[int, _SlotStats]]]:
    """Yield each parsed page with its host's fixed-text tokens and slot statistics."""
    templates = {}
    for row, (markup, host) in enumerate(zip(markups.to_pylist(), hosts.to_pylist())):
        if host not in templates:
            by_token = {
                slot.pop("token"): _SlotStats(**slot)
                for slot in slots[row].as_py() or ()
            }
            templates[host] = set(fixed[row].as_py() or ()), by_token
        yield Page(markup), *templates[host]


def _extract_article_batch(
    markups: pa.Array, hosts: pa.Array, fixed: pa.Array, slots: pa.Array
):
    texts = []
    for page, *template in _parsed(markups, hosts, fixed, slots):
        # Fall back to single-page extraction if the template filters out everything.
        blocks = _extract_article(page, *template) or _extract_article(page, set(), {})
        texts.append("\n\n".join(block.text for block in blocks))
    return [texts]


def _extract_article(
    page: Page, fixed: set[int], template: dict[int, _SlotStats]
) -> list[Block]:
    boilerplate = _find_declared_boilerplate(page)
    blocks = [b for b in page.blocks if b.element not in boilerplate]
    slots = _single_page_slot_stats(page) | template
    body, best_element = _find_main_container(
        page, {block.element for block in blocks}, slots
    )
    kinds = _classify_containers(page, body, best_element, slots)

    def is_content(block: Block) -> bool:
        element = block.element
        slot = slots[block.element.token]
        is_menu = slot.link_chars >= _MENU_LINK_DENSITY * slot.chars > 0
        is_rotating = (
            slot.freshness
            < _ROTATING_CONTENT_THRESHOLD * slots[best_element.token].freshness
        )
        if block.token in fixed:
            return False
        if element.token == best_element.token or element.tag in _HEADINGS:
            return True
        if kinds.get(element) is _ContainerKind.NONE and not element.name:
            return not (is_menu and element.tag == "li")
        return not (is_menu or is_rotating)

    def is_valid_boundary(element: Element) -> bool:
        max_kind = (
            _ContainerKind.SINGLE
            if body.tag == "article" or element.tag == "h1"
            else _ContainerKind.NONE
        )
        return element in kinds and kinds[element] <= max_kind

    blocks = list(filter(is_content, blocks))
    boundaries = [
        i for i, block in enumerate(blocks) if is_valid_boundary(block.element)
    ]
    article = blocks[boundaries[0] : boundaries[-1] + 1] if boundaries else []
    if not article or any(block.element.tag == "h1" for block in article):
        return article
    return _find_headline_and_lead(blocks[: boundaries[0]], body, slots) + article


def _classify_containers(
    page: Page, body: Element, best_element: Element, slots: dict[int, _SlotStats]
) -> dict[Element, _ContainerKind]:
    """Map each element of the body to the kind of container separating it from the main text."""
    main_path_tokens = {element.token for element in _self_and_ancestors(best_element)}
    kinds = {body: _ContainerKind.NONE}
    for element in page.elements:
        if element.parent in kinds:
            kind = (
                _ContainerKind.SINGLE
                if slots[element.token].once
                else _ContainerKind.RECORD
            )
            is_plain = element.tag in PROSE_TAGS or not (
                element.name or element.tag == "div"
            )
            own_kind = (
                _ContainerKind.NONE
                if is_plain or element.token in main_path_tokens
                else kind
            )
            kinds[element] = max(kinds[element.parent], own_kind)
    return kinds


def _find_headline_and_lead(
    preceding: list[Block], body: Element, slots: dict[int, _SlotStats]
) -> list[Block]:
    """Return the last headline before the body, plus any sibling lead text between the two."""
    headline_indices = [
        i for i, block in enumerate(preceding) if block.element.tag == "h1"
    ]
    if not headline_indices:
        return []
    headline, *between = preceding[headline_indices[-1] :]
    if body.parent not in _self_and_ancestors(headline.element):
        return [headline]
    return [
        headline,
        *(b for b in between if slots[b.element.token].fresh_chars >= _LEAD_CHARS),
    ]


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_declared_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked up as boilerplate, except wrappers that contain the article."""
    chars = Counter()
    for block in page.blocks:
        chars[block.element] += len(block.text)
    first_article = next((el for el in page.elements if el.tag == "article"), None)
    article_ancestors = {el for el in page.elements if el.tag in ("main", "h1")}
    article_ancestors.add(first_article)
    for element in reversed(page.elements[1:]):
        chars[element.parent] += chars[element]
        if element in article_ancestors:
            article_ancestors.add(element.parent)

    boilerplate = set()
    for element in page.elements:
        is_wrapper = (
            element in article_ancestors
            and 2 * chars[element] > chars[page.elements[0]]
        )
        if (
            element.parent in boilerplate
            or element.is_declared_chrome
            and not is_wrapper
        ):
            boilerplate.add(element)
    return boilerplate


def _single_page_slot_stats(page: Page) -> dict[int, _SlotStats]:
    """Compute slot statistics from this page alone."""
    chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        chars[block.element.token] += len(block.text)
        link_chars[block.element.token] += block.link_chars
    return {
        token: _SlotStats(
            count == 1,
            chars[token],
            link_chars[token],
            chars[token] - link_chars[token],
        )
        for token, count in Counter(element.token for element in page.elements).items()
    }


def _find_main_container(
    page: Page, text_elements: set[Element], slots: dict[int, _SlotStats]
) -> tuple[Element, Element]:
    """Return the container with the most page-specific text, and an element of its best slot.

    Each slot's score goes to its enclosing `article`, or else to the nearest container that occurs
    only once.
    """
    root = page.elements[0]
    containers = {root: (root, 1.0)}
    for element in page.elements[1:]:
        container, weight = containers[element.parent]
        is_container = element.tag not in PROSE_TAGS and (
            element.name or element not in text_elements
        )
        if not slots[element.token].once:
            is_record = (
                element.tag in ("div", "article", "li") or is_container and element.name
            )
            weight *= _RECORD_WEIGHT if is_record else 1
        elif element.tag in ("article", "main"):
            container, weight = element, weight * _DECLARED_WEIGHT
        elif is_container and container.tag != "article":
            container = element
        containers[element] = container, weight

    scores = defaultdict(dict, {root: {root: 0}})
    for element in {
        el.token: el for el in page.elements if el in text_elements
    }.values():
        container, weight = containers[element]
        scores[container][element] = weight * slots[element.token].fresh_chars
    body = max(scores, key=lambda container: sum(scores[container].values()))
    return body, max(scores[body], key=scores[body].get)
