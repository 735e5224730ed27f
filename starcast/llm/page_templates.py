"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens generated by the same
template fragment share a vector; data tokens do so only by chance. Vectors are compared by the sum
of their entries' hashes. Sums support partial aggregation, so every page of even the largest host
is used without collecting the pages in one task.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.batches import map_arrow_columns
from starcast.llm.markup import Page
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize, scratch_scope
from starcast.operators.sizing import materialize_if_large

MIN_PAGES = 5
MIN_SHARE = 0.1

# Fraction of pages on which a pattern must hold. Below 1 to tolerate a few malformed pages.
_MIN_PAGE_AGREEMENT = 0.9
_TOKENS_SCHEMA = (
    "tokens array<struct<token: bigint, parent: bigint, is_text: boolean, occurrences: int,"
    " chars: int, link_chars: int>>"
)


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return one row per `host` for which a template can be inferred from its pages' `html`.

    `fixed` lists the template's static text tokens, and `slots` lists its elements. Each slot has
    its `token`, whether it occurs `once` per page, and the average length per page of its direct
    text: total `chars`, the `link_chars` among them, and `fresh_chars`, which counts each distinct
    text once.

    An equivalence class is valid if it is frequent (on at least `min_pages` pages and `min_share`
    of the host's pages), ordered, and nested (it includes the markup around its texts and has at
    most one parent class). `min_share` also limits a template's size to the tokens of
    1 / `min_share` average pages. Rows with the same host and markup count as one page.
    """
    with scratch_scope() as persist:
        return persist(
            infer_templates_from_tokens(
                tokenise_distinct_pages(pages), min_pages, min_share
            ),
            "templates",
        )


def page_key() -> Column:
    """Return the page key, a hash of `host` and `html`."""
    return F.xxhash64("host", "html").alias("page")


def tokenise_distinct_pages(pages: DataFrame) -> DataFrame:
    """Materialize the `tokens` of each distinct `page` with a non-null `host`."""
    pages_with_host = pages.filter("host IS NOT NULL").select(
        "host", page_key(), "html"
    )
    tokenised = map_arrow_columns(pages_with_host, ["html"], _TOKENS_SCHEMA, _tokenise)
    return materialize(tokenised.dropDuplicates(["host", "page"]), "page-tokens")


def infer_templates_from_tokens(
    tokenised: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Like `infer_templates`, but take the output of `tokenise_distinct_pages`, or a subset."""
    with scratch_scope() as persist:
        occurrences = tokenised.selectExpr(
            "host", "page", "posexplode(tokens) AS (place, entry)"
        )
        occurrences = occurrences.select("host", "page", "place", "entry.*")

        page_counts = materialize_if_large(
            tokenised.groupBy("host").agg(F.count("*").alias("host_pages"))
        )
        frequent_tokens = lookup_join(
            _build_occurrence_vectors(occurrences).filter(F.col("pages") >= min_pages),
            Lookup(page_counts, "host"),
        ).filter(F.col("pages") >= min_share * F.col("host_pages"))
        frequent_tokens = materialize(frequent_tokens, "frequent-tokens")

        valid_tokens = _filter_nested_classes(frequent_tokens).join(
            _find_ordered_classes(occurrences, frequent_tokens), ["host", "class"]
        )
        avg_char_counts = (
            F.expr(f"{c} / pages AS {c}")
            for c in ("chars", "link_chars", "fresh_chars")
        )
        occurs_once = F.col("pages") >= _MIN_PAGE_AGREEMENT * F.col("occurrences")
        slot = F.struct("token", occurs_once.alias("once"), *avg_char_counts)
        templates = valid_tokens.groupBy("host").agg(
            F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("fixed"),
            F.collect_list(F.when(~F.col("is_text"), slot)).alias("slots"),
        )
        return persist(templates, "templates")


def _tokenise(markups: pa.Array):
    return [[_page_tokens(Page(markup)) for markup in markups.to_pylist()]]


def _page_tokens(page: Page) -> list[tuple]:
    """Return a page's distinct tokens in order of first occurrence."""
    entries = [
        (2 * index, element.token, element.parent and element.parent.token, False, 0, 0)
        for index, element in enumerate(page.elements)
    ]
    entries += [
        (2 * b.follows - 1, b.token, b.element.token, True, len(b.text), b.link_chars)
        for b in page.blocks
    ]
    counts = Counter(entry[1] for entry in entries)
    return [
        (token, parent, is_text, counts.pop(token), chars, link_chars)
        for _, token, parent, is_text, chars, link_chars in sorted(
            entries, key=lambda e: e[0]
        )
        if token in counts
    ]


def _build_occurrence_vectors(occurrences: DataFrame) -> DataFrame:
    """Compute each token's equivalence `class` and each element's direct text character counts."""
    entry_hash = F.xxhash64("page", "occurrences").cast("decimal(38, 0)")
    tokens = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        F.count("*").alias("pages"),
        F.sum("occurrences").alias("occurrences"),
        F.xxhash64(F.sum(entry_hash)).alias("class"),
        F.max("chars").alias("chars"),
        F.max("link_chars").alias("link_chars"),
    )
    # Roll text lengths up to the parent element. Tokens on multiple pages also keep their own row.
    token_row = "token, named_struct({}), 0L, 0L, 0".format(
        ", ".join(
            f"'{c}', {c}"
            for c in ("parent", "is_text", "pages", "occurrences", "class")
        )
    )
    parent_row = "parent, NULL, chars * occurrences, link_chars * occurrences, chars - link_chars"
    columns = "token, own, chars, link_chars, fresh_chars"
    return (
        tokens.selectExpr("host", f"stack(2, {token_row}, {parent_row}) AS ({columns})")
        .filter("own.pages > 1 OR chars > 0")
        .groupBy("host", "token")
        .agg(
            F.any_value("own", True).alias("own"),
            *(
                F.sum(name).alias(name)
                for name in ("chars", "link_chars", "fresh_chars")
            ),
        )
        .select("host", "token", "own.*", "chars", "link_chars", "fresh_chars")
    )


def _filter_nested_classes(frequent_tokens: DataFrame) -> DataFrame:
    """Keep the tokens of classes that have at most one parent class.

    A text token belongs to its class only if its element does too, or if it occurs on every page.
    A line quoted by many articles is therefore still treated as data.
    """
    parents = frequent_tokens.selectExpr(
        "host", "token AS parent", "class AS parent_class"
    )
    is_class_root = F.expr(
        "NOT is_text AND parent IS NOT NULL AND NOT parent_class <=> class"
    )
    parent_class = F.when(is_class_root, F.coalesce("parent_class", F.lit(0)))
    num_parent_classes = F.size(
        F.collect_set(parent_class).over(Window.partitionBy("host", "class"))
    )
    return (
        frequent_tokens.join(parents, ["host", "parent"], "left")
        .filter("NOT is_text OR parent_class = class OR pages = host_pages")
        .withColumn("hangs_in", num_parent_classes)
        .filter("hangs_in <= 1")
    )


def _find_ordered_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Find each `host` and `class` whose tokens first occur in the same order on nearly all pages."""
    class_lookup = Lookup(
        frequent_tokens.select("host", "token", "class"), ["host", "token"]
    )
    token_order = F.sort_array(F.collect_set(F.struct("place", "token")))["token"]
    return (
        lookup_join(
            occurrences.select("host", "page", "place", "token"),
            class_lookup,
            stored=True,
        )
        .groupBy("host", "class", "page")
        .agg(F.xxhash64(token_order).alias("order"))
        .groupBy("host", "class", "order")
        .count()
        .groupBy("host", "class")
        .agg((F.max("count") / F.sum("count")).alias("agreement"))
        .filter(F.col("agreement") >= _MIN_PAGE_AGREEMENT)
        .drop("agreement")
    )
