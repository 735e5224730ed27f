"""Detect benchmark contamination, tolerating word substitutions, using only Spark expressions.

A spaced seed is the hash of the words at the 1 positions of a mask. The masks are chosen so that,
wherever the allowed substitutions fall in a window, at least one mask placement avoids them all.
Joining on seeds therefore has no false negatives, and each hit is verified against its context. An
item shorter than every mask gets a single seed, the hash of all its words.

Document seeds are prefiltered with a fixed-size Bloom filter of the benchmark seeds. Only the few
that pass are ever materialized or shuffled, regardless of the benchmark's size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.bit_filter import bloom_prefilter
from starcast.llm.corpus import keyed_texts, text_or_empty, join_findings
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize, scratch_scope

_WORD = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed settings. An overlap is `window` consecutive words with up to `substitutions` changed."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "a window has up to 31 words, and more words than substitutions"
            )
        if any(
            len(mask) > self.window or mask[0] + mask[-1] != "11" for mask in self.masks
        ):
            raise ValueError("a mask must fit the window, and begin and end with 1")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The indices of the 1s in each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.shortest


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `matched_words` and `item_ids` for each input row.

    `benchmark` has an `item_id` and a `text` per item. Words are lowercased runs of letters and
    digits. If a window extends past the end of a text, each missing word counts as a substitution.
    Items too short to match that way, even single words, match if they occur in full.
    `matched_words` counts the document's words that match an item within an overlap. A passage
    shared by several items is attributed to all of them; null item ids are omitted.

    Null and empty texts never match, so an empty benchmark flags no rows. Duplicate rows get the
    same result, duplicate items count once, and other columns are ignored.
    """
    with scratch_scope() as persist:
        passages = _build_benchmark_index(benchmark, seeds)
        findings = persist(
            _with_item_ids(_find_overlaps(docs, passages, seeds), passages), "findings"
        )
    joined, finding_col = join_findings(docs.select("doc_id", "text"), findings)
    finding = F.col(finding_col)
    return joined.select(
        "doc_id",
        finding.isNotNull().alias("contaminated"),
        F.coalesce(finding["matched_words"], F.lit(0)).alias("matched_words"),
        F.coalesce(finding["item_ids"], F.array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, leaving all columns unchanged."""
    with scratch_scope() as persist:
        overlaps = _find_overlaps(docs, _build_benchmark_index(benchmark, seeds), seeds)
        contaminated_keys = persist(overlaps.select("document"), "leaks")
    joined, finding_col = join_findings(docs, contaminated_keys)
    return joined.filter(F.col(finding_col).isNull()).drop(finding_col)


def _build_benchmark_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per distinct seed and context, with its `item_ids` and their hash, `owners`.

    For items shorter than every mask, `whole` holds the word count.
    """
    items = _with_word_hashes(
        benchmark.select("item_id", text_or_empty().alias("text")), seeds, padding=0
    )
    word_count = F.col("whole")
    short_items = (
        items.withColumn("whole", F.size("words") - 2 * seeds.window)
        .filter(word_count.between(1, seeds.shortest - 1))
        .withColumn("position", F.lit(seeds.window))
        .withColumn("seed", _contiguous_seed(word_count))
    )
    passages = (
        _explode_seeds(items, seeds)
        .unionByName(short_items, allowMissingColumns=True)
        .groupBy(
            "seed",
            _seed_context(seeds).alias("item_words"),
            _min_matching_words(seeds).alias("needed"),
        )
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(word_count).alias("whole"),
        )
    )
    return materialize(
        passages.withColumn("owners", F.xxhash64("item_ids")), "benchmark-seeds"
    )


def _find_overlaps(
    docs: DataFrame, passages: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each contaminated `document`, its `matched_words` and the `owners` of its matches."""
    lengths = sorted(
        row.whole for row in passages.select("whole").dropna().distinct().collect()
    )
    doc_seeds = _explode_seeds(
        _with_word_hashes(keyed_texts(docs), seeds, padding=1), seeds, lengths
    )
    candidates = bloom_prefilter(doc_seeds, passages, F.col("seed")).select(
        "document", "position", "seed", _seed_context(seeds).alias("document_words")
    )
    hits = lookup_join(candidates, Lookup(passages.drop("item_ids", "whole"), "seed"))
    return (
        _verify_seed_hits(hits, seeds)
        .groupBy("document")
        .agg(
            F.size(F.collect_set("word")).cast("bigint").alias("matched_words"),
            F.collect_set("owners").alias("owners"),
        )
    )


def _with_item_ids(overlaps: DataFrame, passages: DataFrame) -> DataFrame:
    """Resolve `owners` to `item_ids` after verification, so a shared passage is verified once."""
    exploded = materialize(
        overlaps.withColumn("owners", F.explode("owners")), "overlaps"
    )
    item_lookup = Lookup(passages.select("owners", "item_ids").distinct(), "owners")
    return (
        lookup_join(exploded, item_lookup, stored=True)
        .withColumn("item_id", F.explode_outer("item_ids"))
        .groupBy("document", "matched_words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _with_word_hashes(texts: DataFrame, seeds: SpacedSeeds, padding: int) -> DataFrame:
    """Add a `words` column of word hashes, padded at both ends.

    Documents and benchmark items use different padding, so positions outside a text never match.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    pad = F.array_repeat(F.lit(padding).cast("bigint"), seeds.window)
    padded = F.concat(pad, F.transform(words, lambda word: F.xxhash64(word)), pad)
    return texts.withColumn("words", padded)


def _explode_seeds(
    df: DataFrame, seeds: SpacedSeeds, lengths: Sequence[int] = ()
) -> DataFrame:
    """At each `position`, emit one `seed` row per mask and one per short-item length."""
    words = F.col("words")
    position = F.col("position")
    last = F.size(words) - seeds.window - min([seeds.shortest, *lengths])
    positions = F.when(last >= seeds.window, F.sequence(F.lit(seeds.window), last))
    hashes = (
        F.xxhash64(F.lit(mask_index), *(words[position + offset] for offset in offsets))
        for mask_index, offsets in enumerate(seeds.offsets)
    )
    exploded = df.withColumn("position", F.explode(positions))
    return exploded.withColumn(
        "seed", F.explode(F.array(*hashes, *map(_contiguous_seed, lengths)))
    )


def _contiguous_seed(length: Column | int) -> Column:
    return F.xxhash64(F.lit(-1), F.slice("words", F.col("position") + 1, length))


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the slice of `words` covering every window that can contain a seed at `position`."""
    return F.slice(
        "words", F.col("position") - seeds.reach + 1, seeds.reach + seeds.window
    )


def _min_matching_words(seeds: SpacedSeeds) -> Column:
    return F.least(
        F.lit(seeds.window - seeds.substitutions), F.size("words") - 2 * seeds.window
    )


def _verify_seed_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per matching `word` position in the verified overlaps around each hit."""
    offsets = range(seeds.reach + seeds.window)
    match_bits = reduce(
        add,
        (
            F.expr(f"if(document_words[{i}] = item_words[{i}], {1 << i}L, 0L)")
            for i in offsets
        ),
    )
    window_bits = (
        F.col("agreeing").bitwiseAND((2**seeds.window - 1) << start)
        for start in range(seeds.reach + 1)
    )
    verified_bits = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (
            F.when(F.bit_count(bits) >= F.col("needed"), bits).otherwise(0)
            for bits in window_bits
        ),
    )
    return (
        hits.withColumn("agreeing", match_bits)
        .withColumn("verified", verified_bits)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(offsets[-1]))))
        .filter("getbit(verified, place) = 1")
        .select(
            "document", "owners", (F.col("position") + F.col("place")).alias("word")
        )
    )
