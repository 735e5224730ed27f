"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku et al., 2007).

All steps are Spark expressions.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import keyed_texts
from starcast.llm.expressions import let
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize, scratch_scope

BITS = 64
RADIUS = 3
BLOCKS = 6

_WORD = r"[^\x20\x09-\x0D]+"
_FINGERPRINTS_PER_PAGE = 256


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and the bigint `fingerprint` of its full text.

    The terms are the distinct lowercase word bigrams, plus the last word on its own. Each
    fingerprint bit is the weighted majority of that bit across the term hashes, with ties giving 0.
    A term's weight is the bit length of its character count, so longer, rarer terms count more. No
    corpus statistics are used, so fingerprints are comparable across runs.

    A null text or one with no words has fingerprint 0. Duplicate rows yield one row, a null id is
    treated as a regular id, other columns are ignored, and empty input yields empty output.
    """

    def extract_terms(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.array_distinct(
            F.zip_with(words, next_words, lambda a, b: F.concat_ws(" ", a, b))
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    weighted_hashes = (
        keyed_texts(docs)
        .select("document.*", F.explode_outer(let(words, extract_terms)).alias("term"))
        .selectExpr(
            "doc_id",
            "text_hash",
            "xxhash64(term) AS hash",
            "floor(log2(length(term) + 0.5D)) + 1 AS weight",
        )
    )
    # Weights are aggregated map-side, so only one row per text is shuffled.
    bit_sums = (f"sum((shiftright(hash, {bit}) & 1) * weight)" for bit in range(BITS))
    totals = weighted_hashes.groupBy("doc_id", "text_hash").agg(
        F.expr(f"array({', '.join(bit_sums)}) AS in_favour"),
        F.sum("weight").alias("total"),
    )
    set_bits = "transform(in_favour, (votes, bit) -> if(2 * votes > total, shiftleft(1L, bit), 0L))"
    return totals.selectExpr(
        "doc_id", f"aggregate({set_bits}, 0L, (a, b) -> a | b) AS fingerprint"
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def with_neighbours(
    fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Add neighbour statistics to materialized rows of `doc_id` and `fingerprint`.

    `n_neighbours` counts the other rows within the Hamming radius, including those with the same
    fingerprint. `first_neighbour_id` is the minimum id among them and the row itself.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    with scratch_scope() as persist:
        groups = fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("members"), F.min("doc_id").alias("first_id")
        )
        groups = materialize(groups, "fingerprints")
        neighbour_stats = search(groups, radius, blocks).selectExpr(
            "fingerprint",
            "aggregate(neighbours.members, 0L, (total, members) -> total + members) AS members",
            "array_min(neighbours.first_id) AS first_id",
        )
        totals = (
            groups.unionByName(neighbour_stats)
            .groupBy("fingerprint")
            .agg(
                (F.sum("members") - 1).alias("n_neighbours"),
                F.min("first_id").alias("first_neighbour_id"),
            )
        )
        totals = persist(totals, "neighbours")
    joined = lookup_join(
        fingerprints, Lookup(totals, "fingerprint", "left"), stored=True
    )
    return joined.select("doc_id", "fingerprint", "n_neighbours", "first_neighbour_id")


def search(
    fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Find all `neighbours` within the Hamming radius, given materialized distinct `fingerprint`s.

    A fingerprint's neighbours are returned as row structs in one or more arrays of bounded length;
    each neighbour appears once. A null fingerprint has none.

    The bits are split into blocks. Neighbours match in at least `blocks - radius` of them, and each
    such combination of blocks is the key of one hash table. More blocks give longer keys, which
    suit a larger corpus, at the cost of more tables. Large buckets are split into pages that go to
    different tasks.
    """
    masks = table_masks(radius, blocks)
    bucket_cols = ["mask", "key"]
    entries = (
        fingerprints.filter("fingerprint IS NOT NULL")
        .select("fingerprint", F.struct("*").alias("row"))
        .withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
        .withColumn("key", F.expr("fingerprint & mask"))
    )
    num_pages = F.ceil(F.col("count") / _FINGERPRINTS_PER_PAGE).alias("pages")
    buckets = (
        entries.groupBy(bucket_cols)
        .count()
        .filter("count > 1")
        .select(*bucket_cols, num_pages)
    )
    members = lookup_join(
        entries, Lookup(materialize(buckets, "buckets"), bucket_cols), stored=True
    )
    members = materialize(members, "bucket-members")

    # Salt both sides of the self-join so each (page, part) pair in a bucket has its own join key.
    salt = F.expr("pmod(xxhash64(fingerprint), pages)")
    all_salts = F.expr("sequence(0, pages - 1)")
    pages = members.groupBy(*bucket_cols, "pages", salt.alias("page")).agg(
        F.collect_list("row").alias("rows")
    )
    pages = pages.select(
        *bucket_cols, "page", F.explode(all_salts).alias("part"), "rows"
    )
    probes = members.select(
        *bucket_cols,
        F.explode(all_salts).alias("page"),
        salt.alias("part"),
        "fingerprint",
    )

    def is_new_neighbour(row: Column) -> Column:
        diff_bits = row["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        first_mask = F.coalesce(
            *(F.when(diff_bits.bitwiseAND(m) == 0, F.lit(m)) for m in masks)
        )
        return F.bit_count(diff_bits).between(1, radius) & (first_mask == F.col("mask"))

    return (
        probes.join(pages, [*bucket_cols, "page", "part"])
        .select("fingerprint", F.filter("rows", is_new_neighbour).alias("neighbours"))
        .filter(F.size("neighbours") > 0)
    )


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed integer.

    Masking replaces the paper's step of permuting the key bits to the front.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"the blocks must outnumber the radius, and be at most {BITS}")
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [2**end - 2**start for start, end in zip(boundaries, boundaries[1:])]
    masks = (
        reduce(int.__or__, subset)
        for subset in combinations(block_masks, blocks - radius)
    )
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]
