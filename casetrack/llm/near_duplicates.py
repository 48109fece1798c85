"""Groups of near-duplicate documents, by an exact Jaccard self-join on word shingles.

1. Every set is hashed into segments by size band. A set with enough segments that no other set has
   cannot have a partner, which settles most of a corpus without moving its text.
2. The rest, copies taken once, are indexed by their segments and by those less one shingle. Each
   set chooses the cheapest index lists that are sure to hold all its partners.
3. Each set is compared with the most central sets of its lists. That joins a large group of near
   copies in a number of comparisons that is linear in its size. While crowds remain that those
   sets did not join, the lists draw other pivots by lot.
4. Every pair from the lists whose sets are still in different groups is compared too. So no link
   between groups is lost, and the pairs within a group are never listed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from casetrack.llm.arrays import mix64, run_start_mask
from casetrack.llm.frames import (
    checkpoint,
    select_id_and_text,
    sort_deterministically,
    estimate_num_partitions,
    row_key_columns,
)
from casetrack.llm.parcels import (
    PAYLOAD_SCHEMA,
    pack_by_partition,
    hash_to_partition,
    columns_to_records,
    unpack,
)
from casetrack.llm.segments import SKETCH_WORDS, Segments, ShingleSets, spelled_shingles
from casetrack.llm.texts import (
    Texts,
    iter_document_blocks,
    build_list_array,
    with_columns,
)
from casetrack.operators.components import COMPONENT, NODE, connected_components
from casetrack.operators.joins import find_hot_keys, join_lookup, salted_join
from casetrack.sources.scratch import keeping_only_the_result

PART_BYTES = 1 << 23
MAX_WIDE_LISTS = 16
NUM_PIVOTS = 2
# Fewer near copies than this are compared in pairs sooner than joined by another draw of pivots.
LONG_POSTING_LIST_THRESHOLD = 32

_SEGMENT_ENTRY_DTYPE = np.dtype(
    [
        ("signature", "u8"),
        ("doc_id", "i8"),
        ("spare", "i4"),
        ("band", "i1"),
        ("shared", "?"),
    ]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents link if their sets of `words`-word shingles have this Jaccard similarity.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """

    words: int = 5
    similarity: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and similarity must be above 0 and at most 1"
            )

    def segments(self, texts: Texts) -> Segments:
        """The segments of some texts' sets."""
        return Segments.of(ShingleSets.of(texts, self.words), self.similarity)


def cluster_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per row: `doc_id`, `n_shingles`, and `component_id`, the least id that links lead to.

    A similarity equal to the threshold links. A text of fewer words than a shingle is one shingle,
    a null or blank one has none and links with nothing, and long texts are compared whole. Rows
    that share an id get a row each but are one document, linked by any of its texts. A row without
    an id links with nothing and has no class. No rows give no rows; other columns are ignored.
    """
    schema = "doc_id bigint, n_shingles bigint"
    return (
        select_id_and_text(documents)
        .mapInArrow(partial(_count_shingles, likeness), schema)
        .join(_find_document_components(documents, likeness), "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The document with the least id of each class, with all its columns; a repeated row once."""
    later = _find_document_components(documents, likeness).where(
        "doc_id != component_id"
    )
    return (
        documents.select("doc_id", *row_key_columns(), struct("*").alias("document"))
        .join(later, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "row_hash"])
        .select("document.*")
    )


def find_similar_pairs(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The join itself: `doc_a`, a greater `doc_b`, and their `similarity`, for every link.

    Copies of one text are not expanded. Each is paired with the first of them, which alone is
    paired with other texts. Odd rows are treated as in `near_duplicate_classes`, which is the one
    to use on large groups of near copies, since their links are as many as their pairs.
    """
    sets, copies = _deduplicate_candidates(documents, likeness)
    links = _find_all_links(sets, likeness)
    pairs = copies.withColumn("similarity", lit(1.0)).unionByName(links.drop("a", "b"))
    ends = F.least("doc_a", "doc_b").alias("doc_a"), greatest("doc_a", "doc_b").alias(
        "doc_b"
    )
    return (
        pairs.where("doc_a != doc_b")
        .groupBy(*ends)
        .agg(F.max("similarity").alias("similarity"))
    )


def count_links(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per row: `doc_id` and `n_links`, the number of other rows that it links with directly.

    Copies of a text are counted without being paired, but every link between different texts is
    verified, as in `similar_pairs`. Repeated rows link with each other. A row without an id or
    without words has no link. No rows give no rows, and other columns are ignored.
    """
    sets, _ = _deduplicate_candidates(documents, likeness)
    linkable = col("doc_id").isNotNull() & col("text").rlike(r"[^\x20\x09-\x0D]")
    digest = when(linkable, sha2("text", 256)).alias("digest")
    rows = checkpoint(select_id_and_text(documents).select("doc_id", digest))
    copies = checkpoint(
        sets.select(NODE, digest).join(rows.groupBy("digest").count(), "digest")
    )
    ends = _find_all_links(sets, likeness).selectExpr(
        f"stack(2, a, b, b, a) AS ({NODE}, other)"
    )
    others = copies.select(col(NODE).alias("other"), "count")
    partners = join_lookup(checkpoint(ends), others, ["other"], "inner")
    near = partners.groupBy(NODE).agg(F.sum("count").alias("near"))
    n_links = (col("count") - 1 + zeroifnull("near")).alias("n_links")
    totals = checkpoint(copies.join(near, NODE, "left").select("digest", n_links))
    return (
        join_lookup(rows, totals, ["digest"])
        .select("doc_id", "n_links")
        .fillna(0, "n_links")
    )


def _find_document_components(
    documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """`doc_id` and `component_id` of the documents that have a link."""
    with keeping_only_the_result(documents.sparkSession):
        sets, copies = _deduplicate_candidates(documents, likeness)
        links = copies.union(
            _find_spanning_links(sets, likeness).select("doc_a", "doc_b")
        )
        members = connected_components(checkpoint(links.toDF("a", "b").where("a != b")))
        least = members.groupBy(COMPONENT).agg(F.min(NODE).alias("component_id"))
        named = join_lookup(members, least, [COMPONENT], "inner")
        return checkpoint(named.select(col(NODE).alias("doc_id"), "component_id"))


def _deduplicate_candidates(
    documents: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """The texts that may have a partner, each a `node`; and each copy's link with the first."""
    texts = select_id_and_text(documents).dropna(subset="doc_id")
    suspects = checkpoint(
        texts.join(_find_candidate_ids(texts, likeness), "doc_id", "left_semi")
    )
    distinct = suspects.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    sets = checkpoint(distinct.withColumn(NODE, monotonically_increasing_id()))

    def digests(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(sha2("text", 256).alias("digest"), col("doc_id").alias(name))

    copies = checkpoint(digests(suspects, "doc_b"))
    key = ["digest"]
    linked = salted_join(
        copies, digests(sets, "doc_a"), key, find_hot_keys(copies, key)
    )
    return sets, linked.select("doc_a", "doc_b")


def _find_candidate_ids(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """The documents that share so many segments with others that they may have a partner."""
    parts = estimate_num_partitions(texts, PART_BYTES)
    return checkpoint(
        sort_deterministically(texts)
        .mapInArrow(partial(_partition_segments, likeness, parts), PAYLOAD_SCHEMA)
        .repartitionById(parts, "part")
        .groupBy("part")
        .applyInArrow(_find_shared_segments, "doc_id bigint, band tinyint, spare int")
        .groupBy("doc_id", "band", "spare")
        .count()
        .where(col("count") > col("spare"))
        .select("doc_id")
    )


def _build_inverted_index(
    sets: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lists that each set probes, those in which it stands, and its size and sketch."""
    schema = (
        "node bigint, band int, needed int, signature bigint, deletions array<bigint>"
    )
    index = checkpoint(
        sets.select(NODE, "text").mapInArrow(
            partial(_emit_index_entries, likeness), schema
        )
    )
    probes = checkpoint(_allocate_probes(index))
    # Partners find each other from both sides, so a set that need not probe is nobody's partner.
    weights = probes.groupBy(NODE).agg(F.sum("cost").alias("weight"))
    schema = "node bigint, weight bigint, size bigint, sketch array<bigint>"
    weighed = sets.select(NODE, "text").join(weights, NODE)
    profiles = checkpoint(
        weighed.mapInArrow(partial(_compute_profiles, likeness), schema)
    )
    return probes.drop("cost"), index.select(NODE, "signature"), profiles


def _find_all_links(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Every link between the sets."""
    probes, postings, profiles = _build_inverted_index(sets, likeness)
    ungrouped = profiles.withColumn("rank", col(NODE))
    unsettled = _find_unresolved_probes(probes, postings, ungrouped)
    candidates = checkpoint(
        _find_cross_group_candidates(unsettled, postings, ungrouped, likeness)
    )
    return _verified(candidates, sets, likeness)


def _find_spanning_links(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Enough links between the sets to connect all that any links connect."""
    probes, postings, profiles = _build_inverted_index(sets, likeness)
    tried = checkpoint(_pairs_with_pivots(probes, postings, profiles))
    links = checkpoint(_verified(tried, sets, likeness))
    for draw in count():
        ranked = _rank_by_group_size(
            profiles, connected_components(links.select("a", "b"))
        )
        unsettled = _find_unresolved_probes(probes, postings, ranked, draw)
        close = checkpoint(_find_pivot_candidates(unsettled, ranked, likeness))
        if (
            close.groupBy("pivot")
            .count()
            .where(col("count") >= LONG_POSTING_LIST_THRESHOLD)
            .isEmpty()
        ):
            break
        drawn = checkpoint(
            _select_best_pivots(close, "bits").join(tried, ["a", "b"], "left_anti")
        )
        found = checkpoint(_verified(drawn, sets, likeness))
        tried = tried.union(drawn)
        links = links.union(found)
        if found.count() < LONG_POSTING_LIST_THRESHOLD:
            break
    rest = _find_cross_group_candidates(unsettled, postings, ranked, likeness)
    untried = checkpoint(rest.join(tried, ["a", "b"], "left_anti"))
    return links.union(_verified(untried, sets, likeness))


def _allocate_probes(index: DataFrame) -> DataFrame:
    """The lists that each `node` must probe, by `signature`, with what each choice `cost`.

    Probing a segment's own list rules out one difference. Probing wide, in the lists one deletion
    away too, rules out a second. A set takes the cheapest of these units until it has what it
    needs. Own lists alone would do, so a segment with very many such neighbours is not probed wide.
    """
    lists = checkpoint(index.groupBy("signature", "deletions").count())
    shorter = lists.select(
        col("signature").alias("other"), col("count").alias("others")
    )
    neighbours = checkpoint(
        lists.withColumn("other", explode("deletions"))
        .join(shorter, "other")
        .selectExpr("stack(2, signature, other, others, other, signature, count)")
        .toDF("signature", "other", "near")
    )
    costs = checkpoint(
        lists.select("signature", (col("count") - 1).alias("own"))
        .where("own > 0")
        .unionByName(neighbours, allowMissingColumns=True)
        .groupBy("signature")
        .agg(
            F.sum("own").alias("own"),
            F.sum("near").alias("near"),
            F.count("near").alias("lists"),
        )
    )
    cheapest = Window.partitionBy(NODE, "band").orderBy("cost", "wide", "signature")
    chosen = checkpoint(
        index.drop("deletions")
        .join(costs, "signature", "left")
        .fillna(0)
        .repartition(NODE)
        .selectExpr("*", "stack(2, false, own, true, own + near) AS (wide, cost)")
        .where(f"NOT wide OR lists <= {MAX_WIDE_LISTS}")
        .withColumn("rank", row_number().over(cheapest))
        .where("rank <= needed AND if(wide, near, own) > 0")
        .select(NODE, "signature", "cost", "wide")
    )
    wide = (
        chosen.where("wide").join(neighbours, "signature").select(NODE, "other", "cost")
    )
    return chosen.where("NOT wide").drop("wide").union(wide)


def _pairs_with_pivots(
    probes: DataFrame, postings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Each set with the leaders of most of its lists. The set with the least of its own leads."""
    centrality = col("weight") + F.hash(NODE) / 2**33
    pivots = (
        postings.join(profiles.select(NODE, centrality.alias("centrality")), NODE)
        .groupBy("signature")
        .agg(max_by(NODE, "centrality").alias("pivot"))
    )
    offered = probes.join(checkpoint(pivots), "signature").where(
        col(NODE) != col("pivot")
    )
    return _select_best_pivots(offered.groupBy(NODE, "pivot").count(), desc("count"))


def _select_best_pivots(offered: DataFrame, order: Column | str) -> DataFrame:
    place = row_number().over(Window.partitionBy(NODE).orderBy(order, "pivot"))
    best = offered.withColumn("place", place).where(col("place") <= NUM_PIVOTS)
    return _canonicalize_pairs(best, NODE, "pivot")


def _rank_by_group_size(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """The profiles with a `rank` that is unique to their group, and higher for much larger ones."""
    sized = join_lookup(groups, groups.groupBy(COMPONENT).count(), [COMPONENT], "inner")
    magnitude = zeroifnull(floor(log2("count")))
    rank = shiftleft(magnitude, 56) + coalesce(COMPONENT, NODE)
    ranked = profiles.join(sized, NODE, "left")
    return checkpoint(ranked.select(NODE, "size", "sketch", rank.alias("rank")))


def _find_unresolved_probes(
    probes: DataFrame, postings: DataFrame, profiles: DataFrame, draw: int = 0
) -> DataFrame:
    """The probes that can still find a set of another group. Those of long lists get a `pivot`.

    The side of lower rank looks for the other, so the sets of a large group do not probe at all.
    A list's central set can be a stranger to the crowd in it, so this pivot is drawn by lot.
    """
    ranks = profiles.select(NODE, "rank")
    lot = xxhash64(lit(draw), "signature", NODE)
    pivot = when(F.count("*") >= LONG_POSTING_LIST_THRESHOLD, max_by(NODE, lot)).alias(
        "pivot"
    )
    tops = (
        postings.join(ranks, NODE)
        .groupBy("signature")
        .agg(F.max("rank").alias("top"), pivot)
    )
    unsettled = (
        probes.join(ranks, NODE).join(checkpoint(tops), "signature").where("rank < top")
    )
    return checkpoint(unsettled.select(NODE, "signature", "pivot"))


def _find_pivot_candidates(
    unsettled: DataFrame, profiles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Each `node` with each `pivot` of another group that it may link with, `bits` apart."""
    offered = unsettled.select(NODE, "pivot").dropna().repartition(NODE).distinct()
    x = offered.join(profiles, NODE).alias("x")
    y = profiles.alias("y")
    close = x.join(
        y,
        expr("x.pivot = y.node AND x.rank != y.rank")
        & _passes_size_and_sketch_filters(likeness),
    )
    return close.select("x.node", "x.pivot", _sketch_hamming_distance().alias("bits"))


def _find_cross_group_candidates(
    unsettled: DataFrame,
    postings: DataFrame,
    profiles: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """The candidates between groups, less those whose sizes or sketches are too far apart."""
    listed = postings.join(unsettled, "signature", "left_semi")
    x = unsettled.join(profiles, NODE).alias("x")
    y = listed.join(profiles, NODE).alias("y")
    meet = expr("x.signature = y.signature AND x.rank < y.rank")
    return _canonicalize_pairs(
        x.join(y, meet & _passes_size_and_sketch_filters(likeness)), "x.node", "y.node"
    )


def _passes_size_and_sketch_filters(likeness: SimilarityConfig) -> Column:
    """Whether the sizes and sketches of the profiles `x` and `y` allow a link."""
    num, den = likeness.similarity.as_integer_ratio()
    allowed = expr(f"(x.size + y.size) * {den - num} DIV {den + num}")
    return (expr("abs(x.size - y.size)") <= allowed) & (
        _sketch_hamming_distance() <= allowed
    )


def _sketch_hamming_distance() -> Column:
    words = (f"bit_count(x.sketch[{n}] ^ y.sketch[{n}])" for n in range(SKETCH_WORDS))
    return expr(" + ".join(words))


def _canonicalize_pairs(pairs: DataFrame, *ends: str) -> DataFrame:
    return pairs.select(
        F.least(*ends).alias("a"), greatest(*ends).alias("b")
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """The stored pairs `a`, `b` whose texts link, with their `doc_a`, `doc_b` and `similarity`.

    A large group's pivot is in most of its pairs. These are a few bytes each until they get their
    texts, too few for adaptive execution to notice, so they are salted.
    """
    hot = {end: find_hot_keys(pairs, [end]) for end in "ab"}
    for end in "ab":
        texts = sets.select(NODE, "doc_id", "text").toDF(
            end, f"doc_{end}", f"text_{end}"
        )
        pairs = salted_join(pairs, texts, [end], hot[end])
    texts = col("text_a").cast("binary"), col("text_b").cast("binary")
    similarity = _similarity_if_linked(*texts, likeness).alias("similarity")
    return pairs.select("a", "b", "doc_a", "doc_b", similarity).dropna(
        subset="similarity"
    )


def _similarity_if_linked(
    left: Column, right: Column, likeness: SimilarityConfig
) -> Column:
    """The exact similarity of two texts, or null if it is too low for a link."""
    num, den = likeness.similarity.as_integer_ratio()

    @arrow_udf("double")
    def similarity(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        set_of = lru_cache(4)(partial(spelled_shingles, width=likeness.words))
        pairs = zip(map(set_of, lefts.to_pylist()), map(set_of, rights.to_pylist()))
        common, both = np.reshape(
            [(len(a & b), len(a) + len(b)) for a, b in pairs], (-1, 2)
        ).T
        return pa.array(
            common / (both - common), mask=common * den < (both - common) * num
        )

    # Marked so, it is not evaluated a second time for the filter on its result.
    return similarity.asNondeterministic()(left, right)


def _count_shingles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_document_blocks(batches):
        yield with_columns(rows, n_shingles=ShingleSets.of(texts, likeness.words).sizes)


def _compute_profiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_document_blocks(batches):
        sets = ShingleSets.of(texts, likeness.words)
        sketches = build_list_array(np.full(len(texts), SKETCH_WORDS), sets.sketches())
        yield with_columns(rows, size=sets.sizes, sketch=sketches)


def _emit_index_entries(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_document_blocks(batches):
        segments = likeness.segments(texts)
        sizes, deletions = segments.deletions()
        yield with_columns(
            rows.take(segments.row),
            band=segments.band.astype(np.int32),
            needed=segments.needed.astype(np.int32),
            signature=segments.signatures.view(np.int64),
            deletions=build_list_array(sizes, deletions.view(np.int64)),
        )


def _partition_segments(
    likeness: SimilarityConfig, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each segment to the part where its equals meet.

    Equals within a block are known to be shared. Only the first goes there, to tell other blocks,
    and the rest are spread by document, so that a very common segment burdens no part.
    """
    for rows, texts in iter_document_blocks(batches):
        segments = likeness.segments(texts)
        doc_id = rows["doc_id"].to_numpy()[segments.row]
        first, shared = _first_and_duplicate_masks(segments.signatures)
        meeting = mix64(np.where(first, segments.signatures, doc_id.view(np.uint64)))
        fields = segments.signatures, doc_id, segments.spare, segments.band, shared
        yield pack_by_partition(
            columns_to_records(_SEGMENT_ENTRY_DTYPE, *fields),
            hash_to_partition(meeting, parts),
        )


def _find_shared_segments(parcels: pa.Table) -> pa.Table:
    entries, _ = unpack(parcels["records"], _SEGMENT_ENTRY_DTYPE)
    shared = (
        entries["shared"] | _first_and_duplicate_masks(entries["signature"].copy())[1]
    )
    return pa.table(
        {name: entries[name][shared] for name in ("doc_id", "band", "spare")}
    )


def _first_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are the first of their kind, and which have an equal."""
    order = np.argsort(values, kind="stable")
    heads = run_start_mask(values[order])
    first, shared = np.empty((2, len(values)), bool)
    first[order], shared[order] = heads, ~(heads & np.roll(heads, -1))
    return first, shared
