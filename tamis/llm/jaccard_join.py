"""Near-duplicate detection by blocked sparse multiplication of the document-by-shingle matrix with its transpose.

Each entry of the product is the overlap of two documents, which gives their exact Jaccard similarity. Bounds derived
from set sizes prune most of the product before it is computed:

* Rows with too few shared shingles to match any other row are dropped.
* Prefix filtering: with columns ordered from rare to frequent, two rows can overlap only from their first common
  column onwards. This gives each row a maximum partner size per column, stored as ``reach``. Two row blocks are
  multiplied only if they share a column in which each satisfies the other's size bound.
* The smaller row of a pair must have a ``reach`` of at least its own size in that column (``is_anchored``). Rows probe
  only anchored rows of a compatible size, so boilerplate that is too short to link its documents yields no candidates.

Rows are blocked by ``family``, the document that is the ``leader`` of most of their shingles, so most links lie on the
block diagonal. The pairs of a tile (a pair of blocks) stay within its task, which emits only one link per document.
Tiles inside a large group that is already connected are skipped, so the cost of a duplicate cluster is linear in its
size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tamis.functions.names import columns
from tamis.functions.numbers import or_zero
from tamis.llm.components import connected_components
from tamis.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    materialize,
    join_results_as_struct,
)
from tamis.llm.incidence import HOT_FREQUENCY, build_incidence_matrix
from tamis.llm.tiles import count_tiles, link_tiles
from tamis.operators.joins import join_lookup, join_on_key, join_salted

# Long rows count as one row per this many entries, which bounds both the rows and the entries of a block.
_ENTRIES_PER_ROW = 256
_BANDS_IN_REACH = 2
# State of a row group: all of its pairs have been multiplied, it is known to be connected, or neither.
_MULTIPLIED, _CONNECTED, _OPEN = range(3)


@dataclass(frozen=True)
class BlockingConfig:
    """Block sizes for partitioning the matrix. They control task memory and never affect the result."""

    entries_per_column_block: int = 1 << 20
    rows_per_block: int = 256


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased; a shorter text is
    a single shingle. Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the document's connected component, including its own.

    Null or wordless texts have no shingles and no links. Texts are never truncated. Duplicate rows get the same
    result. Rows whose id is null or is shared by different texts are not linked and keep that id as their component.
    Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, min_percent, blocking).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Keep one row with the smallest id from each component of ``jaccard_components``, preserving all columns.

    Among rows with the same id and text, keep the one whose other columns sort first when serialised as JSON.
    """
    components = _assign_components(docs, shingle_words, min_percent, blocking)
    is_near_duplicate = coalesce(F.max("component_id") < col("doc_id"), lit(False))
    duplicate_flags = components.groupBy(*DOC_KEY).agg(
        is_near_duplicate.alias("is_later"), count("*").alias("n_rows")
    )
    duplicate_flags = materialize(
        duplicate_flags.filter(col("is_later") | (col("n_rows") > 1))
    )
    flagged_docs, flags = join_results_as_struct(docs, duplicate_flags)
    unique_docs = flagged_docs.filter(flags.isNull()).select(*columns(docs.columns))
    if duplicate_flags.filter(~col("is_later")).isEmpty():
        return unique_docs
    first_row = min_by(
        struct(*columns(docs.columns)),
        to_json(struct(*columns(docs.drop("text").columns))),
    )
    deduplicated_docs = (
        flagged_docs.filter(~flags["is_later"])
        .groupBy("doc_id", "text")
        .agg(first_row.alias("row"))
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))


def link_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of directly linked documents, for each row of ``docs``.

    Links and edge cases are as in ``jaccard_components``. Documents with identical shingle sets are collapsed before
    multiplication, but no tile can be skipped, so the work is quadratic in the number of distinct texts in a group.
    That work is distributed across the tiles.
    """
    sizes, rows = _build_candidate_matrix(docs, shingle_words, min_percent, blocking)
    content_hash = sha2(to_json(sort_array("entries")), 256)
    keyed_rows = rows.withColumn(
        "set",
        when(col("shared") == col("size"), content_hash).otherwise(F.hex("doc_id")),
    )
    distinct_sets = materialize(
        keyed_rows.groupBy("set").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    blocks = materialize(
        _block_by_family(
            rows.drop("copies").join(distinct_sets.drop("set"), "doc_id"),
            blocking.rows_per_block,
        )
    )
    tiles = _join_tile_rows(
        blocks,
        materialize(
            _find_candidate_tiles(blocks, min_percent, one_block_per_group=False)
        ),
    )
    tile_counts = tiles.mapInArrow(
        partial(count_tiles, percent=min_percent), "doc_id bigint, n bigint"
    )
    totals = distinct_sets.join(
        tile_counts.groupBy("doc_id").agg(F.sum("n").alias("n")), "doc_id", "left"
    )
    links_per_set = totals.select(
        "set", (or_zero("n") + col("copies") - 1).alias("n_links")
    )
    links_per_doc = join_lookup(
        keyed_rows.select("doc_id", "set"), links_per_set, ["set"]
    )
    return sizes.join(links_per_doc, "doc_id", "left").select(
        "doc_id", or_zero("n_links").alias("n_links")
    )


def _build_candidate_matrix(
    docs: DataFrame, shingle_words: int, percent: int, blocking: BlockingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle set size of each text and the matrix rows that could have a link."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies above 0 and at most at 100."
        )
    sizes, entries = build_incidence_matrix(
        select_keyed_texts(docs), shingle_words, blocking.entries_per_column_block
    )
    return sizes, materialize(
        _filter_candidate_rows(sizes, entries, percent)
    ).withColumn("copies", lit(1))


def _assign_components(
    docs: DataFrame, shingle_words: int, percent: int, blocking: BlockingConfig
) -> DataFrame:
    sizes, rows = _build_candidate_matrix(docs, shingle_words, percent, blocking)
    roots = _find_component_roots(rows, percent, blocking.rows_per_block)
    return sizes.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        *DOC_KEY,
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def _filter_candidate_rows(
    sizes: DataFrame, entries: DataFrame, percent: int
) -> DataFrame:
    """Return the rows with enough shared shingles, with their entries, ``family`` and prefix columns (``leading``)."""
    size, weight_sum = col("size"), F.sum("weight")
    doc_sizes = sizes.groupBy("doc_id").agg(
        when(F.min("text_hash") == F.max("text_hash"), F.max("size")).alias("size")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), desc("column")
    )
    entries_with_totals = entries.join(doc_sizes, "doc_id").withColumns(
        {
            "rest": weight_sum.over(
                frequency_window.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
            "shared": weight_sum.over(
                frequency_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    # A link requires (100 + percent) * overlap >= percent * (the sum of both sizes).
    max_partner_size = floor(
        ((100 + percent) * col("rest") - percent * size) / percent
    ).alias("reach")
    # Hot columns are grouped together as if they had been merged. Leaders with no anchored column are only a fallback.
    leader_weight = weight_sum.over(
        Window.partitionBy(
            "doc_id", when(col("frequency") < HOT_FREQUENCY, col("leader"))
        )
    )
    family = F.min(struct(max_partner_size < size, -col("led"), "leader"))["leader"]
    return (
        entries_with_totals.filter(100 * col("shared") >= percent * size)
        .withColumn("led", leader_weight)
        .groupBy("doc_id", "size", "shared")
        .agg(
            family.alias("family"),
            collect_list(struct("column", "weight")).alias("entries"),
            collect_list(
                when(
                    100 * col("rest") >= percent * size,
                    struct("column", max_partner_size),
                )
            ).alias("leading"),
        )
        .withColumn("load", greatest(F.size("entries") / _ENTRIES_PER_ROW, lit(1.0)))
    )


def _find_component_roots(
    rows: DataFrame, percent: int, rows_per_block: int
) -> DataFrame:
    """Find connected components by multiplying within families, then across components that could still be linked."""
    family_blocks = _block_by_family(rows, rows_per_block)
    # Pair each block with itself and with its parent in a binary tree of the family's blocks.
    parent_block = col("block").withField("piece", shiftright("block.piece", 1))
    initial_tiles = family_blocks.select(
        col("block").alias("left"), explode(array("block", parent_block)).alias("right")
    )
    roots = connected_components(
        _multiply(family_blocks, initial_tiles.distinct(), percent)
    )

    # The first pass merges linked large components using one tile per shared column, before all tiles are enumerated.
    for one_block_per_group in (True, False):
        regrouped = materialize(
            _assign_blocks(
                _block_by_component(family_blocks, roots, rows_per_block),
                rows_per_block,
            )
        )
        tiles = materialize(
            _find_candidate_tiles(regrouped, percent, one_block_per_group)
        )
        if not tiles.isEmpty():
            roots = connected_components(
                roots.union(_multiply(regrouped, tiles, percent))
            )
        if regrouped.filter(col("n_blocks") > 1).isEmpty():
            break
    return roots


def _block_by_family(rows: DataFrame, rows_per_block: int) -> DataFrame:
    group = struct(lit(_OPEN).alias("state"), col("family").alias("name"))
    return _assign_blocks(rows.withColumn("group", group), rows_per_block)


def _assign_blocks(rows: DataFrame, rows_per_block: int) -> DataFrame:
    """Hash-partition each ``group`` into as many blocks as its load requires, adding ``n_blocks`` and ``block``."""
    block_counts = rows.groupBy("group").agg(
        ceil(F.sum("load") / rows_per_block).alias("n_blocks")
    )
    rows_with_counts = join_lookup(
        rows, block_counts.filter(col("n_blocks") > 1), ["group"], "left"
    ).fillna({"n_blocks": 1})
    return rows_with_counts.withColumn(
        "block", struct("group", pmod(xxhash64("doc_id"), "n_blocks").alias("piece"))
    )


def _block_by_component(
    family_blocks: DataFrame, roots: DataFrame, rows_per_block: int
) -> DataFrame:
    """Assign each large component to its own group and leave the remaining rows grouped by family."""
    large_components = (
        roots.groupBy("root").count().filter(col("count") >= rows_per_block // 4)
    )
    labelled = family_blocks.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = join_lookup(
        labelled.withColumn("root", coalesce("root", "doc_id")),
        large_components,
        ["root"],
        "left",
    )
    is_large = col("count").isNotNull()
    state = (
        when(is_large, _CONNECTED)
        .when(col("n_blocks") == 1, _MULTIPLIED)
        .otherwise(_OPEN)
    )
    group = struct(
        state.alias("state"),
        when(is_large, col("root")).otherwise(col("family")).alias("name"),
    )
    return labelled.select(
        "doc_id", "size", "copies", "entries", "leading", "load", group.alias("group")
    )


def _find_candidate_tiles(
    rows: DataFrame, percent: int, one_block_per_group: bool
) -> DataFrame:
    """Return the block pairs (``left``, ``right``) that pass the size bounds and could add new links.

    Each block is joined to anchored groups on column and size band before being joined to their blocks, so pairs
    within a connected or already multiplied group are never generated. Both joins spread skewed keys across tasks.
    """
    size, max_partner_size, group, block = map(col, ("size", "reach", "group", "block"))

    def get_size_band(set_size: Column) -> Column:
        return floor(log(set_size) / math.log(101 / percent) * _BANDS_IN_REACH)

    def aggregate_bounds(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy("column", "band", "group", *extra_keys).agg(
            F.min(size).alias("size"),
            F.max(max_partner_size).alias("reach"),
            F.min(block).alias("least_block"),
        )

    def add_other_prefix(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {
                name: f"other_{name}"
                for name in ("group", "least_block", "size", "reach")
            }
        )

    # A row probes the bands from its smallest possible partner up to its own size, and is anchored in the last one.
    bands = sequence(
        get_size_band(ceil(size * percent / 100)),
        get_size_band(greatest(least(size, max_partner_size), lit(1))),
    )
    postings = rows.select("group", "block", "size", inline("leading")).withColumn(
        "band", explode(bands)
    )
    postings = postings.withColumn(
        "is_anchored", (size <= max_partner_size) & (col("band") == get_size_band(size))
    )
    postings = materialize(
        aggregate_bounds(
            postings, "is_anchored", *([] if one_block_per_group else ["block"])
        ).drop("block")
    )
    probes = postings.drop("is_anchored")
    anchors = postings.filter("is_anchored").drop("is_anchored")

    needs_comparison = (group != col("other_group")) | (group["state"] == _OPEN)
    is_size_compatible = (size <= col("other_reach")) & (
        col("other_size") <= max_partner_size
    )
    anchor_groups = (
        anchors
        if one_block_per_group
        else aggregate_bounds(anchors.withColumnRenamed("least_block", "block"))
    )
    pairs = join_on_key(
        probes, add_other_prefix(anchor_groups), ["column", "band"]
    ).filter(needs_comparison & is_size_compatible)
    if not one_block_per_group:
        probes = materialize(pairs.select(*probes.columns, "other_group"))
        pairs = join_on_key(
            probes, add_other_prefix(anchors), ["column", "band", "other_group"]
        ).filter(is_size_compatible)
    block_cols = "least_block", "other_least_block"
    return pairs.select(
        least(*block_cols).alias("left"), greatest(*block_cols).alias("right")
    ).distinct()


def _multiply(rows: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Return links that form the same connected components as the similar pairs in ``tiles``."""
    return _join_tile_rows(rows, tiles).mapInArrow(
        partial(link_tiles, percent=percent), "node bigint, root bigint"
    )


def _join_tile_rows(rows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the rows of both blocks of each tile. The join is salted because one block can appear in many tiles."""
    blocks = rows.groupBy("block").agg(
        collect_list(struct("doc_id", "size", "copies", "entries")).alias("rows")
    )
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    side_aggs = (
        any_value(when(col("block") == col(side), col("rows")), True)
        for side in ("left", "right")
    )
    operands = (
        join_salted(tile_blocks, blocks, ["block"])
        .groupBy("left", "right")
        .agg(*side_aggs)
    )
    return operands.drop("left", "right").toDF("left_rows", "right_rows")
