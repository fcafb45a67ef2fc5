"""Near-duplicate detection using MinHash LSH, a sequential Bayesian test and exact verification.

1. Compute a MinHash sketch of each text once, and pick one representative per distinct shingle set.
2. Bucket documents by signature band. Documents that share a bucket are candidates.
3. Run a cheap initial pass over crowded buckets, which connects large clusters of near-duplicates
   in linear time.
4. Check every candidate pair that is not yet connected, in tiles of bounded size. Signatures are
   compared batch by batch until the pair is pruned. Texts are fetched only for the remaining
   pairs, which are verified against their full shingle sets.
5. Compute connected components over the verified edges.

No bucket is capped and no candidate is dropped. The initial pass only lets step 4 skip pairs that
cannot change the components.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from clickloom.llm.components import connected_components
from clickloom.llm.documents import (
    column,
    get_first_per_group,
    select_id_and_text,
    unique_column_name,
)
from clickloom.llm.key_filter import KeyFilter
from clickloom.llm.minhash import SimilarityConfig
from clickloom.llm.tasks import map_batches, with_arrow_columns
from clickloom.llm.tiles import ANY_BAND, LEFT, RIGHT, WITHIN, screen, verify
from clickloom.operators.joins import join_salted
from clickloom.operators.parallelism import (
    get_shuffle_parallelism,
    ensure_min_partitions,
)
from clickloom.operators.pinning import scratch_tables, materialize

# Buckets and blocks are sized by load: one unit per document, plus one per SHINGLES_PER_LOAD of its
# shingles. This bounds both the number of pairs and the amount of text in a tile.
SHINGLES_PER_LOAD = 1024
CROWDED_LOAD = 32
BLOCK_LOAD = 256

# Approximate number of documents per bucket replicated to each of its blocks in the initial pass.
_N_ANCHORS = 8

_TILE_COLUMNS = ("tile", "side", "band", "doc_id")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    with no words, a null text or a null id have no edges and are always kept. Rows that share an id
    are treated as one document with the edges of all their texts.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    sketched = with_arrow_columns(
        ensure_min_partitions(texts),
        col("text"),
        similarity.sketch,
        "n_shingles long, digest binary, signature binary",
    )
    with scratch_tables() as keep:
        sketches = keep(sketched.drop("text"))
        is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        distinct_sketches = keep(
            get_first_per_group(
                sketches.where(is_eligible), col("digest"), col("doc_id")
            )
        )
        edges = _LinkSearch(texts, distinct_sketches, similarity, keep).links()
        exact_matches = join_salted(
            sketches.where(is_eligible).select("digest", "doc_id"),
            distinct_sketches.select("digest", col("doc_id").alias("first_id")),
            "digest",
            "inner",
        )
        roots = connected_components(
            edges.union(exact_matches.select("doc_id", "first_id"))
        )
        labelled = _with_component_labels(
            sketches.where(is_eligible), roots
        ).unionByName(sketches.where(~is_eligible).withColumn("label", col("doc_id")))
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                col("label").alias("component_id"),
                col("label").eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows that :func:`find_near_duplicates` keeps, deduplicated by id.

    Rows without a near-duplicate bypass the shuffle.
    """
    results = find_near_duplicates(docs, similarity, id_column, text_column)
    by_id = results.dropna(subset="doc_id").groupBy("doc_id")
    id_stats = by_id.agg(bool_and("kept").alias("kept"), count("*").alias("n_rows"))
    duplicate_ids = materialize(id_stats.where(~col("kept") | (col("n_rows") > 1)))

    doc_id = column(id_column).cast("long")
    join_key = unique_column_name(docs, "key")
    duplicate_docs, unique_docs = KeyFilter(duplicate_ids.select("doc_id")).split(
        docs, doc_id
    )
    dropped_ids = duplicate_ids.where(~col("kept")).select(
        col("doc_id").alias(join_key)
    )
    retained_docs = duplicate_docs.withColumn(join_key, doc_id).join(
        dropped_ids, join_key, "left_anti"
    )
    return unique_docs.union(
        get_first_per_group(retained_docs, col(join_key), column(text_column)).drop(
            join_key
        )
    )


class _LinkSearch:
    """Finds near-duplicate edges (steps 2 to 4), given one document per distinct shingle set."""

    def __init__(
        self,
        texts: DataFrame,
        distinct_sketches: DataFrame,
        similarity: SimilarityConfig,
        keep: Callable[[DataFrame], DataFrame],
    ):
        self._rows = texts
        self._sets = distinct_sketches.drop("digest")
        self._similarity = similarity
        self._keep = keep

    def links(self) -> DataFrame:
        members = self._keep(self._bucket_members())
        is_crowded = col("bucket_load") > CROWDED_LOAD
        crowded = members.where(is_crowded)

        self_labelled = self._sets.withColumn("label", col("doc_id"))
        initial_tiles = self._keep(
            _join_documents(self._keep(_build_initial_tiles(crowded)), self_labelled)
        )
        initial_roots = connected_components(self._verify(initial_tiles))

        small_bucket_tiles = members.where(~is_crowded).withColumns(
            {"tile": col("bucket"), "side": lit(WITHIN)}
        )
        crowded_bucket_tiles = self._open_tiles(
            self._keep(_with_component_labels(crowded, initial_roots))
        )
        candidates = self._keep(
            small_bucket_tiles.select(*_TILE_COLUMNS).union(crowded_bucket_tiles)
        )
        with_signatures = _join_documents(
            candidates, _with_component_labels(self._sets, initial_roots)
        )
        screened = map_batches(
            _repartition_by_tile(with_signatures),
            partial(screen, self._similarity),
            with_signatures.schema,
        )
        return self._keep(self._verify(self._keep(screened))).union(initial_roots)

    def _bucket_members(self) -> DataFrame:
        """Return one row per document and band, excluding singleton buckets."""
        band_width = self._similarity.band_rows
        bands = explode(sequence(lit(0), lit(self._similarity.n_bands - 1)))
        band_bytes = substring("signature", col("band") * band_width + 1, band_width)
        banded = self._sets.withColumn("band", bands).select(
            xxhash64("band", band_bytes).alias("bucket"),
            "band",
            "doc_id",
            (1 + floor(col("n_shingles") / SHINGLES_PER_LOAD)).alias("load"),
        )
        bucket_stats = banded.groupBy("bucket").agg(
            count("*").alias("bucket_size"), F.sum("load").alias("bucket_load")
        )
        candidate_buckets = self._keep(bucket_stats.where(col("bucket_size") > 1))
        return join_salted(banded, candidate_buckets, "bucket", "inner")

    def _open_tiles(self, crowded: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in each crowded bucket, except pairs within its core.

        A bucket's core is its largest component. Non-core blocks are numbered first, and each is
        paired with itself and all later blocks.
        """
        components = crowded.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
        cores = components.groupBy("bucket").agg(
            F.max(struct("load", "label"))["label"].alias("core"),
            _n_blocks(F.max("load")).alias("n_core"),
            _n_blocks(F.sum("load") - F.max("load")).alias("n_rest"),
        )
        unresolved_buckets = self._keep(cores.where(col("n_rest") > 0))
        n_core, n_rest = col("n_core"), col("n_rest")
        in_core = col("label") == col("core")
        own_block = when(in_core, n_rest + _block_id(n_core)).otherwise(
            _block_id(n_rest)
        )
        n_paired_blocks = when(in_core, n_rest).otherwise(n_rest + n_core)
        block_pairs = join_salted(
            crowded, unresolved_buckets, "bucket", "inner"
        ).select(
            "bucket",
            "band",
            "doc_id",
            own_block.alias("own"),
            _explode_range(n_paired_blocks).alias("other"),
        )
        own_block = col("own")
        other_block = col("other")
        side = (
            when(own_block < other_block, LEFT)
            .when(own_block > other_block, RIGHT)
            .otherwise(WITHIN)
        )
        tile = xxhash64(
            "bucket", least(own_block, other_block), greatest(own_block, other_block)
        )
        return block_pairs.withColumns({"tile": tile, "side": side}).select(
            *_TILE_COLUMNS
        )

    def _verify(self, tile_rows: DataFrame) -> DataFrame:
        candidate_docs, _ = KeyFilter(tile_rows.select("doc_id")).split(
            self._rows, col("doc_id")
        )
        texts = candidate_docs.withColumn("text", col("text").cast("binary"))
        tiles = _repartition_by_tile(_join_documents(tile_rows, texts))
        return map_batches(
            tiles, partial(verify, self._similarity), "left long, right long"
        )


def _build_initial_tiles(crowded: DataFrame) -> DataFrame:
    """Assign each document to one block of its largest bucket, and add a few anchors per block.

    The same documents tend to be sampled as anchors in all their buckets, so they connect both the
    blocks of a bucket and the buckets of a near-duplicate cluster.
    """
    bucket = struct("bucket_load", "bucket")
    largest_buckets = (
        crowded.groupBy("doc_id")
        .agg(F.max(bucket).alias("home"))
        .select("doc_id", "home.*")
    )
    n_blocks = _n_blocks(col("bucket_load"))
    block_members = largest_buckets.select(
        "bucket", "doc_id", _block_id(n_blocks).alias("block")
    )

    uniform_hash = pmod(xxhash64(lit("anchor"), "doc_id"), lit(1 << 52)) / (1 << 52)
    sampled = crowded.where(uniform_hash * col("bucket_size") < _N_ANCHORS).select(
        "bucket", "doc_id"
    )
    anchors = block_members.select("bucket", "block").distinct().join(sampled, "bucket")
    return block_members.unionByName(anchors).select(
        xxhash64("bucket", "block").alias("tile"),
        lit(WITHIN).alias("side"),
        lit(ANY_BAND).alias("band"),
        "doc_id",
    )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``label``, the smallest id known to be in each document's component."""
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", coalesce("root", "doc_id")).drop("root")


def _join_documents(tile_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Join on ``doc_id``, salted for skew: a document in a huge bucket appears in many tiles."""
    return join_salted(tile_rows, docs, "doc_id", "inner")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    repartitioned = df.repartition(get_shuffle_parallelism(df.sparkSession), "tile")
    return repartitioned.sortWithinPartitions("tile", "side")


def _n_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_LOAD)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _explode_range(n: Column) -> Column:
    return explode(sequence(lit(0), n - 1))
