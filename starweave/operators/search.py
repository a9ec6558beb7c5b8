"""Exact top-k dot-product search that avoids a cross join of queries and items.

The *head* is the part of the catalogue that fits the broadcast size limit. It holds the vectors
with the largest norms, which rank highest most often, plus a uniform sample, so every query gets a
good initial score threshold from it. The remaining *tail*, if any, is sorted along a space-filling
curve and partitioned into cells, each with a bounding ball. Queries of similar direction are stored
once, in clusters called *packs*, and a pack is scored only against cells whose upper bound could
exceed one of its thresholds. For the low-dimensional vectors of a factor model, that leaves a few
cells or none. Exact bounds cannot prune unstructured high-dimensional vectors, so these use larger
cells and packs, and the work becomes evenly distributed matrix multiplications. Those emit only ids
and scores for the top-k reduction.

Few items ever reach a top-k list, so most exclusions have no effect. When the exclusion set is
large, all queries first run without it, and only those that exclude a returned item are rerun.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from starweave import limits
from starweave.functions import nearest
from starweave.functions.draws import uniform
from starweave.functions.vectors import norm
from starweave.operators.ordering import ranged_running_totals, top_k_per_group
from starweave.operators.skew import Salting, lookup
from starweave.sieves import split_by_bloom_filter
from starweave.sources.scratch import materialize, materialize_with_metrics

# Margin by which an item must exceed a query's k-th best score to be a candidate. The positive
# margin breaks near ties arbitrarily, which keeps searches over many identical vectors cheap; the
# negative one breaks every tie by id.
ARBITRARY_TIES_MARGIN = 10.0**-nearest.SCORE_DECIMALS
EXACT_TIES_MARGIN = -2 * ARBITRARY_TIES_MARGIN

_ROW_BYTES_EXPR = (
    "8 * size(vector) + octet_length(string(id)) + octet_length(string(group)) + 16"
)
# Fraction of the head that is sampled uniformly.
_SAMPLE_FRACTION = 0.5
_ITEMS_PER_CELL_AND_AXIS = 2048
_BYTES_PER_TILE_SIDE = 32 << 20
# Caps the number of broadcast bounding balls at twice this value.
_MAX_CELLS = 1 << 16
_NO_SCORE_THRESHOLD = float("-inf")

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class VectorIndex:
    """A reusable search index over ``id, vector`` rows.

    If there is a ``group`` column, queries match only items in the same group. Vectors in a group
    must be finite and have the same dimension. ``items`` is scanned more than once.
    """

    def __init__(self, items: DataFrame):
        spark = items.sparkSession
        items = _with_group(items).select(
            "group", "id", F.col("vector").cast("array<double>")
        )
        n_items, n_bytes, width = items.selectExpr(
            "count(*)", f"sum({_ROW_BYTES_EXPR})", "max(size(vector))"
        ).first()
        self._head, self._tail = items, None
        max_bytes = limits.SEARCH_BROADCAST_BYTES.of(spark)
        if n_items and n_bytes > max_bytes:
            self._head, tail = _split_head_and_tail(
                items, max_bytes, sampled=_SAMPLE_FRACTION * max_bytes / n_bytes
            )
            self._tail = _CellIndex(tail, n_items, width)
        groups = nearest.iter_groups(self._head.toArrow())
        self._blocks = _broadcast_objects(
            spark, {group: nearest.VectorBlock(rows) for group, rows in groups}
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        margin: float = ARBITRARY_TIES_MARGIN,
    ) -> DataFrame:
        """Add ``matches`` to every query: up to ``k`` items as ``id, score, vector``, best first.

        Args:
            queries: ``id, vector`` and optionally ``group``, with ids unique within each group.
                Other columns are passed through.
            excluded: ``id, match_id`` pairs to exclude from the results. May be arbitrarily large.
            margin: :data:`ARBITRARY_TIES_MARGIN` or :data:`EXACT_TIES_MARGIN`.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        if excluded is None or limits.fits_broadcast(excluded):
            return self._search(queries, k, excluded, margin)
        results = materialize(self._search(queries, k, None, margin))
        matched_ids = materialize(
            results.selectExpr("explode(matches.id) AS match_id").distinct()
        )
        affected_ids = (
            lookup(excluded, {"match_id": matched_ids}, "left_semi")
            .select("id")
            .distinct()
        )
        affected_ids, metrics = materialize_with_metrics(
            affected_ids, n_queries=F.count("*")
        )
        if not metrics["n_queries"]:
            return results
        affected_queries = results.join(affected_ids, "id", "left_semi").select(
            queries.columns
        )
        corrected = self._search(
            affected_queries,
            k,
            split_by_bloom_filter(excluded, affected_ids, "id")[0],
            margin,
        )
        return corrected.unionByName(results.join(affected_ids, "id", "left_anti"))

    def _search(
        self, queries: DataFrame, k: int, excluded: DataFrame | None, margin: float
    ) -> DataFrame:
        prepared = _with_group(limits.repartition_small_input(queries)).withColumn(
            "floor", F.lit(_NO_SCORE_THRESHOLD)
        )
        prepared = _with_exclusions(prepared, excluded, self._head)
        results = _with_matches(
            prepared, self._blocks, _matches_type(self._head), k, margin
        )
        if self._tail:
            results = self._tail.improve(
                materialize(results.drop("excluded")), k, excluded, margin
            )
        return results.select(*queries.columns, "matches")


class _CellIndex:
    """A distributed index that partitions items into cells of similar vectors."""

    def __init__(self, items: DataFrame, n_items: int, width: int):
        spark = items.sparkSession
        self._tile_rows = max(1, _BYTES_PER_TILE_SIDE // (8 * width + 1024))
        default_size = min(_ITEMS_PER_CELL_AND_AXIS * width, self._tile_rows)
        cell_size = max(
            limits.SEARCH_CELL_SIZE.of(spark) or default_size,
            math.ceil(n_items / _MAX_CELLS),
        )
        numbered = ranged_running_totals(
            _with_z_order(items), ["group"], ["curve", "id"], place=F.lit(1)
        )
        self._items = materialize(
            numbered.selectExpr(
                "group", f"int((place - 1) div {cell_size}) AS cell", "id", "vector"
            )
        )
        self._balls = _broadcast_objects(spark, self._describe())

    def improve(
        self, results: DataFrame, k: int, excluded: DataFrame | None, margin: float
    ) -> DataFrame:
        """Merge better-scoring items from the cells into each query's materialized ``matches``."""
        threshold = F.coalesce(
            F.get("matches", k - 1)["score"], F.lit(_NO_SCORE_THRESHOLD)
        ).alias("floor")
        packs = self._pack(results.select("group", "id", "vector", threshold), margin)
        packs, metrics = materialize_with_metrics(packs, n_packs=F.count("*"))
        if not metrics["n_packs"]:
            return results
        order = [F.round("score", nearest.SCORE_DECIMALS).desc(), "match_id"]
        top_k = top_k_per_group(
            self._score(packs, k, excluded, margin), ["group", "id"], order, k
        )
        top_k = materialize(
            top_k.selectExpr("*", "struct(group, match_id AS id) AS item")
        )
        vectors = {
            "item": self._items.selectExpr("struct(group, id) AS item", "vector")
        }
        matches = F.expr("collect_list(struct(match_id AS id, score, vector)) AS more")
        tail_matches = lookup(top_k, vectors).groupBy("group", "id").agg(matches)
        merged = F.coalesce(_top_k_matches(F.concat("matches", "more"), k), "matches")
        return results.join(tail_matches, ["group", "id"], "left").withColumn(
            "matches", merged
        )

    def _describe(self) -> dict[object, nearest.BoundingBalls]:
        """Compute each cell's bounding ball, skipping single-cell groups, which need no pruning."""

        def compute_bounding_ball(key: tuple, members: pa.Table) -> pa.Table:
            ball = nearest.BoundingBalls.around([nearest.to_matrix(members["vector"])])
            keys = {name: members[name].slice(0, 1) for name in ("group", "cell")}
            return pa.table(
                keys | {name: x.tolist() for name, x in ball._asdict().items()}
            )

        multi_cell_groups = materialize(
            self._items.where("cell > 0").select("group").distinct()
        )
        cells = lookup(self._items, {"group": multi_cell_groups}, "left_semi").groupBy(
            "group", "cell"
        )
        ball_schema = StructType.fromDDL(
            "centre array<double>, radius double, longest double"
        )
        schema = StructType([*self._items.select("group", "cell").schema, *ball_schema])
        cell_bounds = (
            cells.applyInArrow(compute_bounding_ball, schema).toArrow().sort_by("cell")
        )
        return {
            group: nearest.BoundingBalls(
                nearest.to_matrix(x["centre"]),
                x["radius"].to_numpy(),
                x["longest"].to_numpy(),
            )
            for group, x in nearest.iter_groups(cell_bounds)
        }

    def _pack(self, queries: DataFrame, margin: float) -> DataFrame:
        """Cluster queries into packs and list the candidate cells of each pack.

        Returns ``group, queries, cells, pack``. Each query that could still improve appears once.
        """
        balls = self._balls
        queries_type = ArrayType(queries.drop("group").schema)
        schema = StructType(
            [queries.schema["group"], StructField("queries", queries_type)]
        )
        schema = schema.add("cells", DataType.fromDDL("array<int>"))
        arrow_schema = to_arrow_schema(schema)

        def pack_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            balls_by_group = _load_broadcast_objects(balls)
            for group, rows in nearest.iter_batch_groups(batches):
                for indices, cells in nearest.find_candidate_cells(
                    rows, balls_by_group.get(group), margin
                ):
                    members = (
                        rows.drop_columns("group")
                        .take(indices)
                        .to_struct_array()
                        .combine_chunks()
                    )
                    packed = pa.ListArray.from_arrays([0, len(members)], members)
                    yield pa.record_batch([[group], packed, [cells]], arrow_schema)

        return queries.mapInArrow(pack_queries, schema).withColumn(
            "pack", F.monotonically_increasing_id()
        )

    def _score(
        self, packs: DataFrame, k: int, excluded: DataFrame | None, margin: float
    ) -> DataFrame:
        """Return ``group, id, match_id, score`` for items that pass a query's score threshold.

        Hot cells are salted, and their items replicated, to avoid skew.
        """
        schema = self._items.selectExpr("id AS match_id", "0D AS score").schema
        schema = StructType(
            [*packs.selectExpr("group", "queries[0].id AS id").schema, *schema]
        )
        empty_result = to_arrow_schema(schema).empty_table()

        def score_tile(packed: pa.Table, items: pa.Table) -> pa.Table:
            if not (len(packed) and len(items)):
                return empty_result
            queries = pa.Table.from_struct_array(pc.list_flatten(packed["queries"]))
            ids, exclusions = pc.list_flatten(packed["bans"]).combine_chunks().flatten()
            queries = queries.append_column(
                "excluded", exclusions.take(pc.index_in(queries["id"], ids))
            )
            matches = nearest.VectorBlock(items).best_matches(queries, k, margin)
            match_ids, scores, _ = matches.flatten().flatten()
            groups = pa.repeat(packed["group"][0], len(scores))
            query_ids = queries["id"].take(matches.value_parent_indices())
            return pa.table([groups, query_ids, match_ids, scores], empty_result.schema)

        pack_cells = packs.withColumn("cell", F.explode("cells")).drop("cells")
        packs_per_tile = max(1, self._tile_rows // nearest.MAX_QUERY_CLUSTER_SIZE)
        salting = Salting(pack_cells, ["group", "cell"], packs_per_tile)
        pack_cells = salting.spread(
            self._with_bans(pack_cells, packs, excluded), F.xxhash64("pack")
        )
        n_partitions = max(limits.task_count(packs), limits.task_count(self._items))
        left, right = (
            rows.repartition(n_partitions, *salting.keys).groupBy(*salting.keys)
            for rows in (pack_cells, salting.replicate(self._items))
        )
        return left.cogroup(right).applyInArrow(score_tile, schema)

    def _with_bans(
        self, pack_cells: DataFrame, packs: DataFrame, excluded: DataFrame | None
    ) -> DataFrame:
        """Add ``bans`` to each pack-cell pair: the item ids each query excludes in that cell."""
        members = packs.selectExpr("group", "pack", "explode(queries.id) AS id")
        if excluded is None:
            exclusion_schema = members.select("id").schema.add(
                "excluded", _id_list_type(self._items)
            )
            return pack_cells.withColumn(
                "bans", F.array().cast(ArrayType(exclusion_schema))
            )
        query_exclusions = _exclusion_lists(excluded, self._items).join(
            members, ["group", "id"]
        )
        pack_exclusions = query_exclusions.groupBy("pack", "cell").agg(
            F.expr("collect_list(struct(id, excluded)) AS bans")
        )
        return pack_cells.join(pack_exclusions, ["pack", "cell"], "left")


def _split_head_and_tail(
    items: DataFrame, max_bytes: int, sampled: float
) -> tuple[DataFrame, DataFrame]:
    """Split items into a head of at most ``max_bytes`` and the remaining tail.

    The head is filled with a ``sampled`` fraction of the items first, then by descending norm.
    """
    is_sampled = uniform("id", seed=0, purpose="head") < sampled
    keyed = items.withColumns({"drawn": is_sampled, "length": norm(F.col("vector"))})
    order = [F.desc("drawn"), F.desc("length"), "group", "id"]
    ranked = materialize(
        ranged_running_totals(keyed, [], order, n_bytes=F.expr(_ROW_BYTES_EXPR))
    )
    in_head = F.col("n_bytes") <= max_bytes
    return ranked.where(in_head).select(items.columns), ranked.where(~in_head).select(
        items.columns
    )


def _with_group(rows: DataFrame) -> DataFrame:
    return rows if "group" in rows.columns else rows.withColumn("group", F.lit(0))


def _matches_type(items: DataFrame) -> DataType:
    id_type = items.schema["id"].dataType.simpleString()
    return DataType.fromDDL(
        f"array<struct<id: {id_type}, score: double, vector: array<double>>>"
    )


def _id_list_type(items: DataFrame) -> DataType:
    return ArrayType(items.schema["id"].dataType)


def _with_exclusions(
    queries: DataFrame, excluded: DataFrame | None, head: DataFrame
) -> DataFrame:
    if excluded is None:
        return queries.withColumn("excluded", F.lit(None).cast(_id_list_type(head)))
    return queries.join(_exclusion_lists(excluded, head), ["id", "group"], "left")


def _exclusion_lists(excluded: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each query's ``excluded`` ids per group or cell, so block size bounds each list."""
    item_locations = items.drop("vector").withColumnRenamed("id", "match_id")
    grouped = lookup(excluded, {"match_id": item_locations}).groupBy(
        "id", *item_locations.drop("match_id").columns
    )
    return grouped.agg(F.collect_set("match_id").alias("excluded"))


def _broadcast_objects(spark: SparkSession, per_group: dict) -> Broadcast:
    """Broadcast objects with their class definitions, which executors may not have installed."""
    buffers: list[pickle.PickleBuffer] = []
    payload = cloudpickle.dumps(per_group, protocol=5, buffer_callback=buffers.append)
    return spark.sparkContext.broadcast(
        (payload, [bytes(buffer.raw()) for buffer in buffers])
    )


def _load_broadcast_objects(broadcast: Broadcast) -> dict:
    """Deserialize the result of :func:`_broadcast_objects`. Arrays are zero-copy views of it."""
    payload, buffers = broadcast.value
    return pickle.loads(payload, buffers=buffers)


def _with_matches(
    queries: DataFrame, blocks: Broadcast, kind: DataType, k: int, margin: float
) -> DataFrame:
    """Add ``matches`` from the broadcast block of each query's group, empty if there is none."""
    arrow_type = to_arrow_type(kind)

    def add_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_group = _load_broadcast_objects(blocks)
        for group, rows in nearest.iter_batch_groups(batches):
            if group in blocks_by_group:
                matches = (
                    blocks_by_group[group]
                    .best_matches(rows, k, margin)
                    .cast(arrow_type)
                )
            else:
                matches = pa.array([[]] * len(rows), arrow_type)
            yield from rows.append_column("matches", matches).to_batches()

    schema = StructType([*queries.schema, StructField("matches", kind)])
    return queries.mapInArrow(add_matches, schema)


def _with_z_order(items: DataFrame, n_axes: int = 3, n_bits: int = 16) -> DataFrame:
    """Add ``curve``, the Z-order value of each vector's first ``n_axes`` components."""
    components = [f"coalesce(get(vector, {axis}), 0)" for axis in range(n_axes)]
    extents = items.selectExpr(*[f"max(abs({x}))" for x in components]).first()
    scale = (2**n_bits - 1) / 2
    grid = [
        f"bigint(({x} / {max(extents) or 1.0!r}D + 1) * {scale}) AS grid_{axis}"
        for axis, x in enumerate(components)
    ]
    interleaved = " + ".join(
        f"shiftleft(bigint(getbit(grid_{axis}, {bit})), {n_axes * bit + axis})"
        for bit in range(n_bits)
        for axis in range(n_axes)
    )
    return items.selectExpr("*", *grid).selectExpr(
        *items.columns, f"{interleaved} AS curve"
    )


def _top_k_matches(matches: Column, k: int) -> Column:
    def with_sort_key(match: Column) -> Column:
        sort_key = -F.round(match["score"], nearest.SCORE_DECIMALS)
        return F.struct(sort_key.alias("rank"), match.alias("match"))

    return F.slice(F.sort_array(F.transform(matches, with_sort_key)), 1, k)["match"]
