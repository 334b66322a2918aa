"""Balanced sharding that co-locates linked documents using balanced label propagation.

Based on Ugander and Backstrom (2013). In each iteration, a document requests a move to the shard
holding most of its neighbors, and quotas limit how many moves are granted. Unlinked documents are
assigned last to fill the shards, leaving all spare capacity available for moving linked ones.
All work uses joins and aggregations; only one count per shard pair is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.columns import count_below
from tallyworks.llm.numbering import add_shuffled_row_number
from tallyworks.llm.storage import stored
from tallyworks.operators.components import build_star_edges
from tallyworks.sources.tables import literal_table

Moves = Mapping[tuple[int, int], int]


def _even_split(total: int, num_shards: int) -> list[int]:
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def _assign_random_shards(nodes: DataFrame, shard_sizes: Sequence[int]) -> DataFrame:
    """Randomly assign nodes so that shard ``i`` receives ``shard_sizes[i]`` of them."""
    shard = count_below(list(accumulate(shard_sizes)), col("turn") + 1)
    return add_shuffled_row_number(nodes, [], ["doc_id"], "turn").select(
        "doc_id", shard.alias("shard")
    )


def _build_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct edges in both directions, excluding self-loops and unknown documents."""
    valid_links = links.select("a", "b").filter(col("a") != col("b"))
    for endpoint in "ab":
        valid_links = valid_links.join(nodes.toDF(endpoint), endpoint, "left_semi")
    return valid_links.selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbor)"
    ).distinct()


def _propose_moves(edges: DataFrame, assignment: DataFrame, step: int) -> DataFrame:
    """Return each document's ``shard``, the ``target`` with most neighbors and the move's ``gain``.

    Documents with a positive gain that are not in cooldown (``rests``) also get a ``claim``, the
    priority used to resolve conflicting moves.
    """
    votes = edges.join(assignment.selectExpr("doc_id AS neighbor", "shard"), "neighbor")
    votes = votes.selectExpr(
        "doc_id", "shard", "1 AS votes", "false AS own", "false AS rests"
    )
    current_shards = assignment.selectExpr("doc_id", "shard", "0", "true", "rests")
    flags = [bool_or(name).alias(name) for name in ("own", "rests")]
    vote_counts = (
        votes.union(current_shards)
        .groupBy("doc_id", "shard")
        .agg(F.sum("votes").alias("votes"), *flags)
    )

    shard_score = struct("votes", xxhash64("doc_id", "shard", lit(step)))
    proposals = vote_counts.groupBy("doc_id").agg(
        max_by("shard", "own").alias("shard"),
        max_by("shard", shard_score).alias("target"),
        (F.max("votes") - max_by("votes", "own")).alias("gain"),
        F.sum("votes").alias("degree"),
        bool_or("rests").alias("rests"),
    )
    rank = struct("gain", "degree", xxhash64("doc_id", lit(step)).alias("lot"))
    priority = when((col("gain") > 0) & ~col("rests"), rank).alias("claim")
    return proposals.select("doc_id", "shard", "target", "gain", priority)


def _resolve_move_conflicts(edges: DataFrame, proposals: DataFrame) -> DataFrame:
    """Set ``asks`` for documents with a higher priority (``claim``) than all their neighbors.

    Neighbors moving in the same iteration could swap shards indefinitely. Moving only one of them
    guarantees that each move achieves its computed gain.
    """
    priorities = proposals.selectExpr("doc_id AS neighbor", "claim").dropna()
    neighbor_max = (
        edges.join(priorities, "neighbor")
        .groupBy("doc_id")
        .agg(F.max("claim").alias("rival"))
    )
    request_expr = "coalesce(claim > rival, claim IS NOT NULL) AS asks"
    return proposals.join(neighbor_max, "doc_id", "left").selectExpr(
        *proposals.drop("claim").columns, request_expr
    )


def _allocate_moves(
    demand: Moves, spare_capacity: Sequence[int]
) -> tuple[Moves, list[int]]:
    """Return the number of moves granted per shard pair and each shard's remaining capacity.

    Moves in opposite directions cancel out. The rest consume spare capacity, and a second pass
    uses the capacity freed by the first.
    """
    granted = {
        (a, b): min(requested, demand.get((b, a), 0))
        for (a, b), requested in demand.items()
    }
    spare_capacity = list(spare_capacity)
    for source, target in 2 * sorted(demand):
        num_moves = min(
            demand[source, target] - granted[source, target], spare_capacity[target]
        )
        granted[source, target] += num_moves
        spare_capacity[target] -= num_moves
        spare_capacity[source] += num_moves
    return granted, spare_capacity


def _apply_moves(requests: DataFrame, demand: Moves, granted: Moves) -> DataFrame:
    """Move the granted number of documents, prioritizing higher gains.

    A rejected document enters cooldown for one iteration so that the neighbors it blocked can move.
    """
    output_exprs = (
        "doc_id",
        "IF(moves, target, shard) AS shard",
        "asks AND NOT moves AS rests",
    )
    if granted == demand or not any(granted.values()):
        should_move = col("asks") & lit(granted == demand)
        return requests.withColumn("moves", should_move).selectExpr(*output_exprs)

    join_keys = ["shard", "target"]
    schema = {"shard": "int", "target": "int", "quota": "bigint"}
    rows = [(*shard_pair, quota) for shard_pair, quota in granted.items()]
    quotas = literal_table(requests.sparkSession, rows, schema)
    gain_bucket = -floor(log2("gain"))
    ranked = add_shuffled_row_number(
        requests.filter("asks"), join_keys, ["doc_id"], "turn", gain_bucket
    )
    candidates = ranked.join(quotas, join_keys).selectExpr("*", "turn < quota AS moves")
    unchanged = requests.filter("NOT asks").selectExpr("*", "false AS moves")
    return stored(
        candidates.selectExpr(*output_exprs).union(unchanged.selectExpr(*output_exprs)),
        "placement",
    )


def assign_shards(
    documents: DataFrame, links: DataFrame, num_shards: int, max_steps: int = 10
) -> DataFrame:
    """Assign each ``doc_id`` a zero-based ``shard`` and a contiguous, zero-based ``slot`` in it.

    Shard sizes differ by at most one. Each iteration reduces the number of cross-shard ``links``
    (undirected, with columns ``a`` and ``b``). A group larger than a shard fills one and overflows
    into others. Ids and links are deduplicated. Null ids are dropped, and self-loops and links to
    null or unknown documents are ignored. Ties are broken by hash, so the result is deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    nodes = stored(documents.select("doc_id").dropna().distinct(), "nodes")
    edges = stored(_build_edges(nodes, links), "edges")
    linked_nodes = edges.select("doc_id").distinct()
    loads = _even_split(linked_nodes.count(), num_shards)
    spare_capacity = [
        quota - load
        for quota, load in zip(_even_split(nodes.count(), num_shards), loads)
    ]
    assignment = stored(
        _assign_random_shards(linked_nodes, loads).withColumn("rests", lit(False)),
        "placement",
    )

    stalled = has_cooldowns = False
    for step in range(max_steps):
        proposals = stored(_propose_moves(edges, assignment, step), "wishes")
        if (stalled or not has_cooldowns) and proposals.filter(
            isnotnull("claim")
        ).isEmpty():
            break
        requests = stored(_resolve_move_conflicts(edges, proposals), "requests")
        counts = requests.filter("asks").groupBy("shard", "target").count().collect()
        demand = {(source, target): requested for source, target, requested in counts}
        granted, spare_capacity = _allocate_moves(demand, spare_capacity)
        if stalled and not any(granted.values()):
            break
        assignment = _apply_moves(requests, demand, granted)
        stalled = not any(granted.values())
        has_cooldowns = granted != demand

    unlinked_assignment = _assign_random_shards(
        nodes.join(assignment, "doc_id", "left_anti"), spare_capacity
    )
    full_assignment = stored(
        assignment.select("doc_id", "shard").union(unlinked_assignment), "shards"
    )
    return add_shuffled_row_number(full_assignment, ["shard"], ["doc_id"], "slot")


def _with_node_ids(df: DataFrame) -> DataFrame:
    """Return ``row`` and ``hub`` with a ``node`` id that is unique even if ``doc_id`` is not.

    The node id is ``doc_id`` plus 2**64 for each earlier row with that id. Null counts as id 0.
    """
    id_counts = df.groupBy("doc_id").count()
    duplicate_ids = stored(
        id_counts.filter(col("count") > 1).select("doc_id"), "reused-ids"
    )
    numbered = df.withColumn("copy", lit(0))
    if not duplicate_ids.isEmpty():
        duplicates = add_shuffled_row_number(
            df.join(duplicate_ids, "doc_id"), ["doc_id"], ["serial"], "copy"
        )
        numbered = stored(
            numbered.join(duplicate_ids, "doc_id", "left_anti").unionByName(duplicates),
            "rows",
        )
    node_id = expr(f"CAST(doc_id + copy * {2**64}BD AS decimal(38, 0))")
    return numbered.select("row", "hub", node_id.alias("node"))


def shard_groups(documents: DataFrame, group_col: str, num_shards: int) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``), co-locating rows that share ``group_col``.

    Existing columns with those names are replaced. Shard sizes differ by at most one row, even with
    null or duplicate ids. Rows with a null group are treated as unlinked. All columns are
    materialized and shuffled, so drop text columns first and join them back afterwards.
    """
    df = documents.select(
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("doc_id"),
        monotonically_increasing_id().alias("serial"),
        col(group_col).alias("hub"),
        struct("*").alias("row"),
    )
    df = _with_node_ids(stored(df, "rows"))
    assignment = assign_shards(
        df.selectExpr("node AS doc_id"), build_star_edges(df), num_shards
    )
    assigned_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    joined = df.join(assignment.withColumnRenamed("doc_id", "node"), "node")
    return joined.select(assigned_row.alias("placed")).select("placed.*")


def find_cross_shard_links(assignment: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are in different shards."""
    for end in "ab":
        links = links.join(
            assignment.selectExpr(f"doc_id AS {end}", f"shard AS shard_{end}"), end
        )
    return links.filter("shard_a != shard_b")
