"""Iterative graph algorithms built on joins. Each iteration is written to shared storage to truncate lineage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from siltline.operators.joins import join_skewed, prepare_skewed_join
from siltline.session import get_rows_per_slice
from siltline.sources.workspace import checkpoint, materialize

# Additional parent pointers followed per iteration. Chains of decreasing hashes are rarely longer.
_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    In each iteration, every node picks the lowest-hashing node among itself and its neighbours as its parent, and is
    contracted along those parent pointers. Resulting self-loops are dropped. Reseeding the hash every iteration shrinks
    any graph by a constant factor on average, so even a long chain takes a logarithmic number of iterations over a
    shrinking edge set (Bögeholz, Brand and Todor, ICDE 2020).
    """
    contractions = []
    edges = checkpoint(edges.select("a", "b"))
    while not contractions or not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
        )
        min_hash_node = F.expr(
            f"min_by(option, xxhash64({len(contractions)}, option)) AS component"
        )
        contraction = parents = materialize(
            candidates.groupBy("node").agg(min_hash_node)
        )
        for _ in range(_HOPS):
            contraction = _relabel(contraction, "component", parents)
        contractions.append(materialize(contraction))
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, contractions[-1])
        edges = checkpoint(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = contractions.pop()
    while contractions:
        labels = materialize(_relabel(contractions.pop(), "component", labels))
    return labels.select("node", "component")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An isolated node is its own component."""
    return _relabel(
        df.withColumn("component", F.col(node_col)),
        "component",
        connected_components(edges),
    )


def co_occurrence_rank(
    df: DataFrame, column: str, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank for values that co-occur in arrays of distinct values, weighted by co-occurrence count.

    Returns ``neighbour_count`` and ``score`` per ``node``. An array of k nodes is never exploded into k² pairs: a
    node's inflow from an array is the sum over all its members minus the node's own contribution.
    """
    groups = (
        df.filter(F.size(column) > 1)
        .groupBy(F.sort_array(column).alias("nodes"))
        .count()
    )
    memberships = materialize(
        groups.withColumn("group", F.monotonically_increasing_id()).selectExpr(
            "group",
            "count AS weight",
            "size(nodes) - 1 AS others",
            "explode(nodes) AS node",
        )
    )
    nodes = materialize(
        memberships.groupBy("node")
        .agg(F.expr("double(sum(weight * others)) AS degree"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    members = checkpoint(
        join_skewed(memberships, nodes, ["node"]).select(
            "group", "weight", "others", "id"
        )
    )
    scores = _solve_rank(nodes, members.drop("others"), damping, tolerance)
    bitsets = (
        build_neighbour_bitsets(members, nodes.count())
        .groupBy("id", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    neighbour_counts = bitsets.groupBy("id").agg(
        (F.sum(F.bit_count("bits")) - 1).alias("neighbour_count")
    )
    return (
        nodes.join(neighbour_counts, "id")
        .join(scores, "id")
        .select("node", "neighbour_count", "score")
    )


def build_neighbour_bitsets(members: DataFrame, node_count: int) -> DataFrame:
    """Join each member ``id`` to the bitset of its ``group``, with 64 ids per ``word`` packed into ``bits``.

    For large groups (high ``others``), words are hash-partitioned into bands that are joined independently.
    """
    group_size = F.col("others").cast("bigint") + 1
    word_count = F.least(group_size, F.lit(node_count // 64 + 1))
    band_count = F.least(
        word_count,
        F.ceil(group_size * word_count / get_rows_per_slice(members.sparkSession)),
    )
    word = F.shiftright("id", 6)
    words = members.groupBy(
        "group", word.alias("word"), F.pmod(F.xxhash64(word), band_count).alias("band")
    ).agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
    member_bands = members.select(
        "group", "id", F.explode(F.sequence(F.lit(0), band_count - 1)).alias("band")
    )
    return member_bands.join(words, ["group", "band"])


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_skewed(
        df,
        labels.selectExpr(f"node AS {column}", "component AS _label"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _solve_rank(
    nodes: DataFrame, members: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve (D - damping W) x = (1 - damping) / N and return the scores D x, where D is the degree matrix.

    The weight matrix W is symmetric, so the conjugate gradient method applies and needs far fewer iterations than
    power iteration. Each matrix-vector product also collects the inner products needed by the next iteration.
    """
    node_count, total_degree = nodes.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(degree), 1)"
    ).first()
    # Start with scores proportional to node degree.
    residual = f"{1 - damping!r}D * ({1 / node_count!r}D - degree / {total_degree!r}D)"
    state = nodes.selectExpr(
        "id",
        "degree",
        f"{1 / total_degree!r}D AS x",
        f"{residual} AS residual",
        f"{residual} / degree AS direction",
    )
    inner_products = {
        "rr": "residual * residual / degree",
        "rq": "residual * image / degree",
        "qq": "image * image / degree",
        "pq": "direction * image",
    }
    metrics = [
        F.expr(f"coalesce(sum({term}), 0.0D) AS {name}")
        for name, term in inner_products.items()
    ]
    join_members = prepare_skewed_join(members, nodes, ["id"])
    convergence_threshold = (tolerance * (1 - damping)) ** 2 / total_degree
    # Worst-case convergence rate for any graph; twice the implied iteration count is a safe limit.
    worst_case_rate = (1 - math.sqrt(1 - damping**2)) / damping
    for _ in range(2 * math.ceil(math.log(tolerance, worst_case_rate))):
        observation = Observation()
        inflows = _inflows(join_members(state.select("id", "direction")))
        state = checkpoint(
            _with_matvec_product(state, inflows, damping).observe(observation, *metrics)
        )
        rr, rq, qq, pq = map(observation.get.get, inner_products)
        step_size = rr / pq if pq else 0.0
        next_rr = rr - 2 * step_size * rq + step_size**2 * qq
        x = f"(x + {step_size!r}D * direction)"
        residual = f"(residual - {step_size!r}D * image)"
        if next_rr <= convergence_threshold:
            return state.selectExpr("id", f"{x} * degree AS score")
        direction = f"{residual} / degree + {next_rr / rr!r}D * direction"
        state = state.selectExpr(
            "id",
            "degree",
            f"{x} AS x",
            f"{residual} AS residual",
            f"{direction} AS direction",
        )
    raise ArithmeticError(f"the ranks did not settle to within {tolerance}")


def _inflows(members: DataFrame) -> DataFrame:
    """Compute each member's inflow from each of its groups. A collected group is no larger than one input array."""
    groups = members.groupBy("group", "weight").agg(
        F.expr("sum(direction) AS total"),
        F.expr("collect_list(struct(id, direction)) AS members"),
    )
    return groups.selectExpr("*", "inline(members)").selectExpr(
        "id", "weight * (total - direction) AS inflow"
    )


def _with_matvec_product(
    state: DataFrame, inflows: DataFrame, damping: float
) -> DataFrame:
    """Add ``image``, the matrix-vector product of (D - damping W) and ``direction``."""
    state_columns = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("degree", "x", "residual", "direction")
    )
    product = F.expr(f"sum(degree * direction) - {damping!r}D * sum(inflow) AS image")
    return (
        state.unionByName(inflows, allowMissingColumns=True)
        .groupBy("id")
        .agg(*state_columns, product)
    )
