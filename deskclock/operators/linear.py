"""Solver for many sparse linear systems of the form x = c + W x, such as those from Markov chains.

Systems of all sizes use the generalised conjugate residual (GCR) method, a variant of GMRES. Each
iteration multiplies by W with a join and an aggregation, then minimises each system's residual over
all its search directions so far. A slowly converging cycle that needs thousands of fixed-point
iterations adds only a few here. A system stops iterating once its residual is at rounding level.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.errors import NotConvergedError
from deskclock.operators.keys import union_all
from deskclock.operators.skew import HotKeys, can_broadcast, join_dimension
from deskclock.storage.scratch import materialize

# Allowed residual per equation term, relative to the solution values.
TOLERANCE = 1e-15

# Restart from the residual if orthogonalisation leaves at most this fraction of the squared norm.
_BREAKDOWN_THRESHOLD = 1e-10

# A residual whose squared norm shrank by less than this fraction is a poor next search direction.
_MIN_PROGRESS = 0.1


def solve_linear_system(terms: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve the systems and return the ``value`` of every ``unknown``.

    Each row of ``terms`` adds ``weight`` times the value of ``depends_on`` to ``unknown``; a null
    ``depends_on`` makes the weight a constant term. Unknowns are strings, unique across all values
    of ``system``, and each has at least one term. ``terms`` is read twice.
    """
    weight = F.col("weight")
    source = F.col("depends_on")
    is_edge = source != F.col("unknown")
    # Eliminate self-loops up front by dividing each equation by its diagonal coefficient.
    pivot = 1 - F.zeroifnull(F.sum(F.when(~is_edge, weight)))
    equations = materialize(
        terms.groupBy("system", "unknown").agg(
            pivot.alias("pivot"),
            (F.zeroifnull(F.sum(F.when(source.isNull(), weight))) / pivot).alias(
                "constant"
            ),
            (F.count_if(is_edge) + 1).alias("terms"),
        )
    )
    joined = join_dimension(terms.where(is_edge).drop("system"), equations, ["unknown"])
    edges = materialize(
        joined.select("unknown", source, (weight / F.col("pivot")).alias("weight"))
    )
    constant = F.col("constant")
    empty_array = F.array().cast("array<double>")
    state = equations.drop("pivot").withColumns(
        {
            "value": constant,
            "direction": constant,
            "directions": empty_array,
            "images": empty_array,
            "restarted_at": F.lit(None).cast("double"),
        }
    )
    # No later table is much larger than the equations, so choose the join strategy once.
    if can_broadcast(equations, share=1 / 4):
        join_sources = join_systems = _broadcast_join
    else:
        join_sources = HotKeys.detect(edges, ["depends_on"]).join
        join_systems = HotKeys.detect(equations, ["system"]).join

    state = materialize(_apply_operator(state, edges, join_sources))
    finished = []
    while not finished or not state.isEmpty():
        checked = join_systems(
            state, _compute_inner_products(state, tolerance), ["system"], "left"
        )
        state = materialize(
            _apply_operator(_advance_iteration(checked), edges, join_sources)
        )
        finished.append(
            state.where("outcome != 'open'").select("unknown", "value", "outcome")
        )
        state = state.where("outcome = 'open'").drop("outcome")
    solution = materialize(union_all(finished))
    if not solution.where("outcome = 'stuck'").isEmpty():
        raise NotConvergedError("a system has no solution within the tolerance")
    return solution.drop("outcome")


def _broadcast_join(
    facts: DataFrame, other: DataFrame, on: list[str], how: str
) -> DataFrame:
    return facts.join(F.broadcast(other), on, how)


def _apply_operator(
    state: DataFrame, edges: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    """Add the true ``residual`` of the values and the ``image`` of the direction under I - W."""
    value = F.col("value")
    direction = F.col("direction")
    weight = F.col("weight")
    sources = state.select(F.col("unknown").alias("depends_on"), value, direction)
    joined = join(edges, sources, ["depends_on"], "left")
    weighted_sums = joined.groupBy("unknown").agg(
        F.sum(weight * value).alias("by_values"),
        F.sum(weight * direction).alias("by_directions"),
    )
    return state.join(weighted_sums, "unknown", "left").select(
        *state.columns,
        (F.col("constant") + F.zeroifnull("by_values") - value).alias("residual"),
        (direction - F.zeroifnull("by_directions")).alias("image"),
    )


def _compute_inner_products(state: DataFrame, tolerance: float) -> DataFrame:
    """Project each system's new image and residual onto its previous, orthonormal images."""
    image = F.col("image")
    residual = F.col("residual")
    basis = F.col("other")
    pairs = state.select(
        "*", F.posexplode(F.array_append("images", image)).alias("place", "other")
    )
    restart_error = F.max("restarted_at").alias("restarted_at")
    products = pairs.groupBy("system", "place").agg(
        F.sum(basis * image).alias("overlap"),
        F.sum(basis * residual).alias("step"),
        F.sum(residual * residual).alias("error"),
        F.sum(F.col("terms") * (tolerance * F.col("value")) ** 2).alias("allowed"),
        restart_error,
    )
    collected = F.collect_list(F.struct("place", "overlap", "step", "error", "allowed"))
    by_system = products.groupBy("system").agg(
        F.sort_array(collected).alias("all"), restart_error
    )
    prior = F.slice("all", 1, F.size("all") - 1)
    current = F.element_at("all", -1)
    ortho_norm_sq = current["overlap"] - _dot("overlaps", "overlaps")
    norm = F.when(
        ortho_norm_sq > _BREAKDOWN_THRESHOLD * current["overlap"], F.sqrt(ortho_norm_sq)
    )
    outcome = (
        F.when(current["error"] <= current["allowed"], "solved")
        .when(norm.isNull() & (current["error"] >= F.col("restarted_at")), "stuck")
        .otherwise("open")
    )
    return by_system.withColumns(
        {"overlaps": prior["overlap"], "steps": prior["step"]}
    ).select(
        "system",
        outcome.alias("outcome"),
        current["error"].alias("error"),
        "overlaps",
        "steps",
        norm.alias("length"),
        ((current["step"] - _dot("overlaps", "steps")) / norm).alias("step"),
    )


def _advance_iteration(state: DataFrame) -> DataFrame:
    """Extend the basis, take the residual-minimising step, and choose the next search direction."""
    is_independent = F.isnotnull("length")

    def extend_basis(basis_col: str, vector_col: str) -> Column:
        basis_vector = (F.col(vector_col) - _dot(basis_col, "overlaps")) / F.col(
            "length"
        )
        return F.array_compact(F.array_append(basis_col, basis_vector))

    directions = F.col("directions")
    images = F.col("images")
    steps = F.col("steps")
    delta = _dot("directions", "steps")
    residual = F.col("residual") - _dot("images", "steps")
    is_stagnating = is_independent & (
        _dot("steps", "steps") < _MIN_PROGRESS * F.col("error")
    )
    return state.withColumns(
        {
            "directions": extend_basis("directions", "direction"),
            "images": extend_basis("images", "image"),
            "steps": F.array_compact(F.array_append(steps, F.col("step"))),
        }
    ).select(
        "system",
        "unknown",
        "constant",
        "terms",
        "outcome",
        (F.col("value") + F.when(F.col("outcome") == "open", delta).otherwise(0)).alias(
            "value"
        ),
        F.when(is_stagnating, F.element_at(images, -1))
        .otherwise(residual)
        .alias("direction"),
        F.when(is_independent, directions).otherwise(F.array()).alias("directions"),
        F.when(is_independent, images).otherwise(F.array()).alias("images"),
        F.when(is_independent, F.col("restarted_at"))
        .otherwise(F.col("error"))
        .alias("restarted_at"),
    )


def _dot(vector: str, other: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({vector}, {other}, (a, b) -> a * b), 0d, (a, b) -> a + b)"
    )
