"""Ridge regression on categorical factors of any cardinality, solved by conjugate gradient on DataFrames.

A one-hot model would hold a coefficient per level in one vector in every task. Here the coefficients are rows, and
multiplying by the normal matrix is one join and one aggregation.

The highest-cardinality factor can have nearly as many levels as there are rows. Given the other effects, each of its
levels has a closed-form solution, so they are absorbed into the normal matrix of the others (the Schur complement)
and recovered by back-substitution. The iterations therefore process neither the input rows nor those levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.runtime import iteration_store, materialize

# Absorbing an effect creates entries for every pair of its cells, so effects above this limit are solved iteratively.
_MAX_ABSORBED_CELLS = 64


def fit_ridge_effects(
    df: DataFrame,
    factors: Sequence[Column],
    target: Column,
    penalty: float,
    tolerance: float = 0.005,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Return the coefficient (``size``) and row count (``rows``) of each ``effect``, a level of one of the ``factors``.

    The factors must have the same type and disjoint values. A row's target is modelled as the mean target plus the
    coefficients of its effects, which minimise the squared errors plus ``penalty`` times the squared coefficients.
    Iteration stops once no coefficient, refitted alone, would change by more than ``tolerance``. Put the
    highest-cardinality factor last.
    """
    groups = materialize(_cells_by_last_factor(df, factors, target))
    mean = groups.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.0
    inverse_diagonal = F.when(
        F.col("is_folded"), 1 / (F.col("rows") + penalty)
    ).otherwise(0.0)
    groups = groups.withColumns(
        {
            "share": inverse_diagonal,
            "alone": (F.col("total") - mean * F.col("rows")) * inverse_diagonal,
        }
    )
    cell_effects = groups.select("*", F.posexplode("cells").alias("place", "cell"))
    cell_effects = cell_effects.withColumn("effect", F.explode("cell.effects"))

    residual = F.col("cell.total") - F.col("cell.rows") * (mean + F.col("alone"))
    effects = cell_effects.groupBy("effect").agg(
        F.sum("cell.rows").alias("rows"), F.sum(residual).alias("residual")
    )
    effects = materialize(effects.withColumn("id", F.monotonically_increasing_id()))
    coefficients = _solve_normal_equations(
        _build_normal_matrix(cell_effects, effects),
        effects.drop("effect"),
        penalty,
        tolerance,
        max_iterations,
    )
    coefficients = effects.join(coefficients, "id").select("effect", "rows", "size")

    cell_weight = (F.col("cell.rows") * F.col("share")).alias("pull")
    absorbed_cells = cell_effects.filter("is_folded").select(
        "last", "rows", "alone", "effect", cell_weight
    )
    absorbed_groups = lookup(
        absorbed_cells, coefficients.drop("rows"), ["effect"]
    ).groupBy("last", "rows", "alone")
    return coefficients.union(
        absorbed_groups.agg(F.col("alone") - F.sum(F.col("pull") * F.col("size"))).drop(
            "alone"
        )
    )


def _cells_by_last_factor(
    df: DataFrame, factors: Sequence[Column], target: Column
) -> DataFrame:
    """Group ``cells`` (distinct combinations of effects) by absorbed (``is_folded``) level of the ``last`` factor.

    Each cell lists its unabsorbed ``effects``. Cells without an absorbed effect get one row each.
    """
    *other_factors, last_factor = factors
    # Range partitioning tends to co-locate levels that share their other effects, so they aggregate before a shuffle.
    observations = df.select(
        last_factor.alias("last"),
        F.array(*other_factors).alias("effects"),
        target.alias("target"),
    )
    cells = observations.repartitionByRange("last").groupBy("last", "effects")
    cells = cells.agg(F.count("*").alias("rows"), F.sum("target").alias("total"))
    max_cells = _MAX_ABSORBED_CELLS if other_factors else 0
    cells = cells.withColumn(
        "is_folded", F.count("*").over(Window.partitionBy("last")) <= max_cells
    )
    cells = cells.withColumn(
        "all_effects", F.when(~F.col("is_folded"), F.concat("effects", F.array("last")))
    )
    cell = F.struct(
        F.coalesce("all_effects", "effects").alias("effects"), "rows", "total"
    )
    sums = (F.sum(name).alias(name) for name in ("rows", "total"))
    groups = cells.groupBy("last", "is_folded", "all_effects").agg(
        *sums, F.collect_list(cell).alias("cells")
    )
    return groups.drop("all_effects")


def _build_normal_matrix(cell_effects: DataFrame, effects: DataFrame) -> DataFrame:
    """Build the Schur complement as (``id``, ``partner``, ``weight``): co-occurrence counts minus absorbed terms."""
    pairs = cell_effects.select(
        "effect",
        "share",
        "place",
        "cell.rows",
        F.posexplode("cells").alias("other_place", "other"),
    )
    is_same_cell = (F.col("place") == F.col("other_place")).cast("int")
    pairs = pairs.withColumn(
        "weight", F.col("rows") * (is_same_cell - F.col("other.rows") * F.col("share"))
    )
    matrix = pairs.select(
        "effect", "weight", F.explode("other.effects").alias("other")
    ).groupBy("effect", "other")
    ids = effects.select("effect", "id")
    matrix = lookup(matrix.agg(F.sum("weight").alias("weight")), ids, ["effect"])
    return materialize(
        lookup(matrix, ids.toDF("other", "partner"), ["other"]).select(
            "id", "partner", "weight"
        )
    )


def _solve_normal_equations(
    matrix: DataFrame,
    state: DataFrame,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for the coefficient (``size``) of each ``id`` by preconditioned conjugate gradient."""

    def with_matvec(state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the regularised normal matrix and the search ``direction``."""
        joined = lookup(
            matrix,
            state.select("id", "direction").toDF("partner", "direction"),
            ["partner"],
        )
        row_sums = joined.groupBy("id").agg(
            F.sum(F.col("weight") * direction).alias("image")
        )
        return state.join(row_sums, "id").withColumn(
            "image", matvec + penalty * direction
        )

    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("rows") + penalty
    checkpoint = iteration_store(state.sparkSession)
    state = checkpoint(
        state.withColumns({"size": F.lit(0.0), "direction": residual / diagonal})
    )
    for _ in range(max_iterations):
        state = checkpoint(with_matvec(state))
        products = (
            residual * residual / diagonal,
            residual * matvec / diagonal,
            matvec * matvec / diagonal,
            direction * matvec,
        )
        totals = state.agg(F.max(F.abs(residual) / diagonal), *map(F.sum, products))
        max_update, norm, cross_term, matvec_norm, curvature = totals.first()
        if max_update is None or max_update <= tolerance:
            return state.select("id", "size")
        step = norm / curvature
        next_norm = norm - 2 * step * cross_term + step * step * matvec_norm
        state = state.withColumns(
            {
                "size": F.col("size") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        state = state.withColumn(
            "direction", residual / diagonal + next_norm / norm * direction
        ).drop("image")
    raise RuntimeError(f"The effects did not converge in {max_iterations} iterations")
