"""Management chains from a self-referencing ``reportsto`` column.

Chains are resolved by pointer jumping: every round joins each unfinished row
to the row of the furthest manager it has reached and appends that row's
chain, so the resolved length doubles per round and a hierarchy of depth d
needs about log2(d) joins. Each round's state is checkpointed to the shared
checkpoint folder, which keeps the plan from growing with the rounds and lets
a lost executor recompute only the last round.

A chain that revisits an id is a cycle; such rows (and rows whose chain leads
into a cycle) get null depth, chain and top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_root


def management_chains(
    employees: DataFrame,
    id_col: str = "employeeid",
    parent_col: str = "reportsto",
) -> DataFrame:
    """One row per employee row: depth, top of the chain and the chain itself.

    ``chain`` lists the managers above the employee, nearest first, following
    ``parent_col`` while it names an id on file. ``depth`` is its length and
    ``top_employeeid`` its last id, or the employee's own id at depth 0.
    """
    spark = employees.sparkSession
    checkpoint_root(spark)
    on_file = (
        employees.select(F.col(id_col).alias("manager"))
        .where(F.col("manager").isNotNull())
        .distinct()
    )
    start = employees.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    state = start.join(on_file, start["parent"] == on_file["manager"], "left").select(
        "id",
        F.array().cast("array<bigint>").alias("chain"),
        F.col("manager").alias("next"),
        F.lit(False).alias("cyclic"),
    )

    state = state.checkpoint(eager=True)
    while state.where(F.col("next").isNotNull()).limit(1).count():
        reached = state.select(
            F.col("id").alias("r_id"),
            F.col("chain").alias("r_chain"),
            F.col("next").alias("r_next"),
            F.col("cyclic").alias("r_cyclic"),
        ).distinct()
        joined = state.join(reached, state["next"] == reached["r_id"], "left")
        active = F.col("next").isNotNull()
        chain = F.when(
            active, F.concat("chain", F.array("next"), F.coalesce("r_chain", F.array()))
        ).otherwise(F.col("chain"))
        revisits = F.size(F.array_distinct(F.concat(F.array("id"), chain))) < F.size(chain) + 1
        cyclic = F.col("cyclic") | (active & (F.coalesce("r_cyclic", F.lit(False)) | revisits))
        state = (
            joined.select(
                "id",
                chain.alias("chain"),
                F.when(active, F.col("r_next")).otherwise(F.col("next")).alias("next"),
                cyclic.alias("cyclic"),
            )
            .select(
                "id",
                "chain",
                F.when(F.col("cyclic"), None).otherwise(F.col("next")).alias("next"),
                "cyclic",
            )
            .checkpoint(eager=True)
        )

    depth = F.size("chain")
    return state.select(
        F.col("id").alias(id_col),
        F.when(~F.col("cyclic"), depth).cast("int").alias("depth"),
        F.when(
            ~F.col("cyclic"),
            F.when(depth == 0, F.col("id")).otherwise(F.element_at("chain", -1)),
        ).alias(f"top_{id_col}"),
        F.when(~F.col("cyclic"), F.col("chain")).alias("chain"),
    )
