"""Management chains: each employee's top manager and depth, by pointer jumping.

Every round doubles how far each unresolved pointer reaches (a node's ancestor becomes its ancestor's
ancestor), so a chain of depth d resolves in about log2(d) joins instead of d.  Each round joins only
the unresolved rows, and each round's state is checkpointed to the shared folder, so the lineage
stays short and a lost executor does not replay earlier rounds.

Rounds stop when no row is unresolved, or when a round resolves nothing: any unresolved chain of depth
d has unresolved nodes at every depth down to the top, so a round that resolves nothing proves that
the remaining rows reach a cycle.  Those get NULL top and depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.operators.staging import materialize


def manager_chain(valid_employee: DataFrame) -> DataFrame:
    emp = valid_employee.select("id", "gerente_id")
    ids = emp.select(F.col("id").alias("__mid"))
    # A manager counts only when it is a valid employee; otherwise the employee tops its chain.
    with_parent = emp.join(ids, emp["gerente_id"] == ids["__mid"], "left").select(
        "id", F.col("__mid").alias("parent")
    )
    state = with_parent.select(
        "id",
        F.coalesce("parent", "id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("resolved"),
    )
    # resolved means: anc is a top.  A top is its own ancestor at distance 0.
    state = materialize(state)
    unresolved = state.filter(~F.col("resolved")).count()
    while unresolved > 0:
        lookup = state.select(
            F.col("id").alias("__aid"),
            F.col("anc").alias("__aanc"),
            F.col("dist").alias("__adist"),
            F.col("resolved").alias("__ares"),
        )
        done = state.filter("resolved")
        jumped = (
            state.filter(~F.col("resolved"))
            .join(lookup, F.col("anc") == F.col("__aid"))
            .select(
                "id",
                F.col("__aanc").alias("anc"),
                (F.col("dist") + F.col("__adist")).alias("dist"),
                F.col("__ares").alias("resolved"),
            )
        )
        state = materialize(done.unionByName(jumped))
        remaining = state.filter(~F.col("resolved")).count()
        if remaining == unresolved:
            break
        unresolved = remaining
    return state.select(
        F.col("id").alias("colaborador_id"),
        F.when(F.col("resolved"), F.col("anc")).alias("gerente_topo_id"),
        F.when(F.col("resolved"), F.col("dist")).cast("int").alias("profundidade"),
    )
