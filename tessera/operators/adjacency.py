"""Zone adjacency: shared boundary of positive length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import overlay as O
from tessera.operators.geometry import edge_table


def shared_boundaries(zones: DataFrame, cell: float = O.DEFAULT_CONTACT_CELL) -> DataFrame:
    """``a, b`` (a < b) for zones with collinear edges that overlap over a positive length."""
    e = edge_table(zones)
    l = O.celled_edges(e, cell, "l_", ["id"])
    r = O.celled_edges(e, cell, "r_", ["id"])
    j = l.join(r, ["_cx", "_cy"]).filter((F.col("l_id") < F.col("r_id")) & O._first_in_cell("l_", "r_", cell))
    px1, py1, px2, py2 = (F.col(f"l_{c}") for c in ("x1", "y1", "x2", "y2"))
    qx1, qy1, qx2, qy2 = (F.col(f"r_{c}") for c in ("x1", "y1", "x2", "y2"))
    collinear = (O._orient(px1, py1, px2, py2, qx1, qy1) == 0) & (O._orient(px1, py1, px2, py2, qx2, qy2) == 0)
    along_x = F.abs(px2 - px1) >= F.abs(py2 - py1)
    ox = F.least(F.greatest(px1, px2), F.greatest(qx1, qx2)) - F.greatest(F.least(px1, px2), F.least(qx1, qx2))
    oy = F.least(F.greatest(py1, py2), F.greatest(qy1, qy2)) - F.greatest(F.least(py1, py2), F.least(qy1, qy2))
    overlap = F.when(along_x, ox).otherwise(oy) > 0
    return j.filter(collinear & overlap).select(F.col("l_id").alias("a"), F.col("r_id").alias("b")).distinct()
