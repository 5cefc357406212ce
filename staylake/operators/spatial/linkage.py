"""Single-linkage clustering of points with a distance threshold.

The number of linked pairs is quadratic in point density, so they are never enumerated. Cells are
small enough that all points in a cell are linked, reducing the problem to a graph of cells whose
size depends only on the area. One point pair within the threshold is enough to link two cells.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import geo
from staylake.operators.checkpoints import materialize, materialize_and_measure
from staylake.operators.components import with_component
from staylake.operators.joins import skew_aware_join
from staylake.operators.spatial.grid import MAX_DIAGONAL, with_cell, with_covering_cells

# Each refinement subdivides unresolved boxes by this factor per axis. A power of two keeps the
# sub-boxes exactly nested in floating point.
REFINEMENT_FACTOR = 4


def with_cluster(points: DataFrame, link_km: float) -> DataFrame:
    """Add ``cluster``, a label shared by points transitively linked within ``link_km``."""
    cell_km = link_km / MAX_DIAGONAL
    points = materialize(with_cell(points, cell_km))
    edges = _find_linked_cells(
        points.select("cell", "latitude", "longitude"), link_km, cell_km
    )
    clustered = with_component(points, "cell", edges)
    return clustered.withColumnRenamed("component", "cluster").drop("cell")


def _find_linked_cells(points: DataFrame, link_km: float, cell_km: float) -> DataFrame:
    """Return the cell pairs (``one``, ``other``) that have points at most ``link_km`` apart.

    Two bounding boxes are linked if their sample points are within the threshold, and pruned if the
    boxes are too far apart. Unresolved boxes are subdivided; single-point boxes always resolve.
    """
    points = points.withColumns({**geo.position_columns(), "box": F.array("cell")})
    pairs = _find_candidate_cell_pairs(points, link_km, cell_km)
    edges = None
    for depth in count(1):
        classified_pairs, unresolved_count = materialize_and_measure(
            _classify_box_pairs(pairs, link_km), F.count_if(~F.col("linked"))
        )
        new_edges = classified_pairs.where("linked").select("one", "other")
        edges = new_edges if edges is None else edges.union(new_edges)
        if not unresolved_count:
            return edges
        sub_box_km = cell_km / REFINEMENT_FACTOR**depth
        points, pairs = _subdivide_boxes(
            points, classified_pairs.where(~F.col("linked")), sub_box_km
        )


def _bounding_box_summary() -> Column:
    """Aggregate a box into a struct of its id, min and max coordinates, and a sample point."""
    return F.struct(
        "box",
        F.struct(*(F.min(axis).alias(axis) for axis in geo.AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in geo.AXES)).alias("high"),
        F.min(F.struct(*geo.AXES, "latitude", "longitude")).alias("sample"),
    )


def _find_candidate_cell_pairs(
    points: DataFrame, link_km: float, cell_km: float
) -> DataFrame:
    """Return the bounding boxes of each unique pair of cells that may be linked."""
    boxes = points.groupBy("box").agg(_bounding_box_summary().alias("shape"))
    diagonal_km = geo.distance_km(
        geo.stored_position("one.low."), geo.stored_position("one.high.")
    )
    centres = boxes.select(
        F.col("shape").alias("one"), "shape.sample.latitude", "shape.sample.longitude"
    ).withColumn("reach_km", diagonal_km + link_km)
    boxes_by_cell = boxes.select(
        F.col("box")[0].alias("cell"), F.col("shape").alias("other")
    )
    return (
        with_covering_cells(centres, F.col("reach_km"), cell_km)
        .where(F.col("cell") > F.col("one.box")[0])
        .join(boxes_by_cell, "cell")
    )


def _classify_box_pairs(pairs: DataFrame, link_km: float) -> DataFrame:
    """Return one row per linked cell pair, and one per unresolved box pair for the rest."""
    max_squared_chord = geo.km_to_squared_chord(link_km)
    gaps = [
        F.greatest(
            F.col(f"one.low.{axis}") - F.col(f"other.high.{axis}"),
            F.col(f"other.low.{axis}") - F.col(f"one.high.{axis}"),
            F.lit(0.0),
        )
        for axis in geo.AXES
    ]
    samples = geo.stored_position("one.sample."), geo.stored_position("other.sample.")
    is_linked = F.col("linked")
    return (
        pairs.where(geo.squared_norm(gaps) <= max_squared_chord)
        .withColumn("linked", geo.squared_chord(*samples) <= max_squared_chord)
        .select(
            F.col("one.box")[0].alias("one"),
            F.col("other.box")[0].alias("other"),
            is_linked,
            F.when(~is_linked, F.col("one.box")).alias("one_box"),
            F.when(~is_linked, F.col("other.box")).alias("other_box"),
        )
        .distinct()
        .withColumn(
            "settled", F.max(is_linked).over(Window.partitionBy("one", "other"))
        )
        .where(is_linked | ~F.col("settled"))
    )


def _subdivide_boxes(
    points: DataFrame, unresolved_pairs: DataFrame, sub_box_km: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the unresolved boxes and return their points and the sub-box pairs."""
    unresolved_boxes = unresolved_pairs.select(
        F.explode(F.array("one_box", "other_box")).alias("box")
    )
    scale = geo.EARTH_RADIUS_KM / sub_box_km
    sub_box_id = F.array(
        "cell", *(F.floor(axis * scale) for axis in geo.stored_position())
    )
    points = skew_aware_join(points, unresolved_boxes, ["box"], "semi").withColumns(
        {"parent": F.col("box"), "box": sub_box_id}
    )
    sub_boxes = points.groupBy("parent", "box").agg(_bounding_box_summary()).drop("box")
    pairs = (
        unresolved_pairs.select("one_box", "other_box")
        .join(sub_boxes.toDF("one_box", "one"), "one_box")
        .join(sub_boxes.toDF("other_box", "other"), "other_box")
    )
    return points, pairs
