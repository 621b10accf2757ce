"""Entity resolution for laureates, who can appear under several ids and name variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.text import is_non_empty
from awardlake.operators.components import component_roots
from awardlake.operators.groups import with_group_aggregate
from awardlake.sources import scratch
from awardlake.sources.tables import read_table

_ID_COLUMN = "laureate_id"
_PERSON_KEYS = ["full_name", "birth_date"]


def identity_groups(laureates: DataFrame) -> DataFrame:
    """Return each id with the minimum id and the size of its connected component.

    Ids are connected when they share a name and birth date. Each is linked to the minimum matching
    id rather than pairwise, so a placeholder value shared by millions adds only one edge per id.
    """
    rows_with_id = laureates.filter(F.isnotnull(_ID_COLUMN))
    matchable_rows = rows_with_id.filter(
        is_non_empty("full_name") & is_non_empty("birth_date")
    )
    match_keys = matchable_rows.select(_ID_COLUMN, *_PERSON_KEYS).distinct()
    edges = with_group_aggregate(
        match_keys,
        _PERSON_KEYS,
        "other",
        F.min,
        F.col(_ID_COLUMN),
        spread_by=_ID_COLUMN,
    )
    roots = component_roots(edges.select(F.col(_ID_COLUMN).alias("node"), "other"))

    # Aggregate only the few linked ids; every other id defaults to a singleton group.
    members = roots.selectExpr(
        f"stack(2, node, root, root, root) AS ({_ID_COLUMN}, group_id)"
    ).distinct()
    members = scratch.materialize(members, "linked-ids")
    members_with_size = with_group_aggregate(
        members, ["group_id"], "group_size", F.sum, F.lit(1), spread_by=_ID_COLUMN
    )
    return (
        rows_with_id.select(_ID_COLUMN)
        .distinct()
        .join(members_with_size, _ID_COLUMN, "left")
        .select(
            _ID_COLUMN,
            F.coalesce("group_id", _ID_COLUMN).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def laureate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids in ``laureates`` by person so that distinct people can be counted."""
    return identity_groups(read_table(spark, data_dir, "laureates"))
