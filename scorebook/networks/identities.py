"""Find ambiguous mappings between player ids and names. Review these before trusting reports keyed by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from scorebook.operators.graph import connected_components
from scorebook.operators.groups import with_group_totals
from scorebook.warehouse.scratch import checkpoint_reliably


def cluster_identities(*sources: DataFrame) -> DataFrame:
    """Cluster the distinct (player_id, player_name) pairs in `sources` that are linked by a shared id or name.

    An unambiguous player has an `id_count` and a `name_count` of 1.
    """
    id_name_pairs = reduce(
        DataFrame.union,
        (source.select("player_id", "player_name") for source in sources),
    )
    id_name_pairs = checkpoint_reliably(id_name_pairs.distinct())
    components = connected_components(id_name_pairs.toDF("member", "circle")).toDF(
        "player_id", "component"
    )
    return with_group_totals(
        id_name_pairs.join(components, "player_id"),
        ["component"],
        cluster_id=F.min("player_id"),
        id_count=count_distinct("player_id"),
        name_count=count_distinct("player_name"),
    ).drop("component")
