"""Link job: keep the link table (previous stays and the gaps between stays) in sync with the stays table."""

from pyspark.sql import DataFrame

from staylens.operators.episodes import LINK_COLUMNS, relink, stay_links
from staylens.operators.skew import size_aware_lookup_join
from staylens.sources.folder import DataFolder

LINK_TABLE = "stay_links"
CHANGE_TABLE = "stay_link_changes"


def build_links(warehouse: DataFolder) -> None:
    """Rebuild the link table from all stays in the warehouse."""
    warehouse.table(LINK_TABLE).replace(stay_links(warehouse["hospital_stays"]))


def update_links(warehouse: DataFolder, loaded_stays_df: DataFrame) -> DataFrame:
    """Upsert the links affected by new and corrected stays, and return the changed links."""
    table = warehouse.table(LINK_TABLE)
    links_df = table.read()
    changes_df = warehouse.publish(CHANGE_TABLE, relink(links_df, loaded_stays_df))
    unchanged_df = size_aware_lookup_join(
        links_df, changes_df.select("stay_id"), ["stay_id"], "stay_id", "left_anti"
    )
    table.replace(unchanged_df.unionByName(changes_df.select(*LINK_COLUMNS)))
    return changes_df
