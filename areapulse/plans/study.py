"""The study context: one set of raw sources plus the workspace of shared tables.

Tables several jobs start from are written once per workspace and read back:
the area dimension, the cleaned series, the cleaned block crosswalk, the
outline table, the area-pair flow summary, the cleaned travel table and the
demographic table.  Each accessor below builds its table on first use and
returns it broadcast-hinted when it passed the size check, so the jobs can
join these tables as small sides without checking them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapulse.sources.tables import SourceTables
from areapulse.sources.workspace import Workspace


class Study:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        workspace: Workspace | None = None,
        paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.sources = SourceTables(spark, source_dir, paths)
        self.workspace = workspace or Workspace.for_session(spark, self.sources.fingerprint)
        self._tables: dict[str, DataFrame] = {}

    def _table(self, name: str, build) -> DataFrame:
        # Workspace tables are written once, so the DataFrame read back can be kept for this study.
        key = f"{self.workspace.root}/{name}"
        if key not in self._tables:
            self._tables[key] = self.workspace.table(name, build)
        return self._tables[key]

    def keyed_path(self, name: str) -> str:
        """Where the keyed table ``name`` of these sources lives; the same in every application."""
        return Workspace.for_tables(self.spark, self.sources.location).path(name)

    def read(self, name: str) -> DataFrame:
        return self.sources.read(name)

    # --- shared, written-once tables -------------------------------------------------

    def area_dimension(self) -> DataFrame:
        from areapulse.plans.areas import build_area_dimension

        return self._table("area_dimension", lambda: build_area_dimension(self.read("subcounty_population")))

    def crosswalk(self) -> DataFrame:
        from areapulse.plans.areas import build_block_crosswalk

        return self._table(
            "block_crosswalk", lambda: build_block_crosswalk(self.read("block_xwalk"), self.area_dimension())
        )

    def boundary_dimension(self) -> DataFrame:
        from areapulse.plans.areas import build_boundary_dimension

        return self._table(
            "boundary_dimension",
            lambda: build_boundary_dimension(self.read("area_boundary"), self.area_dimension()),
        )

    def series_clean(self) -> DataFrame:
        from areapulse.plans.series import build_series_clean

        return self._table(
            "series_clean", lambda: build_series_clean(self.read("area_series"), self.area_dimension())
        )

    def flow_area_summary(self) -> DataFrame:
        from areapulse.plans.flows import area_pair_sums

        return self._table(
            "flow_area_summary", lambda: area_pair_sums(self.read("block_flows"), self.crosswalk())
        )

    def travel_clean(self) -> DataFrame:
        from areapulse.plans.travel import build_travel_clean

        return self._table("travel_clean", lambda: build_travel_clean(self.read("travel_times")))

    def demographic_table(self) -> DataFrame:
        from areapulse.plans.index import build_demographic_table

        return self._table("demographic_table", lambda: build_demographic_table(self))
