"""A read-only lakehouse export: a folder with one `<table>.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtlake import schemas
from courtlake.sources.files import read_if_present, read_responses


@dataclass(frozen=True)
class Snapshot:
    """A reader for exported tables that applies their declared schemas."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    @property
    def responses(self) -> DataFrame:
        """All API responses received by the feed client."""
        return read_responses(self.spark, self._path("api_responses"))

    @property
    def requests(self) -> DataFrame:
        """The parameters of each ingest job request."""
        return self._read("ingest_requests", schemas.REQUESTS_SCHEMA)

    @property
    def bronze(self) -> DataFrame:
        """Bronze raw documents from all APIs."""
        return self._read("raw_documents", schemas.BRONZE_SCHEMA)

    @property
    def headers(self) -> DataFrame:
        """Silver game headers, one row per game."""
        return self._read("game_headers", schemas.HEADERS_SCHEMA)

    @property
    def headers_if_any(self) -> DataFrame:
        """Silver game headers, or an empty DataFrame if the export predates the initial load."""
        headers_df = read_if_present(
            self.spark, self._path("game_headers"), schemas.HEADERS_SCHEMA
        )
        return (
            self.spark.createDataFrame([], schemas.HEADERS_SCHEMA)
            if headers_df is None
            else headers_df
        )

    @property
    def box_scores(self) -> DataFrame:
        """Silver box scores, one row per game and player."""
        return self._read("box_scores", schemas.BOX_SCORES_SCHEMA)

    @property
    def comparisons(self) -> DataFrame:
        """Silver game comparisons, one row of team totals per game."""
        return self._read("game_comparisons", schemas.COMPARISONS_SCHEMA)

    @property
    def silver(self) -> dict[str, DataFrame]:
        """The three silver tables, keyed by the names used in reports."""
        return {
            "game_headers": self.headers,
            "box_scores": self.box_scores,
            "game_comparisons": self.comparisons,
        }

    @property
    def box_score_batch(self) -> DataFrame:
        """Flattened box score rows that have not been written yet."""
        return self._read("box_score_batch", schemas.BOX_SCORES_SCHEMA)

    @property
    def player_stats(self) -> DataFrame:
        """Gold player statistics as of the export."""
        return self._read("prior_player_stats", schemas.PLAYER_STATS_SCHEMA)
