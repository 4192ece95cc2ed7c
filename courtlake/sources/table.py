"""Format-agnostic catalog table with deduplicating appends and keyed upserts."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlake.operators.frames import has_rows
from courtlake.operators.lookup import Lookup
from courtlake.operators.versions import (
    FINGERPRINT_COLUMNS,
    find_changed_keys,
    with_fingerprints,
    deduplicate,
)
from courtlake.sources.buckets import Scope

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")
# Up to this many existing rows, a direct join is cheaper than detecting changed games first.
MAX_ROWS_TO_JOIN_DIRECTLY = 50_000

_DISTINCT_PROPERTY = "courtlake.distinct"


class Table(ABC):
    """Base class that builds high-level writes on a few format-specific primitives.

    All writes except `append` are idempotent, so jobs recover by retrying. Concurrent writers
    are not supported.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, table_format: str
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._format = table_format

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._register(known_distinct=True)

    @abstractmethod
    def read(self, season_year: int | None = None) -> DataFrame:
        """Read the table, optionally filtered by season year. A missing table reads as empty."""

    def read_matching(self, scope: Scope, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose `keys` occur in `scope`."""
        if not self.exists():
            return self._no_rows()
        return self._own_columns(
            scope.join(self._files_with(scope, keys), keys, "left_semi")
        )

    def search(self, scope: Scope, keys: Sequence[str]) -> DataFrame:
        """Like `read_matching`, but in one scan, for narrow projections. The table must exist."""
        return self._own_columns(
            scope.join(self._candidates(scope, keys), keys, "left_semi")
        )

    def write(self, rows: DataFrame | None, mode: str | None = None) -> None:
        """Write a batch using a Spark save mode. A None or empty batch is a no-op.

        By default, create the table if it is missing and append otherwise. Appending leaves the
        table deduplicated. The other modes write the batch unchanged.
        """
        mode = mode or "append"
        if mode not in WRITE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
            )
        if rows is None:
            log.info("%s: nothing to write", self.name)
        elif mode == "append":
            self.append_distinct(rows)
        elif mode == "overwrite" or not self.exists():
            self.overwrite(rows)
        elif mode != "ignore" and has_rows(rows):
            raise FileExistsError(f"table {self.name} already exists")

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without deduplicating."""
        if not self.exists():
            self._start_with(rows, known_distinct=False)
        elif not self._is_distinct() or has_rows(rows):
            self._set_distinct(False)
            self._insert(rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, unless `rows` is empty."""
        if not self.exists():
            self._start_with(rows, known_distinct=False)
        elif has_rows(rows):
            self.rebuild(rows)

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, even if `rows` is empty."""
        self._admit_repeats()
        self._replace_all(rows)

    def append_distinct(
        self, rows: DataFrame, *, free_of_repeats: bool = False
    ) -> None:
        """Append `rows`, leaving every distinct row in the table exactly once.

        If the table is marked as deduplicated, the batch is only compared with existing rows for
        the same games, and nothing is rewritten. A table that may contain duplicates is
        rewritten once, together with the batch. Set `free_of_repeats` if the batch is already
        deduplicated, so that rows for new games are written without a shuffle.
        """
        rows = self._own_columns(rows)
        if not self.exists():
            self._start_with(
                rows if free_of_repeats else deduplicate(rows), sized_as=rows
            )
        elif self._is_distinct():
            self._insert_lacking(rows, free_of_repeats)
        elif has_rows(rows):
            self._rewrite_distinct(self.read().unionByName(rows))

    def append_new_keys(
        self, rows: DataFrame, keys: Sequence[str], existing: Lookup | None = None
    ) -> None:
        """Append the `rows` whose `keys` are not in the table. Keys must be unique in `rows`.

        Pass `existing` to skip the table scan. It must contain only keys that are in the table,
        including every key that the table shares with `rows`.
        """
        if not self.exists():
            return self._start_with(rows)
        if existing is None:
            if (scope := Scope(rows.select(*keys))).is_empty:
                return
            existing = Lookup(self.search(scope, keys).select(*keys))
        # Few of the keys already exist, so the anti join usually needs no shuffle.
        self._insert(
            rows if existing.is_empty else existing.join(rows, keys, "left_anti")
        )

    def remove_repeats(self) -> None:
        """Deduplicate the table by rewriting it under the same name."""
        if self.exists():
            self._rewrite_distinct(self.read())

    def merge(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `rows` like SQL MERGE: update matched rows, insert new ones and keep the rest.

        Null keys never match. Duplicate keys in `rows` raise a ValueError before anything is
        written.
        """
        null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        source = Scope(self._own_columns(rows))
        key_counts = source.rows.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
        duplicate, has_null_keys = key_counts.selectExpr(
            f"min(struct({', '.join(keys)})) FILTER (WHERE _rows > 1 AND NOT ({null_key}))",
            f"any({null_key})",
        ).first()
        if duplicate:
            raise ValueError(
                f"merge into {self.name} has several rows for {duplicate.asDict()}"
            )
        if has_null_keys:
            self._admit_repeats()
        self.replace(source.rows, keys, source, skip_unchanged=True)

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        scope: Scope | None = None,
        *,
        skip_unchanged: bool = False,
    ) -> None:
        """Delete the existing rows whose `keys` occur in `scope`, and insert `rows`.

        `scope` defaults to the keys of `rows`; any extra keys act as deletes. `rows` is read
        more than once, so it should be materialized. It must be deduplicated and must not depend
        on this table.

        With `skip_unchanged`, partitions whose contents would not change are not rewritten.
        The scan for rows to delete then reads all columns instead of only the keys.
        """
        if not self.exists():
            self._start_with(rows)
        elif not (scope := scope or Scope(rows.select(*keys).distinct())).is_empty:
            self._replace_keys(rows, keys, scope, skip_unchanged)

    @abstractmethod
    def _definition(self) -> str:
        """Return the column and storage clauses of the CREATE TABLE statement."""

    @abstractmethod
    def _candidates(self, scope: Scope, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the existing rows whose `keys` occur in `scope`."""

    @abstractmethod
    def _insert(self, rows: DataFrame) -> None:
        """Append `rows` to the existing table."""

    @abstractmethod
    def _replace_all(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may depend on it. A crash must not lose data."""

    @abstractmethod
    def _replace_keys(
        self, rows: DataFrame, keys: Sequence[str], scope: Scope, skip_unchanged: bool
    ) -> None:
        """Apply `replace` to an existing table. A crash must not lose data."""

    def _files_with(self, scope: Scope, keys: Sequence[str]) -> DataFrame:
        """Like `_candidates`, but for reads of all columns, where finer pruning pays off."""
        return self._candidates(scope, keys)

    def _has_been_written(self) -> bool:
        return has_rows(self.read())

    def _insert_first(self, rows: DataFrame, sized_as: DataFrame) -> None:
        """Write the initial batch. `sized_as` is a cheaper-to-read DataFrame of similar size."""
        self._insert(rows)

    def _start_with(
        self,
        rows: DataFrame,
        known_distinct: bool = True,
        sized_as: DataFrame | None = None,
    ) -> None:
        """Create and load the table, dropping it if empty. Checking first would add a scan."""
        self._register(known_distinct)
        self._insert_first(rows, rows if sized_as is None else sized_as)
        if not self._has_been_written():
            self.spark.sql(f"DROP TABLE {self.name}")
            log.info("%s: nothing to write", self.name)

    def _insert_lacking(self, rows: DataFrame, free_of_repeats: bool) -> None:
        """Insert the distinct `rows` that are not in the table, scanning existing rows once.

        The scan materializes row fingerprints for the games in the batch. It is skipped if a
        key-only check, which stops at the first match, finds none of those games.
        """
        keys = [
            name for name in ("season_code", "game_id") if name in self.schema.names
        ]
        # Cast to the table schema, since equal values of different types hash differently.
        rows = rows.to(self.schema)
        batch_games = _GameFilter(rows, keys)
        if batch_games.is_empty:
            return
        if not free_of_repeats:
            rows = deduplicate(rows)
        existing_rows = self._own_columns(
            batch_games.among(self._candidates(batch_games, keys))
        )
        if not has_rows(existing_rows):
            return self._insert(rows)
        rows = with_fingerprints(rows)
        existing = Lookup(
            with_fingerprints(existing_rows).select(*keys, *FINGERPRINT_COLUMNS)
        )
        if (
            existing.fits_broadcast
            and existing.measured["rows"] <= MAX_ROWS_TO_JOIN_DIRECTLY
        ):
            return self._insert(existing.join(rows, FINGERPRINT_COLUMNS, "left_anti"))
        # This is probably a retried write, so few of the matched games will have new rows.
        matched = _GameFilter(existing.rows, keys)
        changed = _GameFilter(
            find_changed_keys(matched.among(rows), existing.rows, keys), keys
        )
        new_game_rows = matched.among(rows, "left_anti")
        if not changed.is_empty:
            existing = Lookup(changed.among(existing.rows))
            missing_rows = existing.join(
                changed.among(rows), FINGERPRINT_COLUMNS, "left_anti"
            )
            self._insert(new_game_rows.unionByName(missing_rows))
        elif matched.measured["rows"] < batch_games.measured["rows"]:
            self._insert(new_game_rows)

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        return self.spark.sql(self._empty_select())

    def _empty_select(self) -> str:
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return f"SELECT {', '.join(nulls)} WHERE false"

    def _register(self, known_distinct: bool, folder: str | None = None) -> None:
        location_clause = f"LOCATION {to_sql_literal(folder)}" if folder else ""
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} {self._definition()} {location_clause}
            TBLPROPERTIES ('{_DISTINCT_PROPERTY}' = {known_distinct})""")

    def _rewrite_distinct(self, rows: DataFrame) -> None:
        self._replace_all(deduplicate(rows))
        self._set_distinct(True)

    def _admit_repeats(self) -> None:
        """Mark the table as possibly containing duplicates, before a write that may add them."""
        if self.exists():
            self._set_distinct(False)
        else:
            self._register(known_distinct=False)

    def _is_distinct(self) -> bool:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return properties.get(_DISTINCT_PROPERTY) == "true"

    def _set_distinct(self, known_distinct: bool) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_DISTINCT_PROPERTY}' = {known_distinct})"
        )


class _GameFilter(Scope):
    """Filter for the games in a DataFrame, joined on a hash of their `keys`.

    Hashing makes the join null-safe, and a collision only adds rows to a comparison.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hash = F.xxhash64(F.lit(0), *keys).alias("_game")
        super().__init__(rows.select(*keys, self._hash).distinct())
        # Dropping the key columns lets several times as many games fit in a broadcast.
        self._hashes = (
            None if self.fits_broadcast else Lookup(self.rows.select("_game"))
        )

    def among(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter `rows` to these games, or exclude these games with `left_anti`."""
        hashes = self._hashes or self
        return hashes.join(rows.select("*", self._hash), ["_game"], how).drop("_game")


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
