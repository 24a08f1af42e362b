"""Exactly-once ingestion of incoming rows into a database table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.operators.joins import find_existing_ids
from tillwise.operators.screening import filter_valid, filter_rejected
from tillwise.schema import Table
from tillwise.sources.database import ShopDatabase
from tillwise.sources.loads import CompactedLog, LoadLog
from tillwise.workspace import materialize


class Ingestion:
    """Idempotent ingestion from a source feed into a database table.

    Each row's validation result goes to a write-ahead journal before the database is modified.
    Journaled rows are not validated again on redelivery. The quarantine is written last, so a
    load missing from it was interrupted and is replayed from the journal.

    The journal and quarantine are scoped to one ``generation`` of the target table. After a
    reload or reset both start empty, and every row is validated against the new contents.
    """

    def __init__(
        self,
        database: ShopDatabase,
        source: Table,
        target: Table,
        name: str,
        extra_ddl: str = "",
    ):
        """``extra_ddl`` declares journal columns beyond the source columns and ``fault``."""
        self._database = database
        self._source = source
        self._target = target
        self.generation = database.generation(target)
        subpath = f"{name}/generation={self.generation}"
        schema = ", ".join(
            filter(None, [source.struct.toDDL(), "fault string", extra_ddl])
        )
        self._journal = CompactedLog(
            database.spark, f"{database.folder}/journal/{subpath}", schema
        )
        self._quarantine = LoadLog(
            database.spark, database.quarantine_folder(subpath), schema
        )

    def admit(
        self, incoming: DataFrame, validate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Run ``validate`` to set ``fault`` on new rows; append valid rows, quarantine the rest."""
        if self._database.generation(self._target) != self.generation:
            raise RuntimeError(
                f"The table {self._target.name} was replaced. Start the job again."
            )
        load_id = self._journal.next_load()
        if self._quarantine.next_load() < load_id:
            self._carry_out(load_id - 1, self._journal.read_last(), resuming=True)

        new_rows = incoming.distinct()
        if load_id > 0:
            self._journal.fold(load_id)
            processed_ids = find_existing_ids(
                self._journal.read(), incoming, self._source.key
            )
            new_rows = new_rows.join(processed_ids, self._source.key, "left_anti")
        validated = self._journal.write(load_id, validate(materialize(new_rows)))
        self._carry_out(load_id, validated, resuming=False)

    def decisions(self) -> DataFrame:
        """Return each row validated so far, once, with its ``fault`` and any extra columns."""
        return self._journal.read()

    def _additions(self, validated: DataFrame) -> DataFrame:
        """Return the rows to append to the target table."""
        return filter_valid(validated)

    def _carry_out(self, load_id: int, validated: DataFrame, *, resuming: bool) -> None:
        rows = self._additions(validated)
        if resuming:
            existing_ids = find_existing_ids(
                self._database.read(self._target), rows, self._target.key
            )
            rows = rows.join(existing_ids, self._target.key, "left_anti")
        self._database.append(self._target, rows)
        self._quarantine.write(load_id, filter_rejected(validated))
