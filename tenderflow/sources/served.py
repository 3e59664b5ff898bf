"""The served table: contracts from the latest snapshot, with feed messages applied as upserts.

The two are stored separately and merged on read. Committing a batch therefore reads no stored data,
rebasing onto a newer snapshot keeps every message, and a message superseded by one snapshot can
still take precedence over the next.
"""

import json
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tenderflow.errors import InputError
from tenderflow.operators.expiry import expiring_within
from tenderflow.operators.feed import version_precedence, select_upserts
from tenderflow.sources import files
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.sources.snapshots import read_parquet

# Number of expiring contracts to look up by key before falling back to a full table scan.
# Parquet skips pages per key only for a short IN list.
LOOKUP_CONTRACTS = 5


class BaseSnapshot(NamedTuple):
    """The date and path of a served table's base snapshot."""

    day: date
    snapshot: str


@dataclass(frozen=True)
class ServedTable:
    """A served table stored under `root`. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    @property
    def messages(self) -> KeyedTable:
        """The highest-precedence message per contract, even if the snapshot supersedes it."""
        path = files.join(self.root, "messages")
        return KeyedTable(self.spark, path, ["uid"], precedence=[version_precedence()])

    def base(self) -> BaseSnapshot | None:
        """Return the base snapshot, or None if there is no served table under `root`."""
        if not files.exists(self.spark, self._record):
            return None
        metadata = json.loads(files.read_text(self.spark, self._record))
        return BaseSnapshot(date.fromisoformat(metadata["day"]), metadata["snapshot"])

    def rest_on(self, base: BaseSnapshot, contracts: DataFrame) -> None:
        """Write a new base snapshot alongside the earlier ones, then switch readers to it."""
        contracts.write.mode("overwrite").parquet(self._contracts_of(base.day))
        files.write_text(
            self.spark, self._record, json.dumps(base._asdict(), default=str) + "\n"
        )

    def read(self) -> DataFrame:
        """Return the highest-precedence row per contract, with its version and merge `outcome`.

        The outcome is 'kept' (unchanged from the snapshot), 'updated' by a message, or 'inserted'.
        Columns present on only one side are null for rows from the other.
        """
        contracts = self._snapshot_contracts().withColumn("outcome", lit("kept"))
        if self.messages.last_commit() is None:
            return contracts
        messages = self.messages.read()
        outcome = when(col("replaced").isNull(), "inserted").otherwise("updated")
        upserts = select_upserts(messages, contracts, ["uid"]).withColumn(
            "outcome", outcome
        )
        message_versions = messages.select(
            "uid", version_precedence().alias("_challenger")
        )
        unchanged = contracts.join(message_versions, "uid", "left").filter(
            col("_challenger").isNull() | (version_precedence() < col("_challenger"))
        )
        return unchanged.unionByName(upserts, allowMissingColumns=True).drop(
            "_challenger", "replaced"
        )

    def has_opportunities(self) -> bool:
        """Return whether any contract in the merged table expires within 12 months.

        The fast path looks for an expiring snapshot contract with no message, reading only a few
        pages per file. The snapshot and messages are joined only if that lookup finds none.
        """
        expiring = expiring_within(self._snapshot_contracts()).select("uid")
        candidate_uids = {row.uid for row in expiring.take(LOOKUP_CONTRACTS)}
        if self.messages.last_commit() is None:
            return bool(candidate_uids)
        matched_messages = self.messages.read().filter(col("uid").isin(candidate_uids))
        candidate_uids -= {row.uid for row in matched_messages.select("uid").collect()}
        return bool(candidate_uids) or not expiring_within(self.read()).isEmpty()

    def _snapshot_contracts(self) -> DataFrame:
        base = self.base()
        if base is None:
            raise InputError(
                f"No served table in {self.root}. Run the rebase job first."
            )
        return read_parquet(self.spark, self._contracts_of(base.day))

    @property
    def _record(self) -> str:
        return files.join(self.root, "rests_on.json")

    def _contracts_of(self, day: date) -> str:
        return files.join(self.root, "snapshots", day.isoformat())
