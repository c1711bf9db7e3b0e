"""Event id indexes for detecting duplicates without scanning the event tables.

The audit and fact tables each have a narrow id index, sorted by hash. For a small batch, the hashes
are pushed down as an IN filter, so Parquet reads only one page per id and segment. There is no date
pruning, because a duplicate can have any timestamp. Unindexed segments, such as those registered
from an export, are scanned directly, so results are correct even if the index is stale.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.schemas import AUDIT_IDS, EVENTS, FACT_IDS, RAW_EVENTS, Table
from inktrail.session import run_concurrently
from inktrail.sources.store import Snapshot, Transaction

INDEXES = {RAW_EVENTS: AUDIT_IDS, EVENTS: FACT_IDS}

# Batches with more ids than this scan the full index instead of using an IN filter.
MAX_IN_FILTER_IDS = 2000

_INDEX_CONSUMER = "id index"
_MAX_EVENT_PK_KEY = "highest indexed event key"


def _read_unindexed_rows(snapshot: Snapshot, table: Table) -> DataFrame:
    return snapshot.read(table, after=snapshot.consumers(table).get(_INDEX_CONSUMER, 0))


def find_candidate_duplicates(
    snapshot: Snapshot, table: Table, batch: DataFrame
) -> DataFrame:
    """Return stored `event_id` values: all that also occur in `batch`, and possibly others."""
    index_df = snapshot.read(INDEXES[table])
    if snapshot.segments(INDEXES[table]):
        hashes = batch.select(F.hash("event_id")).take(MAX_IN_FILTER_IDS + 1)
        if len(hashes) <= MAX_IN_FILTER_IDS:
            in_list = ", ".join(str(value) for (value,) in hashes)
            index_df = index_df.filter(f"id_hash IN ({in_list})" if hashes else "false")
    return index_df.select("event_id").union(
        _read_unindexed_rows(snapshot, table).select("event_id")
    )


def get_max_event_key(snapshot: Snapshot) -> int:
    """Return the maximum `event_pk` in the fact table, with a lower bound of 0."""
    max_indexed_key = snapshot.marks.get(_MAX_EVENT_PK_KEY, 0)
    if not snapshot.unconsumed(EVENTS, _INDEX_CONSUMER):
        return max_indexed_key
    return max(
        max_indexed_key,
        _read_unindexed_rows(snapshot, EVENTS).agg(F.max("event_pk")).first()[0] or 0,
    )


def _add_to_index(transaction: Transaction, table: Table, rows: DataFrame) -> None:
    ids = rows.select(F.hash("event_id").alias("id_hash"), "event_id")
    transaction.append(INDEXES[table], ids.repartitionByRange("id_hash"))


def append_indexed_facts(
    transaction: Transaction, facts: DataFrame, event_ids: DataFrame, last_key: int
) -> None:
    """Append `facts`, whose keys must exceed `last_key`, and update the id index concurrently.

    `event_ids` holds the same `event_id` values as `facts`, without the cost of parsing and sorting.
    """
    unindexed_ids = (
        _read_unindexed_rows(transaction, EVENTS).select("event_id").union(event_ids)
    )

    def write_facts() -> int:
        transaction.append(EVENTS, facts)
        return transaction.staged(EVENTS).agg(F.max("event_pk")).first()[0] or last_key

    write_index = partial(_add_to_index, transaction, EVENTS, unindexed_ids)
    transaction.marks[_MAX_EVENT_PK_KEY], _ = run_concurrently(
        transaction.spark, write_facts, write_index
    )
    transaction.mark_taken(EVENTS, _INDEX_CONSUMER)


def index_table(transaction: Transaction, table: Table) -> None:
    """Update a table's id index. Call this after the transaction's last append to that table."""
    if table == EVENTS and transaction.unconsumed(EVENTS, _INDEX_CONSUMER):
        transaction.marks[_MAX_EVENT_PK_KEY] = get_max_event_key(transaction)
    if (new_df := transaction.take_new(table, _INDEX_CONSUMER)) is not None:
        _add_to_index(transaction, table, new_df)


def index_new_ids(transaction: Transaction) -> None:
    """Incrementally update the audit and fact id indexes."""
    run_concurrently(
        transaction.spark, *[partial(index_table, transaction, t) for t in INDEXES]
    )


def truncate_facts(transaction: Transaction) -> None:
    """Truncate the fact table and its id index, and reset the surrogate key sequence."""
    transaction.truncate(EVENTS)
    transaction.truncate(FACT_IDS)
    transaction.marks.pop(_MAX_EVENT_PK_KEY, None)
