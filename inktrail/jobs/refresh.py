"""Refresh the user, document and fact tables from the audit table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.jobs import ids
from inktrail.jobs.fields import get_added_fields
from inktrail.operators import dimensions, facts
from inktrail.schemas import DOCUMENTS, EVENTS, RAW_EVENTS, UNKNOWN_OWNERS, USERS
from inktrail.session import cached, run_concurrently
from inktrail.sources.filesystem import ManagedFolder
from inktrail.sources.scratch import materialize, scratch_scope
from inktrail.sources.store import Store, Transaction

logger = logging.getLogger(__name__)

REFRESH = "refresh"


class UnknownOwnersError(RuntimeError):
    """Raised when a strict run finds new documents with unknown owners. No table is modified.

    `offenders` lists all such documents. It is read from `folder`, which persists after the run.
    """

    def __init__(self, offenders: DataFrame, count: int, folder: str):
        super().__init__(
            f"Run refused: {count} new documents name an owner who never acted. "
            f"They are listed in {folder}"
        )
        self.offenders = offenders
        self.folder = folder


def _build_unknown_owners_error(
    transaction: Transaction, count: int
) -> UnknownOwnersError:
    folder = str(
        ManagedFolder(
            transaction.spark, f"{transaction.root}/refusals", "unknown-owners-"
        )
    )
    transaction.staged(UNKNOWN_OWNERS).write.parquet(folder)
    return UnknownOwnersError(transaction.spark.read.parquet(folder), count, folder)


def upsert_users(transaction: Transaction, audit: DataFrame) -> None:
    """Merge audit rows into the user table, writing only the affected users."""
    summary = dimensions.summarize_users(audit)
    existing_users = transaction.read(USERS, matching=summary)
    transaction.upsert(USERS, dimensions.merge_users(existing_users, summary))


def upsert_documents(transaction: Transaction, summary: DataFrame) -> None:
    """Merge summarized audit rows into the document table, writing only the affected documents."""
    existing_documents = transaction.read(DOCUMENTS, matching=summary)
    transaction.upsert(
        DOCUMENTS, dimensions.merge_documents(existing_documents, summary)
    )


@scratch_scope()
def append_facts(transaction: Transaction, audit: DataFrame) -> None:
    """Append a flattened fact with a surrogate key for each audit row with a type and a new id.

    Normally few audit ids are already in the fact table. Materializing those first, using only the
    id columns, lets Spark see that the set is small and anti-join it without shuffling payloads.
    """
    typed_events = audit.filter(F.col("event_type").isNotNull())
    existing_ids = ids.find_candidate_duplicates(transaction, EVENTS, typed_events)
    duplicate_ids, max_key = run_concurrently(
        transaction.spark,
        lambda: materialize(existing_ids.join(typed_events, "event_id", "left_semi")),
        lambda: ids.get_max_event_key(transaction),
    )
    new_events = typed_events.join(duplicate_ids, "event_id", "left_anti")
    fact_rows = facts.flatten_events(
        facts.assign_event_keys(new_events, max_key), get_added_fields(transaction)
    )
    ids.append_indexed_facts(
        transaction, fact_rows, new_events.select("event_id"), max_key
    )


def _upsert_dimensions(transaction: Transaction, audit: DataFrame) -> int:
    """Upsert users and documents, and return the number of new documents with unknown owners."""
    existing_documents = transaction.read(DOCUMENTS)
    with cached(dimensions.summarize_documents(audit)) as summary:
        run_concurrently(
            transaction.spark,
            lambda: upsert_users(transaction, audit),
            lambda: upsert_documents(transaction, summary),
        )
        violations = dimensions.find_unknown_owners(
            summary, existing_documents, transaction.read(USERS)
        )
        transaction.append(UNKNOWN_OWNERS, violations.hint("rebalance"))
    return transaction.staged(UNKNOWN_OWNERS).count()


def _apply_audit_rows(transaction: Transaction, audit: DataFrame, strict: bool) -> None:
    writes = [
        lambda: append_facts(transaction, audit),
        lambda: ids.index_table(transaction, RAW_EVENTS),
    ]
    if strict:
        # Facts are by far the largest write, so defer them until owner validation passes.
        if n_violations := _upsert_dimensions(transaction, audit):
            raise _build_unknown_owners_error(transaction, n_violations)
        run_concurrently(transaction.spark, *writes)
        return
    n_violations, *_ = run_concurrently(
        transaction.spark, lambda: _upsert_dimensions(transaction, audit), *writes
    )
    if n_violations:
        logger.warning(
            "%d new documents are listed in %s", n_violations, UNKNOWN_OWNERS.name
        )


def apply_new_audit_rows(transaction: Transaction, strict: bool = False) -> None:
    """Stage the changes from audit rows that no refresh has processed yet.

    The merge is idempotent, so this is equivalent to merging the whole audit table. A new document
    whose owner is not in the user table is recorded in `unknown_owners`, or raises
    `UnknownOwnersError` if `strict`.
    """
    audit = transaction.take_new(RAW_EVENTS, REFRESH)
    if audit is not None:
        _apply_audit_rows(transaction, audit, strict)


def refresh_tables(store: Store, strict: bool = False) -> None:
    """Update users, documents and facts atomically. Does not require new files."""
    with store.transaction() as transaction:
        apply_new_audit_rows(transaction, strict)


def rebuild_tables(store: Store, strict: bool = False) -> None:
    """Rebuild users, documents and facts from the audit table alone.

    Fact keys are regenerated, and rows whose audit rows have been archived are dropped.
    """
    with store.transaction() as transaction:
        for table in (USERS, DOCUMENTS, UNKNOWN_OWNERS):
            transaction.truncate(table)
        ids.truncate_facts(transaction)
        transaction.take_new(RAW_EVENTS, REFRESH)
        _apply_audit_rows(transaction, transaction.read(RAW_EVENTS), strict)


def repair_document_metadata(store: Store) -> None:
    """Backfill titles and owners left null by a missing or late-arriving creation event."""
    with store.transaction() as transaction:
        tables = [transaction.read(table) for table in (DOCUMENTS, EVENTS, RAW_EVENTS)]
        transaction.replace(DOCUMENTS, dimensions.repair_metadata(*tables))
