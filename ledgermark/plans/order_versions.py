"""Order version history (SCD Type 2) with validity intervals, to trace corrections and reproduce earlier reports.

An order's states are its ledger row followed by its messages in id order. A state starts a new version if it differs
from the previous one. All messages are retained, since a late-arriving one can turn a duplicate state into a change.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, lead, lit, row_number, struct

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.cumulative import add_exclusive_prefix_sums
from ledgermark.operators.sizing import checkpoint_and_measure, measure_stored
from ledgermark.plans.order_book import (
    KEY,
    get_order_table,
    quarantine_null_key_messages,
)
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.schemas import ORDER_COLUMNS
from ledgermark.sources.store import STATE_PREFIX, Store

VERSIONS_TABLE = "order_versions"

# Orders with more states than this are treated as skewed keys and split across several tasks.
MOST_STATES_PER_WINDOW = 100_000

_STATE_COLUMNS = (*ORDER_COLUMNS, "from_message_id", "valid_from")
_VALIDITY_COLUMNS = (
    "version_no",
    "from_message_id",
    "to_message_id",
    "valid_from",
    "valid_to",
    "is_current",
)


def update_versions(
    ledger: DataFrame, feed: DataFrame, output: str | None = None
) -> DataFrame:
    """Apply a feed to the stored version history and return it. Messages may arrive in any batches and order.

    Only the first run reads the ledger. Only orders with a new message are recomputed.
    """
    store = Store(ledger.sparkSession, output)
    versions = get_order_table(store, VERSIONS_TABLE)
    with store.update():
        if not versions.exists:
            null_id = lit(None).cast("bigint")
            null_timestamp = lit(None).cast("timestamp")
            initial_validity = (
                lit(1).cast("bigint"),
                null_id,
                null_id,
                null_timestamp,
                null_timestamp,
                lit(True),
            )
            versions.create(
                ledger.select(*ORDER_COLUMNS, *initial_validity).toDF(
                    *ORDER_COLUMNS, *_VALIDITY_COLUMNS
                ),
                ledger.count(),
            )
        run_in_parallel(
            store.spark,
            lambda: _update_version_history(store, feed),
            lambda: quarantine_null_key_messages(store, feed),
        )
    return versions.read()


def _update_version_history(store: Store, feed: DataFrame) -> None:
    versions = get_order_table(store, VERSIONS_TABLE)
    message_log = get_order_table(store, f"{STATE_PREFIX}messages", "from_message_id")
    messages = (
        feed.select(*ORDER_COLUMNS, "message_id", "sent_at")
        .toDF(*_STATE_COLUMNS)
        .dropna(subset=KEY)
    )
    if has_log := message_log.exists:
        messages = messages.join(
            message_log.lookup(messages.select(KEY, "from_message_id")),
            "from_message_id",
            "left_anti",
        )
    messages = message_log.upsert(messages.distinct())
    affected_keys = messages.select(KEY)

    key_locations = versions.locate(affected_keys)
    stale_versions = versions.lookup(affected_keys, located=key_locations)
    ledger_rows = stale_versions.filter("from_message_id IS NULL").select(
        *_STATE_COLUMNS
    )
    if has_log:
        states = store.working_copy(
            ledger_rows.unionByName(message_log.lookup(affected_keys))
        )
    else:
        # The upsert into the message log has already materialized the messages.
        states = store.working_copy(ledger_rows).unionByName(messages)
    rebuilt_versions = store.working_copy(_build_versions(store, states))
    versions.replace_keys(
        affected_keys, rebuilt_versions, stale_versions, key_locations
    )


def _build_versions(store: Store, states: DataFrame) -> DataFrame:
    skewed_keys = checkpoint_and_measure(
        states.groupBy(KEY)
        .count()
        .filter(col("count") > MOST_STATES_PER_WINDOW)
        .select(KEY)
    )
    if not skewed_keys.count:
        return _build_versions_with_window(states)
    skewed_states, other_states = (
        states.join(skewed_keys.join_side, KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return _build_versions_with_window(other_states).union(
        _build_versions_with_join(store, skewed_states)
    )


def _build_versions_with_window(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states and compute validity intervals with a single shuffle and sort."""
    window = Window.partitionBy(KEY).orderBy("from_message_id")
    payload = struct(*ORDER_COLUMNS)
    changes = states.withColumn(
        "repeats", payload.eqNullSafe(lag(payload).over(window))
    ).filter("NOT repeats")
    intervals = changes.withColumns(
        {
            "version_no": row_number().over(window).cast("bigint"),
            "to_message_id": lead("from_message_id").over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )
    return intervals.withColumn("is_current", isnull("to_message_id")).select(
        *ORDER_COLUMNS, *_VALIDITY_COLUMNS
    )


def _build_versions_with_join(store: Store, states: DataFrame) -> DataFrame:
    """Build versions by self-joining adjacent states, since a window would process a skewed key in a single task."""
    states = _number_states(store, states).withColumn("content", struct(*ORDER_COLUMNS))
    previous_states = states.select(
        KEY, (col("earlier") + 1).alias("earlier"), "content"
    )
    changes = _number_states(
        store,
        states.join(previous_states, previous_states.columns, "left_anti").select(
            *_STATE_COLUMNS
        ),
    )
    end_columns = alias_columns(
        earlier=col("earlier") - 1,
        to_message_id=col("from_message_id"),
        valid_to=col("valid_from"),
    )
    intervals = changes.join(
        changes.select(KEY, *end_columns), [KEY, "earlier"], "left"
    )
    versions = intervals.withColumns(
        {"version_no": col("earlier") + 1, "is_current": isnull("to_message_id")}
    )
    return versions.select(*ORDER_COLUMNS, *_VALIDITY_COLUMNS)


def _number_states(store: Store, states: DataFrame) -> DataFrame:
    """Add ``earlier``, each state's zero-based index within its order. The ledger row has a null id and sorts first."""
    return add_exclusive_prefix_sums(
        measure_stored(store.working_copy(states)),
        [KEY],
        ["from_message_id"],
        earlier=lit(1),
    ).rows
