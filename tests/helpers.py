"""Small frames built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from walletlake.schemas import TABLES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(value) -> Decimal:
    return Decimal(str(value))


def table(spark, name: str, rows: list[dict]):
    """A raw table with its declared schema; missing columns are NULL."""
    schema = TABLES[name]
    full = [{f: r.get(f) for f in schema.fieldNames()} for r in rows]
    return spark.createDataFrame(full, schema)


def activity(activity_id, user_id, tx_type, op, currency, amount, created, state="DONE",
             tx_id=None, visible=1, updated_by_id=None, loaded=None):
    return {"activity_id": activity_id, "transaction_id": tx_id or f"tx-{activity_id}",
            "user_id": user_id, "account_id": None, "transaction_type": tx_type,
            "operation_type": op, "state": state, "currency": currency, "amount": dec(amount),
            "visible": visible, "updated_by_id": updated_by_id, "createdat": ts(created),
            "loaded_at": ts(loaded or created)}
