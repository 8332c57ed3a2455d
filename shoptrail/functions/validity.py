"""The stored-table contract as column predicates.

A row of the raw view store *counts* when user, session, time and page are all
present and every string fits the declared ``VARCHAR(50)``; a transaction row
counts on the same terms with a one-character kind.  Repeats and reloaded
copies are real rows and keep counting.  Strings are compared exactly: no
trimming, case folding or Unicode normalisation happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Declared width of every string column of the raw stores.
MAX_TEXT_CHARS = 50

#: A session is one user's session id; session ids alone are not unique.
SESSION = ("user_id", "session_id")


def text_fits(col: str | Column, max_chars: int = MAX_TEXT_CHARS) -> Column:
    """True when the string is present and at most ``max_chars`` characters."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) <= max_chars)


def view_ok(page_col: str = "page") -> Column:
    """Predicate of a page-view row that satisfies the stored-table contract."""
    return (
        text_fits("user_id")
        & text_fits("session_id")
        & F.col("timestamp").isNotNull()
        & text_fits(page_col)
    )


def transaction_ok(kind_col: str = "transaction") -> Column:
    """Predicate of a transaction row that satisfies the stored-table contract."""
    return (
        text_fits("user_id")
        & text_fits("session_id")
        & F.col("timestamp").isNotNull()
        & F.col(kind_col).isNotNull()
        & (F.length(kind_col) == 1)
    )


def counted_views(views: DataFrame) -> DataFrame:
    """Rows of the view store that count in reports (filter only, no dedupe)."""
    return views.where(view_ok())


def counted_transactions(transactions: DataFrame) -> DataFrame:
    """Rows of the transaction store that count in reports."""
    return transactions.where(transaction_ok())


def rejection_reason(kind: str) -> Column:
    """First column of a stored row that breaks the contract, or null when the row is valid.

    ``kind`` is ``"views"`` or ``"transactions"``; the order checked is user,
    session, time, then page or transaction kind.
    """
    measure = "page" if kind == "views" else "transaction"
    measure_ok = text_fits(measure) if kind == "views" else (F.col(measure).isNotNull() & (F.length(measure) == 1))
    return (
        F.when(~text_fits("user_id"), F.lit("user_id"))
        .when(~text_fits("session_id"), F.lit("session_id"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(~measure_ok, F.lit(measure))
    )


def enforce_contract(df: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split stored-shape rows into (valid rows, rejected rows with a ``reason`` column).

    A constrained database insert would refuse the rejected rows; here they can
    be quarantined instead.  Valid rows keep their columns unchanged.
    """
    checked = df.withColumn("reason", rejection_reason(kind))
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())
