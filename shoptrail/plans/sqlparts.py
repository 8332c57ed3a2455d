"""Shared fragments of the DuckDB check SQL that tests compare reports with.

The SQL states what each report returns in the most direct way (pairwise
joins, windows over whole sessions).  It runs in DuckDB over views named after
the stored tables: ``page_views``, ``shop_transactions`` and ``landing_lines``.
"""

COUNTED_VIEWS_SQL = """
select * from page_views
where user_id is not null and session_id is not null and "timestamp" is not null and page is not null
  and length(user_id) <= 50 and length(session_id) <= 50 and length(page) <= 50
"""

COUNTED_TRANSACTIONS_SQL = """
select * from shop_transactions
where user_id is not null and session_id is not null and "timestamp" is not null and "transaction" is not null
  and length(user_id) <= 50 and length(session_id) <= 50 and length("transaction") = 1
"""

#: CTEs ``v`` (counted views) and ``t`` (counted transactions).
COUNTED_CTES_SQL = f"v as ({COUNTED_VIEWS_SQL}), t as ({COUNTED_TRANSACTIONS_SQL})"


def round_ratio_sql(total: str, count: str) -> str:
    """DuckDB expression rounding ``total / count`` to 2 decimals, halves away from zero, exactly."""
    return (
        f"(sign({total}) * ((200 * abs(({total})::hugeint) + ({count})) // (2 * ({count}))) / 100.0)::double"
    )


def utc_date_sql(seconds: str) -> str:
    """DuckDB UTC date of an epoch-second value."""
    return f"(date '1970-01-01' + cast(floor(({seconds})::bigint / 86400) as integer))"
