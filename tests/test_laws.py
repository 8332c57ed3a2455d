"""Laws that tie reports to each other, checked on a scale factor."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoptrail.functions import SESSION, counted_transactions, counted_views
from shoptrail.plans import purchases
from shoptrail.sources import stores


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_nearest_attribution_counts_each_purchase_once(spark, sf_mid):
    v = counted_views(stores.page_views(spark, sf_mid))
    t = counted_transactions(stores.shop_transactions(spark, sf_mid))
    with_view = t.join(v.select(*SESSION).distinct(), list(SESSION), "left_semi").count()
    assert _total(purchases.run_transactions_per_nearest_page(spark, sf_mid), "trans_per_page") == with_view
    mix = purchases.run_transaction_kind_mix_per_page(spark, sf_mid).groupBy("page").agg(F.sum("trans_per_page").alias("s"))
    nearest = purchases.run_transactions_per_nearest_page(spark, sf_mid)
    assert mix.join(nearest, "page").where("s != trans_per_page").count() == 0
