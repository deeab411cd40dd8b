"""Per-shop documents, the push sink and the JSON files of the feed."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storeboard import jobs
from storeboard.plans import feed
from storeboard.sources.tables import ShopTables

AS_OF = dt.date(2026, 6, 20)


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return ShopTables(spark, sf0001)


def test_each_shop_document_equals_the_feed_of_that_shop_alone(spark, sf0001, small):
    docs = {r["batch"]: r for r in jobs.shop_feed_envelopes(spark, sf0001, as_of=AS_OF).collect()}
    shops = sorted({r[0] for r in small.sales_day.select("shop_id").union(small.wsite_day.select("shop_id")).distinct().collect()})
    assert sorted(docs) == sorted(str(s) for s in shops)
    for shop in shops:
        sales = small.sales_day.where(F.col("shop_id") == shop)
        site = small.wsite_day.where(F.col("shop_id") == shop)
        alone = feed.envelopes(feed.dashboard_records(sales, site, small.scenarios, small.products, AS_OF)).collect()[0]
        assert docs[str(shop)]["record_count"] == alone["record_count"]
        assert json.loads(docs[str(shop)]["document"]) == json.loads(alone["document"])


class RecordingTransport:
    """Keeps every delivered body in a folder; answers with a fixed status."""

    def __init__(self, folder, status=200):
        self.folder = folder
        self.status = status

    def __call__(self, url, body, headers):
        assert headers["Authorization"].startswith("Basic ")
        with open(os.path.join(self.folder, headers["X-Feed-Batch-Id"] + ".json"), "wb") as fh:
            fh.write(body)
        return self.status, "x" * 5000 if self.status < 300 else "refused", {"Delivery-Id": headers["X-Feed-Batch-Id"]}


def test_dashboard_feed_writes_one_document_and_rerun_replaces_it(spark, sf0001):
    out = tempfile.mkdtemp(prefix="feed-")
    for _ in range(2):
        records = jobs.dashboard_feed(spark, sf0001, as_of=AS_OF, out=out)
    folder = os.path.join(out, f"as_of={AS_OF.isoformat()}", "document")
    lines = [line for f in os.listdir(folder) if f.startswith("part-") for line in open(os.path.join(folder, f))]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert len(doc["data"]) == records.count()
