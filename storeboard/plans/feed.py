"""The metric feed: KPI results shaped into ordered ``{key, date, value}``
records and wrapped into ``{"data": [...]}`` documents.

A record row is ``(widget_pos, record_pos, key, date, value_json)``: the
order travels as data, ``date`` is text because a widget may carry ``""`` as
well as NULL, and ``value_json`` is JSON text because a value is a string, a
list, a list of lists or null.  Every number is sent as a string with its
scale ("1234.50"), integers as plain digits.

With ``by=[]`` the records are the chain-wide dashboard.  With ``by`` set
(e.g. ``["shop_id"]``) and an ``entities`` frame listing every entity, each
entity gets its own complete record set in the same job; widgets whose period
is empty still give their fixed records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.functions import periods
from storeboard.functions.text import date_text, json_array, json_string_or_null, number_text, with_value
from storeboard.operators.current import current_sales
from storeboard.operators.ordered import ordered_join
from storeboard.plans import kpis

RECORD_COLS = ["widget_pos", "record_pos", "key", "date", "value_json"]
ACTIVITY_LABELS = ["Visits", "Unique", "Active", "Carts"]
FUNNEL_LABELS = ["Carts", "Check-outs", "Sales"]
TABLE_COLUMNS = ["Product", "Revenue", "Profit", "Unit Price", "Unit Cost", "Units Sold"]
PROGRESS_CAPTION = "MTD"
PRODUCT_BUCKET = 4096


def _record(by: list[str], widget_pos: int, record_pos: Column, key: Column, date: Column, value: Column) -> list[Column]:
    return [
        *[F.col(c) for c in by],
        F.lit(widget_pos).cast("int").alias("widget_pos"),
        record_pos.cast("long").alias("record_pos"),
        key.alias("key"),
        date.alias("date"),
        value.alias("value_json"),
    ]


def _literal_json(values: list[str]) -> Column:
    return json_array(*[F.lit(v) for v in values])


def _entity_rows(agg: DataFrame, by: list[str], entities: DataFrame | None) -> DataFrame:
    if by and entities is not None:
        return entities.select(*by).join(agg, by, "left")
    return agg


def series_records(series: DataFrame, by: list[str], widget_pos: int, key: str, value_col: str) -> DataFrame:
    """One record per series row; ``record_pos`` is the day's rank."""
    w = Window.partitionBy(*(by or [F.lit(widget_pos)])).orderBy("day")
    return series.select(*_record(
        by, widget_pos, F.row_number().over(w) - 1, F.lit(key), date_text(F.col("day")),
        json_string_or_null(number_text(F.col(value_col))),
    ))


def total_record(total: DataFrame, by: list[str], widget_pos: int, key: str, value_col: str) -> DataFrame:
    return total.select(*_record(
        by, widget_pos, F.lit(0), F.lit(key), date_text(F.col("day")),
        json_string_or_null(number_text(F.col(value_col))),
    ))


def stage_records(totals: DataFrame, by: list[str], widget_pos: int, key: str, value_cols: list[str],
                  labels: list[str]) -> DataFrame:
    """``@values`` (the totals in column order) and ``@labels``, both dated by
    the latest day (NULL when no row qualified)."""
    values = json_array(*[number_text(F.col(c)) for c in value_cols])
    pair = F.array(
        F.struct(F.lit(0).alias("p"), F.lit(f"{key}@values").alias("k"), values.alias("v")),
        F.struct(F.lit(1).alias("p"), F.lit(f"{key}@labels").alias("k"), _literal_json(labels).alias("v")),
    )
    exploded = totals.select(*by, date_text(F.col("last_day")).alias("_date"), F.inline(pair))
    return exploded.select(*_record(by, widget_pos, F.col("p"), F.col("k"), F.col("_date"), F.col("v")))


def _product_lists(rows: DataFrame, by: list[str], texts: dict[str, Column], entities: DataFrame | None) -> DataFrame:
    """Per entity, one JSON array text per entry of ``texts``, in ascending
    ``prod_id``, plus the latest day of the highest ``prod_id`` as text."""
    bucket = F.floor(F.col("prod_id") / PRODUCT_BUCKET)
    extra = {"_date": (F.max_by("last_day", "prod_id"), F.max_by("_date", "_bucket"))}
    src = rows.select(*by, "prod_id", "last_day", *[e.alias(n) for n, e in texts.items()])
    out = ordered_join(src, by, "prod_id", list(texts), bucket, extra)
    out = _entity_rows(out, by, entities)
    cols = [F.concat(F.lit("["), F.coalesce(F.col(n), F.lit("")), F.lit("]")).alias(n) for n in texts]
    return out.select(*by, *cols, F.coalesce(date_text(F.col("_date")), F.lit("")).alias("_date"))


def table_records(card: DataFrame, by: list[str], widget_pos: int, key: str,
                  entities: DataFrame | None = None) -> DataFrame:
    """``@rows`` (one list of cell strings per product, ascending id) and
    ``@columns``, both dated by the latest day of the highest product id."""
    cells = json_array(
        F.col("prod_name"), number_text(F.col("revenue")), number_text(F.col("profit")),
        number_text(F.col("unit_price")), number_text(F.col("unit_cost")), number_text(F.col("units")),
    )
    lists = _product_lists(card, by, {"_rows": cells}, entities)
    pair = F.array(
        F.struct(F.lit(0).alias("p"), F.lit(f"{key}@rows").alias("k"), F.col("_rows").alias("v")),
        F.struct(F.lit(1).alias("p"), F.lit(f"{key}@columns").alias("k"), _literal_json(TABLE_COLUMNS).alias("v")),
    )
    exploded = lists.select(*by, "_date", F.inline(pair))
    return exploded.select(*_record(by, widget_pos, F.col("p"), F.col("k"), F.col("_date"), F.col("v")))


def breakdown_records(rows: DataFrame, by: list[str], widget_pos: int, key: str,
                      entities: DataFrame | None = None) -> DataFrame:
    """Aligned ``@values`` and ``@labels`` lists in ascending product id."""
    texts = {
        "_values": json_string_or_null(number_text(F.col("revenue"))),
        "_labels": json_string_or_null(F.col("prod_name")),
    }
    lists = _product_lists(rows, by, texts, entities)
    pair = F.array(
        F.struct(F.lit(0).alias("p"), F.lit(f"{key}@values").alias("k"), F.col("_values").alias("v")),
        F.struct(F.lit(1).alias("p"), F.lit(f"{key}@labels").alias("k"), F.col("_labels").alias("v")),
    )
    exploded = lists.select(*by, "_date", F.inline(pair))
    return exploded.select(*_record(by, widget_pos, F.col("p"), F.col("k"), F.col("_date"), F.col("v")))


def progress_records(prog: DataFrame, by: list[str], widget_pos: int, key: str,
                     entities: DataFrame | None = None, caption: str = PROGRESS_CAPTION) -> DataFrame:
    """One record per scenario in ascending id: the bare key for 'real',
    ``@max_value`` for any other; then the ``@label`` caption dated like the
    scenario of highest id (``""`` when there is none)."""
    w = Window.partitionBy(*(by or [F.lit(widget_pos)])).orderBy("metric_id")
    rec_key = F.when(F.col("metric_type") == kpis.REAL, F.lit(key)).otherwise(F.lit(f"{key}@max_value"))
    rows = prog.select(*_record(
        by, widget_pos, F.row_number().over(w) - 1, rec_key, date_text(F.col("last_day")),
        json_string_or_null(number_text(F.col("revenue"))),
    ))
    agg = prog.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(date_text(F.col("last_day")), F.col("metric_id")).alias("_date")
    )
    agg = _entity_rows(agg, by, entities)
    label = agg.select(*_record(
        by, widget_pos, F.coalesce(F.col("_n"), F.lit(0)), F.lit(f"{key}@label"),
        F.coalesce(F.col("_date"), F.lit("")), F.lit('"' + caption + '"'),
    ))
    return rows.unionByName(label)


def feed_points(sales, scenarios, products, as_of: dt.date, by: list[str] = (), entities=None) -> DataFrame:
    by = list(by)
    parts = [
        series_records(kpis.main_total_rev_7d(sales, scenarios, as_of, by), by, 1, "main_total_rev_7d", "revenue"),
        total_record(kpis.bign_total_rev_ytd(sales, scenarios, as_of, by, entities), by, 2, "bign_total_rev_ytd", "revenue"),
        series_records(kpis.comp_prod_rev_7d(sales, scenarios, products, as_of, by), by, 3, "comp_prod_rev_7d", "revenue"),
        series_records(kpis.barc_serv_rev_7d(sales, scenarios, products, as_of, by), by, 4, "barc_serv_rev_7d", "revenue"),
        series_records(kpis.intv_elec_units_mtd(sales, scenarios, products, as_of, by), by, 5, "intv_elec_units_mtd", "units"),
    ]
    return _union(parts)


def feed_stages(site, scenarios, as_of: dt.date, by: list[str] = (), entities=None) -> DataFrame:
    by = list(by)
    act = kpis.activity_totals(site, scenarios, as_of, by, entities)
    fun = kpis.purchase_funnel(site, scenarios, as_of, by, entities)
    return _union([
        stage_records(act, by, 6, "pipe_wsite_act_mtd", ["visits", "unique_visitors", "active", "carts"], ACTIVITY_LABELS),
        stage_records(fun, by, 7, "funl_wsite_sales_mtd", ["carts", "checkouts", "sales"], FUNNEL_LABELS),
    ])


def feed_table(sales, scenarios, products, as_of: dt.date, by: list[str] = (), entities=None) -> DataFrame:
    by = list(by)
    return table_records(kpis.scorecard(sales, scenarios, products, as_of, by), by, 8, "tabl_all_metrics_30d", entities)


def feed_breakdown(sales, scenarios, products, as_of: dt.date, by: list[str] = (), entities=None) -> DataFrame:
    by = list(by)
    return breakdown_records(kpis.breakdown(sales, scenarios, products, as_of, by), by, 9, "piec_prod_rev_30d", entities)


def feed_progress(sales, scenarios, as_of: dt.date, by: list[str] = (), entities=None) -> DataFrame:
    by = list(by)
    return progress_records(kpis.progress(sales, scenarios, as_of, by), by, 10, "prog_tot_rev_mtd", entities)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_records(sales, scenarios, products, as_of: dt.date, by: list[str] = (), entities=None) -> DataFrame:
    """Records of the eight widgets that show sales; :func:`feed_stages` gives the other two."""
    by = list(by)
    return _union([
        feed_points(sales, scenarios, products, as_of, by, entities),
        feed_table(sales, scenarios, products, as_of, by, entities),
        feed_breakdown(sales, scenarios, products, as_of, by, entities),
        feed_progress(sales, scenarios, as_of, by, entities),
    ]).select(*by, *RECORD_COLS)


def dashboard_records(sales, site, scenarios, products, as_of: dt.date, by: list[str] = (),
                      entities: DataFrame | None = None, shown_sales: DataFrame | None = None) -> DataFrame:
    """All ten widgets' records in one plan, in (widget_pos, record_pos) order.

    ``sales`` and ``site`` are either delivered rows (each widget then picks
    the current rows of its own period, with the period pushed to the scan,
    so a 15-day widget shuffles 15 days) or :class:`SharedCurrent` tables that
    already hold current rows, such as the stored tables of a streaming load,
    which every widget reads with month pruning and no second pick.  Where the
    :func:`sales_records` are stored already, they are given as ``shown_sales``."""
    by = list(by)
    if shown_sales is None:
        shown_sales = sales_records(sales, scenarios, products, as_of, by, entities)
    return _union([
        shown_sales,
        feed_stages(site, scenarios, as_of, by, entities).select(*by, *RECORD_COLS),
    ])


def widget_sales(sales: DataFrame, scenarios: DataFrame, as_of: dt.date) -> DataFrame:
    """Current sales rows of all periods that the widgets show: actuals of the longest
    period and, for the progress widget, the whole month of every scenario.

    Stored once and wrapped in :class:`SharedCurrent`, they serve all eight sales
    widgets with one scan and one pick of the delivered rows.  The pick sorts them by
    day, so each widget then reads little more than its own period."""
    month = periods.full_month(as_of)
    first = min(p.start for p in (periods.ytd(as_of), periods.since_prev_month(as_of), periods.trailing(as_of, 30)))
    shown_from = F.when(F.col("metric_type") == kpis.REAL, F.lit(first)).otherwise(F.lit(month.start))
    shown = scenarios.select(F.col("metric_id").alias("shown_id"), shown_from.alias("shown_from"))
    rows = sales.where(F.col("day").between(F.lit(first), F.lit(month.end))).join(
        F.broadcast(shown), (F.col("metric_id") == F.col("shown_id")) & (F.col("day") >= F.col("shown_from")), "left_semi")
    return current_sales(rows).select(*schemas.SALES_KEY, "revenue", "price", "cost", "units")


def record_json(records: DataFrame) -> Column:
    """One record as a JSON object ``{"key", "date", "value"}``, nulls kept."""
    return with_value(F.struct("key", "date"), F.col("value_json"))


def envelopes(records: DataFrame, batch_by: list[str] = (), batch: Column | None = None) -> DataFrame:
    """Wrap ordered records into ``{"data": [...]}`` documents, one per batch.

    ``batch_by`` columns group the records (``[]`` gives one document);
    ``batch`` is the text of the batch key in the output."""
    batch_by = list(batch_by)
    recs = records.select(
        *batch_by,
        (F.col("widget_pos").cast("long") * F.lit(1 << 32) + F.col("record_pos")).alias("_order"),
        record_json(records).alias("_json"),
        F.col("widget_pos").alias("_w"),
    )
    joined = ordered_join(recs, batch_by, "_order", ["_json"], F.col("_w"),
                          {"record_count": (F.count(F.lit(1)), F.sum("record_count"))})
    doc = F.concat(F.lit('{"data":['), F.coalesce(F.col("_json"), F.lit("")), F.lit("]}"))
    batch_col = batch if batch is not None else (
        F.concat_ws("|", *[F.col(c).cast("string") for c in batch_by]) if batch_by else F.lit("all"))
    return joined.select(batch_col.alias("batch"), F.coalesce(F.col("record_count"), F.lit(0)).cast("long").alias("record_count"),
                         doc.alias("document"))


def feed_entities(sales: DataFrame, site: DataFrame, by: list[str]) -> DataFrame:
    """Every entity that has a delivered (hence a current) sales or site row."""
    def keys(df, key):
        cond = None
        for c in key:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        return df.where(cond).select(*by).distinct()
    return keys(sales, schemas.SALES_KEY).unionByName(keys(site, schemas.SITE_KEY)).distinct()


def shop_documents(sales, site, scenarios, products, as_of: dt.date, entities: DataFrame | None = None,
                   shown_sales: DataFrame | None = None) -> DataFrame:
    """One feed document per shop, of the given shops or of all that have facts."""
    by = ["shop_id"]
    shops = feed_entities(sales, site, by) if entities is None else entities
    records = dashboard_records(sales, site, scenarios, products, as_of, by, shops, shown_sales)
    return envelopes(records, by, F.col("shop_id").cast("string"))
