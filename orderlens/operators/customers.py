"""Customer behaviour: purchase counts, spend, RFM values, scores and segments,
retention and churn.

Every function takes typed order lines (``orderlens.sources.read_lines``) and
returns a lazy DataFrame. Customers are the distinct non-NULL ``user_id``
values. One customer aggregate feeds everything. The latest order day and means
are one-row frames joined by broadcast; the few quantile edges are read by the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import line_count, money_sum
from orderlens.functions.joins import join_by_key
from orderlens.functions.ordering import global_positions, id_spread
from orderlens.functions.stats import bin_from_edges, quantile_edges_by_column
from orderlens.sources.order_lines import TYPED_LINES_SQL
from orderlens.sources.workspace import checkpoint_root


def _customers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("user_id").isNotNull())


def purchase_frequency(lines: DataFrame, count: str = "lines") -> DataFrame:
    """Purchases per customer: lines with an order id (``count='lines'``, the
    default definition) or distinct orders (``count='orders'``)."""
    if count == "lines":
        agg = line_count(lines, "order_id")
    elif count == "orders":
        agg = F.count_distinct("order_id")
    else:
        raise ValueError(f"unknown count {count!r}")
    return _customers(lines).groupBy("user_id").agg(agg.alias("order_count"))


def customer_gmv(lines: DataFrame) -> DataFrame:
    """Total spend per customer (exact cents sum, 0 when every value is missing)."""
    return _customers(lines).groupBy("user_id").agg(money_sum(F.col("placed_gmv")).alias("gmv"))


def top_customers(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading customers by row count ('lines') and by spend ('gmv').

    Each ranking is a top-k (``TakeOrderedAndProject``): every partition keeps
    only its best ``n`` rows, so no full sort of customers happens.
    """
    per = _customers(lines).groupBy("user_id").agg(
        line_count(lines).cast("double").alias("lines"), money_sum(F.col("placed_gmv")).alias("gmv")
    )
    parts = []
    for metric in ("lines", "gmv"):
        top = per.select("user_id", F.col(metric).alias("value")).orderBy(F.desc("value"), "user_id").limit(n)
        parts.append(top.withColumn("metric", F.lit(metric)))
    both = parts[0].unionByName(parts[1])
    w = Window.partitionBy("metric").orderBy(F.desc("value"), "user_id")
    return both.select("metric", F.row_number().over(w).cast("int").alias("rank"), "user_id", "value")


def heavy_buyers(lines: DataFrame, min_count: int = 100) -> DataFrame:
    """Number of customers with at least ``min_count`` lines carrying an order id."""
    pf = purchase_frequency(lines)
    return pf.agg(F.count_if(F.col("order_count") >= min_count).alias("n_customers"))


def rfm_table(lines: DataFrame, count: str = "lines") -> DataFrame:
    """Recency (days from the customer's latest order day to the latest order
    day of the whole table), frequency (rows, or distinct orders with
    ``count='orders'``) and monetary (spend) per customer."""
    if count not in ("lines", "orders"):
        raise ValueError(f"unknown count {count!r}")
    ref = lines.agg(F.max("order_date").alias("_ref"))
    cust = _customers(lines).groupBy("user_id").agg(
        F.max("order_date").alias("_last"),
        (line_count(lines) if count == "lines" else F.count_distinct("order_id")).alias("frequency"),
        money_sum(F.col("placed_gmv")).alias("monetary"),
    )
    return cust.crossJoin(F.broadcast(ref)).select(
        "user_id",
        F.datediff(F.col("_ref"), F.col("_last")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_lines(lines: DataFrame) -> DataFrame:
    """Each customer line with its customer's RFM values and value per item.

    The lines of a customer with very many of them are joined in several parts.
    """
    rfm = rfm_table(lines)
    bought = _customers(lines).select(
        "order_id", "user_id", "order_date", "sku_id", "quantity", "placed_gmv", "warehouse_name"
    )
    return (
        join_by_key(bought, rfm, "user_id", rfm.select("user_id", F.col("frequency").alias("n")))
        .select(
            "order_id",
            "user_id",
            "order_date",
            "sku_id",
            "quantity",
            "placed_gmv",
            "warehouse_name",
            "recency",
            "frequency",
            "monetary",
            F.try_divide(F.col("placed_gmv"), F.col("quantity").cast("double")).alias("value_per_item"),
        )
    )


def rfm_correlation(lines: DataFrame) -> DataFrame:
    """Pearson correlations of recency, frequency and monetary taken over lines.

    Every line of a customer carries the same three values, so the line-level
    correlation equals a correlation over customers weighted by their line
    count. That avoids joining the values back onto every line.
    """
    rfm = rfm_table(lines)
    names = ["recency", "frequency", "monetary"]
    return weighted_correlation_matrix(rfm, names, F.col("frequency"))


def weighted_correlation_matrix(df: DataFrame, cols: list[str], weight) -> DataFrame:
    """Weighted Pearson correlation of every ordered pair of ``cols``.

    Uses centred sums in two passes for numerical stability; a pair is NULL
    when either column is constant over the rows where both are present.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    wt = weight.cast("double")
    first = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        wa = F.when(both, wt)
        first += [
            F.sum(wa).alias(f"_w{i}"),
            F.sum(wa * F.col(a)).alias(f"_sa{i}"),
            F.sum(wa * F.col(b)).alias(f"_sb{i}"),
            (F.min(F.when(both, F.col(a))) == F.max(F.when(both, F.col(a)))).alias(f"_ca{i}"),
            (F.min(F.when(both, F.col(b))) == F.max(F.when(both, F.col(b)))).alias(f"_cb{i}"),
        ]
    means = df.agg(*first)
    second = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        ma = F.col(f"_sa{i}") / F.col(f"_w{i}")
        mb = F.col(f"_sb{i}") / F.col(f"_w{i}")
        da = F.col(a) - ma
        db = F.col(b) - mb
        wa = F.when(both, wt)
        second += [
            F.sum(wa * da * db).alias(f"_xy{i}"),
            F.sum(wa * da * da).alias(f"_xx{i}"),
            F.sum(wa * db * db).alias(f"_yy{i}"),
            F.first(f"_ca{i}").alias(f"_ca{i}"),
            F.first(f"_cb{i}").alias(f"_cb{i}"),
            F.first(f"_w{i}").alias(f"_w{i}"),
        ]
    sums = df.crossJoin(F.broadcast(means)).agg(*second)
    rows = []
    for i, (a, b) in enumerate(pairs):
        r = F.when(
            F.coalesce(~F.col(f"_ca{i}") & ~F.col(f"_cb{i}"), F.lit(False)) & (F.col(f"_w{i}") > 0),
            F.try_divide(F.col(f"_xy{i}"), F.sqrt(F.col(f"_xx{i}") * F.col(f"_yy{i}"))),
        )
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("corr")))
    return sums.select(F.inline(F.array(*rows)))


def standardize_rfm(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary as z-scores with the population deviation.

    A constant column gives 0; a NULL value gives a NULL z-score.
    """
    rfm = rfm_table(lines)
    names = ["recency", "frequency", "monetary"]
    stats = rfm.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in names],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in names],
        *[(F.min(c) == F.max(c)).alias(f"_k_{c}") for c in names],
    )
    j = rfm.crossJoin(F.broadcast(stats))
    zs = [
        F.when(F.col(c).isNull(), F.lit(None).cast("double"))
        .when(F.col(f"_k_{c}"), F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .alias(f"{c}_z")
        for c in names
    ]
    return j.select("user_id", *names, *zs)


def customer_table(lines: DataFrame) -> DataFrame:
    """``rfm_table`` written once to the session's checkpoint directory.

    The scores need three passes over the customers (quantile edges, counts,
    ranks); checkpointing the customer grain cuts the lineage so the order
    lines are scanned and aggregated only once, and a lost executor re-reads
    the checkpoint instead of recomputing the aggregate.
    """
    checkpoint_root(lines.sparkSession)
    return rfm_table(lines).checkpoint(eager=True)


def frequency_scores(rfm: DataFrame, q: int = 5) -> DataFrame:
    """Add ``f_score`` = max(1, ceil(q (r - 1) / (n - 1))) with r the rank of
    frequency ascending, ties to the smaller user id (1 when n = 1).

    The global rank comes from ``global_positions``: buckets are the frequency
    value and a spread of the user id, so a frequency shared by many customers
    is still split over many tasks. The customer count and id range are one
    small aggregate computed first.
    """
    st = rfm.agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("lo"), F.max("user_id").alias("hi")).first()
    n = st["n"]
    ranked = global_positions(
        rfm,
        order=[F.col("frequency"), F.col("user_id")],
        buckets=[F.col("frequency"), id_spread(F.col("user_id"), st["lo"], st["hi"])],
        position="_pos",
    )
    if n <= 1:
        score = F.lit(1)
    else:
        # ceil(q * p / (n - 1)) for p >= 0 in integer arithmetic.
        score = F.greatest(F.lit(1), F.floor((F.col("_pos") * q + (n - 2)) / (n - 1)))
    return ranked.withColumn("f_score", score.cast("int")).drop("_pos")


def _score_code(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rfm_score",
        F.when(
            F.col("r_score").isNotNull() & F.col("f_score").isNotNull() & F.col("m_score").isNotNull(),
            F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
        ),
    )


RFM_SCORE_COLUMNS = ["user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score"]


def rfm_scores(lines: DataFrame, q: int = 5) -> DataFrame:
    """Quintile scores 1..q for recency (reversed, so q is most recent),
    frequency (by unique rank) and monetary, and their three-digit code."""
    rfm = customer_table(lines)
    edges = quantile_edges_by_column(rfm, ["recency", "monetary"], q)
    binned = rfm.withColumn("r_score", (q + 1 - bin_from_edges(F.col("recency"), edges["recency"])).cast("int"))
    binned = binned.withColumn("m_score", bin_from_edges(F.col("monetary"), edges["monetary"]))
    scored = frequency_scores(binned, q)
    return _score_code(scored).select(*RFM_SCORE_COLUMNS)


def approx_rfm_scores(lines: DataFrame, q: int = 5, accuracy: int = 10000) -> DataFrame:
    """RFM scores whose recency and monetary edges come from ``percentile_approx``.

    Each edge is a real value whose rank is within ``1/accuracy`` of the exact
    quantile's rank, for customer counts where even the exact distributed
    quantile would be too costly. Frequency scores stay exact.
    """
    rfm = customer_table(lines)
    probs = [k / q for k in range(1, q)]
    edges = rfm.agg(
        F.percentile_approx("recency", probs, accuracy).alias("_re"),
        F.percentile_approx("monetary", probs, accuracy).alias("_me"),
    )

    def bin_of(value: str, arr: str):
        below = F.size(F.filter(F.col(arr), lambda e: e < F.col(value)))
        return F.when(F.col(value).isNotNull(), (below + 1).cast("int"))

    j = rfm.crossJoin(F.broadcast(edges))
    j = j.withColumn("r_score", (q + 1 - bin_of("recency", "_re")).cast("int")).withColumn(
        "m_score", bin_of("monetary", "_me")
    )
    scored = frequency_scores(j.drop("_re", "_me"), q)
    return _score_code(scored).select(*RFM_SCORE_COLUMNS)


def segment_of(r, f, m, rules: str = "literal"):
    """Named segment from scores; the first rule that holds wins.

    ``rules='literal'`` applies the rules exactly as written, where a
    low R (long ago) reaches 'Champion'; ``'recent_is_high'`` applies them to
    ``6 - R`` instead.
    """
    if rules == "recent_is_high":
        r = 6 - r
    elif rules != "literal":
        raise ValueError(f"unknown rules {rules!r}")
    return (
        F.when((r <= 2) & (f >= 4) & (m >= 4), "Champion")
        .when((f >= 4) & (m >= 4), "Loyal Customer")
        .when((r <= 2) & (f >= 3), "Potential Loyalist")
        .when(r <= 2, "New Customer")
        .when((r >= 3) & (f >= 2), "At Risk")
        .otherwise("Lost")
    )


def rfm_segments(lines: DataFrame, rules: str = "literal") -> DataFrame:
    """RFM scores plus a named ``segment``."""
    s = rfm_scores(lines)
    return s.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules))


def segment_counts(lines: DataFrame, rules: str = "literal") -> DataFrame:
    """Customers per segment (segments without customers are absent).

    ``lines`` may be the table of ``rfm_segments``."""
    segments = lines if "segment" in lines.columns else rfm_segments(lines, rules)
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"))


def retention_rate(lines: DataFrame) -> DataFrame:
    """Percent of customers with at least two distinct order ids."""
    per = (
        _customers(lines)
        .select("user_id", "order_id")
        .groupBy("user_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return per.agg(
        F.try_divide(100.0 * F.count_if(F.col("_orders") >= 2), F.count(F.lit(1)).cast("double")).alias(
            "retention_pct"
        )
    )


def churn_rate(lines: DataFrame, days: int = 90) -> DataFrame:
    """Percent of dated customers whose recency exceeds ``days``, and the rest.

    This is not the complement of the retention rate.
    """
    rfm = rfm_table(lines).where(F.col("recency").isNotNull())
    churn = F.try_divide(100.0 * F.count_if(F.col("recency") > days), F.count(F.lit(1)).cast("double"))
    return rfm.agg(churn.alias("churn_pct")).select("churn_pct", (100.0 - F.col("churn_pct")).alias("active_pct"))


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

_LINES = f"WITH lines AS ({TYPED_LINES_SQL})"

PURCHASE_FREQUENCY_SQL = f"""{_LINES}
SELECT user_id, count(order_id) AS order_count FROM lines WHERE user_id IS NOT NULL GROUP BY user_id"""

CUSTOMER_GMV_SQL = f"""{_LINES}
SELECT user_id, coalesce(sum(placed_gmv), 0) AS gmv FROM lines WHERE user_id IS NOT NULL GROUP BY user_id"""

HEAVY_BUYERS_SQL = f"""{_LINES}
SELECT count(*) AS n_customers FROM (
  SELECT user_id FROM lines WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(order_id) >= 100)"""

TOP_CUSTOMERS_SQL = f"""{_LINES},
per AS (SELECT user_id, CAST(count(*) AS DOUBLE) AS lines, coalesce(sum(placed_gmv), 0) AS gmv
        FROM lines WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (
  SELECT 'lines' AS metric, CAST(row_number() OVER (ORDER BY lines DESC, user_id) AS INTEGER) AS rank, user_id, lines AS value FROM per
  UNION ALL
  SELECT 'gmv', CAST(row_number() OVER (ORDER BY gmv DESC, user_id) AS INTEGER), user_id, gmv FROM per)
SELECT * FROM r WHERE rank <= 10"""

RFM_TABLE_SQL = f"""{_LINES},
ref AS (SELECT max(order_date) AS d FROM lines)
SELECT user_id, CAST(date_diff('day', max(order_date), (SELECT d FROM ref)) AS INTEGER) AS recency,
       count(*) AS frequency, coalesce(sum(placed_gmv), 0) AS monetary
FROM lines WHERE user_id IS NOT NULL GROUP BY user_id"""

RFM_LINES_SQL = f"""WITH r AS ({RFM_TABLE_SQL}), l AS ({TYPED_LINES_SQL})
SELECT l.order_id, l.user_id, l.order_date, l.sku_id, l.quantity, l.placed_gmv, l.warehouse_name,
       r.recency, r.frequency, r.monetary,
       CASE WHEN l.quantity = 0 THEN NULL ELSE l.placed_gmv / l.quantity END AS value_per_item
FROM l JOIN r USING (user_id)"""

RFM_SCORES_SQL = f"""{_LINES},
ref AS (SELECT max(order_date) AS d FROM lines),
rfm AS (SELECT user_id, CAST(date_diff('day', max(order_date), (SELECT d FROM ref)) AS INTEGER) AS recency,
               count(*) AS frequency, coalesce(sum(placed_gmv), 0) AS monetary
        FROM lines WHERE user_id IS NOT NULL GROUP BY user_id),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM rfm),
s AS (
  SELECT rfm.*,
    CASE WHEN recency IS NULL THEN NULL ELSE CAST(5 - len(list_filter(re, lambda x: x < recency)) AS INTEGER) END AS r_score,
    CASE WHEN n <= 1 THEN 1 ELSE CAST(greatest(1, ceil(5.0 * (row_number() OVER (ORDER BY frequency, user_id) - 1) / (n - 1))) AS INTEGER) END AS f_score,
    CAST(1 + len(list_filter(me, lambda x: x < monetary)) AS INTEGER) AS m_score
  FROM rfm, e)
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM s"""

RFM_SEGMENTS_SQL = f"""SELECT *, CASE
  WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Champion'
  WHEN f_score >= 4 AND m_score >= 4 THEN 'Loyal Customer'
  WHEN r_score <= 2 AND f_score >= 3 THEN 'Potential Loyalist'
  WHEN r_score <= 2 THEN 'New Customer'
  WHEN r_score >= 3 AND f_score >= 2 THEN 'At Risk'
  ELSE 'Lost' END AS segment
FROM ({RFM_SCORES_SQL})"""

SEGMENT_COUNTS_SQL = f"""SELECT segment, count(*) AS n_customers FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment"""

RETENTION_RATE_SQL = f"""{_LINES}
SELECT 100.0 * count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0) AS retention_pct FROM (
  SELECT user_id, count(DISTINCT order_id) AS n FROM lines WHERE user_id IS NOT NULL GROUP BY user_id)"""

CHURN_RATE_SQL = f"""SELECT c AS churn_pct, 100 - c AS active_pct FROM (
  SELECT 100.0 * count(*) FILTER (WHERE recency > 90) / nullif(count(*), 0) AS c
  FROM ({RFM_TABLE_SQL}) WHERE recency IS NOT NULL)"""

STANDARDIZE_RFM_SQL = f"""WITH r AS ({RFM_TABLE_SQL}),
s AS (SELECT avg(recency) mr, stddev_pop(recency) sr, min(recency) = max(recency) kr,
             avg(frequency) mf, stddev_pop(frequency) sf, min(frequency) = max(frequency) kf,
             avg(monetary) mm, stddev_pop(monetary) sm, min(monetary) = max(monetary) km FROM r)
SELECT user_id, recency, frequency, monetary,
  CASE WHEN recency IS NULL THEN NULL WHEN kr THEN 0 ELSE (recency - mr) / sr END AS recency_z,
  CASE WHEN kf THEN 0 ELSE (frequency - mf) / sf END AS frequency_z,
  CASE WHEN km THEN 0 ELSE (monetary - mm) / sm END AS monetary_z
FROM r, s"""

RFM_CORRELATION_SQL = f"""{_LINES},
ref AS (SELECT max(order_date) AS d FROM lines),
rfm AS (SELECT user_id, CAST(date_diff('day', max(order_date), (SELECT d FROM ref)) AS INTEGER) AS recency,
               count(*) AS frequency, coalesce(sum(placed_gmv), 0) AS monetary
        FROM lines WHERE user_id IS NOT NULL GROUP BY user_id),
l AS (SELECT r.recency, r.frequency, r.monetary FROM lines JOIN rfm r USING (user_id)),
c AS (SELECT corr(recency, frequency) rf, corr(recency, monetary) rm, corr(frequency, monetary) fm,
             corr(recency, recency) rr, corr(frequency, frequency) ff, corr(monetary, monetary) mmm FROM l)
SELECT * FROM (
  SELECT 'recency' col_a, 'recency' col_b, rr corr FROM c UNION ALL
  SELECT 'frequency', 'frequency', ff FROM c UNION ALL
  SELECT 'monetary', 'monetary', mmm FROM c UNION ALL
  SELECT 'recency', 'frequency', rf FROM c UNION ALL SELECT 'frequency', 'recency', rf FROM c UNION ALL
  SELECT 'recency', 'monetary', rm FROM c UNION ALL SELECT 'monetary', 'recency', rm FROM c UNION ALL
  SELECT 'frequency', 'monetary', fm FROM c UNION ALL SELECT 'monetary', 'frequency', fm FROM c)"""
