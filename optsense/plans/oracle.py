"""Reference SQL (DuckDB dialect) for the catalog queries whose result SQL can state exactly.

Each constant reads views named after the tables (``option_quotes``, ``market_phases``) and
returns what the catalog query of the same name returns. The SQL is written plainly, row by
row, as a check on the distributed implementations; it is not used to compute anything.
"""

from __future__ import annotations

from optsense.schema import QUOTE_COLUMNS


def _size(col: str) -> str:
    parts = f"string_split({col}, 'x')"

    def tok(i: int) -> str:
        t = f"trim({parts}[{i}])"
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"

    prod = f"(CAST({tok(1)} AS HUGEINT) * CAST({tok(2)} AS HUGEINT))"
    safe = (
        f"(CASE WHEN {prod} BETWEEN -9223372036854775808 AND 9223372036854775807 "
        f"THEN CAST({prod} AS BIGINT) END)"
    )
    return f"(CASE WHEN len({parts}) = 2 THEN {safe} ELSE {tok(1)} END)"


_COMPLETE = """QUOTE_DATE IS NOT NULL
    AND C_BID IS NOT NULL AND NOT isnan(C_BID) AND C_ASK IS NOT NULL AND NOT isnan(C_ASK)
    AND P_BID IS NOT NULL AND NOT isnan(P_BID) AND P_ASK IS NOT NULL AND NOT isnan(P_ASK)
    AND C_VOLUME IS NOT NULL AND NOT isnan(C_VOLUME) AND P_VOLUME IS NOT NULL AND NOT isnan(P_VOLUME)"""
_PRICES_OK = "C_BID >= 0 AND C_ASK >= 0 AND P_BID >= 0 AND P_ASK >= 0"

_SPREAD = (
    "(CAST(C_ASK AS DOUBLE) - CAST(C_BID AS DOUBLE)) "
    "/ nullif((CAST(C_ASK AS DOUBLE) + CAST(C_BID AS DOUBLE)) / 2, 0)"
)


def _phase(date: str) -> str:
    return (
        "coalesce((SELECT p.PHASE FROM market_phases p "
        f"WHERE {date} BETWEEN p.START_DATE AND p.END_DATE ORDER BY p.START_DATE, p.PHASE LIMIT 1), 'Other')"
    )


def _threshold_cte(by: str, num: int, den: int) -> str:
    part = f"PARTITION BY {by}" if by else ""
    key = f"{by}, " if by else ""
    group = "GROUP BY ALL" if by else ""
    return f"""cranks AS (
  SELECT {key}C_SIZE_NUM AS v,
    count(*) OVER ({part} ORDER BY C_SIZE_NUM RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    count(*) OVER ({part}) AS tot
  FROM sized WHERE C_SIZE_NUM IS NOT NULL),
thr AS (SELECT {key}min(v) FILTER (WHERE cum * {den} >= tot * {num}) AS threshold FROM cranks {group})"""


_BASE = f"""clean AS (
  SELECT *, CAST(year(QUOTE_DATE) AS INTEGER) AS Year, CAST(month(QUOTE_DATE) AS INTEGER) AS Month
  FROM option_quotes WHERE {_COMPLETE} AND {_PRICES_OK}),
sized AS (SELECT *, {_size('C_SIZE')} AS C_SIZE_NUM, {_size('P_SIZE')} AS P_SIZE_NUM FROM clean)"""

_FLAGGED = f"""{_BASE},
{_threshold_cte('UNDERLYING_SYMBOL', 19, 20)},
flagged AS (
  SELECT s.*, CASE WHEN t.threshold IS NOT NULL
      AND (s.C_SIZE_NUM > t.threshold OR s.P_SIZE_NUM > t.threshold) THEN 1 ELSE 0 END AS IsLargeTrade
  FROM sized s LEFT JOIN thr t USING (UNDERLYING_SYMBOL))"""

_SENTIMENT = f"""{_FLAGGED},
daily AS (
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE,
    sum(CAST(P_VOLUME AS DOUBLE)) / nullif(sum(CAST(C_VOLUME AS DOUBLE)), 0) AS Put_Call_Ratio,
    avg({_SPREAD}) AS IV_Proxy,
    CAST(sum(IsLargeTrade) AS DOUBLE) / count(*) AS LTF_Ratio,
    count(*) AS n_quotes
  FROM flagged GROUP BY UNDERLYING_SYMBOL, QUOTE_DATE),
sentiment AS (SELECT d.*, {_phase('d.QUOTE_DATE')} AS Market_Phase FROM daily d)"""

_SENTIMENT_COLS = "UNDERLYING_SYMBOL, QUOTE_DATE, Put_Call_Ratio, IV_Proxy, LTF_Ratio, Market_Phase"

_ENRICHED = f"""{_SENTIMENT},
enriched AS (
  SELECT f.UNDERLYING_SYMBOL, f.QUOTE_DATE, f.EXPIRE_DATE, f.STRIKE, f.C_SIZE_NUM, f.P_SIZE_NUM,
    f.IsLargeTrade, s.Put_Call_Ratio, s.IV_Proxy, s.LTF_Ratio, s.Market_Phase
  FROM flagged f LEFT JOIN sentiment s USING (UNDERLYING_SYMBOL, QUOTE_DATE)),
model_rows AS (
  SELECT * FROM enriched
  WHERE Put_Call_Ratio IS NOT NULL AND IV_Proxy IS NOT NULL AND LTF_Ratio IS NOT NULL)"""

_GREEKS = """avg(CAST(C_DELTA AS DOUBLE)) AS avg_delta, avg(CAST(C_GAMMA AS DOUBLE)) AS avg_gamma,
    avg(CAST(C_VEGA AS DOUBLE)) AS avg_vega, avg(CAST(C_THETA AS DOUBLE)) AS avg_theta,
    avg(CAST(STRIKE_DISTANCE_PCT AS DOUBLE)) AS avg_strike_pct, avg(CAST(DTE AS DOUBLE)) AS avg_DTE,
    avg(CAST(C_ASK AS DOUBLE) - CAST(C_BID AS DOUBLE)) AS avg_C_bidask,
    avg(CAST(P_ASK AS DOUBLE) - CAST(P_BID AS DOUBLE)) AS avg_P_bidask,
    avg(CAST(C_VOLUME AS DOUBLE)) AS avg_volume"""

_RETURNS = """prices AS (
  SELECT DISTINCT UNDERLYING_SYMBOL, QUOTE_DATE, CAST(UNDERLYING_LAST AS DOUBLE) AS UNDERLYING_LAST FROM clean),
returns AS (
  SELECT *, (UNDERLYING_LAST - prev_price) / nullif(prev_price, 0) AS daily_return,
    abs((UNDERLYING_LAST - prev_price) / nullif(prev_price, 0)) AS abs_return
  FROM (SELECT *, lag(UNDERLYING_LAST) OVER (
      PARTITION BY UNDERLYING_SYMBOL ORDER BY QUOTE_DATE, UNDERLYING_LAST NULLS FIRST) AS prev_price
    FROM prices))"""

_FEATURE_COLS = [
    "Put_Call_Ratio", "IV_Proxy", "LTF_Ratio", "UNDERLYING_LAST", "prev_price", "daily_return",
    "abs_return", "avg_delta", "avg_gamma", "avg_vega", "avg_theta", "avg_strike_pct", "avg_DTE",
    "avg_C_bidask", "avg_P_bidask", "avg_volume",
]
_COMPLETE_FEATURES = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _FEATURE_COLS)

_FEATURES = f"""{_SENTIMENT},
{_RETURNS},
greeks AS (SELECT UNDERLYING_SYMBOL, QUOTE_DATE, {_GREEKS} FROM clean GROUP BY UNDERLYING_SYMBOL, QUOTE_DATE),
features AS (
  SELECT s.UNDERLYING_SYMBOL, s.QUOTE_DATE, s.Put_Call_Ratio, s.IV_Proxy, s.LTF_Ratio, s.Market_Phase,
    r.UNDERLYING_LAST, r.prev_price, r.daily_return, r.abs_return, g.avg_delta, g.avg_gamma, g.avg_vega,
    g.avg_theta, g.avg_strike_pct, g.avg_DTE, g.avg_C_bidask, g.avg_P_bidask, g.avg_volume
  FROM sentiment s JOIN returns r USING (UNDERLYING_SYMBOL, QUOTE_DATE)
  JOIN greeks g USING (UNDERLYING_SYMBOL, QUOTE_DATE)
  WHERE {_COMPLETE_FEATURES}),
vranks AS (
  SELECT UNDERLYING_SYMBOL, IV_Proxy AS v,
    count(*) OVER (PARTITION BY UNDERLYING_SYMBOL ORDER BY IV_Proxy RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    count(*) OVER (PARTITION BY UNDERLYING_SYMBOL) AS tot
  FROM features),
vthr AS (SELECT UNDERLYING_SYMBOL, min(v) FILTER (WHERE cum * 4 >= tot * 3) AS t FROM vranks GROUP BY ALL),
high_vol AS (
  SELECT f.*, CASE WHEN f.IV_Proxy >= t.t THEN 1 ELSE 0 END AS HighVol
  FROM features f LEFT JOIN vthr t USING (UNDERLYING_SYMBOL))"""

_QUOTE_COLS = (
    "QUOTE_UNIXTIME, QUOTE_READTIME, QUOTE_DATE, QUOTE_TIME_HOURS, UNDERLYING_LAST, EXPIRE_DATE, "
    "EXPIRE_UNIX, DTE, C_DELTA, C_GAMMA, C_VEGA, C_THETA, C_RHO, C_IV, C_VOLUME, C_LAST, C_SIZE, C_BID, "
    "C_ASK, STRIKE, P_BID, P_ASK, P_SIZE, P_LAST, P_DELTA, P_GAMMA, P_VEGA, P_THETA, P_RHO, P_IV, "
    "P_VOLUME, STRIKE_DISTANCE, STRIKE_DISTANCE_PCT, UNDERLYING_SYMBOL"
)

_METRIC_LONG = """SELECT UNDERLYING_SYMBOL, {extra}'Put_Call_Ratio' AS metric, Put_Call_Ratio AS value FROM {src}
  UNION ALL SELECT UNDERLYING_SYMBOL, {extra}'IV_Proxy', IV_Proxy FROM {src}
  UNION ALL SELECT UNDERLYING_SYMBOL, {extra}'LTF_Ratio', LTF_Ratio FROM {src}"""

SCAN_QUOTES = f"SELECT {_QUOTE_COLS} FROM option_quotes"
NORMALIZE_QUOTE_DATE = SCAN_QUOTES
DROP_INCOMPLETE = f"SELECT {_QUOTE_COLS} FROM option_quotes WHERE {_COMPLETE}"
FILTER_VALID_PRICES = f"SELECT {_QUOTE_COLS} FROM option_quotes WHERE {_PRICES_OK}"
CALENDAR_PARTS = (
    f"SELECT {_QUOTE_COLS}, CAST(year(QUOTE_DATE) AS INTEGER) AS Year, "
    "CAST(month(QUOTE_DATE) AS INTEGER) AS Month FROM option_quotes"
)
CLEAN_QUOTES = f"WITH {_BASE} SELECT {_QUOTE_COLS}, Year, Month FROM clean"
CLEAN_QUOTE_COUNT = (
    f"WITH {_BASE} SELECT (SELECT count(*) FROM option_quotes) AS raw_rows, "
    "(SELECT count(*) FROM clean) AS clean_rows"
)
RELATIVE_SPREAD = f"""WITH {_BASE}
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE, C_BID, C_ASK,
  (CAST(C_ASK AS DOUBLE) + CAST(C_BID AS DOUBLE)) / 2 AS MidPrice, {_SPREAD} AS Rel_Spread
FROM clean"""
PARSE_SIZES = f"""WITH {_BASE}
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE, C_SIZE, P_SIZE, C_SIZE_NUM, P_SIZE_NUM FROM sized"""
CALL_SIZE_THRESHOLD = f"""WITH {_BASE},
{_threshold_cte('UNDERLYING_SYMBOL', 19, 20)}
SELECT c.UNDERLYING_SYMBOL, t.threshold, count(c.C_SIZE_NUM) AS n_sizes
FROM sized c LEFT JOIN thr t USING (UNDERLYING_SYMBOL) GROUP BY c.UNDERLYING_SYMBOL, t.threshold"""
FLAG_LARGE_TRADES = f"""WITH {_FLAGGED}
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE, C_SIZE_NUM, P_SIZE_NUM, IsLargeTrade FROM flagged"""
PUT_CALL_RATIO = f"""WITH {_SENTIMENT} SELECT UNDERLYING_SYMBOL, QUOTE_DATE, Put_Call_Ratio FROM daily"""
IV_PROXY = f"""WITH {_SENTIMENT} SELECT UNDERLYING_SYMBOL, QUOTE_DATE, IV_Proxy FROM daily"""
LARGE_TRADE_RATIO = f"""WITH {_SENTIMENT} SELECT UNDERLYING_SYMBOL, QUOTE_DATE, LTF_Ratio FROM daily"""
LABEL_MARKET_PHASE = f"""SELECT d.QUOTE_DATE, {_phase('d.QUOTE_DATE')} AS Market_Phase
FROM (SELECT DISTINCT QUOTE_DATE FROM option_quotes WHERE QUOTE_DATE IS NOT NULL) d"""
DAILY_SENTIMENT = f"WITH {_SENTIMENT} SELECT {_SENTIMENT_COLS} FROM sentiment"
ORDER_BY_DATE = f"{DAILY_SENTIMENT} ORDER BY QUOTE_DATE, UNDERLYING_SYMBOL"
MARKET_DAILY_SENTIMENT = f"""WITH {_BASE},
{_threshold_cte('', 19, 20)},
flagged AS (
  SELECT s.*, CASE WHEN t.threshold IS NOT NULL
      AND (s.C_SIZE_NUM > t.threshold OR s.P_SIZE_NUM > t.threshold) THEN 1 ELSE 0 END AS IsLargeTrade
  FROM sized s, thr t),
daily AS (
  SELECT QUOTE_DATE,
    sum(CAST(P_VOLUME AS DOUBLE)) / nullif(sum(CAST(C_VOLUME AS DOUBLE)), 0) AS Put_Call_Ratio,
    avg({_SPREAD}) AS IV_Proxy,
    CAST(sum(IsLargeTrade) AS DOUBLE) / count(*) AS LTF_Ratio
  FROM flagged GROUP BY QUOTE_DATE)
SELECT d.*, {_phase('d.QUOTE_DATE')} AS Market_Phase FROM daily d"""
ENRICH_QUOTES = f"WITH {_ENRICHED} SELECT * FROM enriched"
DAILY_GREEKS = f"""WITH {_BASE}
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, {_GREEKS} FROM clean GROUP BY UNDERLYING_SYMBOL, QUOTE_DATE"""
DAILY_PRICES = f"WITH {_BASE}, {_RETURNS} SELECT * FROM prices"
DAILY_RETURNS = f"WITH {_BASE}, {_RETURNS} SELECT * FROM returns"
DAILY_FEATURES = f"WITH {_FEATURES} SELECT * FROM features"
LABEL_HIGH_VOL = f"WITH {_FEATURES} SELECT * FROM high_vol"
SPLIT_BY_YEAR = f"""WITH {_FEATURES}
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, UNDERLYING_LAST, HighVol,
  CASE WHEN year(QUOTE_DATE) IN (2020, 2021) THEN 'train' ELSE 'test' END AS split
FROM high_vol WHERE year(QUOTE_DATE) IN (2020, 2021, 2022)"""
LABEL_HIGH_STRESS = f"""WITH {_ENRICHED},
sranks AS (
  SELECT UNDERLYING_SYMBOL, IV_Proxy AS v,
    count(*) OVER (PARTITION BY UNDERLYING_SYMBOL ORDER BY IV_Proxy RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    count(*) OVER (PARTITION BY UNDERLYING_SYMBOL) AS tot
  FROM model_rows),
sthr AS (SELECT UNDERLYING_SYMBOL, min(v) FILTER (WHERE cum * 4 >= tot * 3) AS t FROM sranks GROUP BY ALL)
SELECT m.UNDERLYING_SYMBOL, m.QUOTE_DATE, m.EXPIRE_DATE, m.STRIKE, m.Put_Call_Ratio, m.IV_Proxy, m.LTF_Ratio,
  CASE WHEN m.IV_Proxy >= s.t THEN 1 ELSE 0 END AS HighStress
FROM model_rows m LEFT JOIN sthr s USING (UNDERLYING_SYMBOL)"""
ASSEMBLE_FEATURES = f"""WITH {_ENRICHED}
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE,
  [Put_Call_Ratio, IV_Proxy, LTF_Ratio]::DOUBLE[] AS features FROM model_rows"""
STANDARDIZE = f"""WITH {_ENRICHED},
st AS (SELECT avg(Put_Call_Ratio) AS m1, stddev_samp(Put_Call_Ratio) AS s1, avg(IV_Proxy) AS m2,
  stddev_samp(IV_Proxy) AS s2, avg(LTF_Ratio) AS m3, stddev_samp(LTF_Ratio) AS s3 FROM model_rows)
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE, [
  CASE WHEN s1 > 0 THEN (Put_Call_Ratio - m1) / s1 ELSE 0 END,
  CASE WHEN s2 > 0 THEN (IV_Proxy - m2) / s2 ELSE 0 END,
  CASE WHEN s3 > 0 THEN (LTF_Ratio - m3) / s3 ELSE 0 END]::DOUBLE[] AS scaled
FROM model_rows, st"""
WCSS = f"""WITH {_ENRICHED},
st AS (SELECT avg(Put_Call_Ratio) AS m1, stddev_samp(Put_Call_Ratio) AS s1, avg(IV_Proxy) AS m2,
  stddev_samp(IV_Proxy) AS s2, avg(LTF_Ratio) AS m3, stddev_samp(LTF_Ratio) AS s3 FROM model_rows),
z AS (SELECT Market_Phase,
  CASE WHEN s1 > 0 THEN (Put_Call_Ratio - m1) / s1 ELSE 0 END AS z1,
  CASE WHEN s2 > 0 THEN (IV_Proxy - m2) / s2 ELSE 0 END AS z2,
  CASE WHEN s3 > 0 THEN (LTF_Ratio - m3) / s3 ELSE 0 END AS z3 FROM model_rows, st),
c AS (SELECT *, avg(z1) OVER (PARTITION BY Market_Phase) AS c1, avg(z2) OVER (PARTITION BY Market_Phase) AS c2,
  avg(z3) OVER (PARTITION BY Market_Phase) AS c3 FROM z)
SELECT sum((z1 - c1) ^ 2 + (z2 - c2) ^ 2 + (z3 - c3) ^ 2) AS wcss FROM c"""

_DESCRIBE_BODY = """SELECT UNDERLYING_SYMBOL, metric, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY UNDERLYING_SYMBOL, metric"""
DESCRIBE_METRICS = f"""WITH {_ENRICHED},
long AS ({_METRIC_LONG.format(extra='', src='enriched')})
{_DESCRIBE_BODY}"""
PHASE_SUMMARY = f"""WITH {_ENRICHED},
long AS ({_METRIC_LONG.format(extra='Market_Phase, ', src='enriched')})
SELECT UNDERLYING_SYMBOL, Market_Phase, metric, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min, max(value) AS max
FROM long GROUP BY UNDERLYING_SYMBOL, Market_Phase, metric"""
METRIC_CORRELATIONS = f"""WITH {_ENRICHED},
pairs AS (
  SELECT UNDERLYING_SYMBOL, 'Put_Call_Ratio' AS metric_a, 'IV_Proxy' AS metric_b, Put_Call_Ratio AS x, IV_Proxy AS y FROM enriched
  UNION ALL SELECT UNDERLYING_SYMBOL, 'Put_Call_Ratio', 'LTF_Ratio', Put_Call_Ratio, LTF_Ratio FROM enriched
  UNION ALL SELECT UNDERLYING_SYMBOL, 'IV_Proxy', 'LTF_Ratio', IV_Proxy, LTF_Ratio FROM enriched)
SELECT UNDERLYING_SYMBOL, metric_a, metric_b,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
    AND min(x) FILTER (WHERE y IS NOT NULL) <> max(x) FILTER (WHERE y IS NOT NULL)
    AND min(y) FILTER (WHERE x IS NOT NULL) <> max(y) FILTER (WHERE x IS NOT NULL)
  THEN corr(y, x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS corr
FROM pairs GROUP BY UNDERLYING_SYMBOL, metric_a, metric_b"""
PHASE_SERIES = f"""WITH {_SENTIMENT},
long AS ({_METRIC_LONG.format(extra='QUOTE_DATE, Market_Phase, ', src='sentiment')})
SELECT UNDERLYING_SYMBOL, metric, QUOTE_DATE, Market_Phase, value FROM long
ORDER BY UNDERLYING_SYMBOL, metric, QUOTE_DATE"""
PHASE_BOX_STATS = f"""WITH {_ENRICHED},
long AS (SELECT * FROM ({_METRIC_LONG.format(extra='Market_Phase, ', src='enriched')}) WHERE value IS NOT NULL),
q AS (SELECT UNDERLYING_SYMBOL, Market_Phase, metric, count(*) AS n, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY UNDERLYING_SYMBOL, Market_Phase, metric)
SELECT q.UNDERLYING_SYMBOL, q.Market_Phase, q.metric, q.n, q.q1, q.median, q.q3,
  min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l USING (UNDERLYING_SYMBOL, Market_Phase, metric)
GROUP BY q.UNDERLYING_SYMBOL, q.Market_Phase, q.metric, q.n, q.q1, q.median, q.q3"""

_OLS = """fit AS (
  SELECT avg(IV_Proxy) AS my, avg(Put_Call_Ratio) AS m1, avg(LTF_Ratio) AS m2, count(*) AS n FROM train),
sums AS (
  SELECT sum((Put_Call_Ratio - m1) ^ 2) AS s11, sum((Put_Call_Ratio - m1) * (LTF_Ratio - m2)) AS s12,
    sum((LTF_Ratio - m2) ^ 2) AS s22, sum((Put_Call_Ratio - m1) * (IV_Proxy - my)) AS s1y,
    sum((LTF_Ratio - m2) * (IV_Proxy - my)) AS s2y
  FROM train, fit),
coef AS (
  SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
    (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, fit.*
  FROM sums, fit),
model AS (SELECT my - b1 * m1 - b2 * m2 AS b0, b1, b2, n FROM coef)"""
REGRESS_IV_PROXY = f"""WITH {_ENRICHED},
train AS (SELECT * FROM model_rows WHERE year(QUOTE_DATE) IN (2020, 2021)),
{_OLS}
SELECT b0 AS intercept, b1 AS coef_put_call, b2 AS coef_ltf, n AS n_train FROM model"""
REGRESSION_METRICS = f"""WITH {_ENRICHED},
train AS (SELECT * FROM model_rows WHERE year(QUOTE_DATE) IN (2020, 2021)),
test AS (SELECT * FROM model_rows WHERE year(QUOTE_DATE) = 2022),
{_OLS},
scored AS (SELECT t.IV_Proxy AS y, b0 + b1 * t.Put_Call_Ratio + b2 * t.LTF_Ratio AS yhat FROM test t, model),
agg AS (SELECT count(*) AS n, sum((y - yhat) ^ 2) AS sse, avg(y) AS ybar FROM scored),
sst AS (SELECT sum((y - ybar) ^ 2) AS sst FROM scored, agg)
SELECT n AS n_test, CASE WHEN n > 0 AND sst > 0 THEN 1 - sse / sst END AS r2,
  CASE WHEN n > 0 THEN sqrt(sse / n) END AS rmse FROM agg, sst"""

_STAND_IN = f"""{_FEATURES},
scores AS (SELECT HighVol AS label, Put_Call_Ratio AS score FROM high_vol WHERE year(QUOTE_DATE) = 2022)"""
ROC_AUC = f"""WITH {_STAND_IN},
by_score AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scores GROUP BY score),
ranked AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
  FROM by_score),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n,
  sum(pos * (coalesce(neg_below, 0) + 0.5 * neg)) AS wins FROM ranked)
SELECT CAST(coalesce(p, 0) AS BIGINT) AS n_pos, CAST(coalesce(n, 0) AS BIGINT) AS n_neg,
  CASE WHEN p > 0 AND n > 0 THEN wins / (p * n) END AS auc FROM tot"""
ROC_CURVE = f"""WITH {_STAND_IN},
by_score AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scores WHERE score IS NOT NULL GROUP BY score),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
  sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM by_score)
SELECT score AS threshold, CAST(cn AS DOUBLE) / nullif(n, 0) AS fpr, CAST(cp AS DOUBLE) / nullif(p, 0) AS tpr
FROM cum ORDER BY threshold DESC"""

QUARANTINE_INVALID_QUOTES = f"""SELECT {_QUOTE_COLS},
  CASE WHEN NOT coalesce({_COMPLETE.replace(chr(10), ' ')}, false) THEN 'incomplete' ELSE 'negative_price' END AS reason
FROM option_quotes
WHERE NOT coalesce({_COMPLETE.replace(chr(10), ' ')} AND {_PRICES_OK}, false)"""
QUOTE_VALIDATION_REPORT = f"""WITH tagged AS (
  SELECT *, CASE WHEN NOT coalesce({_COMPLETE.replace(chr(10), ' ')}, false) THEN 'incomplete'
    WHEN NOT coalesce({_PRICES_OK}, false) THEN 'negative_price' END AS reason,
    {_size('C_SIZE')} AS C_SIZE_NUM, {_size('P_SIZE')} AS P_SIZE_NUM
  FROM option_quotes),
days AS (
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE,
    count(DISTINCT UNDERLYING_LAST) FILTER (WHERE reason IS NULL) AS n_prices FROM tagged GROUP BY ALL)
SELECT t.UNDERLYING_SYMBOL, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
  count(*) FILTER (WHERE reason = 'incomplete') AS incomplete_rows,
  count(*) FILTER (WHERE reason = 'negative_price') AS negative_price_rows,
  count(*) FILTER (WHERE reason IS NULL AND C_SIZE_NUM IS NULL) AS bad_call_size,
  count(*) FILTER (WHERE reason IS NULL AND P_SIZE_NUM IS NULL) AS bad_put_size,
  (SELECT count(*) FROM days d WHERE d.UNDERLYING_SYMBOL = t.UNDERLYING_SYMBOL AND d.n_prices > 1) AS multi_price_days
FROM tagged t GROUP BY t.UNDERLYING_SYMBOL"""
STREAM_DAILY_VOLUMES = f"""WITH {_BASE}
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, count(*) AS n_quotes, sum(CAST(C_VOLUME AS DOUBLE)) AS call_volume,
  sum(CAST(P_VOLUME AS DOUBLE)) AS put_volume,
  sum(CAST(P_VOLUME AS DOUBLE)) / nullif(sum(CAST(C_VOLUME AS DOUBLE)), 0) AS Put_Call_Ratio
FROM clean GROUP BY UNDERLYING_SYMBOL, QUOTE_DATE"""

SECTOR_DAILY_SENTIMENT = f"""WITH {_FLAGGED},
tagged AS (SELECT f.*, u.ASSET_CLASS, u.SECTOR FROM flagged f
  LEFT JOIN underlyings u ON u.SYMBOL = f.UNDERLYING_SYMBOL),
daily AS (
  SELECT ASSET_CLASS, SECTOR, QUOTE_DATE, count(DISTINCT UNDERLYING_SYMBOL) AS n_underlyings,
    count(*) AS n_quotes,
    sum(CAST(P_VOLUME AS DOUBLE)) / nullif(sum(CAST(C_VOLUME AS DOUBLE)), 0) AS Put_Call_Ratio,
    avg({_SPREAD}) AS IV_Proxy,
    CAST(sum(IsLargeTrade) AS DOUBLE) / count(*) AS LTF_Ratio
  FROM tagged GROUP BY ASSET_CLASS, SECTOR, QUOTE_DATE)
SELECT d.*, {_phase('d.QUOTE_DATE')} AS Market_Phase FROM daily d"""

_LARGEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in QUOTE_COLUMNS)
CURRENT_QUOTES = f"""WITH {_BASE}, ranked AS (
  SELECT *, count(*) OVER contract AS n_rows,
    row_number() OVER (PARTITION BY UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE ORDER BY {_LARGEST_FIRST}) AS place
  FROM clean WINDOW contract AS (PARTITION BY UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE))
SELECT {", ".join(QUOTE_COLUMNS)}, n_rows FROM ranked WHERE place = 1"""

ATM_TERM_STRUCTURE = f"""WITH {_BASE}, ranked AS (
  SELECT *, rank() OVER (PARTITION BY UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE
    ORDER BY abs(CAST(STRIKE AS DOUBLE) - CAST(UNDERLYING_LAST AS DOUBLE)) NULLS LAST) AS place
  FROM clean WHERE NOT isnan(UNDERLYING_LAST) AND NOT isnan(C_IV) AND NOT isnan(P_IV))
SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, date_diff('day', QUOTE_DATE, EXPIRE_DATE) AS days_to_expiry,
  count(*) AS n_quotes, avg(CAST(C_IV AS DOUBLE)) AS call_iv, avg(CAST(P_IV AS DOUBLE)) AS put_iv
FROM ranked WHERE place = 1 GROUP BY UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE"""

IV_PROXY_CHECK = f"""WITH {_BASE}, days AS (
  SELECT UNDERLYING_SYMBOL, avg({_SPREAD}) AS a, avg(CAST(C_IV AS DOUBLE)) FILTER (WHERE NOT isnan(C_IV)) AS b
  FROM clean GROUP BY UNDERLYING_SYMBOL, QUOTE_DATE),
both_known AS (SELECT * FROM days WHERE a IS NOT NULL AND b IS NOT NULL),
limits AS (SELECT UNDERLYING_SYMBOL, quantile_disc(a, 0.75) AS a_limit, quantile_disc(b, 0.75) AS b_limit
  FROM both_known GROUP BY UNDERLYING_SYMBOL)
SELECT s.UNDERLYING_SYMBOL, count(d.a) AS n_days,
  CASE WHEN min(d.a) < max(d.a) AND min(d.b) < max(d.b) THEN corr(d.a, d.b) END AS corr,
  avg(CAST((d.a >= l.a_limit) = (d.b >= l.b_limit) AS DOUBLE)) AS label_agreement
FROM (SELECT DISTINCT UNDERLYING_SYMBOL FROM clean) s
LEFT JOIN both_known d ON d.UNDERLYING_SYMBOL IS NOT DISTINCT FROM s.UNDERLYING_SYMBOL
LEFT JOIN limits l ON l.UNDERLYING_SYMBOL IS NOT DISTINCT FROM s.UNDERLYING_SYMBOL
GROUP BY s.UNDERLYING_SYMBOL"""

VOLATILITY_SKEW = f"""WITH {_BASE}, known AS (
  SELECT * FROM clean WHERE NOT isnan(C_DELTA) AND NOT isnan(P_DELTA) AND NOT isnan(C_IV) AND NOT isnan(P_IV)),
sides AS (
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, 'P' AS side, -0.25 AS target, CAST(P_DELTA AS DOUBLE) AS delta, CAST(P_IV AS DOUBLE) AS iv FROM known
  UNION ALL
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, 'C', 0.25, CAST(C_DELTA AS DOUBLE), CAST(C_IV AS DOUBLE) FROM known),
points AS (SELECT * EXCLUDE (iv), avg(iv) AS iv FROM sides GROUP BY ALL),
lines AS (
  SELECT a.UNDERLYING_SYMBOL, a.QUOTE_DATE, a.EXPIRE_DATE, a.side,
    CASE WHEN a.delta = b.delta THEN a.iv ELSE a.iv + (a.target - a.delta) / (b.delta - a.delta) * (b.iv - a.iv) END AS iv
  FROM points a JOIN points b USING (UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, side)
  WHERE a.delta <= a.target AND b.delta >= a.target
  QUALIFY row_number() OVER (PARTITION BY a.UNDERLYING_SYMBOL, a.QUOTE_DATE, a.EXPIRE_DATE, a.side ORDER BY b.delta - a.delta) = 1)
SELECT p.UNDERLYING_SYMBOL, p.QUOTE_DATE, p.EXPIRE_DATE, p.iv AS put_iv, c.iv AS call_iv, p.iv - c.iv AS skew
FROM lines p JOIN lines c USING (UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE) WHERE p.side = 'P' AND c.side = 'C'"""

_CLOSES = """closes AS (
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE, CAST(UNDERLYING_LAST AS DOUBLE) AS close
  FROM clean WHERE UNDERLYING_LAST > 0 AND NOT isnan(UNDERLYING_LAST)
  QUALIFY row_number() OVER (PARTITION BY UNDERLYING_SYMBOL, QUOTE_DATE ORDER BY QUOTE_UNIXTIME NULLS LAST, UNDERLYING_LAST) = 1)"""

IMPLIED_VS_REALIZED = f"""WITH term AS ({ATM_TERM_STRUCTURE}), {_BASE}, {_CLOSES}, moves AS (
  SELECT *, ln(close / lag(close) OVER (PARTITION BY UNDERLYING_SYMBOL ORDER BY QUOTE_DATE)) ** 2 AS square,
    max(QUOTE_DATE) OVER (PARTITION BY UNDERLYING_SYMBOL) AS last_close FROM closes)
SELECT t.UNDERLYING_SYMBOL, t.QUOTE_DATE, t.EXPIRE_DATE, (t.call_iv + t.put_iv) / 2 AS implied_vol, count(m.close) AS n_closes,
  CASE WHEN count(m.close) > 0 THEN sqrt(365 * sum(m.square) / date_diff('day', t.QUOTE_DATE, max(m.QUOTE_DATE))) END AS realized_vol
FROM term t JOIN moves d ON d.UNDERLYING_SYMBOL = t.UNDERLYING_SYMBOL AND d.QUOTE_DATE = t.QUOTE_DATE
LEFT JOIN moves m ON m.UNDERLYING_SYMBOL = t.UNDERLYING_SYMBOL AND m.QUOTE_DATE > t.QUOTE_DATE AND m.QUOTE_DATE <= t.EXPIRE_DATE
WHERE t.EXPIRE_DATE > t.QUOTE_DATE AND t.EXPIRE_DATE <= d.last_close
GROUP BY t.UNDERLYING_SYMBOL, t.QUOTE_DATE, t.EXPIRE_DATE, t.call_iv, t.put_iv"""

SENTIMENT_FORWARD_RETURNS = f"""WITH {_SENTIMENT}, {_CLOSES}, metrics AS (
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE, Market_Phase, 'Put_Call_Ratio' AS metric, Put_Call_Ratio AS v FROM sentiment
  UNION ALL SELECT UNDERLYING_SYMBOL, QUOTE_DATE, Market_Phase, 'IV_Proxy', IV_Proxy FROM sentiment
  UNION ALL SELECT UNDERLYING_SYMBOL, QUOTE_DATE, Market_Phase, 'LTF_Ratio', LTF_Ratio FROM sentiment),
placed AS (
  SELECT *, CAST(ceil(5 * count(*) OVER (PARTITION BY UNDERLYING_SYMBOL, metric ORDER BY v)
    / count(*) OVER (PARTITION BY UNDERLYING_SYMBOL, metric)) AS INTEGER) AS quintile FROM metrics WHERE v IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY UNDERLYING_SYMBOL ORDER BY QUOTE_DATE) AS i FROM closes)
SELECT p.metric, p.Market_Phase, p.quintile, h.horizon, count(*) AS n_days, avg(b.close / a.close - 1) AS mean_return,
  avg(abs(b.close / a.close - 1)) AS mean_abs_return, avg(CAST(b.close / a.close - 1 > 0 AS DOUBLE)) AS share_up
FROM placed p JOIN numbered a ON a.UNDERLYING_SYMBOL = p.UNDERLYING_SYMBOL AND a.QUOTE_DATE = p.QUOTE_DATE
CROSS JOIN (VALUES (1), (5), (21)) h(horizon)
JOIN numbered b ON b.UNDERLYING_SYMBOL = a.UNDERLYING_SYMBOL AND b.i = a.i + h.horizon
GROUP BY p.metric, p.Market_Phase, p.quintile, h.horizon"""

UNUSUAL_ACTIVITY = f"""WITH latest AS ({CURRENT_QUOTES}), entries AS (
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE, 'call' AS side, CAST(C_VOLUME AS DOUBLE) AS volume FROM latest
  UNION ALL SELECT UNDERLYING_SYMBOL, QUOTE_DATE, EXPIRE_DATE, STRIKE, 'put', CAST(P_VOLUME AS DOUBLE) FROM latest),
days AS (
  SELECT UNDERLYING_SYMBOL, QUOTE_DATE, row_number() OVER (PARTITION BY UNDERLYING_SYMBOL ORDER BY QUOTE_DATE) AS i,
    sum(volume) AS total, count(*) AS n FROM entries GROUP BY UNDERLYING_SYMBOL, QUOTE_DATE),
usual AS (
  SELECT d.UNDERLYING_SYMBOL, d.QUOTE_DATE, sum(e.total) / sum(e.n) AS usual_volume
  FROM days d JOIN days e ON e.UNDERLYING_SYMBOL = d.UNDERLYING_SYMBOL AND e.i BETWEEN d.i - 20 AND d.i - 1
  GROUP BY d.UNDERLYING_SYMBOL, d.QUOTE_DATE HAVING count(*) = 20 AND sum(e.total) > 0),
ranked AS (
  SELECT e.*, u.usual_volume, e.volume / u.usual_volume AS ratio FROM entries e JOIN usual u USING (UNDERLYING_SYMBOL, QUOTE_DATE))
SELECT QUOTE_DATE, CAST(row_number() OVER day AS INTEGER) AS activity_rank, UNDERLYING_SYMBOL, EXPIRE_DATE, STRIKE, side, volume, usual_volume, ratio
FROM ranked WINDOW day AS (PARTITION BY QUOTE_DATE ORDER BY ratio DESC, UNDERLYING_SYMBOL, EXPIRE_DATE, STRIKE, side)
QUALIFY activity_rank <= 10"""

_SAME_CHAIN = """o.UNDERLYING_SYMBOL = q.UNDERLYING_SYMBOL AND o.QUOTE_DATE = q.QUOTE_DATE AND o.EXPIRE_DATE = q.EXPIRE_DATE
      AND o.QUOTE_UNIXTIME IS NOT DISTINCT FROM q.QUOTE_UNIXTIME"""
CONTRADICTORY_QUOTES = f"""WITH {_BASE}, judged AS (
  SELECT {", ".join(f"q.{c}" for c in QUOTE_COLUMNS)},
    EXISTS (SELECT 1 FROM clean o WHERE {_SAME_CHAIN}
      AND ((o.C_ASK > 0 AND q.C_BID > o.C_ASK AND q.STRIKE >= o.STRIKE) OR (q.C_ASK > 0 AND o.C_BID > q.C_ASK AND o.STRIKE >= q.STRIKE))) AS call_conflict,
    EXISTS (SELECT 1 FROM clean o WHERE {_SAME_CHAIN}
      AND ((o.P_ASK > 0 AND q.P_BID > o.P_ASK AND q.STRIKE <= o.STRIKE) OR (q.P_ASK > 0 AND o.P_BID > q.P_ASK AND o.STRIKE <= q.STRIKE))) AS put_conflict
  FROM clean q)
SELECT * FROM judged WHERE call_conflict OR put_conflict"""

# Query name -> reference SQL. Several queries return the same table as another one.
ORACLE_SQL: dict[str, str] = {
    "scan_quotes": SCAN_QUOTES,
    "normalize_quote_date": NORMALIZE_QUOTE_DATE,
    "drop_incomplete": DROP_INCOMPLETE,
    "filter_valid_prices": FILTER_VALID_PRICES,
    "calendar_parts": CALENDAR_PARTS,
    "clean_quotes": CLEAN_QUOTES,
    "clean_quote_count": CLEAN_QUOTE_COUNT,
    "relative_spread": RELATIVE_SPREAD,
    "parse_sizes": PARSE_SIZES,
    "call_size_threshold": CALL_SIZE_THRESHOLD,
    "flag_large_trades": FLAG_LARGE_TRADES,
    "put_call_ratio": PUT_CALL_RATIO,
    "iv_proxy": IV_PROXY,
    "large_trade_ratio": LARGE_TRADE_RATIO,
    "label_market_phase": LABEL_MARKET_PHASE,
    "daily_sentiment": DAILY_SENTIMENT,
    "daily_sentiment_job": DAILY_SENTIMENT,
    "reload_exported_sentiment": DAILY_SENTIMENT,
    "stream_daily_sentiment": DAILY_SENTIMENT,
    "order_by_date": ORDER_BY_DATE,
    "market_daily_sentiment": MARKET_DAILY_SENTIMENT,
    "enrich_quotes": ENRICH_QUOTES,
    "export_enriched_quotes": ENRICH_QUOTES,
    "daily_greeks": DAILY_GREEKS,
    "daily_prices": DAILY_PRICES,
    "daily_returns": DAILY_RETURNS,
    "daily_features": DAILY_FEATURES,
    "repartition_by_date": DAILY_FEATURES,
    "label_high_vol": LABEL_HIGH_VOL,
    "split_by_year": SPLIT_BY_YEAR,
    "label_high_stress": LABEL_HIGH_STRESS,
    "assemble_features": ASSEMBLE_FEATURES,
    "standardize": STANDARDIZE,
    "wcss": WCSS,
    "describe_metrics": DESCRIBE_METRICS,
    "sentiment_statistics_job": DESCRIBE_METRICS,
    "phase_summary": PHASE_SUMMARY,
    "metric_correlations": METRIC_CORRELATIONS,
    "phase_series": PHASE_SERIES,
    "phase_box_stats": PHASE_BOX_STATS,
    "regress_iv_proxy": REGRESS_IV_PROXY,
    "regression_metrics": REGRESSION_METRICS,
    "roc_auc": ROC_AUC,
    "roc_curve": ROC_CURVE,
    "quarantine_invalid_quotes": QUARANTINE_INVALID_QUOTES,
    "quote_validation_report": QUOTE_VALIDATION_REPORT,
    "stream_daily_volumes": STREAM_DAILY_VOLUMES,
    "sector_daily_sentiment": SECTOR_DAILY_SENTIMENT,
    "current_quotes_job": CURRENT_QUOTES,
    "atm_term_structure": ATM_TERM_STRUCTURE,
    "iv_proxy_check": IV_PROXY_CHECK,
    "volatility_skew": VOLATILITY_SKEW,
    "implied_vs_realized_job": IMPLIED_VS_REALIZED,
    "sentiment_forward_returns_job": SENTIMENT_FORWARD_RETURNS,
    "unusual_activity_job": UNUSUAL_ACTIVITY,
    "contradictory_quotes_job": CONTRADICTORY_QUOTES,
}
