"""Reference SQL (DuckDB dialect) for the keyed tables built from the raw feeds.

Each constant is a chain of common table expressions over the raw tables,
registered as views under their own names, ending in a CTE named after the
table it computes. Queries that read a keyed table start with
``WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}`` (the tenant-family tables
share ``known``) and select from the final CTE. Times come back as UTC
timestamps without zone.
"""

# Known tenants: ids compared lower-cased.
KNOWN_TENANTS_CTE = """known AS (SELECT DISTINCT lower(id) AS tid FROM tenants WHERE id IS NOT NULL)"""


def _dec(col: str, p: int, s: int) -> str:
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL({p},{s}))"


# The bars table: valid deliveries, normalised, latest seq per key.
BARS_TABLE_CTE = f"""
bars_typed AS (
  SELECT seq, lower(tenant_id) AS tenant_id, vendor, upper(symbol) AS symbol, timeframe,
         timezone('UTC', ts) AS ts,
         open_price AS raw_open, high_price AS raw_high, low_price AS raw_low, close_price AS raw_close,
         {_dec('open_price', 20, 8)} AS open_price, {_dec('high_price', 20, 8)} AS high_price,
         {_dec('low_price', 20, 8)} AS low_price, {_dec('close_price', 20, 8)} AS close_price,
         volume, id, timezone('UTC', received_at) AS received_at
  FROM bar_feed),
bars_checked AS (
  SELECT *, (lower(tenant_id) IN (SELECT tid FROM known)) IS TRUE
            AND length(vendor) <= 50 AND length(symbol) <= 20 AND length(timeframe) <= 16
            AND (raw_open IS NULL OR open_price IS NOT NULL) AND (raw_high IS NULL OR high_price IS NOT NULL)
            AND (raw_low IS NULL OR low_price IS NOT NULL) AND (raw_close IS NULL OR close_price IS NOT NULL) AS ok
  FROM bars_typed),
bars_valid AS (SELECT * FROM bars_checked WHERE ok),
bars AS (
  SELECT * FROM bars_valid
  QUALIFY row_number() OVER (PARTITION BY ts, tenant_id, vendor, symbol, timeframe ORDER BY seq DESC) = 1)
"""

# The options table: strikes rounded to cents before they act as a key.
OPTIONS_TABLE_CTE = f"""
opt_typed AS (
  SELECT seq, lower(tenant_id) AS tenant_id, vendor, upper(symbol) AS symbol, expiry, option_type,
         timezone('UTC', ts) AS ts,
         strike AS raw_strike, iv AS raw_iv, delta AS raw_delta, gamma AS raw_gamma, spot AS raw_spot,
         {_dec('strike', 12, 2)} AS strike, {_dec('iv', 6, 4)} AS iv, {_dec('delta', 8, 6)} AS delta,
         {_dec('gamma', 10, 8)} AS gamma, {_dec('spot', 12, 4)} AS spot, oi, volume, id,
         timezone('UTC', received_at) AS received_at
  FROM option_feed),
opt_valid AS (
  SELECT * FROM opt_typed
  WHERE (tenant_id IN (SELECT tid FROM known)) IS TRUE AND length(vendor) <= 50 AND length(symbol) <= 20
    AND option_type IN ('C', 'P')
    AND (raw_strike IS NULL OR strike IS NOT NULL) AND (raw_iv IS NULL OR iv IS NOT NULL)
    AND (raw_delta IS NULL OR delta IS NOT NULL) AND (raw_gamma IS NULL OR gamma IS NOT NULL)
    AND (raw_spot IS NULL OR spot IS NOT NULL)),
options_snap AS (
  SELECT * FROM opt_valid
  QUALIFY row_number() OVER (PARTITION BY ts, tenant_id, vendor, symbol, expiry, option_type, strike
                             ORDER BY seq DESC) = 1)
"""

FUNDAMENTALS_TABLE_CTE = f"""
fund_typed AS (
  SELECT seq, lower(tenant_id) AS tenant_id, vendor, upper(symbol) AS symbol, timezone('UTC', "asof") AS "asof",
         total_assets AS raw_ta, total_liabilities AS raw_tl, net_income AS raw_ni, eps AS raw_eps,
         {_dec('total_assets', 25, 2)} AS total_assets, {_dec('total_liabilities', 25, 2)} AS total_liabilities,
         {_dec('net_income', 25, 2)} AS net_income, {_dec('eps', 10, 4)} AS eps, id,
         timezone('UTC', received_at) AS received_at
  FROM fundamental_feed),
fund_valid AS (
  SELECT * FROM fund_typed
  WHERE (tenant_id IN (SELECT tid FROM known)) IS TRUE AND length(vendor) <= 50 AND length(symbol) <= 20
    AND (raw_ta IS NULL OR total_assets IS NOT NULL) AND (raw_tl IS NULL OR total_liabilities IS NOT NULL)
    AND (raw_ni IS NULL OR net_income IS NOT NULL) AND (raw_eps IS NULL OR eps IS NOT NULL)),
fundamentals AS (
  SELECT * FROM fund_valid
  QUALIFY row_number() OVER (PARTITION BY "asof", tenant_id, vendor, symbol ORDER BY seq DESC) = 1)
"""

# News: an id-less article is identified by its content tuple.
NEWS_TABLE_CTE = f"""
news_typed AS (
  SELECT seq, lower(tenant_id) AS tenant_id, vendor, timezone('UTC', published_at) AS published_at, title, id,
         upper(symbol) AS symbol, url, sentiment_score AS raw_sent, {_dec('sentiment_score', 5, 4)} AS sentiment_score,
         timezone('UTC', received_at) AS received_at
  FROM news_feed),
news_valid AS (
  SELECT *, CASE WHEN id IS NULL THEN [symbol, title, url] END AS content_key FROM news_typed
  WHERE (tenant_id IN (SELECT tid FROM known)) IS TRUE AND length(vendor) <= 50
    AND (symbol IS NULL OR length(symbol) <= 20)
    AND (raw_sent IS NULL OR (sentiment_score IS NOT NULL AND abs(sentiment_score) <= 1))),
news AS (
  SELECT * FROM news_valid
  QUALIFY row_number() OVER (PARTITION BY published_at, tenant_id, vendor, id, content_key ORDER BY seq DESC) = 1)
"""

OHLCV_TABLE_CTE = """
ohlcv AS (
  SELECT seq, provider, upper(symbol) AS symbol, "interval", timezone('UTC', ts) AS ts, open, high, low, close, volume
  FROM ohlcv_feed
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider, upper(symbol), "interval", ts ORDER BY seq DESC) = 1)
"""

SIGNALS_TABLE_CTE = """
sig_typed AS (
  SELECT seq, provider, upper(symbol) AS symbol, timezone('UTC', ts) AS ts, name, value, score, metadata,
         timezone('UTC', received_at) AS created_at,
         (value IS NOT NULL AND (metadata IS NULL OR json_valid(metadata))) AS ok
  FROM signal_feed),
signals AS (
  SELECT * FROM sig_typed WHERE ok
  QUALIFY row_number() OVER (PARTITION BY provider, symbol, ts, name ORDER BY seq DESC) = 1)
"""


def derived_id(*cols: str) -> str:
    """The id derived from a tuple of values: SHA-256 of the JSON array of their
    texts, shaped as a UUID (equal tuples give equal ids)."""
    h = "sha256(to_json([" + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + "]))"
    parts = [f"substr({h}, {a}, {b})" for a, b in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return " || '-' || ".join(parts)


# Ids of the keyed tables: the supplied id, else one derived from the key.
BAR_ID_SQL = f"coalesce(id, {derived_id('ts', 'tenant_id', 'vendor', 'symbol', 'timeframe')})"
OPTION_ID_SQL = f"coalesce(id, {derived_id('ts', 'tenant_id', 'vendor', 'symbol', 'expiry', 'option_type', 'strike')})"
FUNDAMENTAL_ID_SQL = f"coalesce(id, {derived_id('"asof"', 'tenant_id', 'vendor', 'symbol')})"
NEWS_ID_SQL = f"coalesce(id, {derived_id('epoch_us(published_at)', 'tenant_id', 'vendor', 'symbol', 'title', 'url')})"
