"""Reference SQL (DuckDB dialect) stating what the jobs return, over the input
tables registered as views under their own names (session time zone UTC).

The statements are written independently of the Spark plans: point-in-time
lookups use ``ASOF JOIN``, 256-bit words are read with ``HUGEINT``
arithmetic, graph walks use recursive CTEs.  Tests compare each job with its
statement.
"""

ZERO = "'0x0000000000000000000000000000000000000000'"
PERIOD = "BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"
TEN38 = "100000000000000000000000000000000000000::UHUGEINT"
U128_MAX = "340282366920938463463374607431768211455::UHUGEINT"
HEX_HIGH = "('8','9','a','b','c','d','e','f')"


def _word(hexcol: str, n: int) -> str:
    return f"(CASE WHEN length({hexcol}) >= {64 * n + 64} THEN substr({hexcol}, {64 * n + 1}, 64) END)"


def _low(w: str) -> str:
    return f"('0x' || substr({w}, 33, 32))::UHUGEINT"


def _unsigned(w: str) -> str:
    return (
        f"(CASE WHEN substr({w}, 1, 32) = '{'0' * 32}' AND {_low(w)} < {TEN38} "
        f"THEN CAST({_low(w)} AS DECIMAL(38,0)) END)"
    )


def _signed(w: str) -> str:
    magnitude = f"({U128_MAX} - {_low(w)} + 1::UHUGEINT)"
    negative = (
        f"(CASE WHEN substr({w}, 1, 32) = '{'f' * 32}' AND substr({w}, 33, 1) IN {HEX_HIGH} "
        f"AND {magnitude} < {TEN38} THEN -CAST({magnitude} AS DECIMAL(38,0)) END)"
    )
    return f"(CASE WHEN {w} IS NULL THEN NULL WHEN substr({w}, 1, 1) IN {HEX_HIGH} THEN {negative} ELSE {_unsigned(w)} END)"


def _word_double(w: str) -> str:
    parts = [f"('0x' || substr({w}, {1 + 16 * i}, 16))::UBIGINT::DOUBLE * pow(2, {192 - 64 * i})" for i in range(4)]
    return "(" + " + ".join(parts) + ")"


HEX = "(CASE WHEN regexp_full_match(data, '0x[0-9a-fA-F]*') THEN lower(substr(data, 3)) END)"

# extract -> standardize -> label -> classify, as plain SQL.
CLASSIFIED = rf"""
WITH tok AS (
  SELECT lower(address) AS addr, min(token) AS token, min(decimals) AS decimals
  FROM tokens GROUP BY 1
), std_all AS (
  SELECT t.block_timestamp AS ts, 'eth' AS chain, t.transaction_hash AS tx_hash, t.log_index,
         k.token, lower(t.token_address) AS token_address, lower(t.from_address) AS from_addr,
         lower(t.to_address) AS to_addr, t.value AS amount_raw, k.decimals,
         CASE WHEN regexp_full_match(t.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t.value AS DOUBLE) / pow(10, k.decimals) END AS amount_norm,
         t.block_number
  FROM token_transfers t JOIN tok k ON lower(t.token_address) = k.addr
), std AS (
  SELECT * FROM std_all
  WHERE token IN ('usdc', 'usdt', 'dai') AND ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
), lab AS (
  SELECT lower(address) AS k, min(coalesce(type, label)) AS et, count(*) AS n FROM address_labels GROUP BY 1
), labeled AS (
  SELECT s.*, f.et AS from_type, g.et AS to_type
  FROM std s LEFT JOIN lab f ON s.from_addr = f.k LEFT JOIN lab g ON s.to_addr = g.k
), classified AS (
  SELECT *,
    CASE WHEN from_addr = {ZERO} AND to_addr IS DISTINCT FROM {ZERO} THEN 'MINT'
         WHEN to_addr = {ZERO} AND from_addr IS DISTINCT FROM {ZERO} THEN 'BURN'
         WHEN to_type IN ('DEX_POOL', 'DEX_ROUTER') OR from_type IN ('DEX_POOL', 'DEX_ROUTER') THEN 'DEX_SWAP'
         ELSE 'DIRECT_TRANSFER' END AS category,
    CASE WHEN from_addr = {ZERO} AND to_addr IS DISTINCT FROM {ZERO} THEN 'ISSUER_OUT'
         WHEN to_addr = {ZERO} AND from_addr IS DISTINCT FROM {ZERO} THEN 'ISSUER_IN'
         WHEN to_type IN ('DEX_POOL', 'DEX_ROUTER') THEN 'DEX_IN'
         WHEN from_type IN ('DEX_POOL', 'DEX_ROUTER') THEN 'DEX_OUT'
         WHEN to_type = 'CEX' THEN 'CEX_IN'
         WHEN from_type = 'CEX' THEN 'CEX_OUT'
         ELSE 'P2P' END AS direction
  FROM labeled
), flows AS (
  SELECT CAST(ts AS DATE) AS date, chain, token, category, direction,
         count(DISTINCT tx_hash) AS tx_count, coalesce(sum(amount_norm), 0.0) AS total_amount
  FROM classified GROUP BY ALL
)
"""

CLASSIFIED_COLS = (
    "ts, chain, tx_hash, log_index, token, token_address, from_addr, to_addr, amount_raw, decimals, "
    "amount_norm, block_number"
)

DAILY_FLOWS = CLASSIFIED + "SELECT * FROM flows"
CLASSIFY_TRANSFERS = CLASSIFIED + f"SELECT {CLASSIFIED_COLS}, from_type, to_type, category, direction FROM classified"
LABEL_TRANSFERS = CLASSIFIED + f"SELECT {CLASSIFIED_COLS}, from_type, to_type FROM labeled"
STANDARDIZE_TRANSFERS = CLASSIFIED + f"SELECT {CLASSIFIED_COLS} FROM std_all"
TRANSFER_REJECTS = """
SELECT t.*, 'unknown_decimals' AS reject_reason FROM token_transfers t
WHERE lower(t.token_address) NOT IN (SELECT lower(address) FROM tokens WHERE address IS NOT NULL)
   OR t.token_address IS NULL
"""
STABLE_TRANSFER_EXTRACT = """
SELECT block_timestamp AS ts, transaction_hash AS tx_hash, log_index, token_address,
       from_address AS from_addr, to_address AS to_addr, value AS amount_raw, block_number
FROM token_transfers
WHERE lower(token_address) IN (SELECT lower(address) FROM tokens WHERE token IN ('usdc', 'usdt', 'dai'))
  AND block_timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""
ADDRESS_LABEL_DIMENSION = """
SELECT lower(address) AS address_key, min(coalesce(type, label)) AS entity_type, count(*) AS label_rows
FROM address_labels GROUP BY 1
"""
TOKEN_DIMENSION = """
SELECT lower(address) AS token_address, token, decimals, feed, token IN ('usdc', 'usdt', 'dai') AS is_tracked
FROM tokens
"""
HOURLY_FLOWS = CLASSIFIED + """
SELECT date_trunc('hour', ts) AS hour, token, category, direction, from_type, to_type,
       count(DISTINCT tx_hash) AS tx_count, coalesce(sum(amount_norm), 0.0) AS total_amount,
       count(DISTINCT from_addr) AS senders, count(DISTINCT to_addr) AS receivers
FROM classified GROUP BY ALL
"""
MINT_BURN_COUNTS = CLASSIFIED + f"""
SELECT token, count(*) FILTER (WHERE from_addr = {ZERO}) AS mints, count(*) FILTER (WHERE to_addr = {ZERO}) AS burns
FROM classified GROUP BY token
"""
TOP_VALUES = CLASSIFIED + """
, c AS (
  SELECT 'category' AS column_name, category AS value, count(*) AS row_count FROM classified WHERE category IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'direction', direction, count(*) FROM classified WHERE direction IS NOT NULL GROUP BY 2
)
SELECT column_name, value, row_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS INTEGER) AS rank FROM c
) WHERE rank <= 5
"""
LABEL_COVERAGE = CLASSIFIED + """
SELECT count(*) AS rows,
       CASE WHEN count(*) > 0 THEN count(from_type) / count(*) END AS from_share,
       CASE WHEN count(*) > 0 THEN count(to_type) / count(*) END AS to_share,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE from_type IS NOT NULL OR to_type IS NOT NULL) / count(*) END AS either_share
FROM labeled
"""
VALIDITY_CHECKS = CLASSIFIED + """
SELECT count(*) AS rows, count(*) FILTER (WHERE amount_norm < 0) AS negative_amounts,
       count(*) FILTER (WHERE token_address IS NULL OR NOT regexp_full_match(token_address, '0x[0-9a-fA-F]{40}')) AS bad_token_addresses
FROM classified
"""
TIME_COVERAGE = """
SELECT count(*) AS rows, min(block_timestamp) AS min_ts, max(block_timestamp) AS max_ts,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE block_timestamp IS NULL) / count(*) END AS null_ts_share
FROM token_transfers
"""
DUPLICATE_EVENTS = """
SELECT 'token_transfers' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT transaction_hash, log_index FROM token_transfers)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_hash, log_index FROM token_transfers)) AS excess_rows
FROM token_transfers
UNION ALL
SELECT 'logs', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT transaction_hash, log_index FROM logs)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_hash, log_index FROM logs))
FROM logs
"""
STAGE_COUNTS = CLASSIFIED + """
, n AS (SELECT count(*) AS c FROM std)
SELECT 'raw' AS stage, (SELECT c FROM n) AS row_count, true AS matches_raw
UNION ALL SELECT 'std', (SELECT count(*) FROM std), (SELECT count(*) FROM std) = (SELECT c FROM n)
UNION ALL SELECT 'labeled', (SELECT count(*) FROM labeled), (SELECT count(*) FROM labeled) = (SELECT c FROM n)
UNION ALL SELECT 'classified', (SELECT count(*) FROM classified), (SELECT count(*) FROM classified) = (SELECT c FROM n)
"""
TOP_COUNTERPARTIES = CLASSIFIED + """
, r AS (
  SELECT token, to_addr AS address, min(to_type) AS entity_type, sum(amount_norm) AS received, count(*) AS transfers
  FROM classified WHERE to_addr IS NOT NULL GROUP BY 1, 2
)
SELECT token, rank, address, entity_type, received, transfers FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY token ORDER BY received DESC NULLS LAST, address) AS INTEGER) AS rank FROM r
) WHERE rank <= 10
"""
ADDRESS_OUTFLOW_VELOCITY = CLASSIFIED + f"""
, d AS (
  SELECT from_addr AS address, token, CAST(ts AS DATE) AS date, count(*) AS transfers,
         coalesce(sum(amount_norm), 0.0) AS outflow
  FROM classified WHERE from_addr IS NOT NULL AND from_addr <> {ZERO} GROUP BY 1, 2, 3
)
SELECT a.address, a.token, a.date, a.transfers, a.outflow,
       (SELECT b.outflow FROM d b WHERE b.address = a.address AND b.token = a.token AND b.date < a.date
        ORDER BY b.date DESC LIMIT 1) AS prev_outflow,
       (SELECT sum(b.outflow) FROM d b WHERE b.address = a.address AND b.token = a.token
        AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date) AS outflow_7d
FROM d a
"""
AMOUNT_OUTLIER_TAGS = CLASSIFIED + """
, ranked AS (
  SELECT token, amount_norm, row_number() OVER (PARTITION BY token ORDER BY amount_norm) AS rn,
         count(*) OVER (PARTITION BY token) AS n
  FROM classified WHERE amount_norm IS NOT NULL
), thr AS (
  SELECT token, amount_norm AS outlier_threshold FROM ranked
  WHERE rn = greatest(1, least(n, CAST(ceil(0.999 * n) AS BIGINT)))
)
SELECT c.tx_hash, c.log_index, c.token, c.amount_norm, t.outlier_threshold,
       coalesce(c.amount_norm < 1.0, false) AS is_dust,
       coalesce(c.amount_norm > t.outlier_threshold, false) AS is_outlier
FROM classified c LEFT JOIN thr t USING (token)
"""
ZERO_FILLED_FLOW_GRID = CLASSIFIED + """
, g AS (
  SELECT CAST(d AS DATE) AS date, t.token, p.category, p.direction
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM flows) r,
       generate_series(r.lo, r.hi, INTERVAL 1 DAY) s(d),
       (VALUES ('usdc'), ('usdt'), ('dai')) t(token),
       (VALUES ('MINT','ISSUER_OUT'), ('BURN','ISSUER_IN'), ('DEX_SWAP','DEX_IN'), ('DEX_SWAP','DEX_OUT'),
               ('DIRECT_TRANSFER','CEX_IN'), ('DIRECT_TRANSFER','CEX_OUT'), ('DIRECT_TRANSFER','P2P')) p(category, direction)
  WHERE r.lo IS NOT NULL
), m AS (
  SELECT date, token, category, direction, sum(tx_count) AS tx_count, sum(total_amount) AS total_amount FROM flows GROUP BY ALL
)
SELECT g.date, g.token, g.category, g.direction, CAST(coalesce(m.tx_count, 0) AS BIGINT) AS tx_count,
       coalesce(m.total_amount, 0.0) AS total_amount
FROM g LEFT JOIN m USING (date, token, category, direction)
"""
MISSING_FLOW_COMBINATIONS = CLASSIFIED + """
SELECT d.date, t.token, c.category, r.direction
FROM (SELECT DISTINCT date FROM flows) d,
     (VALUES ('usdc'), ('usdt'), ('dai')) t(token),
     (VALUES ('MINT'), ('BURN'), ('DEX_SWAP'), ('DIRECT_TRANSFER'), ('DEFI_OTHER')) c(category),
     (VALUES ('ISSUER_OUT'), ('ISSUER_IN'), ('DEX_IN'), ('DEX_OUT'), ('CEX_IN'), ('CEX_OUT'), ('P2P')) r(direction)
WHERE NOT EXISTS (SELECT 1 FROM flows f WHERE f.date = d.date AND f.token = t.token AND f.category = c.category
                  AND f.direction = r.direction)
ORDER BY 1, 2, 3, 4 LIMIT 100
"""
FLOW_DAY_COUNTS = CLASSIFIED + """
SELECT token, category, direction, count(*) AS days,
       CAST(row_number() OVER (ORDER BY count(*) DESC, token, category, direction) AS INTEGER) AS rank
FROM flows GROUP BY 1, 2, 3
"""
EVENT_REPLAY = CLASSIFIED + """
SELECT * FROM flows WHERE date BETWEEN DATE '2023-03-08' AND DATE '2023-03-16' ORDER BY date, token, category, direction
"""
RETAG_MINT_BURN = CLASSIFIED + f"""
SELECT tx_hash, log_index, from_addr, to_addr, category,
       CASE WHEN from_addr = {ZERO} THEN 'MINT' WHEN to_addr = {ZERO} THEN 'BURN' ELSE category END AS category2
FROM classified
"""
RECONCILE_FLOWS = CLASSIFIED + """
, s AS (SELECT * FROM flows WHERE date BETWEEN DATE '2023-03-10' AND DATE '2023-03-14')
SELECT count(*) AS groups, 0::BIGINT AS missing_keys, 0::BIGINT AS differing_groups, 0::BIGINT AS violations FROM s
"""
DIM_BLOCKS = """
SELECT number AS block_number, timestamp AS block_timestamp_utc, CAST(timestamp AS DATE) AS block_date,
       CAST(hour(timestamp) AS BIGINT) AS block_hour
FROM blocks WHERE timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""

LOGS = """
WITH l AS (
  SELECT address, lower(address) AS address_l, block_number, block_timestamp, transaction_hash AS tx_hash, log_index,
         topics, topics[1] AS topic0, data
  FROM logs
  QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index) = 1
), topic AS (SELECT event, topic0 AS t0, action FROM event_topics)
"""

ORACLE_LOG_EXTRACT = LOGS + f"""
SELECT address_l AS feed_address, block_number, block_timestamp AS block_timestamp_utc, tx_hash, log_index, topic0, data,
       CASE WHEN regexp_full_match(data, '0x([0-9a-fA-F]{{2}})*') THEN unhex(substr(data, 3)) END AS data_bytes
FROM l
WHERE address_l IN (SELECT lower(aggregator) FROM oracle_feeds UNION SELECT lower(proxy) FROM oracle_feeds)
  AND CAST(block_timestamp AS DATE) {PERIOD}
"""
ORACLE_ANSWER_LOGS = LOGS + f"""
SELECT address_l AS feed_address, l.block_number, b.timestamp AS block_timestamp_utc, tx_hash, log_index, data
FROM l JOIN blocks b ON b.number = l.block_number
WHERE address_l IN (SELECT lower(aggregator) FROM oracle_feeds)
  AND topic0 = (SELECT t0 FROM topic WHERE event = 'AnswerUpdated')
  AND CAST(b.timestamp AS DATE) {PERIOD}
"""
SWAP_LOG_EXTRACT = LOGS + f"""
SELECT address_l AS pool_address, l.block_number, b.timestamp AS block_timestamp_utc, tx_hash, log_index, topics, data
FROM l JOIN blocks b ON b.number = l.block_number
WHERE address_l IN (SELECT lower(address) FROM pools WHERE address IS NOT NULL)
  AND topic0 = (SELECT t0 FROM topic WHERE event = 'Swap')
  AND CAST(b.timestamp AS DATE) {PERIOD}
"""
FREEZE_EXTRACT_CTE = LOGS + f"""
, fx AS (
  SELECT address_l AS token_contract, topic0 AS event_sig,
         CASE WHEN len(topics) >= 2 THEN lower('0x' || right(topics[2], 40)) END AS subject_address,
         l.block_number, b.timestamp AS block_timestamp_utc, tx_hash, log_index
  FROM l JOIN blocks b ON b.number = l.block_number
  WHERE address_l IN (SELECT lower(address) FROM tokens WHERE token IN ('usdc', 'usdt'))
    AND topic0 IN (SELECT t0 FROM topic WHERE event IN
                   ('Blacklisted', 'UnBlacklisted', 'AddedBlackList', 'RemovedBlackList', 'DestroyedBlackFunds'))
    AND CAST(b.timestamp AS DATE) {PERIOD}
), enr AS (
  SELECT lower(token_contract) AS token, event_sig, lower(subject_address) AS subject, block_number,
         block_timestamp_utc, tx_hash, log_index,
         CASE WHEN event_sig IN (SELECT t0 FROM topic WHERE event IN ('Blacklisted', 'AddedBlackList')) THEN 'blacklist_on'
              WHEN event_sig IN (SELECT t0 FROM topic WHERE event IN ('UnBlacklisted', 'RemovedBlackList')) THEN 'blacklist_off'
              ELSE 'other' END AS action
  FROM fx
), pol AS (
  SELECT lower(token_contract) AS token, lower(subject_address) AS subject, event_sig AS topic0,
         (SELECT min(action) FROM topic WHERE t0 = fx.event_sig) AS action,
         block_number, block_timestamp_utc, tx_hash, log_index
  FROM fx
)
"""
FREEZE_EVENT_EXTRACT = FREEZE_EXTRACT_CTE + "SELECT * FROM fx"
FREEZE_EVENTS_ENRICHED = FREEZE_EXTRACT_CTE + "SELECT * FROM enr"
FREEZE_POLICY_EVENTS = FREEZE_EXTRACT_CTE + "SELECT * FROM pol"
FREEZE_COUNTS = FREEZE_EXTRACT_CTE + """
SELECT token_contract, count(*) AS events,
       CAST(row_number() OVER (ORDER BY count(*) DESC, token_contract) AS INTEGER) AS rank
FROM fx GROUP BY 1
"""
FREEZE_TIMELINE = FREEZE_EXTRACT_CTE + """
SELECT token, subject, block_number AS from_block,
       lead(block_number) OVER w AS to_block_excl, block_timestamp_utc AS from_ts, lead(block_timestamp_utc) OVER w AS to_ts_excl,
       action = 'blacklist_on' AS is_blacklisted, log_index
FROM enr WHERE action IN ('blacklist_on', 'blacklist_off')
WINDOW w AS (PARTITION BY token, subject ORDER BY block_number, log_index)
"""
FREEZE_POLICY_TIMELINE = FREEZE_EXTRACT_CTE + """
SELECT token, subject, action = 'blacklist_on' AS is_on, block_number AS from_block,
       lead(block_number) OVER w AS to_block_excl, block_timestamp_utc AS from_ts, lead(block_timestamp_utc) OVER w AS to_ts_excl,
       log_index
FROM pol WHERE action IN ('blacklist_on', 'blacklist_off')
WINDOW w AS (PARTITION BY token, subject, action ORDER BY block_number, log_index)
"""
FREEZE_SNAPSHOT = FREEZE_EXTRACT_CTE + """
SELECT token, subject, action = 'blacklist_on' AS is_blacklisted, block_number AS last_update_block FROM (
  SELECT *, row_number() OVER (PARTITION BY token, subject ORDER BY block_number DESC, log_index DESC) AS rn
  FROM enr WHERE action IN ('blacklist_on', 'blacklist_off')
) WHERE rn = 1
"""
FREEZE_POLICY_SNAPSHOT = FREEZE_EXTRACT_CTE + """
SELECT token, subject, action = 'blacklist_on' AS is_blacklisted, block_number AS last_update_block FROM (
  SELECT *, row_number() OVER (PARTITION BY token, subject ORDER BY block_number DESC, log_index DESC) AS rn
  FROM pol WHERE action IN ('blacklist_on', 'blacklist_off')
) WHERE rn = 1
"""

PRICES_CTE = LOGS + f"""
, raw AS (
  SELECT address_l AS feed_address, block_number, block_timestamp AS block_timestamp_utc, tx_hash, log_index, topic0, data,
         {HEX} AS hx
  FROM l
  WHERE address_l IN (SELECT lower(aggregator) FROM oracle_feeds UNION SELECT lower(proxy) FROM oracle_feeds)
    AND CAST(block_timestamp AS DATE) {PERIOD}
    AND regexp_full_match(data, '0x([0-9a-fA-F]{{2}})*') AND length(data) >= 66
), dec AS (
  SELECT r.*, {_signed(_word('hx', 0))} AS answer_raw, {_unsigned(_word('hx', 1))} AS updated_at_raw FROM raw r
), prices AS (
  SELECT d.feed_address AS aggregator, d.block_number, d.block_timestamp_utc, d.tx_hash, d.log_index, d.topic0,
         f.symbol, f.decimals, d.answer_raw, d.updated_at_raw,
         TRY_CAST(CAST(d.answer_raw AS VARCHAR) || 'e-' || CAST(coalesce(f.decimals, 8) AS VARCHAR) AS DECIMAL(38,9)) AS price_scaled
  FROM dec d LEFT JOIN (SELECT lower(aggregator) AS agg, min(symbol) AS symbol, min(decimals) AS decimals
                        FROM oracle_feeds GROUP BY 1) f ON f.agg = d.feed_address
)
"""
ORACLE_PRICES = PRICES_CTE + "SELECT * FROM prices"
LATEST_PRICES = PRICES_CTE + """
SELECT symbol, price_scaled, block_timestamp_utc, block_number, log_index FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY block_timestamp_utc DESC, block_number DESC, log_index DESC) AS rn
  FROM prices
) WHERE rn = 1
"""
PEG_DEVIATION_DAILY = PRICES_CTE + """
SELECT symbol, CAST(block_timestamp_utc AS DATE) AS date, count(*) AS updates, min(price_scaled) AS min_price,
       max(price_scaled) AS max_price, CAST(max(abs(price_scaled - 1) * 10000) AS DECIMAL(38,5)) AS max_deviation_bps
FROM prices WHERE symbol IN ('usdc_usd', 'usdt_usd', 'dai_usd') AND price_scaled IS NOT NULL
GROUP BY 1, 2
"""
ORACLE_SYMBOL_COVERAGE = PRICES_CTE + """
SELECT count(*) AS row_count, count(*) FILTER (WHERE symbol IS NULL) AS null_symbol_rows,
       coalesce(list_sort(list_distinct(list(symbol) FILTER (WHERE symbol IS NOT NULL))), []::VARCHAR[]) AS symbols
FROM prices WHERE CAST(block_timestamp_utc AS DATE) = DATE '2023-03-11'
"""
ORACLE_TOPIC_DISTRIBUTION = f"""
WITH l AS (SELECT topics[1] AS topic0 FROM logs
           WHERE lower(address) IN (SELECT lower(aggregator) FROM oracle_feeds UNION SELECT lower(proxy) FROM oracle_feeds)
             AND CAST(block_timestamp AS DATE) {PERIOD})
SELECT topic0, log_count, rank FROM (
  SELECT topic0, count(*) AS log_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, topic0 NULLS FIRST) AS INTEGER) AS rank
  FROM l GROUP BY 1
) WHERE rank <= 50
"""
ORACLE_ANSWERS_LEGACY = LOGS + f"""
, a AS (
  SELECT address_l AS feed_address, l.block_number, b.timestamp AS block_timestamp_utc, tx_hash, log_index, {HEX} AS hx
  FROM l JOIN blocks b ON b.number = l.block_number
  WHERE address_l IN (SELECT lower(aggregator) FROM oracle_feeds)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'AnswerUpdated')
    AND CAST(b.timestamp AS DATE) {PERIOD}
)
SELECT feed_address, block_number, block_timestamp_utc, tx_hash, log_index, {_unsigned(_word('hx', 0))} AS answer_uint,
       CAST(NULL AS DECIMAL(38,9)) AS price_scaled
FROM a
"""
PROXY_AGGREGATOR_TIMELINE = LOGS + f"""
, u AS (
  SELECT address_l AS proxy, CASE WHEN len(topics) >= 3 THEN lower('0x' || right(topics[3], 40)) END AS aggregator,
         block_number, block_timestamp, log_index
  FROM l
  WHERE address_l IN (SELECT lower(proxy) FROM oracle_feeds)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'AggregatorUpdated')
    AND CAST(block_timestamp AS DATE) {PERIOD}
)
SELECT proxy, aggregator, block_number AS from_block,
       coalesce(lead(block_number) OVER w, 9223372036854775807) AS to_block_excl,
       block_timestamp AS from_ts, lead(block_timestamp) OVER w AS to_ts_excl, log_index
FROM u WINDOW w AS (PARTITION BY proxy ORDER BY block_number, log_index)
"""

WHITELIST_CTE = """
, tk AS (SELECT lower(address) AS addr, token, decimals, feed, upper(token) AS sym FROM tokens)
, wl AS (
  SELECT lower(p.address) AS pool, p.source_key,
         CASE WHEN p.token0 LIKE '0x%' THEN lower(p.token0) ELSE t0.addr END AS token0,
         CASE WHEN p.token1 LIKE '0x%' THEN lower(p.token1) ELSE t1.addr END AS token1,
         CAST(coalesce(p.fee, 0) AS BIGINT) AS fee_tier,
         CAST(coalesce(p.decimals0, 18) AS BIGINT) AS decimals0, CAST(coalesce(p.decimals1, 18) AS BIGINT) AS decimals1
  FROM pools p
  LEFT JOIN tk t0 ON t0.sym = CASE WHEN upper(p.token0) = 'ETH' THEN 'WETH' ELSE upper(p.token0) END
  LEFT JOIN tk t1 ON t1.sym = CASE WHEN upper(p.token1) = 'ETH' THEN 'WETH' ELSE upper(p.token1) END
  WHERE p.address IS NOT NULL AND trim(p.address) <> ''
), whitelist AS (
  SELECT wl.*, coalesce(a.token IN ('usdc', 'usdt', 'dai') AND b.token IN ('usdc', 'usdt', 'dai'), false) AS is_stable_pool
  FROM wl LEFT JOIN tk a ON a.addr = wl.token0 LEFT JOIN tk b ON b.addr = wl.token1
  WHERE wl.token0 IS NOT NULL AND wl.token1 IS NOT NULL
)
"""
SWAPS_CTE = LOGS + f"""
, sx AS (
  SELECT address_l AS pool, l.block_number, b.timestamp AS block_timestamp_utc, tx_hash, log_index, {HEX} AS hx
  FROM l JOIN blocks b ON b.number = l.block_number
  WHERE address_l IN (SELECT lower(address) FROM pools WHERE address IS NOT NULL)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'Swap')
    AND CAST(b.timestamp AS DATE) {PERIOD}
), sw AS (
  SELECT *, {_word('hx', 0)} AS w0, {_word('hx', 1)} AS w1, {_word('hx', 2)} AS w2, {_word('hx', 3)} AS w3, {_word('hx', 4)} AS w4
  FROM sx
), decoded AS (
  SELECT pool, block_number, block_timestamp_utc, tx_hash, log_index,
         {_signed('w0')} AS amount0, {_signed('w1')} AS amount1, {_unsigned('w2')} AS sqrt_price_x96,
         {_unsigned('w3')} AS liquidity, {_signed('w4')} AS tick,
         (w0 IS NOT NULL AND {_signed('w0')} IS NULL) OR (w1 IS NOT NULL AND {_signed('w1')} IS NULL)
           OR (w2 IS NOT NULL AND {_unsigned('w2')} IS NULL) OR (w3 IS NOT NULL AND {_unsigned('w3')} IS NULL)
           OR (w4 IS NOT NULL AND {_signed('w4')} IS NULL) AS overflow,
         pow({_word_double('w2')} / pow(2, 96), 2) AS price_token1_per_token0
  FROM sw
)
""" + WHITELIST_CTE
DECODE_SWAPS = SWAPS_CTE + "SELECT * FROM decoded"
POOL_WHITELIST = "WITH x AS (SELECT 1)" + WHITELIST_CTE + "SELECT pool, source_key, token0, token1, fee_tier, decimals0, decimals1, is_stable_pool FROM whitelist"
STABLE_POOL_SWAPS = SWAPS_CTE + "SELECT * FROM decoded WHERE pool IN (SELECT pool FROM whitelist WHERE is_stable_pool)"
SWAP_PRICES_ADJUSTED = SWAPS_CTE + """
SELECT d.pool, d.tx_hash, d.log_index, d.block_timestamp_utc, d.price_token1_per_token0,
       d.price_token1_per_token0 * pow(10, w.decimals0 - w.decimals1) AS price_t1_over_t0
FROM decoded d JOIN whitelist w USING (pool)
"""
POOL_STATE_DAILY = SWAPS_CTE + """
SELECT pool, date, swaps, sqrt_price_x96 AS last_sqrt_price_x96, liquidity AS last_liquidity, tick AS last_tick,
       price_token1_per_token0 AS last_price_token1_per_token0 FROM (
  SELECT *, CAST(block_timestamp_utc AS DATE) AS date, count(*) OVER p AS swaps,
         row_number() OVER (PARTITION BY pool, CAST(block_timestamp_utc AS DATE) ORDER BY block_number DESC, log_index DESC) AS rn
  FROM decoded WINDOW p AS (PARTITION BY pool, CAST(block_timestamp_utc AS DATE))
) WHERE rn = 1
"""
POOL_LIQUIDITY_PERCENTILE = SWAPS_CTE + """
, st AS (
  SELECT pool, date, liquidity AS last_liquidity FROM (
    SELECT *, CAST(block_timestamp_utc AS DATE) AS date,
           row_number() OVER (PARTITION BY pool, CAST(block_timestamp_utc AS DATE) ORDER BY block_number DESC, log_index DESC) AS rn
    FROM decoded
  ) WHERE rn = 1 AND liquidity IS NOT NULL
)
SELECT a.pool, a.date, a.last_liquidity,
       CASE WHEN (SELECT count(*) FROM st b WHERE b.pool = a.pool) = 1 THEN 0.0
            ELSE (SELECT count(*) FROM st b WHERE b.pool = a.pool AND b.last_liquidity < a.last_liquidity)
                 / ((SELECT count(*) FROM st b WHERE b.pool = a.pool) - 1) END AS liquidity_pct
FROM st a
"""
TOP_POOLS = f"""
SELECT pool, swap_count, rank FROM (
  SELECT lower(address) AS pool, count(*) AS swap_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, lower(address)) AS INTEGER) AS rank
  FROM logs WHERE topics[1] = (SELECT topic0 FROM event_topics WHERE event = 'Swap')
    AND CAST(block_timestamp AS DATE) {PERIOD}
  GROUP BY 1
) WHERE rank <= 10
"""
LATEST_SWAPS = LOGS + f"""
SELECT pool_address, block_number, block_timestamp_utc, tx_hash, log_index, topics, data, rank FROM (
  SELECT address_l AS pool_address, l.block_number, b.timestamp AS block_timestamp_utc, tx_hash, log_index, topics, data,
         CAST(row_number() OVER (ORDER BY b.timestamp DESC, l.block_number DESC, log_index DESC) AS INTEGER) AS rank
  FROM l JOIN blocks b ON b.number = l.block_number
  WHERE address_l IN (SELECT lower(address) FROM pools WHERE address IS NOT NULL)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'Swap')
    AND CAST(b.timestamp AS DATE) {PERIOD}
) WHERE rank <= 5
"""
SWAPS_USD = SWAPS_CTE.replace(LOGS, PRICES_CTE, 1) + """
, legs AS (
  SELECT d.*, t0.feed AS feed0, t1.feed AS feed1, coalesce(t0.decimals, 18) AS dec0, coalesce(t1.decimals, 18) AS dec1
  FROM decoded d JOIN whitelist w USING (pool)
  LEFT JOIN tk t0 ON t0.addr = w.token0 LEFT JOIN tk t1 ON t1.addr = w.token1
), pp AS (
  SELECT symbol, block_timestamp_utc AS pts, price_scaled FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, block_timestamp_utc ORDER BY block_number DESC, log_index DESC) AS rn
    FROM prices WHERE symbol IS NOT NULL) WHERE rn = 1
), p0 AS (
  SELECT g.*, p.price_scaled AS token0_price_usd FROM legs g ASOF LEFT JOIN pp p
    ON p.symbol = g.feed0 AND p.pts <= g.block_timestamp_utc
), p1 AS (
  SELECT g.*, p.price_scaled AS token1_price_usd FROM p0 g ASOF LEFT JOIN pp p
    ON p.symbol = g.feed1 AND p.pts <= g.block_timestamp_utc
)
SELECT pool, block_timestamp_utc, tx_hash, log_index, amount0, amount1, price_token1_per_token0,
       token0_price_usd, token1_price_usd,
       CAST(amount0 AS DOUBLE) / pow(10, dec0) AS amount0_norm, CAST(amount1 AS DOUBLE) / pow(10, dec1) AS amount1_norm,
       CAST(amount0 AS DOUBLE) / pow(10, dec0) * CAST(token0_price_usd AS DOUBLE) AS amount0_usd,
       CAST(amount1 AS DOUBLE) / pow(10, dec1) * CAST(token1_price_usd AS DOUBLE) AS amount1_usd,
       abs(CAST(amount0 AS DOUBLE) / pow(10, dec0)) * CAST(token0_price_usd AS DOUBLE)
         + abs(CAST(amount1 AS DOUBLE) / pow(10, dec1)) * CAST(token1_price_usd AS DOUBLE) AS notional_usd
FROM p1
"""

SANCTIONS = """
, sanc AS (SELECT DISTINCT lower(unnest(regexp_extract_all(value, '0x[0-9a-fA-F]{40}'))) AS address FROM sanctions_text)
"""
SANCTION_FLAGS = CLASSIFIED + SANCTIONS + """
SELECT tx_hash, log_index, block_number, token, from_addr, to_addr,
       (from_addr IN (SELECT address FROM sanc) OR to_addr IN (SELECT address FROM sanc)) IS TRUE AS direct_sanctions_risk
FROM classified
"""

# The transfer chain and the log facts share one statement for the features.
FEATURES_CTE = (
    CLASSIFIED
    + SANCTIONS
    + FREEZE_EXTRACT_CTE.replace(LOGS, "", 1).replace(", fx AS (", ", l AS (\n  SELECT address, lower(address) AS address_l, block_number, block_timestamp, transaction_hash AS tx_hash, log_index,\n         topics, topics[1] AS topic0, data\n  FROM logs\n  QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index) = 1\n), topic AS (SELECT event, topic0 AS t0, action FROM event_topics)\n, fx AS (", 1)
    + PRICES_CTE.replace(LOGS, "", 1)
    + f"""
, first_freeze AS (SELECT subject_address AS s, min(block_number) AS fb FROM fx WHERE subject_address IS NOT NULL GROUP BY 1)
, tk2 AS (SELECT lower(address) AS addr, min(feed) AS feed FROM tokens GROUP BY 1)
, pp AS (
  SELECT symbol, block_timestamp_utc AS pts, price_scaled FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, block_timestamp_utc ORDER BY block_number DESC, log_index DESC) AS rn
    FROM prices WHERE symbol IS NOT NULL) WHERE rn = 1
)
, withsym AS (SELECT c.*, k.feed AS symbol FROM classified c LEFT JOIN tk2 k ON k.addr = c.token_address)
, priced AS (
  SELECT w.*, p.price_scaled AS price FROM withsym w ASOF LEFT JOIN pp p ON p.symbol = w.symbol AND p.pts <= w.ts
)
, feat AS (
  SELECT block_number, ts AS block_timestamp_utc, tx_hash, log_index, token, amount_norm, from_addr, to_addr, category, direction,
         (from_addr IN (SELECT address FROM sanc) OR to_addr IN (SELECT address FROM sanc)) IS TRUE AS direct_sanctions_risk,
         coalesce((SELECT fb FROM first_freeze WHERE s = from_addr) <= block_number, false)
           OR coalesce((SELECT fb FROM first_freeze WHERE s = to_addr) <= block_number, false) AS freeze_event_risk,
         CASE WHEN symbol IN ('usdc_usd', 'usdt_usd', 'dai_usd') AND price IS NOT NULL
              THEN CAST(abs(price - 1) * 10000 AS DECIMAL(38,5)) END AS oracle_deviation_bps,
         CAST(NULL AS DOUBLE) AS liquidity_risk_score, symbol, price, ts
  FROM priced
)
"""
)
RISK_FEATURES = FEATURES_CTE + f"""
SELECT block_number, block_timestamp_utc, tx_hash, log_index, token, amount_norm, from_addr, to_addr, category, direction,
       direct_sanctions_risk, freeze_event_risk, oracle_deviation_bps, liquidity_risk_score
FROM feat WHERE CAST(ts AS DATE) {PERIOD}
"""
FREEZE_EVENT_FLAGS = FEATURES_CTE + """
SELECT tx_hash, log_index, block_number, token, from_addr, to_addr, freeze_event_risk FROM feat
"""
TRANSFER_PEG_DEVIATION = FEATURES_CTE + """
SELECT tx_hash, log_index, ts, token, symbol, price, oracle_deviation_bps FROM feat
"""
DAILY_PRICE_MATCH_RATE = FEATURES_CTE + f"""
SELECT CAST(block_timestamp_utc AS DATE) AS date, token, count(*) AS rows,
       count(oracle_deviation_bps) / count(*) AS priced_share,
       count(*) FILTER (WHERE direct_sanctions_risk) / count(*) AS sanctioned_share,
       count(*) FILTER (WHERE freeze_event_risk) / count(*) AS freeze_share
FROM feat WHERE CAST(ts AS DATE) {PERIOD} GROUP BY 1, 2
"""
TRAINING_SLICE = FEATURES_CTE + f"""
SELECT block_number, block_timestamp_utc, tx_hash, log_index, token, amount_norm, from_addr, to_addr, category, direction,
       direct_sanctions_risk, freeze_event_risk, oracle_deviation_bps, liquidity_risk_score
FROM feat WHERE CAST(ts AS DATE) {PERIOD} AND token = 'usdc' AND category = 'DEX_SWAP'
  AND block_timestamp_utc BETWEEN TIMESTAMPTZ '2024-12-31 23:59:59.999999+00' AND TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
"""

PUBLISH_CLASSIFIED_TRANSFERS = CLASSIFIED + f"""
SELECT {CLASSIFIED_COLS}, from_type, to_type, category, direction, CAST(ts AS DATE) AS date FROM classified
"""

FREEZE_EVENT_ACTIVITY = CLASSIFIED + FREEZE_EXTRACT_CTE.replace("\nWITH l AS (", "\n, l AS (", 1) + """
, ev AS (SELECT * FROM enr WHERE action = 'blacklist_on' AND subject IS NOT NULL)
SELECT e.tx_hash, e.log_index, e.token, e.subject, e.block_timestamp_utc AS event_ts,
  (SELECT count(*) FROM classified c WHERE (c.from_addr = e.subject OR c.to_addr = e.subject)
     AND c.ts >= e.block_timestamp_utc - INTERVAL 7 DAY AND c.ts < e.block_timestamp_utc) AS before_count,
  coalesce((SELECT sum(amount_norm) FROM classified c WHERE c.from_addr = e.subject
     AND c.ts >= e.block_timestamp_utc - INTERVAL 7 DAY AND c.ts < e.block_timestamp_utc), 0.0) AS before_sent,
  coalesce((SELECT sum(amount_norm) FROM classified c WHERE c.to_addr = e.subject
     AND c.ts >= e.block_timestamp_utc - INTERVAL 7 DAY AND c.ts < e.block_timestamp_utc), 0.0) AS before_received,
  (SELECT count(*) FROM classified c WHERE (c.from_addr = e.subject OR c.to_addr = e.subject)
     AND c.ts >= e.block_timestamp_utc AND c.ts < e.block_timestamp_utc + INTERVAL 7 DAY) AS after_count,
  coalesce((SELECT sum(amount_norm) FROM classified c WHERE c.from_addr = e.subject
     AND c.ts >= e.block_timestamp_utc AND c.ts < e.block_timestamp_utc + INTERVAL 7 DAY), 0.0) AS after_sent,
  coalesce((SELECT sum(amount_norm) FROM classified c WHERE c.to_addr = e.subject
     AND c.ts >= e.block_timestamp_utc AND c.ts < e.block_timestamp_utc + INTERVAL 7 DAY), 0.0) AS after_received
FROM ev e
"""

TRANSFER_FROZEN_STATE = CLASSIFIED + FREEZE_EXTRACT_CTE.replace("\nWITH l AS (", "\n, l AS (", 1) + f"""
, tl AS (
  SELECT token, subject, block_number AS from_block, lead(block_number) OVER w AS to_block_excl,
         action = 'blacklist_on' AS is_blacklisted, log_index
  FROM enr WHERE action IN ('blacklist_on', 'blacklist_off')
  WINDOW w AS (PARTITION BY token, subject ORDER BY block_number, log_index)
), t AS (SELECT * FROM classified WHERE CAST(ts AS DATE) {PERIOD})
SELECT tx_hash, t.log_index, t.block_number, t.token, from_addr, to_addr,
  coalesce((SELECT is_blacklisted FROM tl WHERE tl.token = t.token_address AND tl.subject = t.from_addr
            AND tl.from_block <= t.block_number AND (tl.to_block_excl IS NULL OR t.block_number < tl.to_block_excl)
            ORDER BY tl.from_block DESC, tl.log_index DESC LIMIT 1), false) AS from_frozen,
  coalesce((SELECT is_blacklisted FROM tl WHERE tl.token = t.token_address AND tl.subject = t.to_addr
            AND tl.from_block <= t.block_number AND (tl.to_block_excl IS NULL OR t.block_number < tl.to_block_excl)
            ORDER BY tl.from_block DESC, tl.log_index DESC LIMIT 1), false) AS to_frozen
FROM t
"""

FEED_PRICES_BY_PROXY = LOGS + f"""
, u AS (
  SELECT address_l AS proxy, CASE WHEN len(topics) >= 3 THEN lower('0x' || right(topics[3], 40)) END AS aggregator,
         block_number, log_index
  FROM l WHERE address_l IN (SELECT lower(proxy) FROM oracle_feeds)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'AggregatorUpdated')
), tl AS (
  SELECT proxy, aggregator, block_number AS from_block,
         coalesce(lead(block_number) OVER (PARTITION BY proxy ORDER BY block_number, log_index), 9223372036854775807) AS to_block_excl,
         log_index
  FROM u
), raw AS (
  SELECT address_l AS feed_address, block_number, block_timestamp AS block_timestamp_utc, tx_hash, log_index, {HEX} AS hx
  FROM l
  WHERE address_l IN (SELECT lower(aggregator) FROM oracle_feeds UNION SELECT aggregator FROM tl WHERE aggregator IS NOT NULL)
    AND CAST(block_timestamp AS DATE) {PERIOD}
    AND regexp_full_match(data, '0x([0-9a-fA-F]{{2}})*') AND length(data) >= 66
), pr AS (
  SELECT r.feed_address AS aggregator, r.block_number, r.block_timestamp_utc, r.tx_hash, r.log_index,
         TRY_CAST(CAST({_signed(_word('hx', 0))} AS VARCHAR) || 'e-' || CAST(coalesce(f.decimals, 8) AS VARCHAR) AS DECIMAL(38,9)) AS price_scaled
  FROM raw r LEFT JOIN (SELECT lower(aggregator) AS agg, min(decimals) AS decimals FROM oracle_feeds GROUP BY 1) f ON f.agg = r.feed_address
)
SELECT p.tx_hash, p.log_index, p.aggregator, p.block_number, p.block_timestamp_utc, m.proxy,
       (SELECT min(symbol) FROM oracle_feeds WHERE lower(proxy) = m.proxy) AS proxy_symbol, p.price_scaled
FROM pr p LEFT JOIN LATERAL (
  SELECT proxy FROM tl WHERE tl.aggregator = p.aggregator AND tl.from_block <= p.block_number AND p.block_number < tl.to_block_excl
  ORDER BY tl.from_block DESC, tl.log_index DESC LIMIT 1
) m ON true
WHERE p.price_scaled IS NOT NULL
"""

FREEZE_STATE_STREAM = LOGS + """
, ev AS (
  SELECT address_l AS token, lower(CASE WHEN len(topics) >= 2 THEN '0x' || right(topics[2], 40) END) AS subject,
         block_number, log_index,
         CASE WHEN topic0 IN (SELECT t0 FROM topic WHERE event IN ('Blacklisted', 'AddedBlackList')) THEN 'blacklist_on'
              WHEN topic0 IN (SELECT t0 FROM topic WHERE event IN ('UnBlacklisted', 'RemovedBlackList')) THEN 'blacklist_off' END AS action
  FROM l
  WHERE address_l IN (SELECT lower(address) FROM tokens WHERE token IN ('usdc', 'usdt'))
)
SELECT token, subject, action = 'blacklist_on' AS is_blacklisted, block_number AS last_update_block FROM (
  SELECT *, row_number() OVER (PARTITION BY token, subject ORDER BY block_number DESC, log_index DESC) AS rn
  FROM ev WHERE action IS NOT NULL
) WHERE rn = 1
"""

ORACLE_LATEST_PRICE_STREAM = PRICES_CTE.replace(f"\n    AND CAST(block_timestamp AS DATE) {PERIOD}", "", 1) + """
SELECT symbol, price_scaled, block_timestamp_utc, block_number, log_index FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY block_timestamp_utc DESC, block_number DESC, log_index DESC) AS rn
  FROM prices
) WHERE rn = 1
"""

HOURLY_SWAP_ACTIVITY_STREAM = LOGS + f"""
, s AS (
  SELECT address_l AS pool, date_trunc('hour', block_timestamp) AS hour, {HEX} AS hx
  FROM l WHERE address_l IN (SELECT lower(address) FROM pools WHERE address IS NOT NULL)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'Swap')
)
SELECT pool, hour, count(*) AS swaps,
       CASE WHEN count(abs({_signed(_word('hx', 0))})) = 0 THEN CAST(0 AS DECIMAL(38,0))
            WHEN sum(CAST(abs({_signed(_word('hx', 0))}) AS HUGEINT)) >= 100000000000000000000000000000000000000::HUGEINT THEN NULL
            ELSE CAST(sum(CAST(abs({_signed(_word('hx', 0))}) AS HUGEINT)) AS DECIMAL(38,0)) END AS abs_amount0,
       count(*) FILTER (WHERE coalesce(length(hx), 0) < 320) AS short
FROM s GROUP BY 1, 2
"""

SANCTIONED_TRANSFER_ALERTS_STREAM = """
WITH sanc AS (SELECT DISTINCT lower(unnest(regexp_extract_all(value, '0x[0-9a-fA-F]{40}'))) AS address FROM sanctions_text)
, t AS (
  SELECT x.transaction_hash AS tx_hash, x.log_index, x.block_number, x.block_timestamp AS ts, k.token,
         lower(x.from_address) AS from_addr, lower(x.to_address) AS to_addr, x.value AS amount_raw
  FROM token_transfers x JOIN (SELECT lower(address) AS a, min(token) AS token FROM tokens
                               WHERE token IN ('usdc', 'usdt', 'dai') GROUP BY 1) k ON lower(x.token_address) = k.a
)
SELECT *, CASE WHEN from_addr IN (SELECT address FROM sanc) AND to_addr IN (SELECT address FROM sanc) THEN 'both'
               WHEN from_addr IN (SELECT address FROM sanc) THEN 'from' ELSE 'to' END AS side
FROM t WHERE (from_addr IN (SELECT address FROM sanc) OR to_addr IN (SELECT address FROM sanc)) IS TRUE
"""

SANCTION_HOP_DISTANCE = CLASSIFIED + SANCTIONS + f"""
, e AS (
  SELECT DISTINCT from_addr AS src, to_addr AS dst FROM classified
  WHERE CAST(ts AS DATE) {PERIOD} AND from_addr IS NOT NULL AND to_addr IS NOT NULL AND from_addr <> to_addr
    AND from_addr <> {ZERO} AND to_addr <> {ZERO}
), walk AS (
  SELECT * FROM (WITH RECURSIVE r(address, hops) AS (
    SELECT address, 0 FROM sanc
    UNION
    SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.address WHERE r.hops < 3
  ) SELECT * FROM r)
)
SELECT address, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1
"""

ADDRESS_RISK_STATUS = FREEZE_SNAPSHOT.replace("SELECT token, subject, action = 'blacklist_on' AS is_blacklisted", ", snap AS (SELECT token, subject, action = 'blacklist_on' AS is_blacklisted", 1) + """)
, sanc AS (SELECT DISTINCT lower(unnest(regexp_extract_all(value, '0x[0-9a-fA-F]{40}'))) AS address FROM sanctions_text)
, lab AS (SELECT lower(address) AS address, min(coalesce(type, label)) AS entity_type FROM address_labels GROUP BY 1)
, fr AS (SELECT subject AS address, count(*) FILTER (WHERE is_blacklisted) AS frozen_tokens FROM snap WHERE subject IS NOT NULL GROUP BY 1)
, a AS (SELECT address FROM fr UNION SELECT address FROM sanc UNION SELECT address FROM lab)
SELECT a.address,
       CASE WHEN coalesce(fr.frozen_tokens, 0) > 0 THEN 'frozen' WHEN a.address IN (SELECT address FROM sanc) THEN 'sanctioned'
            ELSE 'labeled' END AS status,
       CAST(coalesce(fr.frozen_tokens, 0) AS BIGINT) AS frozen_tokens,
       a.address IN (SELECT address FROM sanc) AS is_sanctioned, lab.entity_type
FROM a LEFT JOIN fr USING (address) LEFT JOIN lab USING (address)
"""

PERIOD_SUMMARY = PRICES_CTE + f"""
, sx AS (
  SELECT b.timestamp AS ts FROM l JOIN blocks b ON b.number = l.block_number
  WHERE address_l IN (SELECT lower(address) FROM pools WHERE address IS NOT NULL)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'Swap') AND CAST(b.timestamp AS DATE) {PERIOD}
), fz AS (
  SELECT b.timestamp AS ts FROM l JOIN blocks b ON b.number = l.block_number
  WHERE address_l IN (SELECT lower(address) FROM tokens WHERE token IN ('usdc', 'usdt'))
    AND topic0 IN (SELECT t0 FROM topic WHERE event IN
                   ('Blacklisted', 'UnBlacklisted', 'AddedBlackList', 'RemovedBlackList', 'DestroyedBlackFunds'))
    AND CAST(b.timestamp AS DATE) {PERIOD}
), ox AS (
  SELECT block_timestamp AS ts FROM l
  WHERE address_l IN (SELECT lower(aggregator) FROM oracle_feeds UNION SELECT lower(proxy) FROM oracle_feeds)
    AND CAST(block_timestamp AS DATE) {PERIOD}
)
SELECT 'swaps' AS table_name, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM sx
UNION ALL SELECT 'freezes', count(*), min(ts), max(ts) FROM fz
UNION ALL SELECT 'oracle_raw', count(*), min(ts), max(ts) FROM ox
UNION ALL SELECT 'oracle_prices', count(*), min(block_timestamp_utc), max(block_timestamp_utc) FROM prices
"""

COLUMN_PROFILE = CLASSIFIED + """
SELECT column_name, true AS present, (SELECT count(*) FROM classified) AS rows,
       CASE WHEN (SELECT count(*) FROM classified) > 0 THEN nulls / (SELECT count(*) FROM classified) END AS null_ratio
FROM (
  UNPIVOT (
    SELECT count(*) - count(ts) AS ts, count(*) - count(chain) AS chain, count(*) - count(tx_hash) AS tx_hash,
           count(*) - count(log_index) AS log_index, count(*) - count(token) AS token,
           count(*) - count(token_address) AS token_address, count(*) - count(from_addr) AS from_addr,
           count(*) - count(to_addr) AS to_addr, count(*) - count(amount_raw) AS amount_raw,
           count(*) - count(decimals) AS decimals, count(*) - count(amount_norm) AS amount_norm,
           count(*) - count(block_number) AS block_number, count(*) - count(from_type) AS from_type,
           count(*) - count(to_type) AS to_type, count(*) - count(category) AS category,
           count(*) - count(direction) AS direction
    FROM classified
  ) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
"""

ADDRESS_EXPOSURE_DAILY = FEATURES_CTE + f"""
, t AS (
  SELECT c.*,
         c.to_addr IN (SELECT address FROM sanc)
           OR coalesce((SELECT fb FROM first_freeze WHERE s = c.to_addr) <= c.block_number, false) AS to_flagged,
         c.from_addr IN (SELECT address FROM sanc)
           OR coalesce((SELECT fb FROM first_freeze WHERE s = c.from_addr) <= c.block_number, false) AS from_flagged
  FROM classified c WHERE CAST(c.ts AS DATE) {PERIOD}
), sides AS (
  SELECT CAST(ts AS DATE) AS date, token, from_addr AS address, coalesce(amount_norm, 0.0) AS sent, 0.0 AS received, 1 AS n
  FROM t WHERE to_flagged IS TRUE AND from_addr IS NOT NULL
  UNION ALL
  SELECT CAST(ts AS DATE), token, to_addr, 0.0, coalesce(amount_norm, 0.0), CASE WHEN from_addr = to_addr THEN 0 ELSE 1 END
  FROM t WHERE from_flagged IS TRUE AND to_addr IS NOT NULL
)
SELECT date, token, address, CAST(sum(n) AS BIGINT) AS flagged_transfers, sum(sent) AS sent_to_flagged,
       sum(received) AS received_from_flagged
FROM sides GROUP BY 1, 2, 3
"""

# Prices from answer events alone, read from their topics.
_TOPIC = "CASE WHEN regexp_full_match(topics[{n}], '0x[0-9a-fA-F]{{64}}') THEN lower(substr(topics[{n}], 3)) END"
ROUNDS_CTE = LOGS + f"""
, rt AS (
  SELECT *, {_TOPIC.format(n=2)} AS w_answer, {_TOPIC.format(n=3)} AS w_round FROM l
  WHERE address_l IN (SELECT lower(aggregator) FROM oracle_feeds UNION SELECT lower(proxy) FROM oracle_feeds)
    AND topic0 = (SELECT t0 FROM topic WHERE event = 'AnswerUpdated') AND CAST(block_timestamp AS DATE) {PERIOD}
), rd AS (SELECT *, {_signed('w_answer')} AS answer_raw, {_unsigned('w_round')} AS round_id FROM rt
), rounds AS (
  SELECT d.tx_hash, d.log_index, d.address_l AS aggregator, f.symbol, d.block_number, d.block_timestamp AS block_timestamp_utc,
         d.round_id, d.answer_raw,
         TRY_CAST(CAST(d.answer_raw AS VARCHAR) || 'e-' || CAST(coalesce(f.decimals, 8) AS VARCHAR) AS DECIMAL(38,9)) AS price_scaled
  FROM rd d LEFT JOIN (SELECT lower(aggregator) AS agg, min(symbol) AS symbol, min(decimals) AS decimals
                       FROM oracle_feeds GROUP BY 1) f ON f.agg = d.address_l
)
"""
ORACLE_ROUND_PRICES = ROUNDS_CTE + "SELECT * FROM rounds"

# Labels compared row by row at each transfer's time; transfers are numbered to keep repeats apart.
_HELD = """
  SELECT n, max_by(et, (coalesce(effective_from, TIMESTAMPTZ '0001-01-01'), -rk)) AS et
  FROM numbered JOIN history ON {side} = k AND (effective_from IS NULL OR effective_from <= ts) AND (effective_to IS NULL OR effective_to > ts)
  GROUP BY n
"""
TRANSFER_CONTEXT_AS_OF = CLASSIFIED.replace("), labeled AS (", """), history AS (
  SELECT lower(address) AS k, coalesce(type, label) AS et, dense_rank() OVER (ORDER BY coalesce(type, label)) AS rk, effective_from, effective_to
  FROM address_label_history
), numbered AS (SELECT *, row_number() OVER () AS n FROM std
), held_from AS (""" + _HELD.format(side="from_addr") + "), held_to AS (" + _HELD.format(side="to_addr") + """
), labeled AS (
  SELECT s.*, f.et AS from_type, t.et AS to_type FROM numbered s LEFT JOIN held_from f USING (n) LEFT JOIN held_to t USING (n)
), labeled_by_current_list AS (""").replace("SELECT *,\n    CASE WHEN from_addr", "SELECT * EXCLUDE (n),\n    CASE WHEN from_addr") + """
SELECT tx_hash, log_index, ts, token, from_addr, to_addr, amount_norm, from_type, to_type, category, direction FROM classified
"""

_HOURS = "SELECT unnest(generate_series(TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2025-12-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour"
PEG_STRESS_HOURLY = CLASSIFIED + ROUNDS_CTE.replace("\nWITH l AS (", "\n, l AS (", 1) + f"""
, grid AS (SELECT token, feed, hour FROM tokens, ({_HOURS}) WHERE token IN ('usdc', 'usdt', 'dai')
), newest AS (
  SELECT symbol, block_timestamp_utc AS at, price_scaled FROM rounds WHERE price_scaled IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, block_timestamp_utc ORDER BY block_number DESC, log_index DESC) = 1
), priced AS (
  SELECT g.token, g.hour, p.price_scaled AS price
  FROM grid g ASOF LEFT JOIN newest p ON g.feed = p.symbol AND g.hour + INTERVAL 1 HOUR > p.at
), moved AS (
  SELECT token, date_trunc('hour', ts) AS hour,
         sum(amount_norm) FILTER (WHERE direction = 'DEX_IN') AS dex_in, sum(amount_norm) FILTER (WHERE direction = 'DEX_OUT') AS dex_out,
         sum(amount_norm) FILTER (WHERE category = 'MINT') AS minted, sum(amount_norm) FILTER (WHERE category = 'BURN') AS burned
  FROM classified GROUP BY ALL
)
SELECT p.token, p.hour, price, CAST(abs(price - 1) * 10000 AS DECIMAL(38,5)) AS deviation_bps,
       max(price) OVER day - min(price) OVER day AS price_range_24h,
       coalesce(dex_in, 0.0) AS dex_in, coalesce(dex_out, 0.0) AS dex_out, coalesce(minted, 0.0) AS minted, coalesce(burned, 0.0) AS burned
FROM priced p LEFT JOIN moved m ON m.token = p.token AND m.hour = p.hour
WINDOW day AS (PARTITION BY p.token ORDER BY p.hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

SOURCE_COVERAGE_DAILY = ROUNDS_CTE + f"""
, timed AS (SELECT l.*, b.timestamp AS mined FROM l JOIN blocks b ON b.number = l.block_number WHERE CAST(b.timestamp AS DATE) {PERIOD})
, seen AS (
  SELECT 'feed' AS kind, symbol AS source, CAST(block_timestamp_utc AS DATE) AS date FROM rounds
  UNION ALL SELECT 'pool', address_l, CAST(mined AS DATE) FROM timed WHERE topic0 = (SELECT t0 FROM topic WHERE event = 'Swap')
  UNION ALL SELECT 'freeze', address_l, CAST(mined AS DATE) FROM timed WHERE topic0 IN (SELECT t0 FROM topic WHERE event IN
    ('Blacklisted', 'UnBlacklisted', 'AddedBlackList', 'RemovedBlackList', 'DestroyedBlackFunds'))
), sources AS (
  SELECT 'feed' AS kind, symbol AS source FROM oracle_feeds UNION SELECT 'pool', lower(address) FROM pools WHERE address IS NOT NULL
  UNION SELECT 'freeze', lower(address) FROM tokens WHERE token IN ('usdc', 'usdt')
), counted AS (
  SELECT s.kind, s.source, CAST(d.date AS DATE) AS date, count(e.date) AS rows
  FROM sources s CROSS JOIN (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS date) d
  LEFT JOIN seen e ON e.kind = s.kind AND e.source = s.source AND e.date = CAST(d.date AS DATE) GROUP BY ALL
), runs AS (SELECT *, count(*) FILTER (WHERE rows > 0) OVER (PARTITION BY kind, source ORDER BY date) AS run FROM counted)
SELECT kind, source, date, rows, count(*) FILTER (WHERE rows = 0) OVER (PARTITION BY kind, source, run ORDER BY date) AS quiet_days FROM runs
"""

SPENDER_ALLOWANCES_DAILY = LOGS + f"""
, a AS (
  SELECT k.token, '0x' || lower(right(topics[2], 40)) AS owner, '0x' || lower(right(topics[3], 40)) AS spender,
         CAST(block_timestamp AS DATE) AS date, block_number, log_index, {_word(HEX, 0)} AS w, k.decimals
  FROM l JOIN tokens k ON lower(k.address) = address_l
  WHERE k.token IN ('usdc', 'usdt', 'dai') AND topic0 = (SELECT t0 FROM topic WHERE event = 'Approval')
    AND topics[2] IS NOT NULL AND topics[3] IS NOT NULL AND {_word(HEX, 0)} IS NOT NULL
), days AS (
  SELECT token, spender, date, count(*) AS approvals, count(DISTINCT owner) AS owners, sum({_word_double('w')} / pow(10, decimals)) AS granted
  FROM a GROUP BY ALL
), state AS (
  SELECT d.token, d.spender, d.date, a.owner, max_by(a.w, (a.block_number, a.log_index)) <> repeat('0', 64) AS is_open
  FROM days d JOIN a ON a.token = d.token AND a.spender = d.spender AND a.date <= d.date GROUP BY ALL
)
SELECT token, spender, date, approvals, owners, granted, count(*) FILTER (WHERE is_open) AS open_owners
FROM days JOIN state USING (token, spender, date) GROUP BY ALL
"""

POOL_RESERVES_DAILY = POOL_STATE_DAILY.replace("SELECT pool, date, swaps,", ", state AS (SELECT pool, date, swaps,", 1) + """)
SELECT s.pool, s.date, w.token0, w.token1,
       last_liquidity::DOUBLE / (last_sqrt_price_x96::DOUBLE / pow(2, 96)) / pow(10, w.decimals0) AS reserve0,
       CASE WHEN last_sqrt_price_x96 <> 0 THEN last_liquidity::DOUBLE * (last_sqrt_price_x96::DOUBLE / pow(2, 96)) / pow(10, w.decimals1) END AS reserve1
FROM state s JOIN (SELECT * FROM whitelist QUALIFY row_number() OVER (PARTITION BY pool ORDER BY source_key) = 1) w ON w.pool = s.pool
"""

LABEL_CONFLICTS = """
WITH typed AS (SELECT DISTINCT lower(address) AS address_key, *, coalesce(type, label) AS entity_type FROM address_labels)
SELECT *, entity_type = min(entity_type) OVER (PARTITION BY address_key) AS is_used FROM typed
WHERE address_key IN (SELECT address_key FROM typed GROUP BY 1 HAVING count(DISTINCT entity_type) > 1)
"""

DEX_ORACLE_SPREAD = SWAPS_CTE.replace(LOGS, ROUNDS_CTE, 1) + """
, newest AS (
  SELECT symbol, block_timestamp_utc AS at, CAST(price_scaled AS DOUBLE) AS usd FROM rounds WHERE price_scaled IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, block_timestamp_utc ORDER BY block_number DESC, log_index DESC) = 1
), legs AS (
  SELECT d.*, price_token1_per_token0 * pow(10, w.decimals0 - w.decimals1) AS pool_price, a.feed AS feed0, b.feed AS feed1
  FROM decoded d JOIN (SELECT * FROM whitelist QUALIFY row_number() OVER (PARTITION BY pool ORDER BY source_key) = 1) w USING (pool)
  LEFT JOIN tk a ON a.addr = w.token0 LEFT JOIN tk b ON b.addr = w.token1
), first AS (SELECT g.*, usd AS usd0 FROM legs g ASOF LEFT JOIN newest p ON p.symbol = g.feed0 AND p.at <= g.block_timestamp_utc
), priced AS (SELECT g.*, usd0 / nullif(usd, 0) AS oracle_price FROM first g ASOF LEFT JOIN newest p ON p.symbol = g.feed1 AND p.at <= g.block_timestamp_utc)
SELECT tx_hash, log_index, pool, block_timestamp_utc, pool_price, oracle_price, (pool_price / nullif(oracle_price, 0) - 1) * 10000 AS spread_bps FROM priced
"""

_TRANSFERS_AND_FREEZES = CLASSIFIED + FREEZE_EXTRACT_CTE.replace("\nWITH l AS (", "\n, l AS (", 1)
TRANSFER_FREEZE_EXPOSURE_WINDOW = _TRANSFERS_AND_FREEZES + f"""
, payload AS (SELECT tx_hash, log_index, CASE WHEN length({HEX}) >= 64 THEN '0x' || substr({HEX}, 25, 40) END AS named FROM l
), ev AS (
  SELECT tx_hash, log_index, coalesce(subject, named) AS subject, action, block_timestamp_utc AS event_ts, transfer_token
  FROM enr JOIN payload USING (tx_hash, log_index), (VALUES ('usdc'), ('usdt'), ('dai')) k(transfer_token)
  WHERE action <> 'other' AND coalesce(subject, named) IS NOT NULL
), near AS (
  SELECT e.*, c.amount_norm, c.from_addr = e.subject AS sent, c.to_addr = e.subject AS received, c.ts < event_ts AS before, c.ts >= event_ts AS after
  FROM ev e LEFT JOIN classified c ON c.token = transfer_token AND (c.from_addr = e.subject OR c.to_addr = e.subject)
    AND c.ts >= event_ts - INTERVAL 7 DAY AND c.ts < event_ts + INTERVAL 7 DAY
)
SELECT tx_hash, log_index, transfer_token, subject, action, event_ts,
""" + ", ".join(
    f"count(*) FILTER (WHERE {when} AND {side}) AS {when}_{side}_count, coalesce(sum(amount_norm) FILTER (WHERE {when} AND {side}), 0.0) AS {when}_{side}_amount"
    for when in ("before", "after")
    for side in ("sent", "received")
) + " FROM near GROUP BY ALL"

WATCHED_ADDRESS_LEDGER = _TRANSFERS_AND_FREEZES + SANCTIONS + """
, watched AS (SELECT address FROM sanc UNION SELECT subject FROM enr WHERE action = 'blacklist_on' AND subject IS NOT NULL
), once AS (SELECT * FROM classified QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index) = 1
), sides AS (
  SELECT from_addr AS address, 'out' AS side, to_addr AS counterparty, * FROM once WHERE from_addr IN (FROM watched)
  UNION ALL SELECT to_addr, 'in', from_addr, * FROM once WHERE to_addr IN (FROM watched)
)
SELECT address, tx_hash, log_index, side, token, ts, block_number, counterparty, category, amount_norm,
       coalesce(sum(amount_norm) FILTER (WHERE side = 'in') OVER upto, 0.0) AS received_total,
       coalesce(sum(amount_norm) FILTER (WHERE side = 'out') OVER upto, 0.0) AS sent_total
FROM sides WINDOW upto AS (PARTITION BY address, token ORDER BY block_number, log_index, tx_hash)
"""
