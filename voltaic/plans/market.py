"""Queries over the raw game records of one broker (default 'Ember').

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. The SQL
constants state the same results for DuckDB over the same tables, registered as
views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import market
from voltaic.session import fresh_dir
from voltaic.sources import game_files
from voltaic.sources.tables import read_table

OWN_BROKER = "Ember"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_file_lines")


def tariff_market_position(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    return market.tariff_market_position(read_table(spark, root, "tariff_transactions"), broker)


def market_shares(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    return market.market_shares(read_table(spark, root, "market_share_reports"), broker)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    return market.season_standings(game_files.final_cash(read_table(spark, root, "game_file_lines")))


def balancing_costs(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    return market.balancing_costs(read_table(spark, root, "balancing_transactions"), broker)


def imbalance_stats(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    return game_files.imbalance_stats(_lines(spark, root), broker)


def broker_accounting(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    return game_files.broker_accounting(_lines(spark, root), broker)


def market_clearing_prices(spark: SparkSession, root: str) -> DataFrame:
    return game_files.market_clearing_prices(_lines(spark, root))


def own_market_prices(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    return game_files.own_market_prices(_lines(spark, root), broker)


def tariff_publication_flags(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    return game_files.tariff_publication_flags(_lines(spark, root), broker)


def game_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return game_files.game_file_inventory(_lines(spark, root))


def offline_dataset(
    spark: SparkSession, root: str, broker: str = OWN_BROKER, out: str | None = None
) -> DataFrame:
    """Builds the offline dataset, writes it (replacing any earlier version) and
    returns the written table. Without ``out`` it goes to a new folder below the
    shared checkpoint folder."""
    df = market.offline_dataset(
        _lines(spark, root),
        read_table(spark, root, "tariff_transactions"),
        read_table(spark, root, "market_share_reports"),
        read_table(spark, root, "balancing_transactions"),
        broker,
    )
    path = out or fresh_dir(spark, "offline_dataset")
    market.write_offline_dataset(df, path)
    return spark.read.parquet(path)


def offline_dataset_gaps(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    """Per game and source of the offline dataset, how many timeslots the source has and lacks."""
    return market.dataset_gaps({
        "broker_accounting": broker_accounting(spark, root, broker),
        "imbalance_stats": imbalance_stats(spark, root, broker),
        "market_shares": market_shares(spark, root, broker),
        "tariff_market_position": tariff_market_position(spark, root, broker),
        "market_clearing_prices": market_clearing_prices(spark, root),
        "own_market_prices": own_market_prices(spark, root, broker),
        "balancing_costs": balancing_costs(spark, root, broker),
    })


def hourly_margin(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    """The broker's margin per game and timeslot after energy bought ahead and balancing."""
    tables = [read_table(spark, root, t) for t in ("tariff_transactions", "bid_clearings", "balancing_transactions")]
    return market.hourly_margin(*tables, broker)


def publication_effects(spark: SparkSession, root: str, broker: str = OWN_BROKER) -> DataFrame:
    """Profit and customers from each of the broker's tariff publications until the next."""
    return market.publication_effects(
        tariff_publication_flags(spark, root, broker), read_table(spark, root, "tariff_transactions"), market_shares(spark, root, broker), broker
    )


TARIFF_MARKET_POSITION_SQL = """
WITH d AS (
  SELECT game_id, timeslot, broker = 'Ember' AS own,
         CASE WHEN kwh <> 0 THEN charge / kwh END AS rate, charge, kwh
  FROM tariff_transactions WHERE power_type = 'CONSUMPTION'),
g AS (
  SELECT game_id, timeslot,
    min(rate) FILTER (WHERE NOT own) AS min_competitor_rate,
    max(rate) FILTER (WHERE NOT own) AS max_competitor_rate,
    avg(rate) FILTER (WHERE own) AS own_rate,
    coalesce(sum(kwh) FILTER (WHERE own), 0) AS customerNetDemand,
    coalesce(sum(charge) FILTER (WHERE own), 0) AS consumption_profit
  FROM d GROUP BY game_id, timeslot)
SELECT game_id, timeslot, min_competitor_rate, max_competitor_rate, own_rate,
  CAST(CASE WHEN own_rate > max_competitor_rate THEN 3
            WHEN own_rate < min_competitor_rate THEN 1
            WHEN own_rate > min_competitor_rate AND own_rate < max_competitor_rate THEN 2
            ELSE 0 END AS INTEGER) AS marketPosition,
  customerNetDemand, consumption_profit
FROM g WHERE min_competitor_rate IS NOT NULL
"""

MARKET_SHARES_SQL = """
WITH r AS (
  SELECT game_id, timeslot, broker = 'Ember' AS own,
    power_type = 'CONSUMPTION' AS cons,
    power_type IN ('PRODUCTION', 'SOLAR_PRODUCTION', 'WIND_PRODUCTION') AS prod,
    coalesce(subscriptions, 0) AS s
  FROM market_share_reports),
g AS (
  SELECT game_id, timeslot,
    sum(CASE WHEN own AND cons THEN s ELSE 0 END) AS own_c,
    sum(CASE WHEN NOT own AND cons THEN s ELSE 0 END) AS oth_c,
    sum(CASE WHEN own AND prod THEN s ELSE 0 END) AS own_p,
    sum(CASE WHEN NOT own AND prod THEN s ELSE 0 END) AS oth_p,
    count(*) FILTER (WHERE own AND cons) AS n_own_c,
    count(*) FILTER (WHERE NOT own AND cons) AS n_oth_c,
    count(*) FILTER (WHERE own AND prod) AS n_own_p,
    count(*) FILTER (WHERE NOT own AND prod) AS n_oth_p
  FROM r GROUP BY game_id, timeslot HAVING count(*) FILTER (WHERE own AND cons) > 0),
s AS (
  SELECT game_id, timeslot, CAST(own_c AS BIGINT) AS customerCount,
    CASE WHEN n_own_c > 0 AND n_oth_c > 0 THEN own_c / (own_c + oth_c + 1e-8) ELSE 0 END AS consumptionShare,
    CASE WHEN n_own_p > 0 AND n_oth_p > 0 THEN own_p / (own_p + oth_p + 1e-8) ELSE 0 END AS productionShare,
    lead(timeslot) OVER (PARTITION BY game_id ORDER BY timeslot) AS nxt
  FROM g)
SELECT s.game_id, CAST(t.ts AS BIGINT) AS timeslot, customerCount, consumptionShare, productionShare,
  s.timeslot AS report_timeslot
FROM s, LATERAL (SELECT unnest(range(s.timeslot, coalesce(s.nxt, s.timeslot + 1))) AS ts) t
"""

BALANCING_COSTS_SQL = """
SELECT game_id, timeslot, charge AS balancing_costs FROM balancing_transactions WHERE broker = 'Ember'
"""

# Lines of one file kind with game id, header (first non-blank line) and data lines.
_KIND_LINES = """
  SELECT file_path, line_no, line,
    split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS game_id
  FROM game_file_lines
  WHERE regexp_extract(file_path, '[^/]*$') LIKE '%{suffix}' AND NOT regexp_matches(line, '^\\s*$')
"""

IMBALANCE_STATS_SQL = f"""
WITH l AS ({_KIND_LINES.format(suffix='imbalance-stats.csv')}),
h AS (SELECT file_path, min(line_no) AS hno, arg_min(line, line_no) AS header FROM l GROUP BY file_path),
p AS (SELECT file_path, hno, list_transform(string_split(header, ','), lambda x: trim(x)) AS names FROM h),
q AS (SELECT file_path, hno, list_position(names, 'timeslot') AS p_ts, list_position(names, 'imbalance') AS p_g,
        list_position(names, 'Ember') AS p_o FROM p),
c AS (SELECT l.game_id, string_split(l.line, ',') AS cells, q.* FROM l JOIN q USING (file_path)
      WHERE l.line_no > q.hno AND q.p_o IS NOT NULL AND q.p_o > 0),
v AS (SELECT game_id,
        TRY_CAST(trim(cells[p_ts]) AS DOUBLE) AS ts,
        TRY_CAST(trim(cells[p_g]) AS DOUBLE) AS gridImbalance,
        TRY_CAST(trim(cells[p_o]) AS DOUBLE) AS ownImbalanceKwh
      FROM c)
SELECT game_id, CAST(ts AS BIGINT) AS timeslot, gridImbalance, ownImbalanceKwh FROM v
WHERE ts IS NOT NULL AND ts = floor(ts) AND gridImbalance IS NOT NULL AND ownImbalanceKwh IS NOT NULL
"""

MARKET_CLEARING_PRICES_SQL = f"""
WITH l AS ({_KIND_LINES.format(suffix='market-price-stats.csv')}),
c AS (SELECT game_id, line_no, string_split(line, ',') AS cells FROM l),
p AS (SELECT game_id, line_no, cells[1] AS ts_text, i,
        TRY_CAST(regexp_extract(cells[i], '^\\s*\\[\\s*(\\S+)\\s+(\\S+)\\s*\\]\\s*$', 2) AS DOUBLE) AS price
      FROM c, LATERAL (SELECT unnest(range(4, 28)) AS i) r)
SELECT game_id, CAST(TRY_CAST(trim(any_value(ts_text)) AS DOUBLE) AS BIGINT) AS timeslot,
  avg(price) FILTER (WHERE price IS NOT NULL AND price <> 0) AS wholesalePrice,
  CAST(count(price) FILTER (WHERE price IS NOT NULL AND price <> 0) AS INTEGER) AS n_nonzero
FROM p GROUP BY game_id, line_no
"""

TARIFF_PUBLICATION_FLAGS_SQL = f"""
WITH l AS ({_KIND_LINES.format(suffix='tariff-publications.csv')}),
h AS (SELECT file_path, min(line_no) AS hno FROM l GROUP BY file_path),
f AS (SELECT l.game_id, list_transform(string_split(l.line, ';'), lambda x: trim(x)) AS fs
      FROM l JOIN h USING (file_path) WHERE l.line_no > h.hno),
g AS (SELECT game_id, trim(split_part(fs[2], ',', 1)) AS ts, fs[3] AS broker, fs[4] AS type FROM f)
SELECT game_id, CAST(TRY_CAST(ts AS DOUBLE) AS BIGINT) AS timeslot, count(*) AS n_tariffs, true AS tariff_publication
FROM g WHERE broker = 'Ember' AND type = 'CONSUMPTION' GROUP BY 1, 2
"""

GAME_FILE_INVENTORY_SQL = """
WITH f AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
    count(*) AS n_lines, count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS n_blank
  FROM game_file_lines GROUP BY file_path)
SELECT file_path, split_part(file_name, '.', 1) AS game_id,
  CASE WHEN strpos(file_name, '.') > 0 THEN substr(file_name, strpos(file_name, '.') + 1) ELSE '' END AS kind,
  n_lines, n_blank,
  greatest(n_lines - n_blank - CASE WHEN file_name LIKE '%.market-price-stats.csv' AND
      substr(file_name, strpos(file_name, '.') + 1) = 'market-price-stats.csv' THEN 0 ELSE 1 END, 0) AS n_data,
  n_lines - n_blank = 0 AS is_empty
FROM f
"""

HOURLY_MARGIN_SQL = """
WITH r AS (
  SELECT game_id, timeslot, kwh AS k, charge AS c, NULL AS m, NULL AS w, NULL AS b FROM tariff_transactions WHERE broker = 'Ember'
  UNION ALL
  SELECT game_id, delivery, NULL, NULL, mwh, abs(mwh) * price, NULL
  FROM (SELECT DISTINCT trade_id, game_id, delivery, mwh, price FROM bid_clearings)
  UNION ALL
  SELECT game_id, timeslot, NULL, NULL, NULL, NULL, charge FROM balancing_transactions WHERE broker = 'Ember')
SELECT game_id, timeslot, coalesce(sum(k), 0) AS retail_kwh, coalesce(sum(c), 0) AS retail_cash, coalesce(sum(m), 0) AS traded_mwh,
  coalesce(sum(w), 0) AS wholesale_cash, coalesce(sum(b), 0) AS balancing_cash,
  coalesce(sum(c), 0) + coalesce(sum(w), 0) + coalesce(sum(b), 0) AS margin
FROM r WHERE game_id IN (SELECT game_id FROM bid_clearings) GROUP BY game_id, timeslot
"""

PUBLICATION_EFFECTS_SQL = f"""
WITH p AS (SELECT game_id, timeslot, lead(timeslot) OVER (PARTITION BY game_id ORDER BY timeslot) AS following
           FROM ({TARIFF_PUBLICATION_FLAGS_SQL}) f),
l AS (SELECT game_id, max(timeslot) AS final FROM tariff_transactions GROUP BY game_id),
e AS (SELECT p.game_id, p.timeslot, coalesce(following - 1, greatest(p.timeslot, final)) AS until FROM p LEFT JOIN l USING (game_id)),
s AS (SELECT * FROM ({MARKET_SHARES_SQL}) m),
g AS (SELECT e.game_id, e.timeslot, until, until - e.timeslot + 1 AS n_slots, coalesce(sum(t.charge), 0) / (until - e.timeslot + 1) AS profit
      FROM e LEFT JOIN (SELECT * FROM tariff_transactions WHERE broker = 'Ember' AND power_type = 'CONSUMPTION') t
        ON t.game_id = e.game_id AND t.timeslot BETWEEN e.timeslot AND until
      GROUP BY e.game_id, e.timeslot, until)
SELECT g.game_id, g.timeslot, n_slots, profit, profit - lag(profit) OVER (PARTITION BY g.game_id ORDER BY g.timeslot) AS profit_change,
  a.customerCount AS customers_start, b.customerCount AS customers_end, b.customerCount - a.customerCount AS customer_change
FROM g LEFT JOIN s a ON a.game_id = g.game_id AND a.timeslot = g.timeslot LEFT JOIN s b ON b.game_id = g.game_id AND b.timeslot = g.until
"""
