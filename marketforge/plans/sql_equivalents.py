"""The jobs' results stated as plain SQL over the landed tables.

Each constant is a standalone DuckDB query, with the job's default
parameters, over views named like the tables.  They state *what* a job
returns, independently of how the Spark plan computes it, and serve as
cross-checks of the Spark jobs in the test suite.  Sums of money use six
decimal places, exactly as the Spark jobs do, so results agree to the bit.
"""

from __future__ import annotations

# Evaluated CI1 prices with every override (a BUY override replaces the ask,
# a SELL override the bid; conflicting prices raise).
_PRICES = """
ov AS (
  SELECT Ticker,
         min(CASE WHEN OverrideType = 'BUY' THEN OverridePrice END) AS buy_lo,
         max(CASE WHEN OverrideType = 'BUY' THEN OverridePrice END) AS buy_hi,
         min(CASE WHEN OverrideType = 'SELL' THEN OverridePrice END) AS sell_lo,
         max(CASE WHEN OverrideType = 'SELL' THEN OverridePrice END) AS sell_hi
  FROM price_overrides WHERE CX = 'CI1' GROUP BY Ticker),
prices AS (
  SELECT coalesce(b.Ticker, o.Ticker) AS Ticker, 'CI1' AS CX,
         CAST(b.CI1_Average AS DOUBLE) AS AveragePrice,
         CAST(coalesce(CASE WHEN o.buy_lo <> o.buy_hi THEN error('conflicting BUY overrides')
                            ELSE o.buy_lo END, b.CI1_AskPrice) AS DOUBLE) AS AskPrice,
         CAST(coalesce(CASE WHEN o.sell_lo <> o.sell_hi THEN error('conflicting SELL overrides')
                            ELSE o.sell_lo END, b.CI1_BidPrice) AS DOUBLE) AS BidPrice,
         o.buy_lo IS NOT NULL AS AskOverridden,
         o.sell_lo IS NOT NULL AS BidOverridden
  FROM price_board b FULL JOIN ov o ON b.Ticker = o.Ticker)"""

_LABOR = """
baskets AS (SELECT DISTINCT EmployeeType, Provision, CAST(RatePer100 AS DOUBLE) AS RatePer100
            FROM provision_baskets),
pcost AS (SELECT b.EmployeeType, b.Provision, b.RatePer100, p.AskPrice,
                 b.RatePer100 * p.AskPrice AS TotalCost
          FROM baskets b JOIN prices p ON p.Ticker = b.Provision),
tier AS (SELECT EmployeeType,
                coalesce(CAST(sum(CAST(TotalCost AS DECIMAL(28,6))) AS DOUBLE), 0e0) AS TotalCostPerDayPer100
         FROM pcost GROUP BY EmployeeType),
wf AS (SELECT w.Building, w.Level, CAST(w.Capacity AS BIGINT) AS Capacity, t.TotalCostPerDayPer100,
              CAST(w.Capacity AS DOUBLE) / 100e0 * t.TotalCostPerDayPer100 AS LaborCostPerDay
       FROM workforces w JOIN tier t ON t.EmployeeType = w.Level
       WHERE w.Building IN (SELECT Ticker FROM buildings)),
blabor AS (SELECT Building, CAST(sum(CAST(LaborCostPerDay AS DECIMAL(28,6))) AS DOUBLE) AS TotalLaborCostPerDay
           FROM wf GROUP BY Building)"""

_RECIPES = """
r AS (SELECT DISTINCT Key, Building, CAST(Duration AS BIGINT) AS Duration FROM recipes),
sides AS (
  SELECT Key, Building, Duration, Recipe,
         split_part(Recipe, '=>', 1) AS RecipeInputs,
         CASE WHEN position('=>' IN Recipe) > 0 THEN split_part(Recipe, '=>', 2) END AS RecipeOutputs
  FROM (SELECT *, string_split(Key, ':')[-1] AS Recipe FROM r)),
in_items AS (SELECT Key, Building, Duration, Recipe, unnest(string_split(RecipeInputs, '-')) AS item
             FROM sides),
out_items AS (SELECT Key, Building, Duration, Recipe, unnest(string_split(RecipeOutputs, '-')) AS item
              FROM sides WHERE RecipeOutputs IS NOT NULL),
inputs AS (
  SELECT Key, Building, Duration, Recipe,
         TRY_CAST(split_part(item, 'x', 1) AS BIGINT) AS InputQuantity,
         CASE WHEN contains(item, 'x') THEN split_part(item, 'x', 2) END AS InputMaterial
  FROM in_items WHERE regexp_full_match(split_part(item, 'x', 1), '[+-]?[0-9]+')),
outputs AS (
  SELECT Key, Building, Duration, Recipe,
         TRY_CAST(split_part(item, 'x', 1) AS BIGINT) AS OutputQuantity,
         CASE WHEN contains(item, 'x') THEN split_part(item, 'x', 2) END AS OutputMaterial
  FROM out_items WHERE regexp_full_match(split_part(item, 'x', 1), '[+-]?[0-9]+')),
throughput AS (
  SELECT Key, Building, Recipe, CAST(Duration AS DOUBLE) AS Duration, OutputMaterial,
         CAST(sum(OutputQuantity) AS BIGINT) AS OutputQuantity,
         CASE WHEN Duration = 0 THEN NULL ELSE 86400e0 / CAST(Duration AS DOUBLE) END AS RunsPerDay
  FROM outputs WHERE OutputMaterial IS NOT NULL
  GROUP BY Key, Building, Recipe, Duration, OutputMaterial)"""

_PROFIT = """
pin AS (SELECT i.Key, i.Building, i.Duration, i.Recipe, i.InputMaterial, i.InputQuantity,
               p.BidPrice AS BuyPrice, i.InputQuantity * p.BidPrice AS LineCost
        FROM inputs i JOIN prices p ON p.Ticker = i.InputMaterial),
pout AS (SELECT t.Key, t.Building, t.Duration, t.Recipe, t.OutputMaterial, t.OutputQuantity,
                p.AskPrice AS SellPrice, coalesce(t.OutputQuantity * p.AskPrice, 0e0) AS RevenuePerRun
         FROM throughput t JOIN prices p ON p.Ticker = t.OutputMaterial),
icost AS (
  SELECT c.Building, CAST(c.Duration AS DOUBLE) AS Duration, c.Recipe, s.RecipeOutputs, c.InputCostPerRun
  FROM (SELECT Building, Duration, Recipe,
               coalesce(CAST(sum(CAST(LineCost AS DECIMAL(28,6))) AS DOUBLE), 0e0) AS InputCostPerRun
        FROM pin GROUP BY Building, Duration, Recipe) c
  JOIN (SELECT DISTINCT Building, Duration, Recipe, RecipeOutputs FROM sides) s
    ON s.Building = c.Building AND s.Duration = c.Duration AND s.Recipe = c.Recipe),
orev AS (
  SELECT c.Building, c.Duration, c.Recipe, c.InputCostPerRun, o.OutputMaterial, o.OutputQuantity,
         CASE WHEN c.Duration = 0 THEN NULL ELSE 86400e0 / c.Duration END AS RunsPerDay,
         o.SellPrice
  FROM icost c
  JOIN (SELECT Building, Duration, Recipe, OutputMaterial, CAST(sum(OutputQuantity) AS BIGINT) AS OutputQuantity,
               first(SellPrice) AS SellPrice
        FROM pout GROUP BY Building, Duration, Recipe, OutputMaterial) o
    ON o.Building = c.Building AND o.Duration = c.Duration AND o.Recipe = c.Recipe),
rev AS (SELECT Building, Duration, Recipe, InputCostPerRun, OutputMaterial, OutputQuantity, RunsPerDay,
               RunsPerDay * OutputQuantity AS UnitsPerDay,
               coalesce(OutputQuantity * SellPrice, 0e0) AS RevenuePerRun
        FROM orev),
labelled AS (SELECT v.*, l.TotalLaborCostPerDay FROM rev v JOIN blabor l ON l.Building = v.Building),
daily AS (SELECT *, RevenuePerRun * RunsPerDay AS RevenuePerDay, InputCostPerRun * RunsPerDay AS InputCostPerDay
          FROM labelled),
profit AS (
  SELECT Building, Duration, InputCostPerRun, Recipe, RunsPerDay, UnitsPerDay, OutputMaterial, RevenuePerRun,
         OutputQuantity, RevenuePerDay, InputCostPerDay, TotalLaborCostPerDay,
         InputCostPerDay + TotalLaborCostPerDay AS TotalCostPerDay,
         CASE WHEN UnitsPerDay = 0 THEN NULL
              ELSE (InputCostPerDay + TotalLaborCostPerDay) / UnitsPerDay END AS CostPerUnit,
         RevenuePerDay - (InputCostPerDay + TotalLaborCostPerDay) AS ProfitPerDay
  FROM daily)"""

# Profitability rescaled to efficiency 1.4 (the screen's default).
_RESCALED_14 = """
rs0 AS (SELECT * REPLACE (Duration / 1.4e0 AS Duration) FROM profit),
rs1 AS (SELECT * REPLACE (CASE WHEN Duration = 0 THEN NULL ELSE 86400e0 / Duration END AS RunsPerDay) FROM rs0),
rs2 AS (SELECT * REPLACE (RunsPerDay * OutputQuantity AS UnitsPerDay,
                          RevenuePerRun * RunsPerDay AS RevenuePerDay,
                          InputCostPerRun * RunsPerDay AS InputCostPerDay) FROM rs1),
rescaled AS (
  SELECT * REPLACE (InputCostPerDay + TotalLaborCostPerDay AS TotalCostPerDay,
                    CASE WHEN UnitsPerDay = 0 THEN NULL
                         ELSE (InputCostPerDay + TotalLaborCostPerDay) / UnitsPerDay END AS CostPerUnit,
                    RevenuePerDay - (InputCostPerDay + TotalLaborCostPerDay) AS ProfitPerDay)
  FROM rs2)"""

_DAILY_CANDLES = """
dk AS (
  SELECT Ticker, CX, TimeEpochMs, Open, Close, High, Low, Volume, Traded, epoch_ms(TimeEpochMs) AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, CX, TimeEpochMs
                                     ORDER BY fetched_at DESC, Volume DESC, Close DESC, Open DESC NULLS LAST,
                                              High DESC NULLS LAST, Low DESC NULLS LAST,
                                              Traded DESC NULLS LAST) AS rn
        FROM candles_raw WHERE "Interval" = 'DAY_ONE')
  WHERE rn = 1)"""

_ROLLING = """
rolling AS (
  SELECT Ticker, CX, ts, Open, Close, CAST(trunc(Volume) AS BIGINT) AS Volume, Traded,
         avg(CAST(trunc(Volume) AS BIGINT)) OVER (PARTITION BY Ticker, CX ORDER BY TimeEpochMs
                               RANGE BETWEEN 604799999 PRECEDING AND CURRENT ROW) AS "7DayAvgVolume"
  FROM dk),
latest AS (SELECT Ticker, CX, arg_max("7DayAvgVolume", ts) AS Volume, max(ts) AS latest_ts
           FROM rolling GROUP BY Ticker, CX)"""

_SCREEN = """
enriched AS (SELECT p.*, b.Expertise FROM rescaled p JOIN buildings b ON b.Ticker = p.Building),
liquid AS (SELECT e.*, l.Volume, l.latest_ts FROM enriched e
           JOIN latest l ON l.Ticker = e.OutputMaterial AND l.CX = 'CI1'),
screened AS (
  SELECT Building, Duration, Recipe, RunsPerDay, UnitsPerDay, OutputMaterial, OutputQuantity, RevenuePerDay,
         InputCostPerDay, TotalCostPerDay, CostPerUnit, ProfitPerDay, Expertise, Volume, latest_ts
  FROM liquid
  WHERE Expertise = 'MANUFACTURING' AND Building NOT IN ('SPF') AND Volume > 750000
    AND TotalCostPerDay < 60000)"""

_BOOKS = """
sided AS (
  SELECT 'ask' AS Side, OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode,
         ItemCount, ItemCost, captured_at, landed_at FROM asks
  UNION ALL
  SELECT 'bid', OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode,
         ItemCount, ItemCost, captured_at, landed_at FROM bids),
dedup AS (
  SELECT Side, OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode, ItemCount,
         ItemCost, captured_at, min(landed_at) AS landed_at
  FROM sided
  GROUP BY Side, OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode, ItemCount,
           ItemCost, captured_at),
stamped AS (
  SELECT Side, OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode, ItemCount,
         ItemCost, MaterialTicker || '.' || ExchangeCode AS CXTicker,
         timezone('UTC', captured_at) AS "timestamp", landed_at
  FROM sided),
tob AS (
  SELECT MaterialTicker, ExchangeCode, captured_at,
         min(CASE WHEN Side = 'ask' THEN ItemCost END) AS BestAsk,
         max(CASE WHEN Side = 'bid' THEN ItemCost END) AS BestBid,
         count(DISTINCT CASE WHEN Side = 'ask' THEN OrderId END) AS AskOrders,
         count(DISTINCT CASE WHEN Side = 'bid' THEN OrderId END) AS BidOrders,
         CAST(coalesce(sum(CASE WHEN Side = 'ask' THEN ItemCount END), 0) AS BIGINT) AS AskUnits,
         CAST(coalesce(sum(CASE WHEN Side = 'bid' THEN ItemCount END), 0) AS BIGINT) AS BidUnits
  FROM dedup WHERE ExchangeCode IS NOT NULL
  GROUP BY MaterialTicker, ExchangeCode, captured_at),
top AS (
  SELECT MaterialTicker, ExchangeCode, captured_at, BestAsk, BestBid, BestAsk - BestBid AS Spread,
         AskOrders, BidOrders, AskUnits, BidUnits,
         CASE WHEN BidUnits + AskUnits = 0 THEN NULL
              ELSE CAST(BidUnits - AskUnits AS DOUBLE) / CAST(BidUnits + AskUnits AS DOUBLE) END AS Imbalance
  FROM tob)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


EXCHANGE_QUOTES = """
SELECT Ticker, 'CI1' AS CX, CAST(CI1_Average AS DOUBLE) AS AveragePrice,
       CAST(CI1_AskPrice AS DOUBLE) AS AskPrice, CAST(CI1_BidPrice AS DOUBLE) AS BidPrice
FROM price_board"""

EVALUATED_PRICES = _with(_PRICES) + "SELECT Ticker, CX, AveragePrice, AskPrice, BidPrice FROM prices"

PRICE_OVERRIDES = _with(_PRICES) + """
SELECT Ticker, CX, AveragePrice, AskPrice, BidPrice, AskOverridden, BidOverridden FROM prices"""

EXCHANGE_CURRENCY = """
SELECT b.Ticker, e.ExchangeCode AS CX, e.Currency,
       CAST(CASE e.ExchangeCode WHEN 'CI1' THEN CI1_Average WHEN 'CI2' THEN CI2_Average
            WHEN 'NC1' THEN NC1_Average WHEN 'NC2' THEN NC2_Average WHEN 'AI1' THEN AI1_Average
            WHEN 'IC1' THEN IC1_Average END AS DOUBLE) AS AveragePrice,
       CAST(CASE e.ExchangeCode WHEN 'CI1' THEN CI1_AskPrice WHEN 'CI2' THEN CI2_AskPrice
            WHEN 'NC1' THEN NC1_AskPrice WHEN 'NC2' THEN NC2_AskPrice WHEN 'AI1' THEN AI1_AskPrice
            WHEN 'IC1' THEN IC1_AskPrice END AS DOUBLE) AS AskPrice,
       CAST(CASE e.ExchangeCode WHEN 'CI1' THEN CI1_BidPrice WHEN 'CI2' THEN CI2_BidPrice
            WHEN 'NC1' THEN NC1_BidPrice WHEN 'NC2' THEN NC2_BidPrice WHEN 'AI1' THEN AI1_BidPrice
            WHEN 'IC1' THEN IC1_BidPrice END AS DOUBLE) AS BidPrice
FROM price_board b CROSS JOIN exchanges e
WHERE e.ExchangeCode IN ('CI1', 'CI2', 'NC1', 'NC2', 'AI1', 'IC1')"""

OVERRIDE_VALIDATION = """
WITH rows AS (SELECT Ticker, CX, OverridePrice, OverrideType, count(*) AS Occurrences
              FROM price_overrides GROUP BY ALL),
conflicts AS (SELECT Ticker, CX, OverrideType FROM price_overrides WHERE OverridePrice IS NOT NULL
              GROUP BY ALL HAVING min(OverridePrice) <> max(OverridePrice)),
checks AS (
  SELECT r.*, 'null_price' AS Reason FROM rows r WHERE OverridePrice IS NULL OR NOT OverridePrice > 0
  UNION ALL SELECT r.*, 'bad_type' FROM rows r WHERE OverrideType IS NULL OR OverrideType NOT IN ('BUY', 'SELL')
  UNION ALL SELECT r.*, 'unknown_exchange' FROM rows r
            WHERE CX IS NULL OR CX NOT IN (SELECT ExchangeCode FROM exchanges WHERE ExchangeCode IS NOT NULL)
  UNION ALL SELECT r.*, 'unknown_ticker' FROM rows r
            WHERE Ticker IS NULL OR Ticker NOT IN (SELECT Ticker FROM price_board)
  UNION ALL SELECT r.*, 'conflict' FROM rows r JOIN conflicts c USING (Ticker, CX, OverrideType)
            WHERE r.OverridePrice IS NOT NULL)
SELECT Ticker, CX, OverridePrice, OverrideType, Reason, Occurrences FROM checks"""

CONSUMPTION_BASKETS = """
SELECT DISTINCT EmployeeType, Provision, CAST(RatePer100 AS DOUBLE) AS RatePer100 FROM provision_baskets"""

PROVISION_COSTS = _with(_PRICES, _LABOR) + """
SELECT EmployeeType, Provision, RatePer100, AskPrice, TotalCost FROM pcost"""

LABOR_COST_PER_TIER = _with(_PRICES, _LABOR) + "SELECT EmployeeType, TotalCostPerDayPer100 FROM tier"

WORKFORCE_COSTS = _with(_PRICES, _LABOR) + """
SELECT Building, Level, Capacity, TotalCostPerDayPer100, LaborCostPerDay FROM wf"""

BUILDING_LABOR_COST = _with(_PRICES, _LABOR) + "SELECT Building, TotalLaborCostPerDay FROM blabor"

BUILDING_PROVISION_NEEDS = """
SELECT w.Building, b.Provision, sum(CAST(w.Capacity AS DOUBLE) / 100e0 * b.RatePer100) AS UnitsPerDay
FROM workforces w
JOIN (SELECT DISTINCT EmployeeType, Provision, CAST(RatePer100 AS DOUBLE) AS RatePer100
      FROM provision_baskets) b ON b.EmployeeType = w.Level
WHERE w.Building IN (SELECT Ticker FROM buildings)
GROUP BY w.Building, b.Provision"""

RECIPE_SIDES = _with(_RECIPES) + """
SELECT Key, Building, Duration, Recipe, RecipeInputs, RecipeOutputs FROM sides"""

RECIPE_INPUTS = _with(_RECIPES) + """
SELECT Key, Building, Duration, Recipe, InputQuantity, InputMaterial FROM inputs WHERE InputQuantity IS NOT NULL"""

RECIPE_OUTPUTS = _with(_RECIPES) + """
SELECT Key, Building, Duration, Recipe, OutputQuantity, OutputMaterial FROM outputs
WHERE OutputQuantity IS NOT NULL"""

RECIPE_THROUGHPUT = _with(_RECIPES) + """
SELECT Key, Building, Recipe, Duration, OutputMaterial, OutputQuantity, RunsPerDay,
       RunsPerDay * OutputQuantity AS UnitsPerDay
FROM throughput"""

PRICED_INPUTS = _with(_PRICES, _RECIPES, _PROFIT) + """
SELECT Key, Building, Duration, Recipe, InputMaterial, InputQuantity, BuyPrice, LineCost FROM pin"""

PRICED_OUTPUTS = _with(_PRICES, _RECIPES, _PROFIT) + """
SELECT Key, Building, Duration, Recipe, OutputMaterial, OutputQuantity, SellPrice, RevenuePerRun FROM pout"""

RECIPE_INPUT_COST = _with(_PRICES, _RECIPES, _PROFIT) + """
SELECT Building, Duration, Recipe, RecipeOutputs, InputCostPerRun FROM icost"""

RECIPE_OUTPUT_REVENUE = _with(_PRICES, _RECIPES, _PROFIT) + """
SELECT Building, Duration, Recipe, InputCostPerRun, OutputMaterial, OutputQuantity, RunsPerDay, UnitsPerDay,
       RevenuePerRun FROM rev"""

RECIPE_LABOR = _with(_PRICES, _LABOR, _RECIPES, _PROFIT) + """
SELECT Building, Duration, Recipe, OutputMaterial, RunsPerDay, TotalLaborCostPerDay FROM labelled"""

RECIPE_PROFITABILITY = _with(_PRICES, _LABOR, _RECIPES, _PROFIT) + "SELECT * FROM profit"

EFFICIENCY_RESCALE = RECIPE_PROFITABILITY

BUILDING_ENRICHMENT = _with(_PRICES, _LABOR, _RECIPES, _PROFIT, _RESCALED_14) + """
SELECT p.*, b.Expertise FROM rescaled p JOIN buildings b ON b.Ticker = p.Building"""

LIQUIDITY_ENRICHMENT = _with(_PRICES, _LABOR, _RECIPES, _PROFIT, _RESCALED_14, _DAILY_CANDLES, _ROLLING,
                             _SCREEN) + "SELECT * FROM liquid"

OPPORTUNITY_SCREEN = _with(_PRICES, _LABOR, _RECIPES, _PROFIT, _RESCALED_14, _DAILY_CANDLES, _ROLLING,
                           _SCREEN) + "SELECT * FROM screened"

TOP_OPPORTUNITIES = OPPORTUNITY_SCREEN + """
ORDER BY ProfitPerDay DESC NULLS LAST, Building, Recipe, OutputMaterial, Duration LIMIT 20"""

RECIPE_SEARCH = _with(_PRICES, _LABOR, _RECIPES, _PROFIT) + """
SELECT * FROM profit WHERE Building = 'RFY' AND regexp_matches(Recipe, 'FUE')"""

DAILY_CANDLES = _with(_DAILY_CANDLES) + """
SELECT Ticker, CX, ts, Open, Close, High, Low, Volume, Traded FROM dk"""

ROLLING_AVG_VOLUME = _with(_DAILY_CANDLES, _ROLLING) + "SELECT * FROM rolling"

LATEST_AVG_VOLUME = _with(_DAILY_CANDLES, _ROLLING) + "SELECT Ticker, CX, Volume, latest_ts FROM latest"

RECENT_VOLUME_HISTORY = _with(_DAILY_CANDLES, _ROLLING) + """
SELECT * FROM rolling WHERE Ticker = 'WTR' AND CX = 'CI1' ORDER BY ts DESC LIMIT 14"""

CANDLE_CONSOLIDATION = _with(_DAILY_CANDLES) + """
SELECT Ticker, CX, ts, Open, Close, High, Low, Volume, Traded FROM dk
WHERE CX = 'CI1' AND Ticker IN (SELECT Ticker FROM materials)"""

CANDLE_GAP_REPORT = _with(_DAILY_CANDLES) + """
SELECT Ticker, CX, min(CAST(ts AS DATE)) AS FirstDay, max(CAST(ts AS DATE)) AS LastDay,
       count(DISTINCT CAST(ts AS DATE)) AS DaysPresent,
       CAST(date_diff('day', min(CAST(ts AS DATE)), max(CAST(ts AS DATE))) + 1
            - count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS DaysMissing
FROM dk GROUP BY Ticker, CX"""

DAILY_AVERAGE_PRICE = _with(_DAILY_CANDLES) + """
SELECT Ticker, CX, ts,
       CASE WHEN Traded = 0 THEN NULL ELSE Volume / CAST(Traded AS DOUBLE) END AS AvgPrice,
       CASE WHEN sum(Traded) OVER w = 0 THEN NULL
            ELSE sum(Volume) OVER w / CAST(sum(Traded) OVER w AS DOUBLE) END AS Vwap7d
FROM dk
WINDOW w AS (PARTITION BY Ticker, CX ORDER BY TimeEpochMs RANGE BETWEEN 604799999 PRECEDING AND CURRENT ROW)"""

PRICE_VOLATILITY = _with(_DAILY_CANDLES) + """
, rets AS (SELECT Ticker, CX,
                 CASE WHEN Close > 0 AND lag(Close) OVER w > 0 THEN ln(Close / lag(Close) OVER w) END AS r
          FROM dk WINDOW w AS (PARTITION BY Ticker, CX ORDER BY TimeEpochMs))
SELECT Ticker, CX, count(r) AS Returns, avg(r) AS MeanReturn,
       CASE WHEN count(r) >= 2 THEN stddev_samp(r) END AS Volatility
FROM rets GROUP BY Ticker, CX"""

PRICE_ANOMALY_SCORES = _with(_DAILY_CANDLES) + """
, scored AS (
  SELECT Ticker, CX, ts, Volume, count(Volume) OVER w AS n, avg(Volume) OVER w AS m,
         stddev_samp(Volume) OVER w AS sd
  FROM dk WINDOW w AS (PARTITION BY Ticker, CX ORDER BY TimeEpochMs
                       RANGE BETWEEN 2592000000 PRECEDING AND 1 PRECEDING))
SELECT Ticker, CX, ts, Volume,
       CASE WHEN n >= 10 AND sd <> 0 THEN (Volume - m) / sd END AS Z,
       abs(CASE WHEN n >= 10 AND sd <> 0 THEN (Volume - m) / sd END) > 3 AS Anomaly
FROM scored"""

STALE_VOLUME_REPORT = _with(_DAILY_CANDLES, _ROLLING) + """
SELECT Ticker, CX, Volume, latest_ts,
       date_diff('microsecond', latest_ts, TIMESTAMP '2024-03-15 00:00:00') / 86400000000e0 AS AgeDays,
       date_diff('microsecond', latest_ts, TIMESTAMP '2024-03-15 00:00:00') / 86400000000e0 > 3e0 AS Stale
FROM latest"""

MATERIAL_CATALOG_SCAN = "SELECT Ticker FROM materials"

TIER_COST_HISTORY = _with(_DAILY_CANDLES) + """
SELECT d.CX, b.EmployeeType, CAST(d.ts AS DATE) AS Day,
       CAST(sum(CAST(b.RatePer100 * d.Close AS DECIMAL(28,6))) AS DOUBLE) AS CostPer100,
       count(*) AS PricedProvisions
FROM dk d JOIN (SELECT DISTINCT EmployeeType, Provision, CAST(RatePer100 AS DOUBLE) AS RatePer100
                FROM provision_baskets) b ON b.Provision = d.Ticker
GROUP BY ALL"""

CSV_FEED_SCAN = "SELECT Ticker, Name, CategoryName, Weight, Volume FROM materials"
BUILDING_CATALOG_SCAN = "SELECT Key, Building, Duration FROM recipes"
PRICE_BOARD_SCAN = "SELECT * FROM price_board"
CANDLE_FEED_SCAN = """
SELECT Ticker, CX, "Interval", TimeEpochMs, Open, Close, High, Low, Volume, Traded, fetched_at FROM candles_raw"""

CANDLE_REFRESH = CANDLE_CONSOLIDATION
CANDLE_HISTORY_SCAN = DAILY_CANDLES
CANDLE_HISTORY_REPLACE = DAILY_CANDLES

CANDLE_HISTORY_UPSERT = """
SELECT Ticker, CX, "Interval", TimeEpochMs, Open, Close, High, Low, Volume, Traded, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, CX, "Interval", TimeEpochMs
                                   ORDER BY fetched_at DESC, Volume DESC, Close DESC, Open DESC NULLS LAST,
                                            High DESC NULLS LAST, Low DESC NULLS LAST,
                                            Traded DESC NULLS LAST) AS rn
      FROM candles_raw)
WHERE rn = 1"""

CANDLE_STREAM_UPSERT = CANDLE_HISTORY_UPSERT

BOOK_SNAPSHOT = _with(_BOOKS) + "SELECT * FROM stamped"

BOOK_SNAPSHOT_DEDUP = _with(_BOOKS) + "SELECT * FROM dedup"

BOOK_CAPTURE = _with(_BOOKS) + """
SELECT * FROM stamped WHERE "timestamp" >= TIMESTAMP '2024-03-08 00:00:00'"""
BOOK_RETENTION = BOOK_CAPTURE
BOOK_SNAPSHOT_STREAM = BOOK_CAPTURE
BOOK_HISTORY_APPEND = BOOK_SNAPSHOT

LATEST_BOOK_SNAPSHOT = _with(_BOOKS) + """
, latest AS (SELECT Side, MaterialTicker, ExchangeCode, max(captured_at) AS captured_at
             FROM dedup WHERE ExchangeCode IS NOT NULL GROUP BY ALL)
SELECT d.Side, d.MaterialTicker, d.ExchangeCode, d.captured_at, d.OrderId, d.CompanyId, d.CompanyCode,
       d.ItemCount, d.ItemCost
FROM dedup d JOIN latest l USING (Side, MaterialTicker, ExchangeCode, captured_at)"""

TOP_OF_BOOK_HISTORY = _with(_BOOKS) + "SELECT * FROM top"

DAILY_BOOK_SUMMARY = _with(_BOOKS) + """
SELECT MaterialTicker, ExchangeCode, CAST(timezone('UTC', captured_at) AS DATE) AS Day, count(*) AS Captures,
       avg(Spread) AS AvgSpread, min(BestAsk) AS MinBestAsk, max(BestBid) AS MaxBestBid,
       avg(Imbalance) AS AvgImbalance
FROM top GROUP BY ALL"""

SELLER_MARKET_SHARE = _with(_BOOKS) + """
, per AS (SELECT ExchangeCode, CompanyId, coalesce(sum(ItemCount * ItemCost), 0e0) AS ValueOffered,
                 count(DISTINCT OrderId) AS Orders, count(DISTINCT captured_at) AS Captures
          FROM dedup WHERE Side = 'ask' AND ExchangeCode IS NOT NULL GROUP BY ALL)
SELECT ExchangeCode, CompanyId, ValueOffered,
       CASE WHEN sum(ValueOffered) OVER (PARTITION BY ExchangeCode) = 0 THEN NULL
            ELSE ValueOffered / sum(ValueOffered) OVER (PARTITION BY ExchangeCode) END AS Share,
       Orders, Captures
FROM per"""

BOOK_INFERRED_FILLS = _with(_BOOKS) + """
, seq AS (SELECT *, lag(ItemCount) OVER (PARTITION BY Side, OrderId
                       ORDER BY captured_at, ItemCount DESC, landed_at, ExchangeCode NULLS FIRST,
                                MaterialTicker NULLS FIRST, ItemCost) AS prev
          FROM dedup WHERE ItemCount IS NOT NULL)
SELECT Side, MaterialTicker, ExchangeCode, CAST(timezone('UTC', captured_at) AS DATE) AS Day,
       CAST(sum(greatest(prev - ItemCount, 0)) AS BIGINT) AS FilledUnits,
       sum(greatest(prev - ItemCount, 0) * ItemCost) AS FilledValue,
       count(DISTINCT OrderId) AS Orders
FROM seq WHERE prev IS NOT NULL GROUP BY ALL"""

CROSS_EXCHANGE_ARBITRAGE = _with(_BOOKS) + """
, levels AS (SELECT Side, captured_at, MaterialTicker, ExchangeCode, ItemCost,
                    CASE WHEN bool_or(ItemCount IS NULL) THEN NULL ELSE sum(ItemCount) END AS units
             FROM dedup WHERE ExchangeCode IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM levels
         QUALIFY row_number() OVER (PARTITION BY Side, captured_at, MaterialTicker, ExchangeCode
                                    ORDER BY CASE WHEN Side = 'ask' THEN ItemCost ELSE -ItemCost END) = 1),
a AS (SELECT b.*, e.Currency FROM best b JOIN exchanges e USING (ExchangeCode) WHERE Side = 'ask'),
bd AS (SELECT b.*, e.Currency FROM best b JOIN exchanges e USING (ExchangeCode) WHERE Side = 'bid')
SELECT a.captured_at, a.MaterialTicker, a.ExchangeCode AS BuyCX, bd.ExchangeCode AS SellCX,
       a.ItemCost AS BestAsk, bd.ItemCost AS BestBid, bd.ItemCost - a.ItemCost AS MarginPerUnit,
       CAST(CASE WHEN a.units IS NULL THEN bd.units WHEN bd.units IS NULL THEN a.units
                 ELSE least(a.units, bd.units) END AS BIGINT) AS Units
FROM a JOIN bd ON a.captured_at = bd.captured_at AND a.MaterialTicker = bd.MaterialTicker
              AND a.Currency = bd.Currency AND a.ExchangeCode <> bd.ExchangeCode
WHERE a.ItemCost < bd.ItemCost"""

BOOK_SNAPSHOT_VALIDATION = _with(_BOOKS) + """
, counted AS (SELECT Side, OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode, ItemCount,
                     ItemCost, captured_at, landed_at, count(*) AS Occurrences FROM sided GROUP BY ALL),
checks AS (
  SELECT c.*, 'null_exchange' AS Reason FROM counted c WHERE ExchangeCode IS NULL
  UNION ALL SELECT c.*, 'unknown_exchange' FROM counted c
            WHERE ExchangeCode IS NOT NULL
              AND ExchangeCode NOT IN (SELECT ExchangeCode FROM exchanges WHERE ExchangeCode IS NOT NULL)
  UNION ALL SELECT c.*, 'unknown_ticker' FROM counted c
            WHERE MaterialTicker IS NULL OR MaterialTicker NOT IN (SELECT Ticker FROM materials WHERE Ticker IS NOT NULL)
  UNION ALL SELECT c.*, 'bad_price' FROM counted c WHERE ItemCost IS NULL OR NOT ItemCost > 0
  UNION ALL SELECT c.*, 'bad_count' FROM counted c WHERE ItemCount IS NOT NULL AND ItemCount <= 0)
SELECT Side, OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode, ItemCount, ItemCost,
       captured_at, landed_at, Reason, Occurrences
FROM checks"""

CANDLE_FEED_VALIDATION = """
WITH counted AS (SELECT Ticker, CX, "Interval", TimeEpochMs, Open, Close, High, Low, Volume, Traded, fetched_at,
                        count(*) AS Occurrences FROM candles_raw GROUP BY ALL),
checks AS (
  SELECT c.*, 'bad_price' AS Reason FROM counted c
  WHERE Open IS NULL OR Close IS NULL OR NOT Open > 0 OR NOT Close > 0
     OR (High IS NOT NULL AND High < greatest(Open, Close)) OR (Low IS NOT NULL AND Low > least(Open, Close))
  UNION ALL SELECT c.*, 'bad_volume' FROM counted c
            WHERE Volume IS NULL OR Traded IS NULL OR Volume < 0 OR Traded < 0
  UNION ALL SELECT c.*, 'unknown_ticker' FROM counted c
            WHERE Ticker IS NULL OR Ticker NOT IN (SELECT Ticker FROM materials WHERE Ticker IS NOT NULL)
  UNION ALL SELECT c.*, 'unknown_exchange' FROM counted c
            WHERE CX IS NULL OR CX NOT IN (SELECT ExchangeCode FROM exchanges WHERE ExchangeCode IS NOT NULL)
  UNION ALL SELECT c.*, 'repeated_row' FROM counted c WHERE Occurrences > 1)
SELECT Ticker, CX, "Interval", TimeEpochMs, Open, Close, High, Low, Volume, Traded, fetched_at, Reason, Occurrences
FROM checks"""

RECIPE_QUARANTINE = """
WITH counted AS (SELECT Key, Building, CAST(Duration AS BIGINT) AS Duration, count(*) AS n FROM recipes GROUP BY ALL),
split AS (SELECT *, string_split(string_split(Key, ':')[-1], '=>') AS parts FROM counted),
parsed AS (
  SELECT *, position(':' IN Key) > 0 AS has_colon, len(parts) = 2 AS one_arrow, split_part(Key, ':', 1) AS prefix,
         parts[1] AS inputs_text, parts[2] AS outputs_text,
         CASE WHEN parts[1] = '' THEN []::VARCHAR[] ELSE string_split(parts[1], '-') END AS in_items,
         coalesce(CASE WHEN parts[2] = '' THEN []::VARCHAR[] ELSE string_split(parts[2], '-') END,
                  []::VARCHAR[]) AS out_items
  FROM split),
items AS (
  SELECT *, list_concat(in_items, out_items) AS all_items,
         list_transform(out_items, lambda x: CASE WHEN contains(x, 'x') THEN substr(x, position('x' IN x) + 1) END)
           AS out_tickers
  FROM parsed),
unknown AS (
  SELECT DISTINCT Key, Building, Duration
  FROM (SELECT Key, Building, Duration,
               unnest(list_transform(all_items,
                                     lambda x: CASE WHEN contains(x, 'x') THEN substr(x, position('x' IN x) + 1) END)) AS t
        FROM items)
  WHERE t IS NOT NULL AND t <> '' AND t NOT IN (SELECT Ticker FROM materials WHERE Ticker IS NOT NULL)),
flagged AS (
  SELECT i.*, u.Key IS NOT NULL AS unknown_material,
         i.Building IN (SELECT Ticker FROM buildings WHERE Ticker IS NOT NULL) AS building_known,
         len(list_filter(all_items, lambda x: NOT (regexp_full_match(x, '(?s)[0-9]+x.+')
                                              AND TRY_CAST(split_part(x, 'x', 1) AS DECIMAL(38,0)) > 0))) > 0
           AS bad_quantity,
         len(list_filter(out_tickers, lambda t: t IS NOT NULL))
           > len(list_distinct(list_filter(out_tickers, lambda t: t IS NOT NULL))) AS repeated_output
  FROM items i LEFT JOIN unknown u
    ON u.Key = i.Key AND u.Building IS NOT DISTINCT FROM i.Building AND u.Duration IS NOT DISTINCT FROM i.Duration)
SELECT Key, Building, Duration, 'bad_format' AS Reason FROM flagged WHERE NOT has_colon OR NOT one_arrow
UNION ALL SELECT Key, Building, Duration, 'building_mismatch' FROM flagged WHERE prefix IS DISTINCT FROM Building
UNION ALL SELECT Key, Building, Duration, 'unknown_building' FROM flagged WHERE NOT coalesce(building_known, false)
UNION ALL SELECT Key, Building, Duration, 'bad_quantity' FROM flagged WHERE bad_quantity
UNION ALL SELECT Key, Building, Duration, 'unknown_material' FROM flagged WHERE unknown_material
UNION ALL SELECT Key, Building, Duration, 'repeated_output' FROM flagged WHERE repeated_output
UNION ALL SELECT Key, Building, Duration, 'no_outputs' FROM flagged WHERE coalesce(outputs_text, '') = ''
UNION ALL SELECT Key, Building, Duration, 'bad_duration' FROM flagged WHERE Duration IS NULL OR NOT Duration > 0
UNION ALL SELECT Key, Building, Duration, 'repeated_row' FROM flagged WHERE n > 1"""

BREAKEVEN_EFFICIENCY = _with(_PRICES, _LABOR, _RECIPES, _PROFIT) + """
SELECT Building, Recipe, Duration, OutputMaterial, RevenuePerDay - InputCostPerDay AS MarginPerDay,
       TotalLaborCostPerDay,
       CASE WHEN RevenuePerDay - InputCostPerDay > 0
            THEN TotalLaborCostPerDay / (RevenuePerDay - InputCostPerDay) END AS BreakevenEfficiency
FROM profit"""

BUILDING_BEST_RECIPE = _with(_PRICES, _LABOR, _RECIPES, _PROFIT) + """
SELECT Building, Recipe, Duration, OutputMaterial, ProfitPerDay,
       count(*) OVER (PARTITION BY Building) AS RecipesConsidered
FROM profit WHERE ProfitPerDay IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Building ORDER BY ProfitPerDay DESC, Recipe, OutputMaterial,
                                                           Duration) = 1"""

CHEAPEST_PRODUCER = _with(_PRICES, _LABOR, _RECIPES, _PROFIT) + """
, best AS (SELECT OutputMaterial, Building, Recipe, Duration, CostPerUnit FROM profit
           WHERE CostPerUnit IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY OutputMaterial
                                      ORDER BY CostPerUnit, Building, Recipe, Duration) = 1)
SELECT b.*, p.AskPrice AS MarketAsk, b.CostPerUnit < p.AskPrice AS CheaperToMake
FROM best b LEFT JOIN prices p ON p.Ticker = b.OutputMaterial"""

BUILDING_CONSTRUCTION_COST = _with(_PRICES) + """
, lines AS (SELECT c.Building, c.Amount * p.BidPrice AS line
            FROM building_costs c LEFT JOIN prices p ON p.Ticker = c.Material)
SELECT b.Ticker AS Building, CAST(coalesce(count(l.Building), 0) AS BIGINT) AS CostLines,
       CAST(coalesce(count(l.Building) FILTER (WHERE l.line IS NULL), 0) AS BIGINT) AS UnpricedLines,
       coalesce(CAST(sum(CAST(l.line AS DECIMAL(28,6))) AS DOUBLE), 0e0) AS ConstructionCost
FROM buildings b LEFT JOIN lines l ON l.Building = b.Ticker
GROUP BY b.Ticker"""

ALL_QUERIES = {
    "exchange_quotes": EXCHANGE_QUOTES,
    "evaluated_prices": EVALUATED_PRICES,
    "price_overrides": PRICE_OVERRIDES,
    "exchange_currency": EXCHANGE_CURRENCY,
    "override_validation": OVERRIDE_VALIDATION,
    "consumption_baskets": CONSUMPTION_BASKETS,
    "provision_costs": PROVISION_COSTS,
    "labor_cost_per_tier": LABOR_COST_PER_TIER,
    "workforce_costs": WORKFORCE_COSTS,
    "building_labor_cost": BUILDING_LABOR_COST,
    "building_provision_needs": BUILDING_PROVISION_NEEDS,
    "recipe_sides": RECIPE_SIDES,
    "recipe_inputs": RECIPE_INPUTS,
    "recipe_outputs": RECIPE_OUTPUTS,
    "recipe_throughput": RECIPE_THROUGHPUT,
    "priced_inputs": PRICED_INPUTS,
    "priced_outputs": PRICED_OUTPUTS,
    "recipe_input_cost": RECIPE_INPUT_COST,
    "recipe_output_revenue": RECIPE_OUTPUT_REVENUE,
    "recipe_labor": RECIPE_LABOR,
    "recipe_profitability": RECIPE_PROFITABILITY,
    "efficiency_rescale": EFFICIENCY_RESCALE,
    "recipe_search": RECIPE_SEARCH,
    "building_enrichment": BUILDING_ENRICHMENT,
    "liquidity_enrichment": LIQUIDITY_ENRICHMENT,
    "opportunity_screen": OPPORTUNITY_SCREEN,
    "top_opportunities": TOP_OPPORTUNITIES,
    "breakeven_efficiency": BREAKEVEN_EFFICIENCY,
    "building_best_recipe": BUILDING_BEST_RECIPE,
    "cheapest_producer": CHEAPEST_PRODUCER,
    "building_construction_cost": BUILDING_CONSTRUCTION_COST,
    "daily_candles": DAILY_CANDLES,
    "rolling_avg_volume": ROLLING_AVG_VOLUME,
    "latest_avg_volume": LATEST_AVG_VOLUME,
    "recent_volume_history": RECENT_VOLUME_HISTORY,
    "candle_consolidation": CANDLE_CONSOLIDATION,
    "candle_gap_report": CANDLE_GAP_REPORT,
    "daily_average_price": DAILY_AVERAGE_PRICE,
    "price_volatility": PRICE_VOLATILITY,
    "price_anomaly_scores": PRICE_ANOMALY_SCORES,
    "stale_volume_report": STALE_VOLUME_REPORT,
    "material_catalog_scan": MATERIAL_CATALOG_SCAN,
    "tier_cost_history": TIER_COST_HISTORY,
    "csv_feed_scan": CSV_FEED_SCAN,
    "building_catalog_scan": BUILDING_CATALOG_SCAN,
    "price_board_scan": PRICE_BOARD_SCAN,
    "candle_feed_scan": CANDLE_FEED_SCAN,
    "candle_refresh": CANDLE_REFRESH,
    "candle_history_scan": CANDLE_HISTORY_SCAN,
    "candle_history_replace": CANDLE_HISTORY_REPLACE,
    "candle_history_upsert": CANDLE_HISTORY_UPSERT,
    "book_snapshot": BOOK_SNAPSHOT,
    "book_snapshot_dedup": BOOK_SNAPSHOT_DEDUP,
    "book_capture": BOOK_CAPTURE,
    "book_retention": BOOK_RETENTION,
    "book_history_append": BOOK_HISTORY_APPEND,
    "latest_book_snapshot": LATEST_BOOK_SNAPSHOT,
    "top_of_book_history": TOP_OF_BOOK_HISTORY,
    "daily_book_summary": DAILY_BOOK_SUMMARY,
    "seller_market_share": SELLER_MARKET_SHARE,
    "book_inferred_fills": BOOK_INFERRED_FILLS,
    "cross_exchange_arbitrage": CROSS_EXCHANGE_ARBITRAGE,
    "book_snapshot_validation": BOOK_SNAPSHOT_VALIDATION,
    "candle_feed_validation": CANDLE_FEED_VALIDATION,
    "recipe_quarantine": RECIPE_QUARANTINE,
}
