-- Take-profit 2 ATR and stop-loss 1.5 ATR from the stored entry of BUY and SELL signals.
-- Smoothers walk each series row by row in a recursive CTE.
WITH RECURSIVE bars AS (
    SELECT symbol_id, interval_id, close_time, row_number() OVER w AS i,
           close_price::DOUBLE AS c, high_price::DOUBLE AS h, low_price::DOUBLE AS lo,
           lag(close_price::DOUBLE) OVER w AS pc, lag(high_price::DOUBLE) OVER w AS ph, lag(low_price::DOUBLE) OVER w AS pl
    FROM kline_bar WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time)),
inputs AS (
    SELECT *, CASE WHEN pc IS NULL THEN NULL WHEN c - pc > 0 THEN c - pc ELSE 0.0 END AS gain,
           CASE WHEN pc IS NULL THEN NULL WHEN c - pc < 0 THEN pc - c ELSE 0.0 END AS loss,
           CASE WHEN pc IS NULL THEN NULL ELSE greatest(h - lo, abs(h - pc), abs(lo - pc)) END AS tr,
           CASE WHEN pc IS NULL THEN NULL WHEN h - ph > pl - lo AND h - ph > 0 THEN h - ph ELSE 0.0 END AS pdm,
           CASE WHEN pc IS NULL THEN NULL WHEN pl - lo > h - ph AND pl - lo > 0 THEN pl - lo ELSE 0.0 END AS mdm
    FROM bars),
r1 AS (
    SELECT b.symbol_id, b.interval_id, b.i, b.close_time, b.c,
           CASE WHEN z.e9_v IS NULL AND (b.c) IS NOT NULL THEN z.e9_c + 1 ELSE z.e9_c END AS e9_c,
           CASE WHEN z.e9_v IS NULL AND (b.c) IS NOT NULL THEN z.e9_t + (b.c) ELSE z.e9_t END AS e9_t,
           CASE WHEN z.e9_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN z.e9_v ELSE z.e9_v + (2.0 / 10) * ((b.c) - z.e9_v) END)
                WHEN (b.c) IS NOT NULL AND z.e9_c + 1 = 9 THEN (z.e9_t + (b.c)) / 9 END AS e9_v,
           CASE WHEN z.e12_v IS NULL AND (b.c) IS NOT NULL THEN z.e12_c + 1 ELSE z.e12_c END AS e12_c,
           CASE WHEN z.e12_v IS NULL AND (b.c) IS NOT NULL THEN z.e12_t + (b.c) ELSE z.e12_t END AS e12_t,
           CASE WHEN z.e12_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN z.e12_v ELSE z.e12_v + (2.0 / 13) * ((b.c) - z.e12_v) END)
                WHEN (b.c) IS NOT NULL AND z.e12_c + 1 = 12 THEN (z.e12_t + (b.c)) / 12 END AS e12_v,
           CASE WHEN z.e20_v IS NULL AND (b.c) IS NOT NULL THEN z.e20_c + 1 ELSE z.e20_c END AS e20_c,
           CASE WHEN z.e20_v IS NULL AND (b.c) IS NOT NULL THEN z.e20_t + (b.c) ELSE z.e20_t END AS e20_t,
           CASE WHEN z.e20_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN z.e20_v ELSE z.e20_v + (2.0 / 21) * ((b.c) - z.e20_v) END)
                WHEN (b.c) IS NOT NULL AND z.e20_c + 1 = 20 THEN (z.e20_t + (b.c)) / 20 END AS e20_v,
           CASE WHEN z.e21_v IS NULL AND (b.c) IS NOT NULL THEN z.e21_c + 1 ELSE z.e21_c END AS e21_c,
           CASE WHEN z.e21_v IS NULL AND (b.c) IS NOT NULL THEN z.e21_t + (b.c) ELSE z.e21_t END AS e21_t,
           CASE WHEN z.e21_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN z.e21_v ELSE z.e21_v + (2.0 / 22) * ((b.c) - z.e21_v) END)
                WHEN (b.c) IS NOT NULL AND z.e21_c + 1 = 21 THEN (z.e21_t + (b.c)) / 21 END AS e21_v,
           CASE WHEN z.e26_v IS NULL AND (b.c) IS NOT NULL THEN z.e26_c + 1 ELSE z.e26_c END AS e26_c,
           CASE WHEN z.e26_v IS NULL AND (b.c) IS NOT NULL THEN z.e26_t + (b.c) ELSE z.e26_t END AS e26_t,
           CASE WHEN z.e26_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN z.e26_v ELSE z.e26_v + (2.0 / 27) * ((b.c) - z.e26_v) END)
                WHEN (b.c) IS NOT NULL AND z.e26_c + 1 = 26 THEN (z.e26_t + (b.c)) / 26 END AS e26_v,
           CASE WHEN z.e50_v IS NULL AND (b.c) IS NOT NULL THEN z.e50_c + 1 ELSE z.e50_c END AS e50_c,
           CASE WHEN z.e50_v IS NULL AND (b.c) IS NOT NULL THEN z.e50_t + (b.c) ELSE z.e50_t END AS e50_t,
           CASE WHEN z.e50_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN z.e50_v ELSE z.e50_v + (2.0 / 51) * ((b.c) - z.e50_v) END)
                WHEN (b.c) IS NOT NULL AND z.e50_c + 1 = 50 THEN (z.e50_t + (b.c)) / 50 END AS e50_v,
           CASE WHEN z.e200_v IS NULL AND (b.c) IS NOT NULL THEN z.e200_c + 1 ELSE z.e200_c END AS e200_c,
           CASE WHEN z.e200_v IS NULL AND (b.c) IS NOT NULL THEN z.e200_t + (b.c) ELSE z.e200_t END AS e200_t,
           CASE WHEN z.e200_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN z.e200_v ELSE z.e200_v + (2.0 / 201) * ((b.c) - z.e200_v) END)
                WHEN (b.c) IS NOT NULL AND z.e200_c + 1 = 200 THEN (z.e200_t + (b.c)) / 200 END AS e200_v,
           CASE WHEN z.g_v IS NULL AND (b.gain) IS NOT NULL THEN z.g_c + 1 ELSE z.g_c END AS g_c,
           CASE WHEN z.g_v IS NULL AND (b.gain) IS NOT NULL THEN z.g_t + (b.gain) ELSE z.g_t END AS g_t,
           CASE WHEN z.g_v IS NOT NULL THEN (CASE WHEN (b.gain) IS NULL THEN z.g_v ELSE z.g_v + (1.0 / 14) * ((b.gain) - z.g_v) END)
                WHEN (b.gain) IS NOT NULL AND z.g_c + 1 = 14 THEN (z.g_t + (b.gain)) / 14 END AS g_v,
           CASE WHEN z.l_v IS NULL AND (b.loss) IS NOT NULL THEN z.l_c + 1 ELSE z.l_c END AS l_c,
           CASE WHEN z.l_v IS NULL AND (b.loss) IS NOT NULL THEN z.l_t + (b.loss) ELSE z.l_t END AS l_t,
           CASE WHEN z.l_v IS NOT NULL THEN (CASE WHEN (b.loss) IS NULL THEN z.l_v ELSE z.l_v + (1.0 / 14) * ((b.loss) - z.l_v) END)
                WHEN (b.loss) IS NOT NULL AND z.l_c + 1 = 14 THEN (z.l_t + (b.loss)) / 14 END AS l_v,
           CASE WHEN z.tr_v IS NULL AND (b.tr) IS NOT NULL THEN z.tr_c + 1 ELSE z.tr_c END AS tr_c,
           CASE WHEN z.tr_v IS NULL AND (b.tr) IS NOT NULL THEN z.tr_t + (b.tr) ELSE z.tr_t END AS tr_t,
           CASE WHEN z.tr_v IS NOT NULL THEN (CASE WHEN (b.tr) IS NULL THEN z.tr_v ELSE z.tr_v + (1.0 / 14) * ((b.tr) - z.tr_v) END)
                WHEN (b.tr) IS NOT NULL AND z.tr_c + 1 = 14 THEN (z.tr_t + (b.tr)) / 14 END AS tr_v,
           CASE WHEN z.pd_v IS NULL AND (b.pdm) IS NOT NULL THEN z.pd_c + 1 ELSE z.pd_c END AS pd_c,
           CASE WHEN z.pd_v IS NULL AND (b.pdm) IS NOT NULL THEN z.pd_t + (b.pdm) ELSE z.pd_t END AS pd_t,
           CASE WHEN z.pd_v IS NOT NULL THEN (CASE WHEN (b.pdm) IS NULL THEN z.pd_v ELSE z.pd_v + (1.0 / 14) * ((b.pdm) - z.pd_v) END)
                WHEN (b.pdm) IS NOT NULL AND z.pd_c + 1 = 14 THEN (z.pd_t + (b.pdm)) / 14 END AS pd_v,
           CASE WHEN z.md_v IS NULL AND (b.mdm) IS NOT NULL THEN z.md_c + 1 ELSE z.md_c END AS md_c,
           CASE WHEN z.md_v IS NULL AND (b.mdm) IS NOT NULL THEN z.md_t + (b.mdm) ELSE z.md_t END AS md_t,
           CASE WHEN z.md_v IS NOT NULL THEN (CASE WHEN (b.mdm) IS NULL THEN z.md_v ELSE z.md_v + (1.0 / 14) * ((b.mdm) - z.md_v) END)
                WHEN (b.mdm) IS NOT NULL AND z.md_c + 1 = 14 THEN (z.md_t + (b.mdm)) / 14 END AS md_v
    FROM inputs b, (SELECT 0 AS e9_c, 0.0::DOUBLE AS e9_t, NULL::DOUBLE AS e9_v,
           0 AS e12_c, 0.0::DOUBLE AS e12_t, NULL::DOUBLE AS e12_v,
           0 AS e20_c, 0.0::DOUBLE AS e20_t, NULL::DOUBLE AS e20_v,
           0 AS e21_c, 0.0::DOUBLE AS e21_t, NULL::DOUBLE AS e21_v,
           0 AS e26_c, 0.0::DOUBLE AS e26_t, NULL::DOUBLE AS e26_v,
           0 AS e50_c, 0.0::DOUBLE AS e50_t, NULL::DOUBLE AS e50_v,
           0 AS e200_c, 0.0::DOUBLE AS e200_t, NULL::DOUBLE AS e200_v,
           0 AS g_c, 0.0::DOUBLE AS g_t, NULL::DOUBLE AS g_v,
           0 AS l_c, 0.0::DOUBLE AS l_t, NULL::DOUBLE AS l_v,
           0 AS tr_c, 0.0::DOUBLE AS tr_t, NULL::DOUBLE AS tr_v,
           0 AS pd_c, 0.0::DOUBLE AS pd_t, NULL::DOUBLE AS pd_v,
           0 AS md_c, 0.0::DOUBLE AS md_t, NULL::DOUBLE AS md_v) z
    WHERE b.i = 1
    UNION ALL
    SELECT b.symbol_id, b.interval_id, b.i, b.close_time, b.c,
           CASE WHEN p.e9_v IS NULL AND (b.c) IS NOT NULL THEN p.e9_c + 1 ELSE p.e9_c END AS e9_c,
           CASE WHEN p.e9_v IS NULL AND (b.c) IS NOT NULL THEN p.e9_t + (b.c) ELSE p.e9_t END AS e9_t,
           CASE WHEN p.e9_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN p.e9_v ELSE p.e9_v + (2.0 / 10) * ((b.c) - p.e9_v) END)
                WHEN (b.c) IS NOT NULL AND p.e9_c + 1 = 9 THEN (p.e9_t + (b.c)) / 9 END AS e9_v,
           CASE WHEN p.e12_v IS NULL AND (b.c) IS NOT NULL THEN p.e12_c + 1 ELSE p.e12_c END AS e12_c,
           CASE WHEN p.e12_v IS NULL AND (b.c) IS NOT NULL THEN p.e12_t + (b.c) ELSE p.e12_t END AS e12_t,
           CASE WHEN p.e12_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN p.e12_v ELSE p.e12_v + (2.0 / 13) * ((b.c) - p.e12_v) END)
                WHEN (b.c) IS NOT NULL AND p.e12_c + 1 = 12 THEN (p.e12_t + (b.c)) / 12 END AS e12_v,
           CASE WHEN p.e20_v IS NULL AND (b.c) IS NOT NULL THEN p.e20_c + 1 ELSE p.e20_c END AS e20_c,
           CASE WHEN p.e20_v IS NULL AND (b.c) IS NOT NULL THEN p.e20_t + (b.c) ELSE p.e20_t END AS e20_t,
           CASE WHEN p.e20_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN p.e20_v ELSE p.e20_v + (2.0 / 21) * ((b.c) - p.e20_v) END)
                WHEN (b.c) IS NOT NULL AND p.e20_c + 1 = 20 THEN (p.e20_t + (b.c)) / 20 END AS e20_v,
           CASE WHEN p.e21_v IS NULL AND (b.c) IS NOT NULL THEN p.e21_c + 1 ELSE p.e21_c END AS e21_c,
           CASE WHEN p.e21_v IS NULL AND (b.c) IS NOT NULL THEN p.e21_t + (b.c) ELSE p.e21_t END AS e21_t,
           CASE WHEN p.e21_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN p.e21_v ELSE p.e21_v + (2.0 / 22) * ((b.c) - p.e21_v) END)
                WHEN (b.c) IS NOT NULL AND p.e21_c + 1 = 21 THEN (p.e21_t + (b.c)) / 21 END AS e21_v,
           CASE WHEN p.e26_v IS NULL AND (b.c) IS NOT NULL THEN p.e26_c + 1 ELSE p.e26_c END AS e26_c,
           CASE WHEN p.e26_v IS NULL AND (b.c) IS NOT NULL THEN p.e26_t + (b.c) ELSE p.e26_t END AS e26_t,
           CASE WHEN p.e26_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN p.e26_v ELSE p.e26_v + (2.0 / 27) * ((b.c) - p.e26_v) END)
                WHEN (b.c) IS NOT NULL AND p.e26_c + 1 = 26 THEN (p.e26_t + (b.c)) / 26 END AS e26_v,
           CASE WHEN p.e50_v IS NULL AND (b.c) IS NOT NULL THEN p.e50_c + 1 ELSE p.e50_c END AS e50_c,
           CASE WHEN p.e50_v IS NULL AND (b.c) IS NOT NULL THEN p.e50_t + (b.c) ELSE p.e50_t END AS e50_t,
           CASE WHEN p.e50_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN p.e50_v ELSE p.e50_v + (2.0 / 51) * ((b.c) - p.e50_v) END)
                WHEN (b.c) IS NOT NULL AND p.e50_c + 1 = 50 THEN (p.e50_t + (b.c)) / 50 END AS e50_v,
           CASE WHEN p.e200_v IS NULL AND (b.c) IS NOT NULL THEN p.e200_c + 1 ELSE p.e200_c END AS e200_c,
           CASE WHEN p.e200_v IS NULL AND (b.c) IS NOT NULL THEN p.e200_t + (b.c) ELSE p.e200_t END AS e200_t,
           CASE WHEN p.e200_v IS NOT NULL THEN (CASE WHEN (b.c) IS NULL THEN p.e200_v ELSE p.e200_v + (2.0 / 201) * ((b.c) - p.e200_v) END)
                WHEN (b.c) IS NOT NULL AND p.e200_c + 1 = 200 THEN (p.e200_t + (b.c)) / 200 END AS e200_v,
           CASE WHEN p.g_v IS NULL AND (b.gain) IS NOT NULL THEN p.g_c + 1 ELSE p.g_c END AS g_c,
           CASE WHEN p.g_v IS NULL AND (b.gain) IS NOT NULL THEN p.g_t + (b.gain) ELSE p.g_t END AS g_t,
           CASE WHEN p.g_v IS NOT NULL THEN (CASE WHEN (b.gain) IS NULL THEN p.g_v ELSE p.g_v + (1.0 / 14) * ((b.gain) - p.g_v) END)
                WHEN (b.gain) IS NOT NULL AND p.g_c + 1 = 14 THEN (p.g_t + (b.gain)) / 14 END AS g_v,
           CASE WHEN p.l_v IS NULL AND (b.loss) IS NOT NULL THEN p.l_c + 1 ELSE p.l_c END AS l_c,
           CASE WHEN p.l_v IS NULL AND (b.loss) IS NOT NULL THEN p.l_t + (b.loss) ELSE p.l_t END AS l_t,
           CASE WHEN p.l_v IS NOT NULL THEN (CASE WHEN (b.loss) IS NULL THEN p.l_v ELSE p.l_v + (1.0 / 14) * ((b.loss) - p.l_v) END)
                WHEN (b.loss) IS NOT NULL AND p.l_c + 1 = 14 THEN (p.l_t + (b.loss)) / 14 END AS l_v,
           CASE WHEN p.tr_v IS NULL AND (b.tr) IS NOT NULL THEN p.tr_c + 1 ELSE p.tr_c END AS tr_c,
           CASE WHEN p.tr_v IS NULL AND (b.tr) IS NOT NULL THEN p.tr_t + (b.tr) ELSE p.tr_t END AS tr_t,
           CASE WHEN p.tr_v IS NOT NULL THEN (CASE WHEN (b.tr) IS NULL THEN p.tr_v ELSE p.tr_v + (1.0 / 14) * ((b.tr) - p.tr_v) END)
                WHEN (b.tr) IS NOT NULL AND p.tr_c + 1 = 14 THEN (p.tr_t + (b.tr)) / 14 END AS tr_v,
           CASE WHEN p.pd_v IS NULL AND (b.pdm) IS NOT NULL THEN p.pd_c + 1 ELSE p.pd_c END AS pd_c,
           CASE WHEN p.pd_v IS NULL AND (b.pdm) IS NOT NULL THEN p.pd_t + (b.pdm) ELSE p.pd_t END AS pd_t,
           CASE WHEN p.pd_v IS NOT NULL THEN (CASE WHEN (b.pdm) IS NULL THEN p.pd_v ELSE p.pd_v + (1.0 / 14) * ((b.pdm) - p.pd_v) END)
                WHEN (b.pdm) IS NOT NULL AND p.pd_c + 1 = 14 THEN (p.pd_t + (b.pdm)) / 14 END AS pd_v,
           CASE WHEN p.md_v IS NULL AND (b.mdm) IS NOT NULL THEN p.md_c + 1 ELSE p.md_c END AS md_c,
           CASE WHEN p.md_v IS NULL AND (b.mdm) IS NOT NULL THEN p.md_t + (b.mdm) ELSE p.md_t END AS md_t,
           CASE WHEN p.md_v IS NOT NULL THEN (CASE WHEN (b.mdm) IS NULL THEN p.md_v ELSE p.md_v + (1.0 / 14) * ((b.mdm) - p.md_v) END)
                WHEN (b.mdm) IS NOT NULL AND p.md_c + 1 = 14 THEN (p.md_t + (b.mdm)) / 14 END AS md_v
    FROM r1 p JOIN inputs b ON b.symbol_id = p.symbol_id AND b.interval_id = p.interval_id AND b.i = p.i + 1),
mid AS (
    SELECT symbol_id, interval_id, i, close_time, c, e9_v AS ema9, e20_v AS ema20, e21_v AS ema21, e50_v AS ema50, e200_v AS ema200,
           CASE WHEN g_v IS NULL OR l_v IS NULL THEN NULL WHEN g_v = 0 AND l_v = 0 THEN 50.0 ELSE 100.0 * g_v / (g_v + l_v) END AS rsi14,
           tr_v AS atr14,
           CASE WHEN tr_v IS NULL OR tr_v = 0 THEN NULL ELSE 100.0 * pd_v / tr_v END AS plus_di14,
           CASE WHEN tr_v IS NULL OR tr_v = 0 THEN NULL ELSE 100.0 * md_v / tr_v END AS minus_di14,
           CASE WHEN tr_v IS NULL OR pd_v IS NULL OR md_v IS NULL THEN NULL
                WHEN tr_v = 0 THEN 0.0
                WHEN 100.0 * pd_v / tr_v + 100.0 * md_v / tr_v = 0 THEN 0.0
                ELSE 100.0 * abs(100.0 * pd_v / tr_v - 100.0 * md_v / tr_v) / (100.0 * pd_v / tr_v + 100.0 * md_v / tr_v) END AS dx,
           e12_v - e26_v AS macd
    FROM r1),
r2 AS (
    SELECT b.symbol_id, b.interval_id, b.i, b.close_time, b.ema9, b.ema20, b.ema21, b.ema50, b.ema200, b.rsi14, b.atr14, b.plus_di14, b.minus_di14, b.macd,
           CASE WHEN z.adx_v IS NULL AND (b.dx) IS NOT NULL THEN z.adx_c + 1 ELSE z.adx_c END AS adx_c,
           CASE WHEN z.adx_v IS NULL AND (b.dx) IS NOT NULL THEN z.adx_t + (b.dx) ELSE z.adx_t END AS adx_t,
           CASE WHEN z.adx_v IS NOT NULL THEN (CASE WHEN (b.dx) IS NULL THEN z.adx_v ELSE z.adx_v + (1.0 / 14) * ((b.dx) - z.adx_v) END)
                WHEN (b.dx) IS NOT NULL AND z.adx_c + 1 = 14 THEN (z.adx_t + (b.dx)) / 14 END AS adx_v,
           CASE WHEN z.sig_v IS NULL AND (b.macd) IS NOT NULL THEN z.sig_c + 1 ELSE z.sig_c END AS sig_c,
           CASE WHEN z.sig_v IS NULL AND (b.macd) IS NOT NULL THEN z.sig_t + (b.macd) ELSE z.sig_t END AS sig_t,
           CASE WHEN z.sig_v IS NOT NULL THEN (CASE WHEN (b.macd) IS NULL THEN z.sig_v ELSE z.sig_v + 0.2 * ((b.macd) - z.sig_v) END)
                WHEN (b.macd) IS NOT NULL AND z.sig_c + 1 = 9 THEN (z.sig_t + (b.macd)) / 9 END AS sig_v
    FROM mid b, (SELECT 0 AS adx_c, 0.0::DOUBLE AS adx_t, NULL::DOUBLE AS adx_v,
           0 AS sig_c, 0.0::DOUBLE AS sig_t, NULL::DOUBLE AS sig_v) z
    WHERE b.i = 1
    UNION ALL
    SELECT b.symbol_id, b.interval_id, b.i, b.close_time, b.ema9, b.ema20, b.ema21, b.ema50, b.ema200, b.rsi14, b.atr14, b.plus_di14, b.minus_di14, b.macd,
           CASE WHEN p.adx_v IS NULL AND (b.dx) IS NOT NULL THEN p.adx_c + 1 ELSE p.adx_c END AS adx_c,
           CASE WHEN p.adx_v IS NULL AND (b.dx) IS NOT NULL THEN p.adx_t + (b.dx) ELSE p.adx_t END AS adx_t,
           CASE WHEN p.adx_v IS NOT NULL THEN (CASE WHEN (b.dx) IS NULL THEN p.adx_v ELSE p.adx_v + (1.0 / 14) * ((b.dx) - p.adx_v) END)
                WHEN (b.dx) IS NOT NULL AND p.adx_c + 1 = 14 THEN (p.adx_t + (b.dx)) / 14 END AS adx_v,
           CASE WHEN p.sig_v IS NULL AND (b.macd) IS NOT NULL THEN p.sig_c + 1 ELSE p.sig_c END AS sig_c,
           CASE WHEN p.sig_v IS NULL AND (b.macd) IS NOT NULL THEN p.sig_t + (b.macd) ELSE p.sig_t END AS sig_t,
           CASE WHEN p.sig_v IS NOT NULL THEN (CASE WHEN (b.macd) IS NULL THEN p.sig_v ELSE p.sig_v + 0.2 * ((b.macd) - p.sig_v) END)
                WHEN (b.macd) IS NOT NULL AND p.sig_c + 1 = 9 THEN (p.sig_t + (b.macd)) / 9 END AS sig_v
    FROM r2 p JOIN mid b ON b.symbol_id = p.symbol_id AND b.interval_id = p.interval_id AND b.i = p.i + 1),
ind AS (
    SELECT symbol_id, interval_id, close_time, ema9, ema20, ema21, ema50, ema200, rsi14, atr14, plus_di14, minus_di14,
           adx_v AS adx14, macd, sig_v AS macd_signal, macd - sig_v AS macd_hist,
           CASE WHEN count(rsi14) OVER s = 14 AND max(rsi14) OVER s <> min(rsi14) OVER s
                THEN (rsi14 - min(rsi14) OVER s) / (max(rsi14) OVER s - min(rsi14) OVER s) END AS stoch_rsi
    FROM r2 WINDOW s AS (PARTITION BY symbol_id, interval_id ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
win AS (
    SELECT symbol_id, interval_id, open_time, close_time, open_price::DOUBLE AS open, high_price::DOUBLE AS high,
           low_price::DOUBLE AS low, close_price::DOUBLE AS close, volume::DOUBLE AS volume,
           CASE WHEN count(*) OVER f = 14 THEN avg(close_price::DOUBLE) OVER f END AS sma14,
           stddev_pop(close_price::DOUBLE) OVER f AS sd,
           CASE WHEN close_price > lag(close_price) OVER w THEN volume
                WHEN close_price < lag(close_price) OVER w THEN -volume ELSE 0 END AS signed
    FROM kline_bar
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time),
           f AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
wide AS (
    SELECT w.symbol_id, w.interval_id, w.open_time, w.close_time, w.open, w.high, w.low, w.close, w.volume, w.sma14,
           i.ema9, i.ema20, i.ema21, i.ema50, i.ema200, i.rsi14, i.macd_hist, i.stoch_rsi, i.atr14,
           w.sma14 + 2 * w.sd AS bb_up14, w.sma14 - 2 * w.sd AS bb_down14, i.adx14, i.plus_di14, i.minus_di14,
           (sum(w.signed) OVER (PARTITION BY w.symbol_id, w.interval_id ORDER BY w.open_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS obv,
           i.macd, i.macd_signal,
           CASE WHEN w.sma14 = 0 THEN NULL ELSE ((w.sma14 + 2 * w.sd) - (w.sma14 - 2 * w.sd)) / w.sma14 END AS bb_width,
           w.close AS price,
           row_number() OVER (PARTITION BY w.symbol_id, w.interval_id ORDER BY w.open_time) AS i
    FROM win w JOIN ind i ON i.symbol_id = w.symbol_id AND i.interval_id = w.interval_id AND i.close_time = w.close_time)
SELECT s.signal_id, w.atr14, s.entry_price + (CASE WHEN s.signal_type = 'BUY' THEN 1 ELSE -1 END) * 2 * w.atr14 AS take_profit_price, s.entry_price - (CASE WHEN s.signal_type = 'BUY' THEN 1 ELSE -1 END) * 1.5 * w.atr14 AS stop_loss_price FROM trade_signal s LEFT JOIN wide w ON w.symbol_id = s.symbol_id AND w.interval_id = s.interval_id AND w.close_time = s.signal_time WHERE s.signal_type IN ('BUY', 'SELL') AND s.entry_price IS NOT NULL
