-- Each date's cuts, and each asset's side.
-- uses: daily_positions
SELECT asset, trade_date, signal AS alpha_signal, short_cut, long_cut, side FROM daily_positions
