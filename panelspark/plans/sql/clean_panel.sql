-- One complete bar per asset and weekday.
-- uses: stream_dedup_bars
-- include: filled_panel bars=stream_dedup_bars
