-- Arrival order changes nothing about the smoothed scores.
-- uses: smooth_signal
SELECT * FROM smooth_signal
