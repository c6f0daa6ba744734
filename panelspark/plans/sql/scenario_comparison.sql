-- The metrics of the three scenarios.
-- uses: scenario_timelines
-- include: summary_metrics rows=scenario_timelines key=scenario
