-- The sized rows of the daily portfolio.
-- uses: daily_inputs
-- include: sized_positions rows=daily_inputs
