-- Exponential averages and MACD of the clean closes.
-- uses: clean_panel
-- include: exponential_averages bars=clean_panel fast=12 slow=26 signal=9
