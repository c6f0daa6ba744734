"""DataFrame transformations for long-format tables keyed by asset and trade date."""
